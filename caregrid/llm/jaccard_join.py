"""N-gram Jaccard join along chosen paths.

Texts are sets of five-word windows. Each run deals them out by tokens they
share: at every step a text follows, on average, ``1 / threshold`` of the
tokens of its signature, chosen by a hash that all texts agree on, so similar
texts keep meeting while others part. Buckets that became small are compared
pair by pair; large ones are split again. Runs repeat with other hashes until a
pair at the threshold is found with the wanted probability.

Texts with equal sets are joined once, as one text. A pair of texts that meets
in several buckets is handled in the first only, and pairs never leave the
task that compares them: it reports counts and one link per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.components import connected_components
from caregrid.llm.hashing import blank_words, map_groups, mix, windows, word_hashes
from caregrid.operators.joins import lookup_join
from caregrid.session import scratch_path

WIDTH = 5
TOKENS = 64
SMALL = 1024  # buckets of more texts are split
BLOCK = 1024  # texts that are compared at once
DEPTH = 4
SALTS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
BUCKET = ["node", "low", "high"]
BLANKS = " \t\n\x0b\f\r"


def agreement(threshold: float) -> np.ndarray:
    """The chance that 0, 1, ... values of two signatures agree, for a pair at
    the threshold."""
    return np.array([math.comb(TOKENS, k) * threshold ** k * (1 - threshold) ** (TOKENS - k) for k in range(TOKENS + 1)])


def least_agreement(recall: float, threshold: float) -> int:
    """Pairs with fewer equal signature values are not compared. That takes at
    most a tenth of what ``recall`` allows to miss."""
    return int((np.cumsum(agreement(threshold)) <= (1 - recall) / 10).sum())


def runs_needed(recall: float, threshold: float = 0.8, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold is found with probability
    ``recall``, wherever its buckets end. All runs draw from the same
    signatures, so the chance to miss is averaged over how many values agree."""
    if not 0 < recall < 1:
        raise ValueError("recall must be between 0 and 1")
    chance, agree = agreement(threshold), np.arange(TOKENS + 1)
    meets = np.ones(TOKENS + 1)
    for _ in range(depth):
        meets = 1 - (1 - meets / max(1, threshold * TOKENS)) ** agree
    misses, runs = np.where(agree < least_agreement(recall, threshold), 0, 1 - meets), 1
    never = chance[:least_agreement(recall, threshold)].sum()
    while never + chance @ misses ** runs > 1 - recall:
        runs += 1
    return runs


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of all five-word windows, sorted. A text of one to four
    words has one window."""
    hashes = word_hashes(blank_words(text))
    return np.unique(windows(hashes, min(WIDTH, max(1, len(hashes)))))


def set_key(found: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(found.tobytes())


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash: for each of the salts the smallest of the salted hashes."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 16384):
        part = found[start:start + 16384]
        least = np.minimum(least, ((part ^ SALTS[:, None]) * np.uint64(0x9E3779B97F4A7C15)).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def sketch_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc, row, text in zip(frame["doc_id"], frame["row"], frame["text"]):
            found = shingles(text)
            if len(found):
                values = signature(found)
                rows.append((doc, row, set_key(found), values.tobytes(), values.astype(np.uint8).tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "row", "key", "signature", "marks"])


def tokens_of(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, TOKENS)


def next_nodes(nodes: np.ndarray, tokens: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that rows go on to from ``nodes``: row numbers and nodes."""
    drawn = mix(tokens.astype(np.uint64) * np.uint64(TOKENS) + np.arange(TOKENS, dtype=np.uint64) ^ nodes[:, None])
    rows, at = np.nonzero(drawn < np.uint64(int(2 ** 64 / (threshold * TOKENS))))
    return rows, mix(drawn[rows, at] ^ nodes[rows] + np.uint64(1)).view(np.int64)



def pairs_to_compare(group: dict, least: int) -> np.ndarray:
    """Which rows of a bucket to compare: ``least`` or more values of their
    signatures agree, and they have not met in an earlier bucket. The last byte
    of each value (``marks``) is enough to tell, since the sets are compared."""
    tokens, n = np.frombuffer(b"".join(group["marks"]), np.uint8).reshape(-1, TOKENS), len(group["node"])
    if n <= 64:
        alike = (tokens[:, None] == tokens).sum(axis=2)
    else:
        alike = np.zeros((n, n), np.uint8)
        for column in tokens.T:
            alike += column[:, None] == column
    pairs = np.triu(alike >= least, 1)
    if group["low"][0] != group["high"][0]:
        pairs &= group["block"][:, None] != group["block"]
    if pairs.any():
        met = np.concatenate(group["nodes"])
        row = np.repeat(np.arange(n), [len(x) for x in group["nodes"]])
        earlier = met < group["node"][0]
        values, at, times = np.unique(met[earlier], return_inverse=True, return_counts=True)
        shared = times > 1
        seen = np.zeros((n, shared.sum()), np.float32)
        seen[row[earlier][shared[at]], (np.cumsum(shared) - 1)[at[shared[at]]]] = 1
        pairs &= seen @ seen.T == 0
    return pairs


def compare_texts(group: dict, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Those of ``pairs`` whose sets have the wanted Jaccard similarity."""
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    flags, linked = np.zeros(len(values), np.int32), np.zeros_like(pairs)
    for i in np.flatnonzero(pairs.any(axis=1)):
        own = at[starts[i]:starts[i] + sizes[i]]
        flags[own] = 1
        common = np.add.reduceat(flags[at], starts)
        flags[own] = 0
        linked[i] = pairs[i] & (common >= threshold * (sizes[i] + sizes - common) - 1e-9)
    return linked


def report_links(keys: np.ndarray, linked: np.ndarray) -> dict:
    """Links per text, and for each text one neighbour that ties it to the
    others it is linked with here."""
    both = linked | linked.T
    count = both.sum(axis=1)
    root = np.arange(len(keys))
    while True:  # the smallest row number spreads along the links
        least = np.minimum(root, np.where(both, root, len(keys)).min(axis=1))
        if (least == root).all():
            break
        root = least
    rows = np.flatnonzero(count)
    return {"key": keys[rows], "links": count[rows].astype(np.int64), "root": keys[root[rows]]}


def row_key() -> Column:
    """Tells rows by doc_id and text, so that those that repeat an id and
    those without one are told apart as well. Blanks around a text don't count."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    return F.concat(F.md5(text.cast("binary")), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def one_of_each(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row of ``docs`` for every ``row`` key in ``rows``, whose ``copies``
    says how many there are. Texts stay where they are while few enough rows are
    wanted to send their keys to them."""
    keyed = docs.withColumn("_row", row_key())
    single, repeated = (lookup_join(keyed, rows.filter(which).select(F.col("row").alias("_row")), "_row", "left_semi")
                        for which in ("copies = 1", "copies > 1"))
    return single.unionByName(repeated.dropDuplicates(["_row"])).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_words(docs: DataFrame) -> DataFrame:
    return docs.filter(F.length(F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))) == 0)


def linked_rows(docs: DataFrame, path: str, threshold: float, recall: float) -> DataFrame:
    """Every row with words: doc_id, ``row`` key, copy_id, n_links, and
    ``root``, which is the same for all that a chain of links reaches.
    Intermediate tables go to ``path``."""
    spark = docs.sparkSession
    doc_type = docs.schema["doc_id"].dataType
    docs = docs.select("doc_id", "text")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    # pandas would turn whole numbers with a NULL among them into floats.
    sketches = written(docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("string").alias("doc_id"), row_key().alias("row"), "text")
                       .mapInPandas(sketch_texts, "doc_id string, row string, key string, signature binary, marks binary")
                       .withColumn("doc_id", F.col("doc_id").cast(doc_type)), "sketches")
    texts = written(sketches.dropDuplicates(["key"]).select("key", "signature", "marks"), "texts")

    runs = mix(np.arange(1, runs_needed(recall, threshold) + 1, dtype=np.uint64) * np.uint64(7919))
    least = least_agreement(recall, threshold)

    def first_steps(frames):
        for frame in frames:
            tokens = tokens_of(frame["signature"]) if len(frame) else np.empty((0, TOKENS), np.uint32)
            for run in runs:
                rows, nodes = next_nodes(np.full(len(frame), run), tokens, threshold)
                yield pd.DataFrame({"node": nodes, "key": frame["key"].to_numpy()[rows], "mark": tokens[rows, 0].astype(np.int32) & 7})

    def further_steps(frames):
        for frame in frames:
            if len(frame):
                tokens = tokens_of(frame["signature"])
                rows, nodes = next_nodes(frame["node"].to_numpy().view(np.uint64), tokens, threshold)
                yield pd.DataFrame({"node": nodes, "key": frame["key"].to_numpy()[rows], "mark": tokens[rows, 0].astype(np.int32) & 7})

    # Split until buckets are small. What is still large at the last depth is
    # compared in blocks, so nothing is left out. So is a bucket of near copies,
    # which would only stay together: three bits of a signature value are the
    # same in most of its texts, and even in any other large bucket.
    ended, at = None, texts.mapInPandas(first_steps, "node long, key string, mark int")
    bits = [F.avg(F.getbit("mark", F.lit(i))) for i in range(3)]
    copies = reduce(lambda a, b: a & b, [~b.between(0.25, 0.75) for b in bits])
    for depth in range(1, DEPTH + 1):
        sizes = at.groupBy("node").agg(F.count(F.lit(1)).alias("size"), copies.alias("copies")).filter("size > 1")
        live = written(at.drop("mark").join(sizes, "node"), f"depth-{depth}")
        large = (F.col("size") > SMALL) & ~F.col("copies") & F.lit(depth < DEPTH)
        ended = live.filter(~large) if ended is None else ended.unionByName(live.filter(~large))
        split = live.filter(large)
        if split.isEmpty():
            break
        at = split.select("node", "key").join(texts.drop("marks"), "key").mapInPandas(further_steps, "node long, key string, mark int")

    nodes = ended.groupBy("key").agg(F.collect_list("node").alias("nodes"))
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("key", "node"), blocks)
    buckets = (ended.withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .select("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "key"))
    signed = texts.drop("signature").join(nodes, "key")

    def candidates(group):
        pairs = pairs_to_compare(group, least)
        if pairs.any():
            rows = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
            return {c: group[c][rows] for c in (*BUCKET, "block", "key")}

    def verified(group):
        first = np.unique(group["key"], return_index=True)[1]
        group = {c: v[first] for c, v in group.items()}
        linked = compare_texts(group, pairs_to_compare(group, least), threshold)
        if linked.any():
            return report_links(group["key"], linked)

    def by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition(*BUCKET).sortWithinPartitions(*BUCKET)

    close = written(by_bucket(buckets.join(signed, "key")).mapInPandas(
        map_groups(candidates, BUCKET), "node long, low long, high long, block long, key string"), "close")

    # Only texts with a candidate partner send their whole sets.
    def with_shingles(frames):
        for frame in frames:
            found = [shingles(t) for t in frame["text"]]
            yield pd.DataFrame({"key": [set_key(f) for f in found], "shingles": [f.tobytes() for f in found]})

    owners = written(sketches.join(close.select("key").distinct(), "key", "left_semi")
                     .groupBy("key", "row").agg(F.count(F.lit(1)).alias("copies"))
                     .groupBy("key").agg(F.min(F.struct("row", "copies")).alias("first")).select("first.*"), "owners")
    sets = one_of_each(docs, owners).select("text").mapInPandas(with_shingles, "key string, shingles binary")
    links = written(by_bucket(close.join(signed, "key").join(sets, "key")).mapInPandas(
        map_groups(verified, BUCKET), "key string, links long, root string"), "links")

    roots = connected_components(links.filter("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")).distinct())
    copies = sketches.groupBy("key").agg(F.min("doc_id").alias("copy_id"))
    counted = (copies.join(links.groupBy("key").agg(F.sum("links").alias("n_links")), "key", "left")
               .join(roots.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    return (sketches.select("doc_id", "row", "key").join(counted, "key")
            .select("doc_id", "row", "root", "copy_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per document its class and its links: doc_id, class_id, copy_id, n_links.

    ``copy_id`` is the smallest doc_id with the same set of windows, and
    ``n_links`` the number of other sets with a similarity of ``threshold`` or
    more. ``class_id`` is the smallest doc_id that a chain of links reaches.
    Both are NULL where no such document has an id. Texts without words, NULL
    among them, are alone in their class. Reads doc_id and text only. Rows that
    repeat a doc_id give a row each.
    """
    known = linked_rows(docs, scratch_path(docs.sparkSession, "jaccard"), threshold, recall)
    classes = known.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    return known.join(classes, "root").select("doc_id", "class_id", "copy_id", "n_links").unionByName(
        without_words(docs).select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_id"),
                                   F.lit(0).cast("long").alias("n_links")))


def one_per_class(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with exactly one row of each class, one with the smallest id.

    Rows are told apart by text as well as by id, so repeated and missing ids
    are no exception. Of rows without words one stays for each id, and all that
    have no id either, since nothing shows that they are the same document.
    """
    path = scratch_path(docs.sparkSession, "one-per-class")
    rows = linked_rows(docs, path, threshold, recall).groupBy("root", "doc_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "copies"))
    blank = (without_words(docs).select("doc_id", row_key().alias("row")).groupBy("doc_id", "row")
             .agg(F.count(F.lit(1)).alias("copies"))
             .select("row", F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("copies")).alias("copies")))
    rows.groupBy("root").agg(first.alias("first")).select("first.row", "first.copies").unionByName(blank).write.parquet(f"{path}/kept")
    return one_of_each(docs, docs.sparkSession.read.parquet(f"{path}/kept"))


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes and links of the whole ``documents`` table."""
    return similar_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
