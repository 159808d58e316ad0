"""Aligning the tokens that two tokenizers cut the same texts into.

Needed to carry per-token data (losses, labels, embeddings) from a model with
one vocabulary to a model with another. Token A is from a byte-level byte-pair
tokenizer, token B from a SentencePiece model. Tokens are laid out by the bytes
they stand for. An as-of merge finds for each token start the token of the other
side that covers it; both directions together give all overlaps. Where tokens
of both sides end at one byte, a group ends: the shortest stretches of text that
both sides cut out alike.

How many documents link a pair of ids tells real counterparts from chance. Tasks
work through sections of documents and report each pair once a section, so what
is shuffled to count pairs is small and no pair gathers in one task.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.session import scratch_path

SECTION = 1_000_000  # characters that a task aligns at once; a longer text is alone
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# How byte-level vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable
    bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side:
    """The bytes of each token id, and their number."""

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.sizes = pieces, np.array([len(p) for p in pieces])

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


class Pair:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        letters, model = byte_letters(), json.loads(byte_level)
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items()
                 if i not in {s["id"] for s in model["added_tokens"]}}
        spelled = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            spelled[i] = piece
        # Ids follow the order of merges, so they serve as ranks.
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model_b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.model_b.id_to_piece(i) for i in range(self.model_b.get_piece_size())]
        self.a = Side(spelled)
        self.b = Side([bytes([int(n[3:5], 16)]) if self.model_b.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)])
        # Ids as text with what may follow them: another token or a side's end.
        self.written = [f"{i}{after}" for after in ",|" for i in range(len(spelled))]
        self.written += [f"{i}{after}" for after in ",;" for i in range(len(names))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides. None if either side doesn't spell the text."""
        if text:
            whole, a, b = f" {text}".encode(), self.encode_a(f" {text}"), self.model_b.encode(text, num_threads=1)
            if self.a.spells(a, whole) and self.b.spells(b, whole):
                return a, b
        return [], []


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level: str, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def spread(side: Side, encoded: list[list[int]]) -> pd.DataFrame:
    """The tokens of all documents, with the bytes where they start and end.
    Documents follow each other, so a byte belongs to one of them."""
    ids = np.fromiter(chain.from_iterable(encoded), np.int64)
    end = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"start": end - side.sizes[ids], "end": end, "id": ids,
                         "doc": np.repeat(np.arange(len(encoded)), [len(e) for e in encoded])})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of tokens that share a byte: doc, a, b (ids)."""
    named = a.rename(columns={"id": "a"})[["start", "doc", "a"]], b.rename(columns={"id": "b"})[["start", "doc", "b"]]
    from_a = pd.merge_asof(named[0], named[1][["start", "b"]], on="start")
    # Tokens that start together have met already.
    later = named[1][~np.isin(b["start"], a["start"], assume_unique=True)]
    return pd.concat([from_a, pd.merge_asof(later, named[0][["start", "a"]], on="start")], ignore_index=True)


def written_groups(pair: Pair, a: pd.DataFrame, b: pd.DataFrame, docs: int) -> tuple[np.ndarray, list[str]]:
    """Per document the number of groups, and their ids as text."""
    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    group_a, group_b = np.searchsorted(ends, a["end"]), np.searchsorted(ends, b["end"])
    size_a, size_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    codes = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.isin(a["end"], ends, assume_unique=True), np.isin(b["end"], ends, assume_unique=True)
    codes[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a["id"] + last_a * len(pair.a.pieces)
    codes[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = b["id"] + last_b * len(pair.b.pieces) + 2 * len(pair.a.pieces)
    tokens = np.bincount(a["doc"], minlength=docs) + np.bincount(b["doc"], minlength=docs)
    stops, codes = np.cumsum(tokens), codes.tolist()
    texts = ["".join(map(pair.written.__getitem__, codes[stop - n:stop]))[:-1] for stop, n in zip(stops, tokens)]
    return np.bincount(a["doc"][last_a], minlength=docs), texts


def align_section(pair: Pair, ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
    """A row per document. The first one also has the section's pairs of linked
    ids, with the number of documents that hold each. ``at`` and ``times`` say
    which of them a document holds, and how often."""
    encoded, n = [pair.encode(t) for t in texts], len(texts)
    a, b = spread(pair.a, [e[0] for e in encoded]), spread(pair.b, [e[1] for e in encoded])
    links = overlaps(a, b)
    n_groups, groups = written_groups(pair, a, b, n)
    place, keys = pd.factorize((links["a"].to_numpy(np.int64) << 32) + links["b"].to_numpy(np.int64))
    held, times = np.unique(links["doc"].to_numpy() * max(1, len(keys)) + place, return_counts=True)
    doc, at = np.divmod(held, max(1, len(keys)))
    cuts = np.searchsorted(doc, np.arange(1, n))
    parts = lambda values: [v.astype(np.uint32).tobytes() for v in np.split(values, cuts)]
    return pd.DataFrame({
        "section": uuid.uuid4().hex, "doc_id": ids.to_numpy(), "n_a": np.bincount(a["doc"], minlength=n),
        "n_b": np.bincount(b["doc"], minlength=n), "n_groups": n_groups, "n_links": np.bincount(links["doc"], minlength=n),
        "groups": groups, "at": parts(at), "times": parts(times),
        "pairs": [keys, *[None] * (n - 1)], "holders": [np.bincount(at, minlength=len(keys)), *[None] * (n - 1)]})


def aligned_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, keep_groups: bool = True) -> DataFrame:
    """Per row of ``docs`` how the tokens of both sides correspond.

    ``n_a`` and ``n_b`` are the tokens, ``n_links`` the pairs of tokens that
    share a byte, and ``groups`` the ids of each group: those of A, ``|``, those
    of B, then ``;``. ``groups_sha256`` is its checksum; without ``keep_groups``
    the text itself is left out. The count of a pair of ids is the number of
    documents that link it: ``count_sum`` adds it up over the links, and
    ``n_best`` counts links to the partner that A's id has most often.

    A is encoded with a space in front, as B does by itself. Texts that are NULL
    or empty, or that a side doesn't spell byte by byte, have no tokens: zeros
    and an empty checksum. Reads doc_id and text. Repeated rows give a row each.
    """
    spark, doc_type = docs.sparkSession, docs.schema["doc_id"].dataType
    with open(byte_level_file, encoding="utf-8") as one, open(pieces_file, "rb") as other:
        files = spark.sparkContext.broadcast((one.read(), other.read()))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = tokenizer_pair(*files.value)
        for frame in frames:
            section = frame["text"].str.len().fillna(0).cumsum() // SECTION
            for _, part in frame.groupby(section, sort=False):
                out = align_section(pair, part["doc_id"], part["text"])
                out["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in out["groups"]]
                yield out if keep_groups else out.drop(columns="groups")

    def finish(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        count[pairs["place"]], best[pairs["place"]] = pairs["count"], pairs["best"]
        held = [(np.frombuffer(at, np.uint32), np.frombuffer(n, np.uint32).astype(np.int64))
                for at, n in zip(rows["at"], rows["times"])]
        return rows[kept].assign(n_best=[int(best[at] @ n) for at, n in held], count_sum=[int(count[at] @ n) for at, n in held])

    # pandas would turn whole numbers with a NULL among them into floats.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    kept = ["doc_id", *COUNTS, *(["groups"] if keep_groups else []), "groups_sha256"]
    schema = ", ".join(f"{c} {'long' if c in COUNTS else 'string'}" for c in kept)
    path = scratch_path(spark, "alignment")
    texts.mapInPandas(align, f"section string, {schema}, at binary, times binary, pairs array<long>, holders array<long>").write.parquet(path)
    rows, first = spark.read.parquet(path), spark.read.parquet(path)

    found = (first.filter("pairs IS NOT NULL").select("section", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p"))
             .select("section", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders")))
    counts = found.groupBy("pair").agg(F.sum("holders").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", (F.col("count") == most).cast("int"))
    known = found.join(counts, "pair").select("section", "place", "count", "best")
    done = (rows.drop("pairs", "holders").groupBy("section").cogroup(known.groupBy("section"))
            .applyInPandas(finish, f"{schema}, n_best long, count_sum long"))
    return done.withColumn("doc_id", F.col("doc_id").cast(doc_type))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alignment of the whole ``documents`` table between ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"), keep_groups=False)
