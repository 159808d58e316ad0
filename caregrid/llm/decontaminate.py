"""Benchmark decontamination by winnowing.

Texts are lower-cased runs of letters and digits. Of every ten consecutive
words, the smallest hash among their six five-word windows is a fingerprint, so
a document that shares ten words in a row with a benchmark item also shares a
fingerprint. Documents and items are joined on fingerprints. Each hit is extended
to the ten-word windows around it, which are joined with those of the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.llm.hashing import letter_words, windows, word_hashes
from caregrid.operators.joins import lookup_join
from caregrid.session import scratch_path

SPAN = 10
GRAM = 5
WORD = r"[\p{Alnum}\P{ASCII}]+"  # what letter_words splits off
BROADCAST_PRINTS = 1_000_000  # shared fingerprints (8 bytes each) up to which texts stay in place
SHORT_SHARE = 0.5  # of a document's words, from which a short item counts as copied


def window_prints(hashes: np.ndarray) -> np.ndarray:
    """For every ten words in a row, the smallest hash of five among them."""
    grams = windows(hashes, GRAM)
    count = max(0, len(hashes) - SPAN + 1)
    least = grams[:count].copy()
    for k in range(1, SPAN - GRAM + 1):
        np.minimum(least, grams[k:k + count], out=least)
    return least


def item_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Items with their windows and fingerprints. An item of less than ten
    words is one window and its own fingerprint."""
    for frame in frames:
        rows = []
        for item, text in zip(frame["item"], frame["text"]):
            hashes = word_hashes(letter_words(text))
            if len(hashes):
                width = min(SPAN, len(hashes))
                found = np.unique(windows(hashes, width))
                prints = np.unique(window_prints(hashes)) if width == SPAN else found
                rows.append((item, width, found.view(np.int64), prints.view(np.int64)))
        yield pd.DataFrame(rows, columns=["item", "width", "windows", "prints"])


def row_hash() -> Column:
    """Tells rows by doc_id and text, also those without an id."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, ``spans`` (first and last word of each
    run of hit words, counted from 0) and ``items`` (ids whose windows occur,
    as sorted strings).

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``.
    Documents without an id are searched like others. NULL texts have no words;
    a NULL item_id is reported as an empty string, and rows that repeat an
    item_id count as one item. Repeated documents give equal rows.
    """
    return searched(docs, benchmark).drop("row", "copied")


def searched(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What ``contamination`` returns, with the ``row`` hash of each document
    and ``copied``: whether it holds ten words in a row of an item, or a shorter
    item makes up ``SHORT_SHARE`` of its words."""
    spark = docs.sparkSession
    path = scratch_path(spark, "decontaminate")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(row_hash().alias("row"), text.alias("text"))
    items = written(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
        .filter("text IS NOT NULL").distinct()
        .mapInPandas(item_rows, "item string, width int, windows array<long>, prints array<long>"), "items")
    short = [r[0] for r in items.filter(F.col("width") < SPAN).select("width").distinct().collect()]

    def doc_prints(frames):
        for frame in frames:
            found = []
            for text in frame["text"]:
                hashes = word_hashes(letter_words(text))
                prints = [window_prints(hashes), *(windows(hashes, k) for k in short)]
                found.append(np.unique(np.concatenate(prints)).view(np.int64))
            yield pd.DataFrame({"row": frame["row"], "prints": found})

    # The fingerprints that a document shares with any item, however many have them.
    known = items.select(F.explode("prints").alias("print")).distinct()
    near = written(texts.mapInPandas(doc_prints, "row long, prints array<long>")
                   .select("row", F.explode("prints").alias("print")).join(known, "print")
                   .groupBy("row").agg(F.collect_set("print").alias("near")), "near")

    def shared_windows(frames):
        for frame in frames:
            found = []
            for row, text, near in zip(frame["row"], frame["text"], frame["near"]):
                hashes, near = word_hashes(letter_words(text)), np.asarray(near, np.int64).view(np.uint64)
                for width in {SPAN, *short}:
                    held = windows(hashes, width)
                    at = np.flatnonzero(np.isin(window_prints(hashes) if width == SPAN else held, near))
                    found.append((np.full(len(at), row), at, np.full(len(at), width), held[at].view(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("row", "first", "width", "window"), map(np.concatenate, zip(*found)))))

    # Items that hold a window are listed once for all windows that the same
    # items hold, so a passage common to every item is one row per window.
    holders = written(items.select("item", "width", F.explode("windows").alias("window")).groupBy("width", "window")
                      .agg(F.sort_array(F.collect_set("item")).alias("items"))
                      .withColumn("holders", F.xxhash64("items")), "holders")
    prints = near.agg(F.sum(F.size("near"))).first()[0] or 0
    hits = written(lookup_join(texts, near, "row", small=prints <= BROADCAST_PRINTS)
                   .mapInPandas(shared_windows, "row long, first long, width int, window long")
                   .join(holders.drop("items"), ["width", "window"]).distinct(), "hits")

    found_items = (hits.select("row", "holders").distinct()
                   .join(holders.select("holders", "items").dropDuplicates(["holders"]), "holders")
                   .select("row", F.explode("items").alias("item"))
                   .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    found = hit_spans(hits).join(found_items, "row")
    none = F.array()
    return (docs.select("doc_id", row_hash().alias("row"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
            .join(found, "row", "left")
            .select("doc_id", "row", "n_words",
                    F.coalesce("spans", none.cast("array<struct<first:long,last:long>>")).alias("spans"),
                    F.coalesce("items", none.cast("array<string>")).alias("items"),
                    F.coalesce(F.col("whole") | (F.col("covered") >= SHORT_SHARE * F.col("n_words")), F.lit(False)).alias("copied")))


def hit_spans(hits: DataFrame) -> DataFrame:
    """Per row: the runs of words under ``hits`` (row, first, width, window) as
    ``spans``, whether a window of full width is among them (``whole``), and the
    most words that one shorter window covers (``covered``)."""
    in_order = Window.partitionBy("row").orderBy("first")
    same = Window.partitionBy("row", "width", "window").orderBy("first")
    last = F.col("first") + F.col("width") - 1
    reached = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    # Of windows that overlap their next occurrence, only the words before it count.
    own = F.least(F.col("width").cast("long"), F.coalesce(F.lead("first").over(same) - F.col("first"), F.col("width").cast("long")))
    runs = (hits.select("row", "width", "window", "first", last.alias("last"), new.alias("new"), own.alias("own"))
            .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    spans = (runs.groupBy("row", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
    shares = (runs.groupBy("row", "width", "window").agg(F.sum("own").alias("covered"))
              .groupBy("row").agg(F.max(F.col("width") == SPAN).alias("whole"),
                                  F.max(F.when(F.col("width") < SPAN, F.col("covered"))).alias("covered")))
    return spans.join(shares, "row")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold ten words in a row of an item, or of
    whose words a shorter item makes up half or more. A short item that merely
    occurs, such as "yes", is no reason to drop a document."""
    found = searched(docs, benchmark).filter("copied").select(F.col("row").alias("hit_row")).distinct()
    return docs.join(found, row_hash() == found["hit_row"], "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by ``benchmark``, with
    the item ids condensed to a SHA-256."""
    found = contamination(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))

