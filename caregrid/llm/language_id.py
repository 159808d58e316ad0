"""Language identification by hierarchical discrimination.

A first set of linear support vector machines predicts the language family, a
second separates the languages within it. In each set every pair has a machine
of its own, and the pairs vote. Texts are counts of their three-byte sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.llm.linear import fit_svm, sigmoid

SIZE = 4096
UNKNOWN = "und"

# Families of closely related languages, by ISO 639-1 code. Others stand alone.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def letter_counts(text: str) -> np.ndarray:
    """Square roots of the shares of three-byte sequences, hashed to SIZE
    places. Whatever is no letter counts as a space."""
    data = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isalpha() else text.lower()
    b = np.frombuffer(f" {' '.join(data.split())} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(SIZE, np.float32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(codes, minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


class PairVotes:
    """One-versus-one machines over the classes of ``y``."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.classes = sorted(set(y))
        self.machines = {}
        for a, b in combinations(range(len(self.classes)), 2):
            is_a, is_b = y == self.classes[a], y == self.classes[b]
            rows = is_a | is_b
            self.machines[a, b] = fit_svm(x[rows], np.where(is_a[rows], 1, -1).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class numbers and scores: how sure the machines of the winner are
        of it on average. Equal votes go to the better score."""
        sure = np.zeros((len(x), len(self.classes)))
        votes = np.zeros_like(sure)
        for (a, b), w in self.machines.items():
            p = sigmoid(3 * (x @ w[:-1] + w[-1]))
            sure[:, a] += p
            sure[:, b] += 1 - p
            votes[:, a] += p >= 0.5
            votes[:, b] += p < 0.5
        sure = sure / max(1, len(self.classes) - 1) if self.machines else np.ones_like(sure)
        best = (votes + sure / 2).argmax(axis=1)
        return best, sure[np.arange(len(x)), best]


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: np.ndarray, family_of: Mapping[str, str] = FAMILY_OF):
        families = np.array([family_of.get(code, code) for code in languages])
        self.families = PairVotes(x, families)
        self.within = {f: PairVotes(x[families == f], languages[families == f]) for f in self.families.classes}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        language = np.empty(len(x), object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, sure = self.within[name].predict(x[rows])
                language[rows] = np.array(self.within[name].classes, object)[best]
                score[rows] *= sure
        return language, score


def fit_languages(known: DataFrame, per_language: int = 400, in_all: int = 20_000) -> LanguageModel | None:
    """Learn from at most ``per_language`` texts of each language (columns
    doc_id, text, lang) and about ``in_all`` together, the same on every run. A
    repeated doc_id counts once. None if there are no texts.

    The texts with the smallest hashes are taken. The size of a language tells
    below which hash they lie, so few rows beyond them are sorted, and only the
    texts taken leave their place.
    """
    known = known.filter("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n")).collect()
    if not sizes:
        return None
    most = max(2, min(per_language, in_all // len(sizes)))
    shares = known.sparkSession.createDataFrame([(r["lang"], (2.0 * most + 50) / max(1, r["n"])) for r in sizes], "lang string, share double")
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (known.select("doc_id", "lang").join(F.broadcast(shares), "lang").filter(place <= F.col("share"))
              .select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).select("doc_id", "lang"))
    texts = known.join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))

    def counted(frames):
        for frame in frames:
            yield pd.DataFrame({"lang": frame["lang"], "x": [letter_counts(t).tobytes() for t in frame["text"]]})

    rows = texts.select("lang", "text").mapInPandas(counted, "lang string, x binary").collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, SIZE)
    return LanguageModel(x, np.array([r["lang"] for r in rows], object))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) of every document.

    Learns from the documents that are not held out and have a language. A
    NULL text, one without a letter, and every text when there is nothing to
    learn from, is ``und`` with score 0. Predictions see the text only.
    """
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))), per_language)

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                x = np.stack([letter_counts(t) for t in part["text"]])
                language, score = model.predict(x) if model else (None, 0.0)
                blank = ~x.any(axis=1)
                out = part[["doc_id", "held_out"]].assign(lang_pred=language, score=score)
                out.loc[blank, ["lang_pred", "score"]] = [UNKNOWN, 0.0]
                yield out.fillna({"lang_pred": UNKNOWN})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(predicted, f"doc_id {doc_type}, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text of ``documents``."""
    return identify_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
