"""Toxicity by a classifier chain.

Categories are predicted one after another. Each model sees the words of a text
and the probabilities that the models before it gave. While learning, those
probabilities come from folds that did not hold the text, so later models learn
how far earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.linear import Marks, fit_logistic, sigmoid
from caregrid.session import scratch_path

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


def word_features(text: str) -> set[str]:
    """The distinct lower-cased words of a text (marked by a final ``$``) and
    their beginnings, which stand for the inflected forms of a word."""
    words = set(LETTERS.findall(text.lower()))
    return {w + "$" for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


class Chain:
    """Logistic models over ``features``, one per category, in order."""

    def __init__(self, features: Sequence[str], categories: Sequence[str]):
        self.features, self.categories = list(features), list(categories)
        self.place = {f: i for i, f in enumerate(self.features)}
        self.weights: list[np.ndarray] = []

    def places(self, text: str) -> np.ndarray:
        """The numbers of the features that a text has."""
        return np.array(sorted(self.place[f] for f in word_features(text) if f in self.place), np.int32)

    def marks(self, places: Sequence[np.ndarray]) -> Marks:
        rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
        return Marks(rows, np.concatenate([np.empty(0, np.int32), *places]), (len(places), len(self.features)))

    def fit(self, marks: Marks, y: np.ndarray, folds: int = 3) -> "Chain":
        fold = np.arange(len(y)) % folds
        earlier = np.empty((len(y), 0))
        for k in range(len(self.categories)):
            self.weights.append(fit_logistic(marks, earlier, y[:, k]))
            unseen = np.empty(len(y))
            for f in range(folds):
                w = fit_logistic(marks.only(fold != f), earlier[fold != f], y[fold != f, k])
                unseen[fold == f] = self.probability(w, marks.only(fold == f), earlier[fold == f])
            earlier = np.c_[earlier, unseen]
        return self

    def probability(self, w: np.ndarray, marks: Marks, earlier: np.ndarray) -> np.ndarray:
        wide = len(self.features)
        return sigmoid(marks.times(w[:wide]) + earlier @ w[wide:-1] + w[-1])

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Probabilities, a column per category."""
        marks, out = self.marks([self.places(t) for t in texts]), np.empty((len(texts), 0))
        for w in self.weights:
            out = np.c_[out, self.probability(w, marks, out)]
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], per_class: int = 3000,
              least: int = 3) -> Chain | None:
    """Learn from at most ``per_class`` documents with and as many without any
    category, the same on every run.

    ``labels`` holds doc_id and a 0/1 column per category; rows with a NULL
    are ignored. Features are all words and beginnings found in ``least`` or
    more documents with a category and over four times as often there as
    elsewhere. Rarer ones stay, so the words of a language with few
    documents count too. Returns None without labels or without such features.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    known = known.withColumn("any", F.greatest(*categories, F.lit(0)))
    # Each task sends its first per_class rows only, however many there are.
    with_any, without = (known.filter(F.col("any") == v).orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(per_class)
                         for v in (1, 0))
    sample = with_any.unionByName(without)
    path = scratch_path(spark, "toxicity-sample")
    docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id").write.parquet(path)
    texts = spark.read.parquet(path)

    def found(frames):
        for frame in frames:
            yield frame[["any"]].assign(feature=[sorted(word_features(t)) for t in frame["text"]])

    n, toxic = texts.agg(F.count("any"), F.coalesce(F.sum("any"), F.lit(0))).first()
    telling = (texts.select("any", "text").mapInPandas(found, "any int, feature array<string>")
               .select("any", F.explode("feature").alias("feature")).groupBy("feature")
               .agg(F.sum("any").alias("with"), F.sum(1 - F.col("any")).alias("without"))
               .filter((F.col("with") >= least) & (F.col("with") / max(1, toxic) > 4 * F.col("without") / max(1, n - toxic)))
               .select("feature").collect())
    if not telling:
        return None
    chain = Chain(sorted(r["feature"] for r in telling), categories)

    def marked(frames):
        for frame in frames:
            yield frame[["doc_id", *categories]].assign(x=[chain.places(t).tobytes() for t in frame["text"]])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (texts.mapInPandas(marked, f"doc_id {doc_type}, {', '.join(f'`{c}` int' for c in categories)}, x binary")
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    marks = chain.marks([np.frombuffer(r["x"], np.int32) for r in rows])
    return chain.fit(marks, np.array([[r[c] for c in categories] for r in rows], float))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, a probability for each category and ``toxic``,
    true where that of the last category reaches ``threshold``.

    Whole texts are read. NULL and empty texts, and all when there is nothing
    to learn from, have probability 0 and are not toxic.
    """
    chain = fit_chain(docs, labels, categories)
    names = [f"p_{c}" for c in categories]

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            p = np.zeros((len(frame), len(names)))
            if chain and len(frame):
                p = chain.predict(list(frame["text"])) * (frame["text"] != "").to_numpy()[:, None]
            out = pd.DataFrame(p, columns=names)
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out.assign(toxic=p[:, -1] >= threshold)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(scored, f"doc_id {doc_type}, {', '.join(f'`{n}` double' for n in names)}, toxic boolean"))
