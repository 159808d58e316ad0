"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root becomes a
rule (a conjunction of limits on statistics), and a lasso logistic regression
weighs the rules and drops most. What remains is compiled into one column
expression, so scoring is a projection.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.quality_rules import STOP_WORDS
from caregrid.llm.text import text_stats
from caregrid.session import scratch_path

# Statistics the trees may use: a part and the whole it is divided by.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "exclaims": ("n_exclaims", "n_words"),
    "upper": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
Limit = tuple[str, str, float]  # statistic, "<=" or ">", value


class RuleModel(NamedTuple):
    """Log-odds of a good text: ``base`` plus the weights of the rules that hold."""
    base: float
    rules: tuple[tuple[tuple[Limit, ...], float], ...]


def statistics_of(text: Column) -> Column:
    """The statistics as a struct of doubles; a ratio to nothing is 0."""
    counts = dict.fromkeys(c for pair in STATISTICS.values() for c in pair if c)
    return F.transform(F.array(text_stats(text, list(counts), STOP_WORDS)), lambda s: F.struct(*[
        (s[part].cast("double") if whole is None else F.when(s[whole] > 0, s[part] / s[whole]).otherwise(0.0)).alias(name)
        for name, (part, whole) in STATISTICS.items()]))[0]


def holds(rule: tuple[Limit, ...], stats: Column) -> Column:
    out = F.lit(True)
    for name, side, value in rule:
        out = out & (stats[name] <= value if side == "<=" else stats[name] > value)
    return out


def score(model: RuleModel, stats: Column) -> Column:
    """Probability of a good text, from 0 to 1."""
    odds = F.lit(model.base)
    for rule, weight in model.rules:
        odds = odds + F.when(holds(rule, stats), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def tree_rules(description: str) -> set[tuple[Limit, ...]]:
    """Every path from a root in Spark's description of a tree or forest. Of
    several limits on one side of a statistic only the tightest counts."""
    names, path, found = list(STATISTICS), [], set()
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if step:
            depth = len(step[1])
            path = [(d, limit) for d, limit in path if d < depth] + [(depth, (names[int(step[2])], step[3], float(step[4])))]
            tightest: dict[tuple[str, str], float] = {}
            for _, (name, side, value) in path:
                old = tightest.get((name, side), value)
                tightest[name, side] = min(old, value) if side == "<=" else max(old, value)
            found.add(tuple(sorted((*k, v) for k, v in tightest.items())))
        elif line.strip().startswith("Tree"):
            path = []
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000, trees: int = 12, depth: int = 3,
              penalty: float = 0.001) -> RuleModel:
    """Learn from at most ``most`` labelled documents.

    ``labels`` holds doc_id and a 0/1 ``label``; NULL labels are ignored. The
    sample is the same on every run. Without labels every text scores 0.5, and
    with one kind of label the share of good ones, smoothed.
    """
    spark = docs.sparkSession
    sample = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    path = scratch_path(spark, "quality-sample")
    (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
     .select("label", statistics_of(F.col("text")).alias("s")).select("label", "s.*").write.parquet(path))
    known = spark.read.parquet(path).coalesce(4)
    n, good = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(math.log((good + 1) / (n - good + 1)), ())

    forest = RandomForestClassifier(labelCol="label", featuresCol="x", numTrees=trees, maxDepth=depth, seed=1,
                                    featureSubsetStrategy="onethird", minInstancesPerNode=5)
    grown = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="x").transform(known))
    rules = sorted(tree_rules(grown.toDebugString))
    if not rules:
        return RuleModel(math.log((good + 1) / (n - good + 1)), ())
    columns = [f"r{i}" for i in range(len(rules))]
    stats = {name: F.col(name) for name in STATISTICS}
    marked = known.select("label", *[holds(r, stats).cast("double").alias(c) for r, c in zip(rules, columns)])
    lasso = LogisticRegression(labelCol="label", featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False)
    fitted = lasso.fit(VectorAssembler(inputCols=columns, outputCol="x").transform(marked))
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6]
    return RuleModel(float(fitted.intercept), tuple(kept))


def training_labels(labels: DataFrame) -> DataFrame:
    """``labels.quality`` without the fifth that is held out for testing."""
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every
    document. NULL texts score as empty ones. Only doc_id and text are read,
    and doc_id only to find labels."""
    model = fit_rules(docs, training_labels(labels))
    scored = (docs.select("doc_id", statistics_of(F.col("text")).alias("_stats"))
              .select("doc_id", score(model, F.col("_stats")).alias("score")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``threshold``."""
    model = fit_rules(docs, training_labels(labels))
    scored = docs.select(F.struct("*").alias("_row"), statistics_of(F.col("text")).alias("_stats"))
    return scored.filter(score(model, F.col("_stats")) >= threshold).select("_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                           spark.read.parquet(f"{source_dir}/labels.parquet"))
