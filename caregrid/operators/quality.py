"""Validation: valid/rejected splits and warehouse constraint checks.

Constraint checks are ordinary Spark jobs that return violation counts, so a
warehouse on plain files gets the guarantees a database would enforce at
insert time. Each returns one-row-per-rule DataFrames, zero counts included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, bad: Column, reason: str | None = None,
                reason_col: str = "rejection_reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by a predicate.

    A NULL predicate counts as rejected, so no row can vanish from both
    outputs (``NOT (NULL IN (...))`` is NULL, not true).
    """
    flag = F.coalesce(bad, F.lit(True))
    valid = df.filter(~flag)
    rejected = df.filter(flag)
    if reason is not None:
        rejected = rejected.withColumn(reason_col, F.lit(reason))
    return valid, rejected


def _rule(name: str, violations: Column) -> Column:
    return F.struct(F.lit(name).alias("rule"), violations.cast("long").alias("violations"))


def count_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count rows failing each rule in one pass. ``rules`` pairs a name with a
    predicate that is true for a violating row; NULL means pass."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint")
    row = df.agg(F.array(*[_rule(n, F.count_if(F.coalesce(p, F.lit(False)))) for n, p in rules])
                 .alias("r"))
    return row.select(F.inline("r"))


def duplicate_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows whose key occurs twice or more (NULL keys compare equal)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("long").alias("violations")).select(F.lit(name).alias("rule"), "violations")


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                name: str) -> DataFrame:
    """Non-NULL child values that have no parent row. Child rows are counted
    per value first, so the join sees each value once."""
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    used = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("_n"))
    orphans = used.join(
        keys, F.col(child_col) == F.col("_k"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")
