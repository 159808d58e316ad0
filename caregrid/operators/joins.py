"""Joins to lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.session import scratch_path

# Largest lookup (in rows) that is ever broadcast; beyond it the join is left
# to a shuffle join, where AQE can still broadcast from runtime sizes and
# split skewed partitions.
DEFAULT_BROADCAST_ROWS = 200_000

# The same for bare keys, which take about 100 bytes each in a broadcast.
BROADCAST_KEYS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows. Reads at most
    ``max_rows + 1`` rows, so the check stays cheap for large inputs."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS,
                small: bool | None = None) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting the lookup only when its
    row count is proven to be at most ``max_rows`` (or ``small`` is known)."""
    if small is None:
        small = has_at_most(lookup, max_rows)
    return df.join(F.broadcast(lookup) if small else lookup, on, how)


def key_list(lookup: DataFrame, on: str, among: DataFrame, max_keys: int = BROADCAST_KEYS) -> tuple[DataFrame, bool]:
    """Keys that tell which rows of ``among`` a lookup table knows, and whether
    they are the known keys (True) or the unknown ones (False).

    When the lookup is too large to broadcast, joining it would shuffle every
    row. So only the distinct keys of ``among`` are compared with it, and those
    it lacks are written: usually few enough to broadcast instead.
    """
    keys = lookup.select(on)
    if has_at_most(keys, max_keys):
        return F.broadcast(keys), True
    spark = among.sparkSession
    path = scratch_path(spark, "unknown-keys")
    among.select(on).dropna().distinct().join(keys, on, "left_anti").write.parquet(path)
    unknown = spark.read.parquet(path)
    return (F.broadcast(unknown) if has_at_most(unknown, max_keys) else unknown), False
