"""Deterministic keep-first deduplication on distributed input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.sources.raw import ORDER_COL


def dedup_first(df: DataFrame, keys: Sequence[str], order: str = ORDER_COL, last: bool = False) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value, or with
    ``last`` the one with the greatest.

    NULL keys compare equal, as in a group-by. Written as an aggregation (the
    least row, which starts with ``order``) rather than a window, so Spark
    combines repeats of a key on the map side before the shuffle: a hot key with
    many repeats never sends all of its rows to one task. ``dropDuplicates``
    would keep an arbitrary row instead.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    first = (F.max if last else F.min)(F.struct(F.col(order), *[F.col(f"`{c}`") for c in rest]))
    picked = df.groupBy(*keys).agg(first.alias("_first"))
    return picked.select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.col(f"_first.`{c}`").alias(c) for c in rest],
        F.col(f"_first.`{order}`").alias(order),
    ).select(df.columns)
