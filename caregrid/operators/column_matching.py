"""Recognising the columns of a table with unknown headers by their values.

Each column is described by histograms of fixed size: its values, their shapes
(digits and letters), their letter triples, their magnitude, and where a number
stands among the other numbers of its row. The last one tells a lower from an
upper bound. Columns are then paired one to one so that likeness is greatest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 512
NUMBER = r"^\s*[-+]?[0-9][0-9,.]{0,30}\s*%?\s*$"
WEIGHTS = {"value": 2.0, "shape": 1.0, "letters": 1.0, "size": 1.0, "rank": 1.0}


def bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def column_histograms(df: DataFrame) -> np.ndarray:
    """Per column and kind of histogram the shares of ``BUCKETS`` buckets. Only
    these reach the driver, whatever the number of rows."""
    text = [F.col(f"`{c}`").cast("string") for c in df.columns]
    rows = df.select(F.array(*text).alias("cells"),
                     F.array(*[F.when(t.rlike(NUMBER), F.regexp_replace(t, r"[,%\s]", "").try_cast("double")) for t in text])
                     .alias("numbers"))
    cells = rows.select("numbers", F.posexplode("cells").alias("place", "cell"))
    number = F.get("numbers", F.col("place"))
    below = F.size(F.filter("numbers", lambda x: x < number)) * 16 + F.size(F.filter("numbers", lambda x: x.isNotNull()))
    # Most values repeat, so each is looked at once.
    cells = cells.groupBy("place", F.coalesce("cell", F.lit("")).alias("cell"), number.alias("number"), below.alias("below")).count()
    cell, number, below = F.col("cell"), F.col("number"), F.col("below")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(cell, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), r"[0-9]", "9")
    ends = F.array(F.substring(F.lower(cell), 1, 3), F.right(F.lower(cell), F.lit(3)))
    kinds = {"value": F.array(bucket(cell)), "shape": F.array(bucket(shape)), "letters": F.transform(ends, bucket),
             "size": F.array(F.when(number.isNull(), 0).otherwise(
                 F.pmod(F.round(F.signum(number) * 6 * F.log2(1 + F.abs(number))), F.lit(BUCKETS - 1)) + 1).cast("int")),
             "rank": F.array(F.when(number.isNull(), 0).otherwise(F.pmod(below, F.lit(BUCKETS - 1)) + 1).cast("int"))}
    marks = F.concat(*[F.transform(found, lambda b, k=k: b + k * BUCKETS) for k, found in enumerate(kinds.values())])
    counts = (cells.select("place", "count", F.explode(marks).alias("mark"))
              .groupBy("place", "mark").agg(F.sum("count").alias("count")).collect())
    shares = np.zeros((len(df.columns), len(kinds) * BUCKETS))
    for r in counts:
        shares[r["place"], r["mark"]] = r["count"]
    shares = shares.reshape(len(df.columns), len(kinds), BUCKETS)
    return shares / np.maximum(1, shares.sum(axis=2, keepdims=True))


def best_assignment(gain: np.ndarray) -> list[int]:
    """For each row a column of its own, so that the sum of gains is greatest.
    Rows are added one by one along the cheapest way of moving earlier ones
    (shortest augmenting paths). Needs at least as many columns as rows."""
    n, m = gain.shape
    cost, owner = gain.max(initial=0) - gain, np.full(m, -1)
    u, v = np.zeros(n), np.zeros(m)
    for start in range(n):
        reach, via, done, row, at = np.full(m, np.inf), np.full(m, -1), np.zeros(m, bool), start, -1
        length = 0.0
        while row >= 0:
            way = length + cost[row] - u[row] - v
            shorter = ~done & (way < reach)
            reach[shorter], via[shorter] = way[shorter], at
            at = int(np.where(done, np.inf, reach).argmin())
            length, done[at], row = reach[at], True, owner[at]
        u[start] += length
        for j in np.flatnonzero(done):
            if owner[j] >= 0:
                u[owner[j]] += length - reach[j]
            v[j] -= length - reach[j]
        while at >= 0:
            before = via[at]
            owner[at] = owner[before] if before >= 0 else start
            at = before
    to = {int(i): j for j, i in enumerate(owner) if i >= 0}
    return [to[i] for i in range(n)]


def match_columns(known: DataFrame, new: DataFrame) -> dict[str, str]:
    """The header in ``known`` for each column of ``new``, none given twice. The
    order of rows and columns doesn't matter. Needs as many known columns."""
    if len(new.columns) > len(known.columns):
        raise ValueError(f"{len(new.columns)} columns for {len(known.columns)} known headers")
    known, new = known.select(*sorted(known.columns)), new.select(*sorted(new.columns))
    theirs, own = column_histograms(known), column_histograms(new)
    alike = np.minimum(own[:, None], theirs[None]).sum(axis=3) @ np.array(list(WEIGHTS.values()))
    return {c: known.columns[j] for c, j in zip(new.columns, best_assignment(alike))}
