"""Columns that determine others in a raw source, and the rows that break it.

The search goes level by level: single columns first, then pairs of columns of
which neither determines the target alone. Rows that contradict each other within a
block of rows do so in the whole table as well, so blocks rule most candidates out,
exactly and without a shuffle. Only the rest are counted over the whole table. Rows
are kept together by their most varied column: a block then holds all rows of its
values, and finds what breaks a rule for pairs with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.plans.build import build_for
from caregrid.plans.schema import RAW_TABLES
from caregrid.session import scratch_path
from caregrid.sources.raw import ORDER_COL

TOLERATED = 100  # one row in so many may break a rule
SAMPLE = 8
BLOCK = 100_000  # rows compared at once

Candidate = tuple[int, int, int]


def violations(rows: DataFrame, candidates: Iterable[Candidate]) -> DataFrame:
    """For candidates (first, second, target), given as column numbers, how many
    values the first two take together and how many rows contradict the target's
    most frequent value for theirs. ``rows`` has hashes of the cells."""
    tried = rows.sparkSession.createDataFrame(list(candidates), "first int, second int, target int")
    cell = lambda c: F.get("cells", F.col(c))
    same = ["first", "second", "target", "value"]
    return (rows.select(F.array(*rows.columns).alias("cells")).crossJoin(F.broadcast(tried))
            .groupBy("first", "second", "target", F.xxhash64(cell("first"), cell("second")).alias("value"), cell("target").alias("found"))
            .count().groupBy(*same).agg(F.sum("count").alias("n"), F.max("count").alias("most"))
            .groupBy(*same[:3]).agg(F.count(F.lit(1)).alias("determinant_values"), F.sum(F.col("n") - F.col("most")).alias("violating_rows")))


def block_violations(cells: list[np.ndarray], candidates: Iterable[Candidate]) -> list[int]:
    """The violating rows of each of the sorted candidates in one block."""
    codes = [np.unique(c, return_inverse=True)[1] for c in cells]
    sizes, found = [int(c.max()) + 1 for c in codes], []
    for (a, b), targets in groupby(candidates, lambda c: c[:2]):
        value = codes[a] if a == b else np.unique(codes[a] * sizes[b] + codes[b], return_inverse=True)[1]
        for *_, y in targets:
            both = np.sort(value * sizes[y] + codes[y])
            starts = np.flatnonzero(np.diff(both, prepend=-1))
            owner = both[starts] // sizes[y]
            most = np.maximum.reduceat(np.diff(starts, append=len(both)), np.flatnonzero(np.diff(owner, prepend=-1)))
            found.append(len(both) - int(most.sum()))
    return found


def least_violations(rows: DataFrame, candidates: Iterable[Candidate]) -> dict[Candidate, int]:
    """For each candidate a number of rows that violate it at least: the sum over
    blocks of rows."""
    tried = sorted(candidates)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(len(tried), np.int64), []

        def add():
            block = pa.Table.from_batches(held)
            held.clear()
            return block_violations([c.to_numpy() for c in block.columns], tried)

        for batch in batches:
            held += [batch] if batch.num_rows else []
            if sum(b.num_rows for b in held) >= BLOCK:
                total += add()
        if held:
            total += add()
        yield pa.RecordBatch.from_pydict({"candidate": np.arange(len(tried), dtype=np.int32), "n": total})

    found = rows.mapInArrow(compared, "candidate int, n long").groupBy("candidate").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(tried, 0) | {tried[r["candidate"]]: r["n"] for r in found}


def distinct_cells(df: DataFrame) -> tuple[DataFrame, str]:
    """The distinct rows of ``df`` as hashes of their cells, and the name of the most
    varied column. Rows with the same value there are in one partition, except where
    a value has more than a block of them."""
    cells = df.select(*[F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    varied = cells.agg(*[F.approx_count_distinct(c).alias(c) for c in cells.columns]).first().asDict()
    lead = max(varied, key=varied.get)
    large = [r[0] for r in cells.groupBy(lead).count().filter(F.col("count") > BLOCK).collect()]
    if large:
        part = F.when(F.col(lead).isin(large), F.pmod(F.xxhash64(*cells.columns), F.lit(1 << 20))).otherwise(0)
        together = cells.withColumn("part", part).repartition(lead, "part").distinct().drop("part")
    else:
        together = cells.repartition(lead).distinct()
    return together.sortWithinPartitions(lead), lead


def column_dependencies(df: DataFrame) -> DataFrame:
    """Determinant (one column or two, joined by ``,``), dependent column,
    determinant_values and violating_rows, for rules that at most one row in
    ``TOLERATED`` breaks.

    NULLs equal each other, and repeated rows count once. Columns that hold one
    value nearly everywhere depend on anything and are left out. Cells are
    compared by 64-bit hashes.
    """
    spark, names = df.sparkSession, df.columns
    path = scratch_path(spark, "dependencies")
    distinct, lead = distinct_cells(df)
    distinct.write.option("maxRecordsPerFile", 4 * BLOCK).parquet(path)
    rows = spark.read.parquet(path)
    total = rows.count()
    sample = rows.filter(F.pmod(F.xxhash64(lead), F.lit(SAMPLE)) == 0)
    common = (rows.select(F.posexplode(F.array(*rows.columns)).alias("target", "cell")).groupBy("target", "cell").count()
              .groupBy("target").agg(F.max("count").alias("most")).collect())
    varied = [r["target"] for r in common if r["most"] * TOLERATED < total * (TOLERATED - 1)]

    holds = F.col("violating_rows") * TOLERATED <= total
    levels, alone = [], set()
    for size in (1, 2):
        left = {(x[0], x[-1], y) for x in combinations(range(len(names)), size) for y in varied
                if y not in x and not any((i, i, y) in alone for i in x)}
        for part in (sample, rows):
            left = {c for c, n in least_violations(part, left).items() if n * TOLERATED <= total} if left else left
        if left:
            violations(rows, left).filter(holds).write.parquet(f"{path}-{size}")
            levels.append(spark.read.parquet(f"{path}-{size}"))
            alone = {(r["first"], r["second"], r["target"]) for r in levels[-1].collect()}
    header = lambda c: F.get(F.array(*map(F.lit, names)), F.col(c))
    determinant = F.when(F.col("first") == F.col("second"), header("first")).otherwise(F.concat_ws(",", header("first"), header("second")))
    found = reduce(DataFrame.unionByName, levels) if levels else spark.createDataFrame(
        [], "first int, second int, target int, determinant_values long, violating_rows long")
    return found.select(determinant.alias("determinant"), header("target").alias("dependent"), "determinant_values", "violating_rows")


def source_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dependencies in each raw source, missing tokens taken as NULL."""
    sources = build_for(spark, source_dir).sources
    return reduce(DataFrame.unionByName, [
        column_dependencies(sources[t].drop(ORDER_COL)).select(F.lit(t).alias("source"), "*") for t in RAW_TABLES])
