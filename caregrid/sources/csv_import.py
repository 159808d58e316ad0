"""Import of provider CSV files into Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.sources.raw import normalize_headers, nullify, read_raw


def import_csv(spark: SparkSession, paths: Mapping[str, str], target: str) -> DataFrame:
    """Write each CSV source as ``target/<name>.parquet``, a folder that the
    warehouse jobs can read, and count what it holds.

    Headers become lower snake case, missing tokens NULL; other cells stay as
    they are. All sources are opened first, so a missing one stops the import
    before anything is written. Returns per source: row_count, column_count,
    filled_cells and text_length (characters in filled cells).
    """
    tables = {name: nullify(normalize_headers(read_raw(spark, path, "csv"))) for name, path in paths.items()}
    counts = []
    for name, table in tables.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        table.write.parquet(path)
        cells = [F.col(f"`{c}`") for c in table.columns]
        counts.append(spark.read.schema(table.schema).parquet(path).agg(
            F.lit(name).alias("source"), F.count(F.lit(1)).alias("row_count"), F.lit(len(cells)).alias("column_count"),
            sum(F.count(c) for c in cells).alias("filled_cells"),
            sum(F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in cells).cast("long").alias("text_length")))
    return reduce(DataFrame.unionByName, counts)
