"""Hospital attributes over successive releases.

The history table has every column of the hospital dimension and the days from
which and to which a version was valid. A result counts for the version that was
valid when its period started, so a hospital that changed hands keeps its earlier
results with the earlier owner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.plans.refresh import current_run, new_run, publish
from caregrid.plans.schema import DIM_HOSPITAL, HOSPITAL_COLUMNS


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The history under ``target``; without rows before the first release."""
    run = current_run(spark, target)
    if run is not None:
        return spark.read.parquet(f"{target.rstrip('/')}/runs/{run}/hospitals")
    columns = [F.lit(None).cast(c.dtype).alias(c.name) for c in DIM_HOSPITAL.columns]
    days = [F.lit(None).cast("date").alias(c) for c in ("valid_from", "valid_to")]
    return spark.range(0).select(*columns, *days)


def with_release(history: DataFrame, release: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after a release (one row per facility) that holds from ``day``.

    A version goes on while all columns stay equal, NULLs included. It ends the
    day before a release that changes or lacks the hospital.
    """
    values = F.struct(*HOSPITAL_COLUMNS)
    open_now = history.filter("valid_to IS NULL").select("facility_id", "valid_from", values.alias("old"))
    both = open_now.join(release.select("facility_id", values.alias("new")), "facility_id", "full")
    version = lambda side, start, end: F.struct(F.col(side).alias("hospital"), start.alias("valid_from"), end.alias("valid_to"))
    since, today, none = F.col("valid_from"), F.lit(day), F.lit(None).cast("date")
    versions = F.when(F.col("old").eqNullSafe(F.col("new")), F.array(version("new", since, none))).otherwise(
        F.filter(F.array(version("old", since, F.date_sub(today, 1)), version("new", today, none)), lambda v: v["hospital"].isNotNull()))
    return history.filter("valid_to IS NOT NULL").unionByName(
        both.select(F.inline(versions)).select("hospital.*", "valid_from", "valid_to"))


def take_in_release(spark: SparkSession, target: str, release: DataFrame, day: dt.date) -> DataFrame:
    """Add a hospital release to the history under ``target`` and publish it.

    Taking in the latest release again changes nothing. Releases come in order
    of their days; an earlier one raises a ValueError and changes nothing.
    """
    base, run = current_run(spark, target), new_run()
    history = read_history(spark, target)
    latest = history.agg(F.max(F.greatest("valid_from", F.date_add("valid_to", 1)))).first()[0]
    if latest is not None and day < latest:
        raise ValueError(f"the history already holds a release of {latest}; {day} is earlier")
    with_release(history, release, day).write.parquet(f"{target.rstrip('/')}/runs/{run}/hospitals")
    if current_run(spark, target) != base:
        raise RuntimeError(f"another release was taken into {target} meanwhile; take this one in again")
    publish(spark, target, run)
    return read_history(spark, target)


def results_by_version(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Per version its name, owner and rating with the number and mean score of
    the results whose period started while it was valid.

    Facts are first added up per hospital and start date, so a hospital with
    very many results sends few rows to the join.
    """
    days = facts.groupBy("facility_id", "start_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored"))
    end = F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31)))
    versions = history.select("facility_id", "valid_from", "valid_to", "name", "ownership", "overall_rating")
    return (versions.join(days.withColumnRenamed("facility_id", "id"),
                          (F.col("facility_id") == F.col("id")) & F.col("start_date").between(F.col("valid_from"), end), "left")
            .groupBy(*versions.columns)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("measure_record_count"),
                 F.try_divide(F.sum("total").cast("double"), F.sum("scored")).alias("avg_measure_score")))
