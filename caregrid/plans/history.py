"""Results over time: corrected releases, conflicting reports and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.operators.joins import lookup_join
from caregrid.plans.build import build_for
from caregrid.plans.refresh import current_run, new_run, publish
from caregrid.plans.schema import FACT_NATURAL_KEY, MEASURE_SOURCES
from caregrid.sources.raw import ORDER_COL

VALUES = ("score", "sample_size", "denominator", "compared_to_national")


def conflicting_measure_reports(staged: DataFrame, hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Results (facility, measure, start, end) that valid staged rows report
    with different scores. Loading keeps the first, ``loaded_score``.

    Rows are counted per key before the dimensions are looked up, so a
    facility with very many rows is spread over tasks.
    """
    sources = sum(F.max((F.col("source_file") == s.source_file).cast("int")) for s in MEASURE_SOURCES)
    found = (staged.dropna(subset=["facility_id", "measure_id", "date_key", "score"])
             .groupBy(*FACT_NATURAL_KEY)
             .agg(F.count(F.lit(1)).alias("report_count"), sources.cast("int").alias("source_count"),
                  F.count_distinct("score").alias("score_count"), F.min_by("score", ORDER_COL).alias("loaded_score"),
                  F.min("score").alias("min_score"), F.max("score").alias("max_score"))
             .filter("score_count > 1"))
    known = lookup_join(found, hospitals.select("facility_id"), "facility_id", "left_semi")
    return lookup_join(known, measures.select("measure_id"), "measure_id", "left_semi").select(
        *FACT_NATURAL_KEY, "report_count", "source_count", "score_count", "loaded_score", "min_score", "max_score")


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Runs of days between two reported periods of a hospital and measure
    that no period covers. A period without an end, or with one before its
    start, covers its first day."""
    last = F.greatest("start_date", F.coalesce("end_date", "start_date"))
    # One row per first day: what a window sorts is bounded by the calendar.
    periods = facts.groupBy("facility_id", "measure_id", "start_date").agg(F.max(last).alias("last"))
    earlier = (Window.partitionBy("facility_id", "measure_id").orderBy("start_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = F.datediff("start_date", "covered") - 1
    return (periods.withColumn("covered", F.max("last").over(earlier)).filter(days > 0)
            .select("facility_id", "measure_id", F.date_add("covered", 1).alias("gap_start"),
                    F.date_sub("start_date", 1).alias("gap_end"), days.alias("gap_days")))


def merged_release(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row per key of either side, with the values of ``new`` where it has
    the key. ``change`` says whether a result was kept, new, confirmed or
    corrected, and ``previous_score`` is the score in ``old``."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*FACT_NATURAL_KEY, F.struct(*VALUES).alias(name))

    both = side(new, "new")
    both = (both.withColumn("old", F.lit(None).cast(both.schema["new"].dataType)) if old is None
            else both.unionByName(side(old, "old"), allowMissingColumns=True))
    # A group-by takes NULL end dates as equal; each side has one row per key.
    merged = both.groupBy(*FACT_NATURAL_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "new")
              .when(F.col("old") == F.col("new"), "confirmed").otherwise("corrected"))
    return merged.select(*FACT_NATURAL_KEY, *[F.coalesce("new", "old")[v].alias(v) for v in VALUES],
                         F.col("old.score").alias("previous_score"), change.alias("change"))


def read_merged(spark: SparkSession, target: str) -> DataFrame | None:
    """The merged fact table as published last, or None before the first."""
    run = current_run(spark, target)
    return None if run is None else spark.read.parquet(f"{target.rstrip('/')}/runs/{run}/facts")


def merge_release(spark: SparkSession, target: str, release: DataFrame) -> DataFrame:
    """Merge a release (one row per key) into the fact table under ``target``.

    The merged table goes to a folder of its own and is published when it is
    complete, so readers see the table before or after the merge. Merging a
    release again changes no fact.
    """
    run, base = new_run(), current_run(spark, target)
    merged_release(read_merged(spark, target), release).write.parquet(f"{target.rstrip('/')}/runs/{run}/facts")
    if current_run(spark, target) != base:
        raise RuntimeError(f"another release was merged into {target} meanwhile; merge this one again")
    publish(spark, target, run)
    return read_merged(spark, target)


def conflicting_measure_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    build = build_for(spark, source_dir)
    return conflicting_measure_reports(build.staged(), build.dim_hospital(), build.dim_measure())


def reporting_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting_gaps(build_for(spark, source_dir).fact_hospital_measures())
