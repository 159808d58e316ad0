"""Runnable jobs: each takes a session and the folder holding the five raw
sources (``<table>.parquet``) and returns a DataFrame.

Warehouse tables are built once per session and folder (see
:mod:`caregrid.plans.build`); every analysis reads those built tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrid.plans import etl_reports, metrics, reports
from caregrid.plans.build import build_for
from caregrid.plans.refresh import write_rejects
from caregrid.plans.warehouse import raw_paths
from caregrid.session import scratch_path


def _tables(spark: SparkSession, source_dir: str):
    return build_for(spark, source_dir).tables()


# -- warehouse build ----------------------------------------------------------
def dim_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_for(spark, source_dir).dim_hospital()


def rejected_hospitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected hospital rows, also written as a new headed CSV folder under
    the shared folder on every call."""
    rejected = build_for(spark, source_dir).rejected_hospitals()
    write_rejects(rejected, scratch_path(spark, "rejects/rejected_dim_hospital"))
    return rejected


def staged_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_for(spark, source_dir).staged_measures()


def dim_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_for(spark, source_dir).dim_measure()


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_for(spark, source_dir).dim_time()


def fact_hospital_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_for(spark, source_dir).fact_hospital_measures()


def rejected_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected measure rows, written like :func:`rejected_hospitals`."""
    rejected = build_for(spark, source_dir).rejected_facts()
    write_rejects(rejected, scratch_path(spark, "rejects/rejected_fact_hospital_measures"))
    return rejected


def source_column_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_reports.source_column_mapping(spark, raw_paths(source_dir))


def raw_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_reports.raw_source_profile(spark, raw_paths(source_dir))


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_reports.load_report(build_for(spark, source_dir))


def reject_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_reports.reject_breakdown(build_for(spark, source_dir))


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl_reports.constraint_violations(_tables(spark, source_dir))


# -- analyses -------------------------------------------------------------------
def top_bottom_hospitals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_bottom_hospitals_by_state(_tables(spark, source_dir))


def er_wait_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.er_wait_by_region(_tables(spark, source_dir))


def er_wait_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.er_wait_by_state(_tables(spark, source_dir))


def readmission_vs_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.readmission_vs_experience(_tables(spark, source_dir))


def yoy_score_change_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yoy_score_change_by_state(_tables(spark, source_dir))


def yoy_score_change_by_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yoy_score_change_by_measure(_tables(spark, source_dir))


def hospital_yoy_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospital_yoy_composite(_tables(spark, source_dir))


def ownership_composite_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ownership_composite_rank(_tables(spark, source_dir))


def state_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_quality_summary(_tables(spark, source_dir))


def state_category_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_category_rank(_tables(spark, source_dir))


def measure_outlier_hospitals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measure_outlier_hospitals(_tables(spark, source_dir))


def national_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.national_overview(_tables(spark, source_dir))


def rating_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_state(_tables(spark, source_dir))


def rating_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_region(_tables(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_distribution(_tables(spark, source_dir))


def comparison_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.comparison_matrix(_tables(spark, source_dir))


def hospital_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospital_ranking(_tables(spark, source_dir))


def experience_vs_readmission(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.experience_vs_readmission(_tables(spark, source_dir))


def score_trend_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.score_trend(_tables(spark, source_dir), "year")


def score_trend_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.score_trend(_tables(spark, source_dir), "quarter")


def score_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.score_trend(_tables(spark, source_dir), "month")


def composite_by_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.composite_by_ownership(_tables(spark, source_dir))


def hospital_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospital_summary(_tables(spark, source_dir))


def hospital_measure_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospital_measure_benchmark(_tables(spark, source_dir))


def sliced_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sliced_overview(_tables(spark, source_dir))


def state_benchmark_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_benchmark_flags(_tables(spark, source_dir))


def measure_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measure_coverage(_tables(spark, source_dir))


def hospitals_without_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospitals_without_facts(_tables(spark, source_dir))


def national_comparison_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.national_comparison_mix(_tables(spark, source_dir))


def region_category_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_category_scores(_tables(spark, source_dir))


def type_ownership_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.type_ownership_profile(_tables(spark, source_dir))


def category_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_trend_by_year(_tables(spark, source_dir))


def hospital_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hospital_categories(_tables(spark, source_dir))


def dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard metrics per census region, with no slicer applied."""
    return metrics.dashboard_metrics(_tables(spark, source_dir), by=["region"])
