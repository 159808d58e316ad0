"""Dashboard metrics under slicers, grouped by any hospital attribute.

The metric definitions are this library's own (the dashboard names them but
publishes no formulas):

* total_hospitals - hospitals in the slice (reporting or not)
* total_measure_records - facts of those hospitals under the measure and
  period slicers
* avg_overall_rating - mean rating, one vote per hospital
* avg_measure_score - mean score of those facts
* national_avg_measure_score - the same mean with hospital and geography
  slicers removed (measure and period slicers kept)
* difference_from_national, benchmark_flag - their difference and its sign
  after report rounding
* avg_er_wait_score, avg_patient_experience_score, avg_readmission_score -
  mean score over emergency-care, patient experience and readmission facts
* avg_composite_score - mean over reporting hospitals of their plain mean
  score

Facts are first reduced to one row per hospital (partial aggregation absorbs
hospitals with very many facts), then joined to the sliced hospitals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions.numeric import benchmark_flag
from caregrid.operators.joins import lookup_join
from caregrid.plans.reports import (
    ER_CATEGORY,
    ER_TERMS,
    EXPERIENCE,
    READMISSIONS,
    Tables,
    facts,
    geography,
    is_small,
    match_measures,
    one_row,
    slice_hospitals,
)


def _div(num, den):
    return F.try_divide(num.cast("double"), den)


def dashboard_metrics(t: Tables, by: Sequence[str] = (), regions: Sequence[str] | None = None,
                      states: Sequence[str] | None = None, types: Sequence[str] | None = None,
                      ownerships: Sequence[str] | None = None,
                      ratings: Sequence[int] | None = None,
                      categories: Sequence[str] | None = None,
                      years: Sequence[int] | None = None,
                      terms: Sequence[str] = ER_TERMS) -> DataFrame:
    """One row per combination of ``by`` (columns of ``dim_hospital`` or
    ``region``) among sliced hospitals, with the metrics listed above."""
    h = slice_hospitals(t, regions=regions, states=states, types=types, ownerships=ownerships,
                        ratings=ratings).join(geography(t), "state", "left")
    m = t["dim_measure"].select("measure_id", "category", "measure_name")
    if categories is not None:
        m = m.filter(F.col("category").isin(list(categories)))
    er_ids = match_measures(t["dim_measure"], ER_CATEGORY, terms).select(
        "measure_id", F.lit(True).alias("_er"))
    m = m.join(er_ids, "measure_id", "left")
    f = facts(t)
    if years is not None:
        f = f.filter(F.year("start_date").isin(list(years)))
    f = lookup_join(f, m.select("measure_id", "category", "_er"), "measure_id",
                    small=is_small(t, "dim_measure"))

    def part(cond):
        return (F.sum(F.when(cond, F.col("score"))), F.count(F.when(cond, F.col("score"))))

    er_s, er_n = part(F.col("_er").isNotNull())
    pe_s, pe_n = part(F.col("category") == EXPERIENCE)
    rd_s, rd_n = part(F.col("category") == READMISSIONS)
    per_h = f.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"),
        er_s.alias("er_s"), er_n.alias("er_n"), pe_s.alias("pe_s"), pe_n.alias("pe_n"),
        rd_s.alias("rd_s"), rd_n.alias("rd_n"))
    # Hospital and geography slicers do not apply to the national figure, so
    # it rolls up from the per-hospital sums of every hospital.
    national = one_row(per_h.agg(_div(F.sum("s"), F.sum("n")).alias("national_avg_measure_score")))

    joined = h.join(per_h, "facility_id", "left")
    grouped = joined.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("total_hospitals"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_measure_records"),
        F.avg("overall_rating").cast("double").alias("avg_overall_rating"),
        _div(F.sum("s"), F.sum("n")).alias("avg_measure_score"),
        _div(F.sum("er_s"), F.sum("er_n")).alias("avg_er_wait_score"),
        _div(F.sum("pe_s"), F.sum("pe_n")).alias("avg_patient_experience_score"),
        _div(F.sum("rd_s"), F.sum("rd_n")).alias("avg_readmission_score"),
        F.avg(_div(F.col("s"), F.col("n"))).alias("avg_composite_score"))
    diff = F.col("avg_measure_score") - F.col("national_avg_measure_score")
    return grouped.crossJoin(national).select(
        *by, "total_hospitals", "total_measure_records", "avg_overall_rating",
        "avg_measure_score", "national_avg_measure_score", diff.alias("difference_from_national"),
        benchmark_flag(diff).alias("benchmark_flag"), "avg_er_wait_score",
        "avg_patient_experience_score", "avg_readmission_score", "avg_composite_score")
