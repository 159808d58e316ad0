"""Analyses of the published warehouse.

Every function takes the warehouse tables by name (``dim_geography``,
``dim_hospital``, ``dim_measure``, ``dim_time``, ``fact_hospital_measures``)
and returns a lazy DataFrame.

Conventions shared by all of them:

* A *mean score* is the exact decimal sum divided by the count, as a double.
* ``r2`` rounding (to 10 decimals, then 2, half away from zero) is applied
  only where a report shows rounded figures, and always to unrounded inputs.
* Scores of different units and directions are averaged together where a
  report says so (composites, state means); no direction adjustment is made.
* Facts are aggregated before they meet hospital attributes wherever the
  attributes are not needed per fact, so a hospital with a very large share
  of facts is collapsed by partial aggregation before any shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.numeric import benchmark_flag, exact_mean, round2, varies
from caregrid.operators.analytics import (
    competition_rank,
    percent_rank_from_counts,
    top_bottom_n,
    with_prior,
)
from caregrid.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most, lookup_join

Tables = Mapping[str, DataFrame]

ER_TERMS: tuple[str, ...] = ("emergency", "ed", "wait")
ER_CATEGORY = "Timely Care"
READMISSIONS = "Readmissions and Deaths"
EXPERIENCE = "Patient Experience"


# ----------------------------------------------------------------------------
# Shared pieces
# ----------------------------------------------------------------------------
def facts(t: Tables) -> DataFrame:
    return t["fact_hospital_measures"]


def hospitals(t: Tables) -> DataFrame:
    return t["dim_hospital"]


def geography(t: Tables) -> DataFrame:
    # 51 rows by construction: always safe to broadcast.
    return F.broadcast(t["dim_geography"])


def with_year(df: DataFrame) -> DataFrame:
    """Calendar year of the period start (the attribute ``dim_time`` holds
    for the fact's ``date_key``)."""
    return df.withColumn("year", F.year("start_date").cast("int"))


def is_small(t: Tables, name: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether warehouse table ``name`` has at most ``max_rows`` rows: from
    the count recorded when it was written, else by a bounded count."""
    table = t[name]
    rows = getattr(t, "rows", {}).get(name)
    return rows <= max_rows if rows is not None else has_at_most(table, max_rows)


def with_category(fact: DataFrame, t: Tables) -> DataFrame:
    """Attach the measure category to each fact (the measure list is
    broadcast when its size is proven small)."""
    return lookup_join(fact, t["dim_measure"].select("measure_id", "category"), "measure_id",
                       small=is_small(t, "dim_measure"))


def with_state(fact: DataFrame, t: Tables) -> DataFrame:
    return lookup_join(fact, hospitals(t).select("facility_id", "state"), "facility_id",
                       small=is_small(t, "dim_hospital"))


def with_region(df: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    return df.join(geography(t), "state", how)


def match_measures(dim_measure: DataFrame, category: str | None,
                   terms: Sequence[str]) -> DataFrame:
    """Measures (of ``category``) whose lower-cased name contains any term."""
    name = F.lower(F.col("measure_name"))
    hit = F.lit(False)
    for term in terms:
        hit = hit | name.contains(term)
    sel = dim_measure.filter(hit)
    if category is not None:
        sel = sel.filter(F.col("category") == category)
    return sel


def er_facts(t: Tables, terms: Sequence[str] = ER_TERMS) -> DataFrame:
    """Facts of emergency-care timing measures: Timely Care measures whose
    name contains 'emergency', 'ed' or 'wait'. Plain substring matching, so
    'median' and 'treated' match too; pass other ``terms`` to narrow it."""
    er = match_measures(t["dim_measure"], ER_CATEGORY, terms).select("measure_id")
    return lookup_join(facts(t), er, "measure_id", "left_semi", small=is_small(t, "dim_measure"))


def score_stats(score: str = "score") -> list[Column]:
    return [F.count(F.lit(1)).alias("measure_record_count"),
            exact_mean(F.col(score)).alias("_mean")]


def score_parts(score: str = "score") -> list[Column]:
    """Exact decimal sum and count of scores: partial results that roll up
    to any coarser level without rereading the facts."""
    return [F.sum(score).alias("_s"), F.count(score).alias("_n")]


def mean_of_parts(s: str = "_s", n: str = "_n") -> Column:
    return F.try_divide(F.col(s).cast("double"), F.col(n))


def per_hospital_parts(f: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Facts reduced to one row per hospital and ``keys``: row count and the
    exact score sum and count. Partial aggregation absorbs a hospital with a
    very large share of the facts, so the joins to hospital attributes that
    follow move one row per hospital, never a hot key."""
    return f.groupBy("facility_id", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("score").alias("_s"), F.count("score").alias("_n"))


def rollup_parts(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-hospital parts rolled up to ``by``: distinct hospitals (each
    appears once per key), fact rows, and the exact sum and count."""
    return parts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("hospital_count"),
        F.sum("_rows").alias("measure_record_count"),
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))


def rolled_up_mean(parts: DataFrame, by: Sequence[str], alias: str) -> DataFrame:
    """Mean over all facts behind ``parts`` (per ``by``), from the partial
    sums and counts: exact, and computed from the already aggregated rows."""
    return parts.groupBy(*by).agg(
        F.try_divide(F.sum("_s").cast("double"), F.sum("_n")).alias(alias))


def hospital_composites(t: Tables) -> DataFrame:
    """Per hospital with facts: fact count and plain mean of all its scores
    (no direction adjustment)."""
    return facts(t).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("measure_record_count"),
        exact_mean(F.col("score")).alias("composite"))


def one_row(df: DataFrame) -> DataFrame:
    """Mark a single-row aggregate as safe to broadcast (its size is 1)."""
    return F.broadcast(df)


# ----------------------------------------------------------------------------
# Fixed analyses
# ----------------------------------------------------------------------------
def top_bottom_hospitals_by_state(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` best and worst rated hospitals of each state.

    Unrated hospitals are left out. Both rankings break ties by name, then
    facility id, ascending; a hospital in both lists appears once, as top.
    """
    rated = hospitals(t).filter(F.col("overall_rating").isNotNull()).select(
        "facility_id", "state", "name", "city", "type", "ownership", "overall_rating")
    ranked = top_bottom_n(rated, "state", "overall_rating", ["name", "facility_id"],
                          key="facility_id", n=n)
    return ranked.select(
        "state", F.col("name").alias("hospital_name"), "city",
        F.col("type").alias("hospital_type"), "ownership", "overall_rating", "ranking_group",
    )


def er_wait_by_region(t: Tables, terms: Sequence[str] = ER_TERMS) -> DataFrame:
    """Each region's mean emergency-care score against the national mean of
    the same facts (a mean over fact rows, not over regions)."""
    parts = with_region(with_state(per_hospital_parts(er_facts(t, terms)), t), t)
    regional = rollup_parts(parts, ["region"])
    national = one_row(rolled_up_mean(regional, [], "_national"))
    return regional.withColumn("_mean", mean_of_parts()).crossJoin(national).select(
        "region",
        F.col("hospital_count").cast("long"),
        F.col("measure_record_count").cast("long"),
        round2(F.col("_mean")).alias("avg_er_wait_score"),
        round2(F.col("_national")).alias("national_avg_er_wait_score"),
        round2(F.col("_mean") - F.col("_national")).alias("difference_from_national"),
    )


def er_wait_by_state(t: Tables, terms: Sequence[str] = ER_TERMS) -> DataFrame:
    """Each state's mean emergency-care score against the national mean."""
    by_state = rollup_parts(with_state(per_hospital_parts(er_facts(t, terms)), t), ["state"])
    national = one_row(rolled_up_mean(by_state, [], "_national"))
    by_state = by_state.withColumn("_mean", mean_of_parts())
    return with_region(by_state.crossJoin(national), t, "left").select(
        "state", "region",
        F.col("hospital_count").cast("long"),
        F.col("measure_record_count").cast("long"),
        round2(F.col("_mean")).alias("avg_er_wait_score"),
        round2(F.col("_national")).alias("national_avg_er_wait_score"),
        round2(F.col("_mean") - F.col("_national")).alias("difference_from_national"),
    )


def category_means_per_hospital(t: Tables, categories: Sequence[str]) -> DataFrame:
    """One row per hospital with facts in any of ``categories``; one mean
    column per category (NULL when the hospital has none there). A single
    conditional aggregation replaces one aggregate-and-join per category."""
    f = with_category(facts(t), t).filter(F.col("category").isin(list(categories)))
    aggs = []
    for i, cat in enumerate(categories):
        in_cat = F.col("category") == cat
        aggs.append(exact_mean(F.when(in_cat, F.col("score"))).alias(f"_m{i}"))
    return f.groupBy("facility_id").agg(*aggs)


def readmission_vs_experience(t: Tables, limit: int = 100) -> DataFrame:
    """Hospitals worse than average on readmissions and below average on
    patient experience, worst readmission first, at most ``limit`` rows.

    Each benchmark is a mean of hospital means over the hospitals that have
    that category, taken before requiring both. Comparisons are strict and
    unrounded.
    """
    per = category_means_per_hospital(t, [READMISSIONS, EXPERIENCE]).select(
        "facility_id", F.col("_m0").alias("r"), F.col("_m1").alias("e"))
    bench = one_row(per.agg(F.avg("r").alias("nr"), F.avg("e").alias("ne")))
    worst = (per.crossJoin(bench)
             .filter((F.col("r") > F.col("nr")) & (F.col("e") < F.col("ne")))
             .orderBy(F.col("r").desc(), F.col("e").asc(), F.col("facility_id").asc())
             .limit(limit))
    attrs = hospitals(t).select("facility_id", F.col("name").alias("hospital_name"), "city", "state")
    return worst.join(attrs, "facility_id", "left").select(
        "facility_id", "hospital_name", "city", "state",
        round2(F.col("r")).alias("avg_readmission_score"),
        round2(F.col("e")).alias("avg_patient_experience_score"),
        round2(F.col("nr")).alias("national_avg_readmission"),
        round2(F.col("ne")).alias("national_avg_patient_experience"),
        F.col("r").alias("_r"), F.col("e").alias("_e"),
    ).orderBy(F.col("_r").desc(), F.col("_e").asc(), "facility_id").drop("_r", "_e")


def _yoy(mean_name: str, prior_name: str, change_name: str) -> list[Column]:
    return [
        round2(F.col("_mean")).alias(mean_name),
        round2(F.col("_prior")).alias(prior_name),
        round2(F.col("_mean") - F.col("_prior")).alias(change_name),
    ]


def yoy_score_change_by_state(t: Tables) -> DataFrame:
    """Each state's mean score per start year and its change from the
    state's previous year with facts (gaps bridged). All scores are
    averaged together whatever their unit."""
    parts = with_state(per_hospital_parts(with_year(facts(t)), ["year"]), t)
    per = rollup_parts(parts, ["state", "year"]).withColumn("_mean", mean_of_parts())
    per = with_prior(per, ["state"], "year", {"_mean": "_prior"})
    return per.select("state", "year", F.col("measure_record_count").cast("long"),
                      *_yoy("avg_quality_score",
                            "prior_year_avg_quality_score", "yoy_change"))


def yoy_score_change_by_measure(t: Tables) -> DataFrame:
    """Each measure's national mean per start year and its change from the
    measure's previous year with facts."""
    f = with_year(facts(t))
    per = f.groupBy("measure_id", "year").agg(
        F.count_distinct("facility_id").alias("hospital_count"), *score_stats())
    per = with_prior(per, ["measure_id"], "year", {"_mean": "_prior"})
    names = t["dim_measure"].select("measure_id", "measure_name", "category")
    per = lookup_join(per, names, "measure_id", "left", small=is_small(t, "dim_measure"))
    return per.select(
        "measure_id", "year", "measure_name", "category",
        F.col("measure_record_count").cast("long"), F.col("hospital_count").cast("long"),
        *_yoy("avg_score", "prior_year_avg_score", "yoy_change"))


def hospital_yoy_composite(t: Tables) -> DataFrame:
    """Each hospital's composite (plain mean score) per start year and its
    change from the hospital's previous year with facts."""
    per = with_year(facts(t)).groupBy("facility_id", "year").agg(*score_stats())
    per = with_prior(per, ["facility_id"], "year", {"_mean": "_prior"})
    return per.select("facility_id", "year", F.col("measure_record_count").cast("long"),
                      *_yoy("composite_score", "prior_composite_score",
                            "composite_change"))


def ownership_composite_rank(t: Tables) -> DataFrame:
    """Hospitals ranked within their ownership type by rounded composite
    score, highest first; ties share a rank (gaps follow). Hospitals without
    facts are absent; NULL ownership is its own group."""
    comp = hospital_composites(t).select("facility_id", round2(F.col("composite")).alias("composite_score"))
    attrs = hospitals(t).select("facility_id", "ownership", F.col("name").alias("hospital_name"), "state")
    joined = comp.join(attrs, "facility_id")
    ranked = competition_rank(joined, "composite_score", "ownership_rank", group=["ownership"])
    return ranked.select("ownership", "facility_id", "hospital_name", "state",
                         "composite_score", "ownership_rank")


def state_quality_summary(t: Tables) -> DataFrame:
    """Per state: hospitals, fact-weighted mean rating, and count, mean and
    range of scores.

    The rating mean follows a hospital-to-fact left join, so each hospital
    weighs ``max(1, its fact count)``. Facts are first reduced to one row
    per hospital, then joined, which gives the same figures without
    shuffling every fact against the hospital table.
    """
    per_h = facts(t).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"),
        F.min("score").alias("lo"), F.max("score").alias("hi"))
    h = hospitals(t).select("facility_id", "state", "overall_rating")
    joined = h.join(per_h, "facility_id", "left")
    weight = F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))
    rating = F.col("overall_rating")
    by_state = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospital_count"),
        F.try_divide(F.sum(F.when(rating.isNotNull(), rating * weight)).cast("double"),
                     F.sum(F.when(rating.isNotNull(), weight))).alias("_rating"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("measure_record_count"),
        F.try_divide(F.sum("s").cast("double"), F.sum("n")).alias("_mean"),
        F.min("lo").alias("min_measure_score"),
        F.max("hi").alias("max_measure_score"),
    )
    return with_region(by_state, t, "left").select(
        "state", "region",
        F.col("hospital_count").cast("long"),
        round2(F.col("_rating")).alias("avg_overall_rating"),
        F.col("measure_record_count").cast("long"),
        round2(F.col("_mean")).alias("avg_measure_score"),
        F.col("min_measure_score").cast("decimal(12,4)"),
        F.col("max_measure_score").cast("decimal(12,4)"),
    )


def state_category_rank(t: Tables) -> DataFrame:
    """States ranked within each measure category by rounded mean score,
    highest first, ties sharing a rank."""
    parts = with_state(per_hospital_parts(with_category(facts(t), t), ["category"]), t)
    per = rollup_parts(parts, ["category", "state"])
    per = per.withColumn("avg_score", round2(mean_of_parts()))
    w = Window.partitionBy("category").orderBy(F.col("avg_score").desc())
    return per.select("category", "state", F.col("hospital_count").cast("long"),
                      F.col("measure_record_count").cast("long"), "avg_score",
                      F.rank().over(w).cast("int").alias("state_rank"))


def hospital_measure_means(t: Tables) -> DataFrame:
    """Per (measure, hospital) with facts: the hospital's mean score."""
    return facts(t).groupBy("measure_id", "facility_id").agg(
        exact_mean(F.col("score")).alias("hospital_mean"))


def measure_outlier_hospitals(t: Tables, threshold: float = 3.0) -> DataFrame:
    """Hospitals whose mean on a measure lies more than ``threshold``
    population standard deviations from the measure's mean of hospital
    means (each hospital counted once)."""
    hm = hospital_measure_means(t)
    stats = hm.groupBy("measure_id").agg(F.avg("hospital_mean").alias("measure_mean"),
                                         F.when(varies("hospital_mean"), F.stddev_pop("hospital_mean"))
                                         .otherwise(0.0).alias("measure_sd"))
    z = (F.col("hospital_mean") - F.col("measure_mean")) / F.col("measure_sd")
    return (lookup_join(hm, stats, "measure_id", small=is_small(t, "dim_measure"))
            .filter(F.col("measure_sd") > 0)
            .select("measure_id", "facility_id", "hospital_mean", "measure_mean", "measure_sd",
                    z.alias("z_score"))
            .filter(F.abs(F.col("z_score")) > threshold))


# ----------------------------------------------------------------------------
# Dashboard metrics and the tables behind its visuals
# ----------------------------------------------------------------------------
def national_overview(t: Tables, terms: Sequence[str] = ER_TERMS) -> DataFrame:
    """One headline row: hospitals, mean rating (one vote per hospital), mean
    emergency-care score and fact count. The facts are read once: emergency
    measures are flagged by a join to the (small) matching measure list."""
    h = hospitals(t).agg(F.count(F.lit(1)).alias("total_hospitals"),
                         F.avg("overall_rating").alias("avg_overall_rating"))
    er = match_measures(t["dim_measure"], ER_CATEGORY, terms).select(
        "measure_id", F.lit(True).alias("_er"))
    flagged = lookup_join(facts(t), er, "measure_id", "left", small=is_small(t, "dim_measure"))
    f = flagged.agg(
        exact_mean(F.when(F.col("_er").isNotNull(), F.col("score"))).alias("avg_er_wait_score"),
        F.count(F.lit(1)).alias("total_measure_records"))
    return h.crossJoin(one_row(f)).select(
        F.col("total_hospitals").cast("long"), F.col("avg_overall_rating").cast("double"),
        F.col("avg_er_wait_score").cast("double"), F.col("total_measure_records").cast("long"))


def _rating_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("hospital_count"),
        F.count("overall_rating").cast("long").alias("rated_hospital_count"),
        F.avg("overall_rating").cast("double").alias("avg_overall_rating"))


def rating_by_state(t: Tables) -> DataFrame:
    """Hospital count and unweighted mean rating per state (map data)."""
    per = _rating_by(hospitals(t), "state")
    return with_region(per, t, "left").select(
        "state", "region", "hospital_count", "rated_hospital_count", "avg_overall_rating")


def rating_by_region(t: Tables) -> DataFrame:
    """Hospital count and unweighted mean rating per census region."""
    return _rating_by(with_region(hospitals(t), t), "region")


def rating_distribution(t: Tables) -> DataFrame:
    """Hospitals per overall rating (NULL is a value) and their share."""
    counts = hospitals(t).groupBy("overall_rating").agg(F.count(F.lit(1)).alias("hospital_count"))
    total = one_row(hospitals(t).agg(F.count(F.lit(1)).alias("_total")))
    return counts.crossJoin(total).select(
        "overall_rating", F.col("hospital_count").cast("long"),
        (F.col("hospital_count") / F.col("_total")).cast("double").alias("share"))


def comparison_matrix(t: Tables) -> DataFrame:
    """Hospital x category mean scores against the national category mean,
    flagged Above, At or Below (measure direction ignored). The national
    means roll up from the cell sums, so the facts are read once."""
    f = with_category(facts(t), t)
    cells = f.groupBy("facility_id", "category").agg(*score_parts())
    nat = rolled_up_mean(cells, ["category"], "national_avg_score")
    names = hospitals(t).select("facility_id", F.col("name").alias("hospital_name"))
    out = lookup_join(cells.withColumn("avg_score", mean_of_parts()), nat, "category",
                      small=is_small(t, "dim_measure"))
    out = out.join(names, "facility_id", "left")
    diff = F.col("avg_score") - F.col("national_avg_score")
    return out.select("facility_id", "category", "hospital_name", "avg_score",
                      "national_avg_score", diff.alias("difference"),
                      benchmark_flag(diff).alias("benchmark_flag"))


def hospital_ranking(t: Tables) -> DataFrame:
    """All hospitals with facts ranked nationally by rounded composite score,
    with ``(hospitals strictly lower) / (n - 1)`` as the percentile rank."""
    comp = hospital_composites(t).select("facility_id", round2(F.col("composite")).alias("composite_score"))
    ranked = competition_rank(comp, "composite_score", "composite_rank")
    ranked = percent_rank_from_counts(ranked, "composite_score", "percentile_rank")
    attrs = hospitals(t).select("facility_id", F.col("name").alias("hospital_name"), "state", "ownership")
    return ranked.join(attrs, "facility_id", "left").select(
        "facility_id", "hospital_name", "state", "ownership", "composite_score",
        "composite_rank", "percentile_rank")


def experience_vs_readmission(t: Tables) -> DataFrame:
    """Per hospital, mean patient experience and mean readmission score
    (either may be NULL), for a scatter plot."""
    per = category_means_per_hospital(t, [EXPERIENCE, READMISSIONS])
    attrs = hospitals(t).select("facility_id", F.col("name").alias("hospital_name"), "state")
    return per.join(attrs, "facility_id", "left").select(
        "facility_id", "hospital_name", "state",
        F.col("_m0").alias("avg_patient_experience_score"),
        F.col("_m1").alias("avg_readmission_score"))


_GRAINS = {
    "year": ["year"],
    "quarter": ["year", "quarter"],
    "month": ["year", "month", "month_name"],
}


def score_trend(t: Tables, grain: str = "year") -> DataFrame:
    """Mean score, fact count and reporting hospitals per period of the
    period start: ``year``, ``quarter`` or ``month``. Late re-sent periods
    count in their own start period."""
    f = facts(t).select(
        "facility_id", "score",
        F.year("start_date").cast("int").alias("year"),
        F.quarter("start_date").cast("int").alias("quarter"),
        F.month("start_date").cast("int").alias("month"),
        F.date_format("start_date", "MMMM").alias("month_name"))
    keys = _GRAINS[grain]
    return f.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("measure_record_count"),
        F.count_distinct("facility_id").cast("long").alias("hospital_count"),
        exact_mean(F.col("score")).alias("avg_measure_score"))


def composite_by_ownership(t: Tables) -> DataFrame:
    """Mean hospital composite per ownership type (one vote per hospital with
    facts; NULL ownership is its own row)."""
    comp = hospital_composites(t)
    joined = comp.join(hospitals(t).select("facility_id", "ownership"), "facility_id")
    return joined.groupBy("ownership").agg(
        F.count(F.lit(1)).cast("long").alias("hospital_count"),
        F.avg("composite").alias("avg_composite_score"))


def hospital_summary(t: Tables, ids: Sequence[str] | None = None) -> DataFrame:
    """Drill-through card for every hospital (or only ``ids``): attributes,
    region, fact count, mean score and number of measure categories
    reported. An id filter reaches the Parquet scans of both tables."""
    f = facts(t)
    h = hospitals(t)
    if ids is not None:
        f = f.filter(F.col("facility_id").isin(list(ids)))
        h = h.filter(F.col("facility_id").isin(list(ids)))
    f = with_category(f, t)
    per = f.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(F.col("score")).alias("avg_measure_score"),
        F.count_distinct("category").alias("c"))
    h = with_region(h, t, "left")
    return h.join(per, "facility_id", "left").select(
        "facility_id", "name", "city", "state", "region", "type", "ownership",
        "emergency_services", "overall_rating",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("measure_record_count"),
        "avg_measure_score",
        F.coalesce(F.col("c"), F.lit(0)).cast("int").alias("categories_reported"))


def hospital_measure_benchmark(t: Tables, ids: Sequence[str] | None = None) -> DataFrame:
    """Every fact (or only those of hospitals ``ids``) against the national
    mean of the same measure and start year, flagged Above, At or Below.
    National means always cover all hospitals."""
    f = with_year(facts(t))
    nat = f.groupBy("measure_id", "year").agg(exact_mean(F.col("score")).alias("national_avg_score"))
    if ids is not None:
        f = f.filter(F.col("facility_id").isin(list(ids)))
    names = t["dim_measure"].select("measure_id", "measure_name", "category")
    # One national row per measure and year: bounded by measures times dates.
    nat_small = is_small(t, "dim_measure") and is_small(t, "dim_time") and (
        getattr(t, "rows", {}).get("dim_measure", DEFAULT_BROADCAST_ROWS)
        * getattr(t, "rows", {}).get("dim_time", DEFAULT_BROADCAST_ROWS) <= DEFAULT_BROADCAST_ROWS)
    out = lookup_join(lookup_join(f, nat, ["measure_id", "year"], small=nat_small or None),
                      names, "measure_id", "left", small=is_small(t, "dim_measure"))
    diff = F.col("score").cast("double") - F.col("national_avg_score")
    return out.select("facility_id", "measure_id", "start_date", "end_date", "measure_name",
                      "category", "score", "national_avg_score", diff.alias("difference"),
                      benchmark_flag(diff).alias("benchmark_flag"))


def slice_hospitals(t: Tables, regions: Sequence[str] | None = None,
                    states: Sequence[str] | None = None, types: Sequence[str] | None = None,
                    ownerships: Sequence[str] | None = None,
                    ratings: Sequence[int] | None = None) -> DataFrame:
    """Hospitals under a slicer selection (exact, case-sensitive matches;
    ``None`` leaves a slicer open)."""
    h = hospitals(t)
    if regions is not None:
        h = h.join(geography(t).filter(F.col("region").isin(list(regions))).select("state"), "state",
                   "left_semi")
    for col, values in (("state", states), ("type", types), ("ownership", ownerships),
                        ("overall_rating", ratings)):
        if values is not None:
            h = h.filter(F.col(col).isin(list(values)))
    return h


def sliced_overview(t: Tables, regions: Sequence[str] | None = ("South",),
                    types: Sequence[str] | None = ("Acute Care Hospitals",),
                    categories: Sequence[str] | None = ("Timely Care",),
                    states: Sequence[str] | None = None,
                    ownerships: Sequence[str] | None = None) -> DataFrame:
    """Headline metrics under a slicer selection, with the national mean that
    keeps only the measure filter."""
    h = slice_hospitals(t, regions=regions, states=states, types=types, ownerships=ownerships)
    m = t["dim_measure"]
    if categories is not None:
        m = m.filter(F.col("category").isin(list(categories)))
    mf = lookup_join(facts(t), m.select("measure_id"), "measure_id", "left_semi",
                     small=is_small(t, "dim_measure"))
    # One pass over the measure-filtered facts: sliced hospitals are flagged
    # by a join to their ids, and the national figure ignores the flag.
    flagged = lookup_join(mf, h.select("facility_id", F.lit(True).alias("_in")), "facility_id",
                          "left", small=is_small(t, "dim_hospital"))
    in_slice = F.col("_in").isNotNull()
    head = h.agg(F.count(F.lit(1)).cast("long").alias("total_hospitals"),
                 F.avg("overall_rating").cast("double").alias("avg_overall_rating"))
    sf = flagged.agg(F.count_if(in_slice).cast("long").alias("total_measure_records"),
                     exact_mean(F.when(in_slice, F.col("score"))).alias("avg_measure_score"),
                     exact_mean(F.col("score")).alias("national_avg_measure_score"))
    diff = F.col("avg_measure_score") - F.col("national_avg_measure_score")
    return head.crossJoin(one_row(sf)).select(
        "total_hospitals", "avg_overall_rating", "total_measure_records", "avg_measure_score",
        "national_avg_measure_score", diff.alias("difference"),
        benchmark_flag(diff).alias("benchmark_flag"))


def state_benchmark_flags(t: Tables) -> DataFrame:
    """Per state and category, the mean score against the national category
    mean (rolled up from the same partial sums), flagged Above, At or Below."""
    parts = with_state(per_hospital_parts(with_category(facts(t), t), ["category"]), t)
    per = rollup_parts(parts, ["state", "category"])
    nat = rolled_up_mean(per, ["category"], "national_avg_score")
    out = lookup_join(per.withColumn("_mean", mean_of_parts()), nat, "category",
                      small=is_small(t, "dim_measure"))
    diff = F.col("_mean") - F.col("national_avg_score")
    return out.select("state", "category", F.col("measure_record_count").cast("long"),
                      F.col("_mean").alias("avg_score"), "national_avg_score",
                      diff.alias("difference"), benchmark_flag(diff).alias("benchmark_flag"))


def region_category_scores(t: Tables) -> DataFrame:
    """Per region and category, the mean score against the national category
    mean (unrounded; national figures roll up from the regional sums)."""
    parts = per_hospital_parts(with_category(facts(t), t), ["category"])
    per = rollup_parts(with_region(with_state(parts, t), t), ["region", "category"])
    nat = rolled_up_mean(per, ["category"], "national_avg_score")
    out = lookup_join(per.withColumn("_mean", mean_of_parts()), nat, "category",
                      small=is_small(t, "dim_measure"))
    return out.select("region", "category", F.col("hospital_count").cast("long"),
                      F.col("measure_record_count").cast("long"),
                      F.col("_mean").alias("avg_score"), "national_avg_score",
                      (F.col("_mean") - F.col("national_avg_score")).alias("difference"))


def measure_coverage(t: Tables) -> DataFrame:
    """Every measure of the dimension with its reporting hospitals, fact
    count and national score range (zeros and NULLs when unreported)."""
    per = facts(t).groupBy("measure_id").agg(
        F.count_distinct("facility_id").alias("h"), F.count(F.lit(1)).alias("n"),
        exact_mean(F.col("score")).alias("avg_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return t["dim_measure"].join(per, "measure_id", "left").select(
        "measure_id", "measure_name", "category",
        F.coalesce(F.col("h"), F.lit(0)).cast("long").alias("hospital_count"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("measure_record_count"),
        "avg_score", "min_score", "max_score")


def hospitals_without_facts(t: Tables) -> DataFrame:
    """Published hospitals with no fact at all."""
    reporting = facts(t).select("facility_id").distinct()
    return hospitals(t).join(reporting, "facility_id", "left_anti").select(
        "facility_id", "name", "state", "type", "overall_rating")


def national_comparison_mix(t: Tables) -> DataFrame:
    """Share of each published national-comparison label within each
    measure category (labels compared as stored; NULL is a label)."""
    f = with_category(facts(t), t)
    per = f.groupBy("category", "compared_to_national").agg(F.count(F.lit(1)).alias("fact_count"))
    tot = per.groupBy("category").agg(F.sum("fact_count").alias("_total"))
    return per.join(F.broadcast(tot), "category").select(
        "category", "compared_to_national", F.col("fact_count").cast("long"),
        (F.col("fact_count") / F.col("_total")).cast("double").alias("share"))


def type_ownership_profile(t: Tables) -> DataFrame:
    """Hospitals by type and ownership: count, mean rating and mean
    composite over the hospitals that have facts."""
    comp = hospital_composites(t).select("facility_id", "composite")
    h = hospitals(t).select("facility_id", "type", "ownership", "overall_rating")
    joined = h.join(comp, "facility_id", "left")
    return joined.groupBy("type", "ownership").agg(
        F.count(F.lit(1)).cast("long").alias("hospital_count"),
        F.avg("overall_rating").cast("double").alias("avg_overall_rating"),
        F.count("composite").cast("long").alias("hospitals_with_facts"),
        F.avg("composite").cast("double").alias("avg_composite_score"))


def category_trend_by_year(t: Tables) -> DataFrame:
    """Mean score, facts and reporting hospitals per category and start year."""
    f = with_year(with_category(facts(t), t))
    return f.groupBy("category", "year").agg(
        F.count(F.lit(1)).cast("long").alias("measure_record_count"),
        F.count_distinct("facility_id").cast("long").alias("hospital_count"),
        exact_mean(F.col("score")).alias("avg_score"))


def hospital_categories(t: Tables, ids: Sequence[str] | None = None) -> DataFrame:
    """Mean score per hospital and measure category (drill-through), for
    every hospital or only ``ids``."""
    f = facts(t)
    if ids is not None:
        f = f.filter(F.col("facility_id").isin(list(ids)))
    f = with_category(f, t)
    return f.groupBy("facility_id", "category").agg(
        F.count(F.lit(1)).cast("long").alias("measure_record_count"),
        exact_mean(F.col("score")).alias("avg_score"))
