"""Checks on the physical plans: work stays in the JVM, filters reach the
scan, and per-group top-N runs a partial limit before the shuffle."""

from __future__ import annotations

import pytest

from caregrid.plans import reports
from caregrid.plans.build import build_for


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return build_for(spark, sf001).tables()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "top_bottom_hospitals_by_state", "er_wait_by_region", "readmission_vs_experience",
    "yoy_score_change_by_state", "ownership_composite_rank", "state_quality_summary",
    "hospital_ranking", "comparison_matrix", "hospital_measure_benchmark", "sliced_overview",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(tables, name):
    text = plan(getattr(reports, name)(tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text, name


def test_top_bottom_uses_group_limit(tables):
    text = plan(reports.top_bottom_hospitals_by_state(tables))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(tables):
    df = reports.rating_by_region(tables)
    text = plan(df)
    assert "ReadSchema: struct<state:string,overall_rating:int>" in text


def test_drill_through_filter_reaches_the_scan(tables):
    text = plan(reports.hospital_summary(tables, ids=["0100000129"]))
    assert "PushedFilters: [IsNotNull(facility_id), In(facility_id, [0100000129])" in text or \
        "EqualTo(facility_id,0100000129)" in text


def test_lookup_join_broadcasts_only_proven_small_sides(spark, tables):
    from caregrid.operators.joins import has_at_most, lookup_join
    facts = tables["fact_hospital_measures"]
    measures = tables["dim_measure"].select("measure_id", "category")
    assert has_at_most(measures, 1000) and not has_at_most(measures, 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan(lookup_join(facts, measures, "measure_id", max_rows=1000))
        large = plan(lookup_join(facts, measures, "measure_id", max_rows=3))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_files_are_numbered_in_their_order(spark):
    from pyspark.sql import functions as F

    from caregrid.plans.warehouse import with_short_order

    # Made up: three files of two sources, one of them read in two parts.
    places = [(1, "b/2", 0, 5), (0, "b/10", 700, 1), (0, "b/10", 0, 9), (1, "a/é", 0, 2), (0, "b/10", 0, 3)]
    staged = spark.createDataFrame([(i, p) for i, p in enumerate(places)],
                                   "id int, _ord struct<source: int, file: string, block: bigint, row: bigint>")
    short = with_short_order(staged)
    assert short.columns == ["id", "_ord"]
    assert {f.dataType.simpleString() for f in short.schema["_ord"].dataType} == {"int", "bigint"}
    in_order = lambda df: [r["id"] for r in df.orderBy(F.col("_ord")).collect()]
    assert in_order(short) == in_order(staged) == [4, 2, 1, 3, 0]


def test_rows_are_not_shuffled_to_find_keys_of_a_large_lookup(spark, tmp_path):
    from caregrid.operators import joins
    spark.createDataFrame([("a", 1), ("a", 2), ("x", 3), (None, 4)], "k string, v int").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    lookup = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    for most, listed, known in ((3, {"a", "b", "c"}, True), (2, {"x"}, False)):
        keys, is_known = joins.key_list(lookup, "k", rows, most)
        assert is_known is known and {r.k for r in keys.collect()} == listed
        assert "BroadcastHashJoin" in plan(rows.join(keys, "k", "left"))
