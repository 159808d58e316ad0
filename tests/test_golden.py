"""A hand-computed golden set, from provider-style CSV files to the analyses.

All rows are made up for the test. Headers use the providers' spellings, so
header normalisation and alias matching run as well; one address holds a
quoted newline and one name doubled quotes.
"""

from __future__ import annotations

import csv
import os
import tempfile
from decimal import Decimal

import pytest

from caregrid.plans import reports
from caregrid.plans.build import WarehouseBuild

HOSPITAL_HEADER = ["Facility ID", "Facility Name", "Address", "State", "Hospital Ownership",
                   "Hospital overall rating"]
HOSPITALS = [
    ["010001", "Alpha", "1 Main St", "AL", "Government", "5"],
    ["010002", "Beta", "2 Main St", "al", "Proprietary", "1"],
    ["010003", "Gamma", "3 Main St\nSuite 4", "AL", "Government", "3"],
    ["050001", "Delta", "5 Main St", "CA", "Proprietary", "Not Available"],
    ["010001", "Alpha Copy", "1 Main St", "AL", "Government", "2"],
    ["400001", 'Epsilon "East"', "6 Main St", "PR", "Government", "4"],
    ["050002", "N/A", "7 Main St", "CA", "Proprietary", "4"],
]

MEASURE_HEADER = ["Facility ID", "Measure ID", "Measure Name", "Score", "Start Date", "End Date"]
SURVEY_HEADER = ["Facility ID", "HCAHPS Measure ID", "HCAHPS Question", "HCAHPS Answer Percent",
                 "Start Date", "End Date"]


def m(fid, mid, name, score, start):
    year = start[-4:] if start != "bad" else "2023"
    return [fid, mid, name, score, start, f"12/31/{year}"]


MEASURES = {
    "timely_effective_care": (MEASURE_HEADER, [
        m("010001", "T1", "Emergency stay", "100 minutes", "01/01/2021"),
        m("010002", "T2", "Median dose", "50%", "01/01/2023"),
        m("050001", "T1", "Emergency stay", "210", "01/01/2023"),
        m("010001", "T1", "Emergency stay", "999", "01/01/2021"),
        m("010001", "T3", "Sepsis care", "Not Available", "07/01/2022"),
        m("400001", "T1", "Emergency stay", "10", "01/01/2023"),
    ]),
    "complications_deaths": (MEASURE_HEADER, [
        m("010001", "X1", "Falls", "4", "01/01/2021"),
        m("010002", "X1", "Falls", "7", "bad"),
    ]),
    "patient_survey": (SURVEY_HEADER, [
        m("010001", "E1", "Nurse rating", "90", "01/01/2023"),
        m("010002", "E1", "Nurse rating", "60", "01/01/2023"),
    ]),
    "unplanned_visits": (MEASURE_HEADER, [
        m("010001", "N1", "Return rate", "10", "01/01/2023"),
        m("010002", "N1", "Return rate", "20", "01/01/2023"),
        m("050001", "N1", "Return rate", "12", "01/01/2023"),
    ]),
}


def write_csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(header)
        w.writerows(rows)
    return path


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    paths = {"hospital_info": write_csv(folder, "hospital_info", HOSPITAL_HEADER, HOSPITALS)}
    for table, (header, rows) in MEASURES.items():
        paths[table] = write_csv(folder, table, header, rows)
    build = WarehouseBuild(spark, paths, fmt="csv")
    return build


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_table_sizes(golden):
    t = golden.tables()
    sizes = {k: v.count() for k, v in t.items()}
    assert sizes == {"dim_geography": 51, "dim_hospital": 4, "dim_measure": 6, "dim_time": 3,
                     "fact_hospital_measures": 9}
    assert golden.rejected_hospitals().count() == 2
    assert golden.rejected_facts().count() == 3
    assert {r.measure_id for r in t["dim_measure"].collect()} >= {"T3"}
    assert 20220701 in {r.date_key for r in t["dim_time"].collect()}


def test_hospital_dimension(golden):
    h = {r.facility_id: r for r in golden.dim_hospital().collect()}
    assert h["010001"].name == "Alpha" and h["010001"].overall_rating == 5
    assert h["010002"].state == "AL"
    assert h["010003"].address == "3 Main St\nSuite 4"
    assert h["050001"].overall_rating is None
    rejected = {r.facility_id: r for r in golden.rejected_hospitals().collect()}
    assert set(rejected) == {"400001", "050002"}
    assert rejected["400001"].name == 'Epsilon "East"'
    assert rejected["050002"].name is None


def test_q1_top_bottom(golden):
    out = rows(reports.top_bottom_hospitals_by_state(golden.tables()), "state", "hospital_name")
    assert [(r[0], r[1], r[5], r[6]) for r in out] == [
        ("AL", "Alpha", 5, "Top 5"), ("AL", "Beta", 1, "Top 5"), ("AL", "Gamma", 3, "Top 5")]


def test_q2_er_wait(golden):
    out = rows(reports.er_wait_by_region(golden.tables()), "region")
    assert out == [("South", 2, 2, 75.0, 120.0, -45.0), ("West", 1, 1, 210.0, 120.0, 90.0)]


def test_q3_readmission_vs_experience(golden):
    out = rows(reports.readmission_vs_experience(golden.tables()), "facility_id")
    assert out == [("010002", "Beta", None, "AL", 20.0, 60.0, 14.0, 75.0)]


def test_q4_yoy_by_state(golden):
    out = rows(reports.yoy_score_change_by_state(golden.tables()), "state", "year")
    assert out == [("AL", 2021, 2, 52.0, None, None), ("AL", 2023, 5, 46.0, 52.0, -6.0),
                   ("CA", 2023, 2, 111.0, None, None)]


def test_q5_ownership_rank(golden):
    out = rows(reports.ownership_composite_rank(golden.tables()), "ownership", "ownership_rank")
    assert [(r[0], r[2], r[4], r[5]) for r in out] == [
        ("Government", "Alpha", 51.0, 1), ("Proprietary", "Delta", 111.0, 1),
        ("Proprietary", "Beta", 43.33, 2)]


def test_q6_state_summary(golden):
    out = rows(reports.state_quality_summary(golden.tables()), "state")
    assert out == [
        ("AL", "South", 3, 3.25, 7, 47.71, Decimal("4.0000"), Decimal("100.0000")),
        ("CA", "West", 1, None, 2, 111.0, Decimal("12.0000"), Decimal("210.0000")),
    ]


def test_partition_count_does_not_change_results(spark, golden):
    t = golden.tables()
    before = sorted(tuple(r) for r in reports.hospital_ranking(t).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in reports.hospital_ranking(t).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_dashboard_metrics_match_sliced_overview(golden):
    from caregrid.plans.metrics import dashboard_metrics
    t = golden.tables()
    sliced = reports.sliced_overview(t, regions=["South"], types=None,
                                     categories=["Timely Care"]).first()
    row = dashboard_metrics(t, regions=["South"], categories=["Timely Care"]).first()
    assert row.total_hospitals == sliced.total_hospitals == 3
    assert row.total_measure_records == sliced.total_measure_records == 2
    assert row.avg_measure_score == sliced.avg_measure_score == 75.0
    assert row.national_avg_measure_score == sliced.national_avg_measure_score == 120.0
    assert row.benchmark_flag == sliced.benchmark_flag == "Below"
    assert row.avg_er_wait_score == 75.0


def test_measure_source_without_required_column_is_skipped(spark):
    from caregrid.plans.warehouse import stage_measures
    from pyspark.sql import functions as F
    # Made-up sources: only the complications file has a score column.
    cols = "facility_id string, measure_id string, measure_name string, start_date string, end_date string"
    row = [("010001", "X1", "Falls", "01/01/2023", "12/31/2023")]
    order = F.struct(F.lit(0).alias("source"), F.lit("f").alias("file"),
                     F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("row"))
    base = spark.createDataFrame(row, cols).withColumn("_ord", order)
    sources = {t: base for t in ("timely_effective_care", "patient_survey", "unplanned_visits")}
    sources["complications_deaths"] = base.withColumn("score", F.lit("4"))
    staged = stage_measures(sources).collect()
    assert [(r.source_file, r.measure_id) for r in staged] == [("complications", "X1")]
    sources["complications_deaths"] = base
    with pytest.raises(ValueError, match="no usable measure source"):
        stage_measures(sources)


A, B, G, D = "010001", "010002", "010003", "050001"
MEAN_B = 130 / 3
REPORTS = {
    "comparison_matrix": (["facility_id", "category", "avg_score", "national_avg_score", "benchmark_flag"], {
        (A, "Timely Care", 100.0, 120.0, "Below"), (A, "Complications and Deaths", 4.0, 4.0, "At"),
        (A, "Patient Experience", 90.0, 75.0, "Above"), (A, "Readmissions and Deaths", 10.0, 14.0, "Below"),
        (B, "Timely Care", 50.0, 120.0, "Below"), (B, "Patient Experience", 60.0, 75.0, "Below"),
        (B, "Readmissions and Deaths", 20.0, 14.0, "Above"), (D, "Timely Care", 210.0, 120.0, "Above"),
        (D, "Readmissions and Deaths", 12.0, 14.0, "Below")}),
    "national_overview": (["total_hospitals", "avg_overall_rating", "avg_er_wait_score", "total_measure_records"],
                          {(4, 3.0, 120.0, 9)}),
    "rating_by_state": (["state", "region", "hospital_count", "rated_hospital_count", "avg_overall_rating"],
                        {("AL", "South", 3, 3, 3.0), ("CA", "West", 1, 0, None)}),
    "rating_by_region": (["region", "hospital_count", "rated_hospital_count", "avg_overall_rating"],
                         {("South", 3, 3, 3.0), ("West", 1, 0, None)}),
    "rating_distribution": (["overall_rating", "hospital_count", "share"],
                            {(5, 1, 0.25), (1, 1, 0.25), (3, 1, 0.25), (None, 1, 0.25)}),
    "hospital_ranking": (["facility_id", "composite_score", "composite_rank", "percentile_rank"],
                         {(D, 111.0, 1, 1.0), (A, 51.0, 2, 0.5), (B, 43.33, 3, 0.0)}),
    "experience_vs_readmission": (["facility_id", "avg_patient_experience_score", "avg_readmission_score"],
                                  {(A, 90.0, 10.0), (B, 60.0, 20.0), (D, None, 12.0)}),
    "composite_by_ownership": (["ownership", "hospital_count", "avg_composite_score"],
                               {("Government", 1, 51.0), ("Proprietary", 2, round((MEAN_B + 111) / 2, 9))}),
    "hospital_summary": (["facility_id", "region", "measure_record_count", "avg_measure_score", "categories_reported"], {
        (A, "South", 4, 51.0, 4), (B, "South", 3, round(MEAN_B, 9), 3), (G, "South", 0, None, 0), (D, "West", 2, 111.0, 2)}),
    "hospital_measure_benchmark": (["facility_id", "measure_id", "national_avg_score", "difference", "benchmark_flag"], {
        (A, "T1", 100.0, 0.0, "At"), (D, "T1", 210.0, 0.0, "At"), (B, "T2", 50.0, 0.0, "At"), (A, "X1", 4.0, 0.0, "At"),
        (A, "E1", 75.0, 15.0, "Above"), (B, "E1", 75.0, -15.0, "Below"), (A, "N1", 14.0, -4.0, "Below"),
        (B, "N1", 14.0, 6.0, "Above"), (D, "N1", 14.0, -2.0, "Below")}),
    "er_wait_by_state": (["state", "region", "hospital_count", "measure_record_count", "avg_er_wait_score", "difference_from_national"],
                         {("AL", "South", 2, 2, 75.0, -45.0), ("CA", "West", 1, 1, 210.0, 90.0)}),
    "yoy_score_change_by_measure": (["measure_id", "year", "avg_score", "prior_year_avg_score", "yoy_change"], {
        ("T1", 2021, 100.0, None, None), ("T1", 2023, 210.0, 100.0, 110.0), ("T2", 2023, 50.0, None, None),
        ("X1", 2021, 4.0, None, None), ("E1", 2023, 75.0, None, None), ("N1", 2023, 14.0, None, None)}),
    "hospital_yoy_composite": (["facility_id", "year", "composite_score", "prior_composite_score", "composite_change"], {
        (A, 2021, 52.0, None, None), (A, 2023, 50.0, 52.0, -2.0), (B, 2023, 43.33, None, None), (D, 2023, 111.0, None, None)}),
    "state_category_rank": (["category", "state", "avg_score", "state_rank"], {
        ("Timely Care", "CA", 210.0, 1), ("Timely Care", "AL", 75.0, 2), ("Readmissions and Deaths", "AL", 15.0, 1),
        ("Readmissions and Deaths", "CA", 12.0, 2), ("Patient Experience", "AL", 75.0, 1), ("Complications and Deaths", "AL", 4.0, 1)}),
    "state_benchmark_flags": (["state", "category", "difference", "benchmark_flag"], {
        ("AL", "Timely Care", -45.0, "Below"), ("CA", "Timely Care", 90.0, "Above"), ("AL", "Readmissions and Deaths", 1.0, "Above"),
        ("CA", "Readmissions and Deaths", -2.0, "Below"), ("AL", "Patient Experience", 0.0, "At"),
        ("AL", "Complications and Deaths", 0.0, "At")}),
    "region_category_scores": (["region", "category", "hospital_count", "avg_score", "national_avg_score"], {
        ("South", "Timely Care", 2, 75.0, 120.0), ("West", "Timely Care", 1, 210.0, 120.0),
        ("South", "Readmissions and Deaths", 2, 15.0, 14.0), ("West", "Readmissions and Deaths", 1, 12.0, 14.0),
        ("South", "Patient Experience", 2, 75.0, 75.0), ("South", "Complications and Deaths", 1, 4.0, 4.0)}),
    "measure_coverage": (["measure_id", "hospital_count", "measure_record_count", "min_score", "max_score"], {
        ("T1", 2, 2, 100.0, 210.0), ("T2", 1, 1, 50.0, 50.0), ("T3", 0, 0, None, None), ("X1", 1, 1, 4.0, 4.0),
        ("E1", 2, 2, 60.0, 90.0), ("N1", 3, 3, 10.0, 20.0)}),
    "hospitals_without_facts": (["facility_id", "name"], {(G, "Gamma")}),
    "national_comparison_mix": (["category", "compared_to_national", "fact_count", "share"], {
        ("Timely Care", None, 3, 1.0), ("Complications and Deaths", None, 1, 1.0), ("Patient Experience", None, 2, 1.0),
        ("Readmissions and Deaths", None, 3, 1.0)}),
    "type_ownership_profile": (["ownership", "hospital_count", "avg_overall_rating", "hospitals_with_facts", "avg_composite_score"], {
        ("Government", 2, 4.0, 1, 51.0), ("Proprietary", 2, 1.0, 2, round((MEAN_B + 111) / 2, 9))}),
    "category_trend_by_year": (["category", "year", "measure_record_count", "hospital_count", "avg_score"], {
        ("Timely Care", 2021, 1, 1, 100.0), ("Timely Care", 2023, 2, 2, 130.0), ("Complications and Deaths", 2021, 1, 1, 4.0),
        ("Patient Experience", 2023, 2, 2, 75.0), ("Readmissions and Deaths", 2023, 3, 3, 14.0)}),
    "hospital_categories": (["facility_id", "category", "measure_record_count", "avg_score"], {
        (A, "Timely Care", 1, 100.0), (A, "Complications and Deaths", 1, 4.0), (A, "Patient Experience", 1, 90.0),
        (A, "Readmissions and Deaths", 1, 10.0), (B, "Timely Care", 1, 50.0), (B, "Patient Experience", 1, 60.0),
        (B, "Readmissions and Deaths", 1, 20.0), (D, "Timely Care", 1, 210.0), (D, "Readmissions and Deaths", 1, 12.0)}),
}


def plain(df, columns):
    """Rows as tuples, with decimals as floats and floats to nine places."""
    found = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found}


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_report_values(golden, report):
    columns, expected = REPORTS[report]
    assert plain(getattr(reports, report)(golden.tables()), columns) == expected


def test_score_trends(golden):
    columns = ["measure_record_count", "hospital_count", "avg_measure_score"]
    later = (7, 3, round(452 / 7, 9))
    for grain, keys, first, second in (("year", ["year"], (2021,), (2023,)), ("quarter", ["year", "quarter"], (2021, 1), (2023, 1)),
                                       ("month", ["year", "month_name"], (2021, "January"), (2023, "January"))):
        assert plain(reports.score_trend(golden.tables(), grain), keys + columns) == {first + (2, 1, 52.0), second + later}
