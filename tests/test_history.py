"""Merged releases, gaps and CSV imports on small made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from caregrid.plans.history import merge_release, read_merged, reporting_gaps
from caregrid.sources.csv_import import import_csv
from caregrid.sources.raw import breaks_inside_cells

RELEASE = ("facility_id string, measure_id string, start_date date, end_date date, score decimal(12,4), "
           "sample_size int, denominator int, compared_to_national string")


def day(month, d, year=2022):
    return dt.date(year, month, d)


def test_merging_releases(spark):
    def release(*rows):
        return spark.createDataFrame([("h", m, day(1, 1), end, Decimal(s), n, None, None) for m, end, s, n in rows], RELEASE)

    target = tempfile.mkdtemp(prefix="merge-")
    assert read_merged(spark, target) is None
    first = merge_release(spark, target, release(("a", None, 1, 5), ("b", day(2, 1), 2, 5), ("c", None, 3, 5), ("d", None, 4, 5)))
    assert {r.change for r in first.collect()} == {"new"}
    new = release(("b", day(2, 1), 2, 5), ("c", None, 9, 5), ("d", None, 4, None), ("e", None, 7, 5))
    merged = merge_release(spark, target, new).orderBy("measure_id").collect()
    assert [(r.measure_id, int(r.score), r.sample_size, r.previous_score and int(r.previous_score), r.change) for r in merged] == [
        ("a", 1, 5, 1, "kept"), ("b", 2, 5, 2, "confirmed"), ("c", 9, 5, 3, "corrected"),
        ("d", 4, None, 4, "corrected"), ("e", 7, 5, None, "new")]
    again = merge_release(spark, target, new).orderBy("measure_id").collect()
    assert [r[:8] for r in again] == [r[:8] for r in merged]


def test_gaps_between_periods(spark):
    rows = [("h", "inside", day(1, 1), day(12, 31)), ("h", "inside", day(3, 1), day(3, 31)), ("h", "inside", day(1, 3, 2023), None),
            ("h", "touching", day(1, 1), day(1, 31)), ("h", "touching", day(2, 1), day(2, 28)),
            ("h", "reversed", day(5, 1), day(4, 1)), ("h", "reversed", day(5, 3), day(5, 4))]
    facts = spark.createDataFrame(rows, "facility_id string, measure_id string, start_date date, end_date date")
    assert sorted(tuple(r)[1:] for r in reporting_gaps(facts).collect()) == [
        ("inside", day(1, 1, 2023), day(1, 2, 2023), 2), ("reversed", day(5, 2), day(5, 2), 1)]
    assert reporting_gaps(facts.limit(0)).isEmpty()


@pytest.mark.parametrize("cell, broken", [(' a "b", c ', False), ("two\nlines", True), ("carriage\rreturn", True)])
def test_csv_cells_stay_as_they_are(spark, cell, broken):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "given.csv"), "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows([["Facility Id", " Name (full) "], ["01", cell], ["N/A", "Émile"], ["", " NA"]])
    assert breaks_inside_cells(spark, f"{folder}/given.csv") == broken
    counts = import_csv(spark, {"things": f"{folder}/given.csv"}, f"{folder}/out").collect()
    assert [tuple(r) for r in counts] == [("things", 3, 2, 4, 2 + len(cell) + 5 + 3)]
    got = spark.read.parquet(f"{folder}/out/things.parquet").collect()
    assert {tuple(r.asDict().items()) for r in got} == {
        (("facility_id", "01"), ("name_full", cell)), (("facility_id", None), ("name_full", "Émile")),
        (("facility_id", None), ("name_full", " NA"))}


def test_missing_csv_source_stops_the_import(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "given.csv"), "w", encoding="utf-8") as out:
        out.write("a\n1\n")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_csv(spark, {"given": f"{folder}/given.csv", "gone": f"{folder}/gone.csv"}, f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")
