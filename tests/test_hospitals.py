"""Hospital search, history and duplicates on small made-up hospitals."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from caregrid.plans.duplicates import duplicate_hospitals, match_probabilities
from caregrid.plans.hospital_history import read_history, results_by_version, take_in_release
from caregrid.plans.schema import DIM_HOSPITAL, HOSPITAL_COLUMNS

TYPES = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in DIM_HOSPITAL.columns)


def hospitals(spark, rows):
    """Hospitals from the given columns; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in HOSPITAL_COLUMNS) for r in rows], TYPES)


def listed(*values):
    return dict(zip(("facility_id", "name", "city", "state", "ownership", "address", "phone", "zip"), values))


@pytest.fixture(scope="module")
def towns(spark):
    return hospitals(spark, [
        listed("1", "Mercy General Hospital", "Springfield", "IL"), listed("2", "Mercy General Hospital", "Austin", "TX"),
        listed("3", "Saint Anne Hospital", "Springfield", "IL"), listed("4", "Saint Anne Hospital", None, "TX"),
        listed("5", "Élan Clinic", "Reno", "NV")])


def test_a_changed_owner_counts_from_its_date(spark):
    target = tempfile.mkdtemp(prefix="history-")
    day = dt.date
    release = lambda *rows: hospitals(spark, [listed(i, "H" + i, "C", "TX", owner) for i, owner in rows])
    first = release(("1", "City"), ("2", None), ("3", "City"))
    take_in_release(spark, target, first, day(2017, 1, 1))
    second = release(("1", "Trust"), ("2", None), ("4", "City"))
    take_in_release(spark, target, second, day(2020, 1, 1))
    once = sorted(map(tuple, read_history(spark, target).collect()), key=repr)
    take_in_release(spark, target, second, day(2020, 1, 1))  # again: no change
    assert sorted(map(tuple, read_history(spark, target).collect()), key=repr) == once
    take_in_release(spark, target, release(("1", "Trust"), ("3", "City")), day(2022, 1, 1))
    with pytest.raises(ValueError, match="2022-01-01"):
        take_in_release(spark, target, first, day(2021, 1, 1))

    facts = spark.createDataFrame(
        [("1", day(2016, 12, 31), 9.0), ("1", day(2019, 12, 31), 1.0), ("1", day(2020, 1, 1), 2.0), ("1", day(2024, 1, 1), 4.0),
         ("3", day(2021, 6, 1), 5.0), ("3", day(2022, 1, 1), 6.0)], "facility_id string, start_date date, score double")
    facts = facts.withColumn("score", F.col("score").cast("decimal(12,4)"))
    got = {(r.facility_id, r.valid_from.year): (r.valid_to, r.ownership, r.measure_record_count, r.avg_measure_score)
           for r in results_by_version(read_history(spark, target), facts).collect()}
    assert got == {
        ("1", 2017): (day(2019, 12, 31), "City", 1, 1.0), ("1", 2020): (None, "Trust", 2, 3.0),
        ("2", 2017): (day(2021, 12, 31), None, 0, None), ("3", 2017): (day(2019, 12, 31), "City", 0, None),
        ("3", 2022): (None, "City", 1, 6.0), ("4", 2020): (day(2021, 12, 31), "City", 0, None)}


def test_doubly_listed_hospitals_are_found_and_namesakes_are_not(spark):
    # Made up: forty hospitals that share ten names, and second listings of twelve.
    one = [listed(f"{i:03}", f"Mercy {'ABCDEFGHIJ'[i % 10]} Hospital", f"Town {i}", "TX", "City", f"{i} Main Street", f"555-01{i:02}", f"7{i:04}")
           for i in range(40)]
    two = [h | {"facility_id": "X" + h["facility_id"], "name": h["name"].upper().replace("MERCY", "MECY"), lost: None}
           for h, lost in zip(one[:12], ["phone", "address", "zip"] * 4)]
    found = duplicate_hospitals(hospitals(spark, one + two)).collect()
    assert {(r.facility_id, r.other_facility_id) for r in found} == {(h["facility_id"], "X" + h["facility_id"]) for h in one[:12]}
    assert all(0.5 < r.match_probability <= 1 for r in found)
    assert duplicate_hospitals(hospitals(spark, one[:1])).count() == 0


def test_learned_weights_tell_matches_apart():
    # Pairs drawn with known rates of agreement for matches and others.
    rng = np.random.default_rng(7)
    truth = rng.random(20_000) < 0.2
    agree = np.where(rng.random((20_000, 7)) < np.where(truth[:, None], 0.9, 0.15), 3, 1)
    patterns, place, counts = np.unique(agree, axis=0, return_inverse=True, return_counts=True)
    chances = match_probabilities(patterns, counts.astype(float))[place.ravel()]
    assert ((chances > 0.5) == truth).mean() > 0.98 and abs(chances.mean() - truth.mean()) < 0.01
