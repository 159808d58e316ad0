"""Rank uncertainty and the slicer summary against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from caregrid.plans.rank_uncertainty import hundredths, rank_uncertainty


def test_rank_intervals_cover_what_resampling_gives(spark):
    rng = random.Random(5)
    scores = {f"h{i}": [round(50 + i % 6 + rng.gauss(0, 4), 1) for _ in range(1 + i * i % 23)] for i in range(30)}
    scores["same"] = [50.0] * 8
    scores["far"] = [500.0, 600.0]
    rows = [(h, s) for h, values in scores.items() for s in values] + [("h1", None), ("none", None)]
    facts = spark.createDataFrame(rows, "facility_id string, score double").selectExpr("facility_id", "cast(score as decimal(12,4)) score")
    found = rank_uncertainty(facts).collect()
    assert sorted(found) == sorted(rank_uncertainty(facts.repartition(5)).collect())
    got = {r.facility_id: r for r in found}
    assert set(got) == set(scores) and (got["far"].composite_rank, got["far"].rank_low, got["far"].rank_high) == (1, 1, 1)

    draw = np.random.default_rng(6)
    means = np.round([[draw.choice(v, len(v)).mean() for _ in range(4000)] for v in scores.values()], 2)
    ranks = 1 + (means[None] > means[:, None]).sum(axis=1)
    composites = {h: round(float(np.mean(v)) + 1e-9, 2) for h, v in scores.items()}
    for h, r in zip(scores, ranks):
        low, high = got[h].rank_low, got[h].rank_high
        assert 1 <= low <= high <= len(scores)
        assert (r < low).mean() <= 0.09 and (r <= low).mean() >= 0.01 and (r > high).mean() <= 0.09 and (r >= high).mean() >= 0.01
        assert got[h].composite_score == pytest.approx(composites[h])
        assert got[h].composite_rank == 1 + sum(c > composites[h] for c in composites.values())


def test_draws_are_ranked_without_a_row_for_each(spark, capsys):
    facts = spark.createDataFrame([("a", 1), ("b", 2)], "facility_id string, score int").selectExpr("facility_id", "cast(score as decimal(12,4)) score")
    rank_uncertainty(facts, resamples=20).explain()
    assert "Generate" not in capsys.readouterr().out
    assert list(hundredths(np.array([1.005, -1.005, 2.675, 99.994999, 0.0]))) == [101, -101, 268, 9999, 0]
    assert rank_uncertainty(facts.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def hospitals_and_facts(spark):
    """Made-up hospitals, some with missing attributes, and 6,000 facts."""
    rng = random.Random(7)
    hospitals = [(f"h{i}", rng.choice(["TX", "CA"]), rng.choice(["Acute", None]), rng.choice(["Public", "public"]), rng.choice([1, 5, None]))
                 for i in range(40)]
    measures = [("A", "Timely"), ("B", "Timely"), ("C", "Survey"), ("D", None)]
    facts = [(h[0], m[0], float(rng.randint(0, 900))) for h in hospitals for m in measures
             for _ in range(rng.choice([0, 1, 3, 150]))]
    tables = {
        "dim_hospital": spark.createDataFrame(hospitals, "facility_id string, state string, type string, ownership string, overall_rating int"),
        "dim_measure": spark.createDataFrame(measures, "measure_id string, category string"),
        "fact_hospital_measures": spark.createDataFrame(facts, "facility_id string, measure_id string, score double")
        .selectExpr("facility_id", "measure_id", "cast(score as decimal(12,4)) score")}
    of, category = {h[0]: h[1:] for h in hospitals}, dict(measures)
    return tables, [(*of[h], category[m], h, s) for h, m, s in facts]


def check(row, facts):
    scores = sorted(f[-1] for f in facts)
    n, median = len(scores), row.median_score
    assert (row.measure_record_count, row.hospital_count) == (n, len({f[-2] for f in facts}))
    assert row.avg_measure_score == pytest.approx(sum(scores) / n)
    places = [i for i, s in enumerate(scores, 1) if s == median]
    assert places and min(abs(p - n / 2) for p in places) <= 0.02 * n + 1
