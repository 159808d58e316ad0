"""Shrinkage, trend breaks and correlations against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregrid.plans.reliability import break_points, measure_correlations, reliability_adjusted_scores, trend_breaks


def facts(spark, rows):
    df = spark.createDataFrame(rows, "facility_id string, measure_id string, start_date date, score double")
    return df.withColumn("score", F.col("score").cast("decimal(12,4)"))


def test_shrinkage_equals_the_formulas(spark):
    rng, day = random.Random(2), dt.date(2023, 1, 1)
    rows = [(f"h{h}", "M", day, round(50 + 5 * (h % 4) + rng.gauss(0, 6), 4)) for h in range(12) for _ in range(h % 5 + 1)]
    rows += [("h1", "ONE", day, 5.0), ("h1", "ONE", day, 6.0), ("h1", "SAME", day, 5.0), ("h2", "SAME", day, 5.0), ("h2", "SAME", day, 5.0),
             ("h1", "SINGLE", day, 1.0), ("h2", "SINGLE", day, 9.0)]
    got = {(r.measure_id, r.facility_id): r for r in reliability_adjusted_scores(facts(spark, rows)).collect()}
    by = {}
    for h, m, _, s in rows:
        if m == "M":
            by.setdefault(h, []).append(s)
    n, x = np.array([len(v) for v in by.values()]), np.array([np.mean(v) for v in by.values()])
    total, k, m = n.sum(), len(n), np.mean([s for v in by.values() for s in v])
    within = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in by.values()) / (total - k)
    between = max(0, ((n * (x - m) ** 2).sum() - (k - 1) * within) / (total - (n ** 2).sum() / total))
    assert between > 0
    for h, size, mean in zip(by, n, x):
        r, reliability = got["M", h], between / (between + within / size)
        assert (r.fact_count, r.hospital_mean, r.reliability, r.adjusted_mean) == (
            size, pytest.approx(mean), pytest.approx(reliability), pytest.approx(m + reliability * (mean - m)))
    assert all(r.reliability is None and r.adjusted_mean is None for (m, _), r in got.items() if m != "M")


def cuts_by_trying_all(x):
    n = len(x)
    if n < 6 or len(set(x)) == 1:
        return []
    v, found = np.mean(np.diff(x) ** 2) / 2, []
    for b in range(n // 3):
        for cuts in combinations(range(3, n - 2), b):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= 3:
                found.append((sum(((x[s:e] - np.mean(x[s:e])) ** 2).sum() for s, e in zip(edges, edges[1:])) + 3 * v * b * math.log(n), b, cuts))
    least = min(f[0] for f in found)
    return list(min(f[1:] for f in found if f[0] <= least + 1e-9 * max(1, least))[1])


def test_breaks_equal_trying_all_cuts(spark):
    rng, broken = np.random.default_rng(3), 0
    for i in range(300):
        n = int(rng.integers(3, 14))
        x = np.round(rng.normal(0, 1, n) + 6 * (np.arange(n) >= n // 2) * (i % 2), i % 3)
        assert break_points(x) == break_points(7 * x) == cuts_by_trying_all(x), x
        broken += bool(break_points(x))
    assert broken > 50

    level = [1, 2, 1, 2, 11, 12, 11, 12]
    rows = [("h", "M", dt.date(2015 + i, 1, 1), float(s + d)) for i, s in enumerate(level) for d in (-1, 1)]
    rows += [("h", "FLAT", dt.date(2015 + i, 1, 1), 3.0) for i in range(8)]
    assert [tuple(r) for r in trend_breaks(facts(spark, rows)).collect()] == [("h", "M", dt.date(2019, 1, 1), 1.5, 11.5, 10.0)]


def test_correlations_equal_numpy(spark):
    rng, day = np.random.default_rng(4), dt.date(2023, 1, 1)
    values = {(h, m): float(np.round(rng.normal(h if m != "C" else -h, 3), 4)) for h in range(8) for m in "ABC" if (h + ord(m)) % 5}
    values |= {(h, "D"): 2.0 for h in range(8)} | {(h, "E"): 1.0 * h for h in range(2)}
    rows = [(f"h{h}", m, day, s + d) for (h, m), s in values.items() for d in (-1.0, 1.0)]
    got = {(r.measure_id, r.other_measure_id): (r.hospital_count, r.correlation) for r in measure_correlations(facts(spark, rows)).collect()}
    want = {}
    for a, b in combinations("ABCDE", 2):
        both = [h for h in range(8) if (h, a) in values and (h, b) in values]
        if len(both) >= 3:
            x, y = ([values[h, m] for h in both] for m in (a, b))
            want[a, b] = len(both), None if "D" in (a, b) else pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got == want
