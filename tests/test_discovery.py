"""Column matching and dependencies against exhaustive search on small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from caregrid.operators.column_matching import best_assignment, match_columns
from caregrid.plans.dependencies import column_dependencies, distinct_cells, least_violations, violations


def test_assignment_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 6))
        m = int(rng.integers(n, 7))
        gain = rng.random((n, m)).round(1)
        chosen = best_assignment(gain)
        assert len(set(chosen)) == n
        most = max(sum(gain[i, p[i]] for i in range(n)) for p in permutations(range(m), n))
        assert gain[range(n), chosen].sum() == pytest.approx(most)


def test_renamed_columns_are_recognised(spark):
    # Made up: numbers that differ in size only, bounds around a score, words and dates.
    rng = random.Random(5)

    def row():
        score = rng.uniform(10, 20)
        return (f"{rng.randrange(10 ** 6):06}", rng.choice(["low", "high", None]), f"{score:.1f}", f"{score * 0.9:.1f}", f"{score * 1.1:.1f}",
                str(rng.randrange(1000, 9000)), f"0{rng.randrange(1, 9)}/01/2023", rng.choice(["NaN", "Infinity", "9" * 400]))

    names = ["id", "band", "score", "lower", "upper", "patients", "start", "odd"]
    known = spark.createDataFrame([row() for _ in range(500)], ", ".join(f"{n} string" for n in names))
    order = rng.sample(range(8), 8)
    new = spark.createDataFrame([tuple(r[i] for i in order) for r in (row() for _ in range(500))], ", ".join(f"c{k} string" for k in range(8)))
    assert match_columns(known, new) == {f"c{k}": names[i] for k, i in enumerate(order)}
    assert sorted(match_columns(known.limit(0), new).values()) == sorted(names)
    with pytest.raises(ValueError, match="8 columns for 2"):
        match_columns(known.select("id", "band"), new)


def plain_dependencies(names, rows):
    rows, found, alone = set(rows), set(), set()
    for size in (1, 2):
        for x in combinations(range(len(names)), size):
            for y in set(range(len(names))) - set(x):
                values, groups = Counter(r[y] for r in rows), defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[y]] += 1
                broken = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if max(values.values()) >= 0.99 * len(rows) or 100 * broken > len(rows) or size == 2 and {(x[0], y), (x[1], y)} & alone:
                    continue
                if size == 1:
                    alone.add((x[0], y))
                found.add((",".join(names[i] for i in x), names[y], len(groups), broken))
    return found


def test_dependencies_equal_trying_all(spark):
    rng = random.Random(9)
    rows = []
    for i in range(900):
        town, kind = rng.randrange(40), rng.choice(["a", "b", None])
        state = town % 7 if rng.random() > 0.005 else 99  # a rule with exceptions
        rows.append((str(i // 2), f"t{town}", f"s{state}", kind, f"{town}{kind}" if town % 9 else None, "same"))
    names = ["id", "town", "state", "kind", "both", "constant"]
    df = spark.createDataFrame(rows + rows[:200], ", ".join(f"{n} string" for n in names))
    want = plain_dependencies(names, rows)
    assert {tuple(r) for r in column_dependencies(df).collect()} == want
    assert any("," in x for x, *_ in want) and any(broken for *_, broken in want)
    assert column_dependencies(df.limit(0)).count() == 0


def test_blocks_rule_out_what_repeats_of_a_varied_column_contradict(spark):
    # Made up: 3 rows per id and day with values of their own; one id has far more rows.
    rows = [(f"i{i}", f"d{i % 5}", f"v{(7 * i + k) % 11}") for i in range(3000) for k in range(3)]
    rows += [("i0", f"d{k % 900}", f"v{k % 11}") for k in range(2000)]
    df = spark.createDataFrame(rows, "id string, day string, value string")
    cells, lead = distinct_cells(df)
    assert lead == "c0" and cells.count() == len(set(rows))
    least = least_violations(cells, [(0, 0, 1), (0, 1, 2), (1, 1, 2)])
    exact = {(r["first"], r["second"], r["target"]): r["violating_rows"] for r in violations(cells, least).collect()}
    assert all(n <= exact[c] for c, n in least.items())
    assert least[0, 1, 2] == exact[0, 1, 2] > len(rows) // 2
