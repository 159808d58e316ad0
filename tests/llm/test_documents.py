"""Corpus operators against plain Python versions, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caregrid.llm.decontaminate import contamination, without_benchmark
from caregrid.llm.jaccard_join import one_per_class, runs_needed, similar_texts
from caregrid.llm.mixing import copies_to_take, mix_documents, mixed_sizes
from caregrid.llm.quality_rules import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, slot int, words string"


def made_up_text(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("ab cde fgh ij klmno pq rst".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up: plain texts, exact and near copies, one very long text, shared
    passages, blanks and NULL."""
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n\t ", "one", "one", "two words", "é ü x"]
    base = made_up_text(rng, 60)
    passage = made_up_text(rng, 14)
    for i in range(30):
        near = list(base)
        for _ in range(i % 4):
            near[rng.randrange(60)] = "changed"
        out.append(" ".join(near))
        out.append(" ".join(made_up_text(rng, rng.randrange(1, 80)) + passage * (i % 5 == 0)))
        out.append("line one\nline two\n" * (i % 3) + " ".join(made_up_text(rng, 12)))
    return out + [" ".join(made_up_text(rng, 30_000)), " ".join(passage).upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, None, f"s{i % 4}" if i % 9 else None, 1, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def windows(words, width):
    return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]


def test_counts_and_base_rule(docs, texts):
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        places = defaultdict(list)
        for at, w in enumerate(windows(words, 5)):
            places[w].append(at)
        repeated = {a + k for at in places.values() if len(at) > 1 for a in at for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_join_finds_every_link(docs, texts):
    sets = {i: frozenset(windows(w, min(5, len(w)))) for i, t in enumerate(texts) if (w := WORD.findall(t or ""))}
    distinct = {s: min(i for i in sets if sets[i] == s) for s in sets.values()}
    linked = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}

    def reach(start):
        seen, new = {start}, [start]
        while new:
            new = [o for s in new for o in linked[s] if o not in seen and not seen.add(o)]
        return min(distinct[s] for s in seen)

    got = {r.doc_id: (r.class_id, r.copy_id, r.n_links) for r in similar_texts(docs).collect()}
    want = {i: (reach(s), distinct[s], len(linked[s])) for i, s in sets.items()}
    assert got == {i: want.get(i, (i, i, 0)) for i in range(len(texts))}

    kept = one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (c, _, _) in got.items() if c == i}


def test_one_row_of_each_class_stays(spark):
    # Made up: repeated rows, ids shared by different texts, and missing ids.
    base = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(base), " ".join([*base[:-1], "end"]), " ".join(f"x{i}" for i in range(60))
    big = 2 ** 60 + 1
    rows = [*[(big, text)] * 5, (big, near), (big, other), (big + 1, other), (None, near), *[(None, "no id here")] * 3,
            (7, ""), (7, " "), (7, None), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, place int")
    kept = [(r.doc_id, r.text) for r in one_per_class(docs).collect()]
    assert len(kept) == 6 and sum(k in ((big, text), (big, near)) for k in kept) == 1
    assert Counter(k for k in kept if k[1] and k[1].strip()) - Counter([(big, text), (big, near)]) == Counter([(big, other), (None, "no id here")])
    assert Counter(d for d, t in kept if not (t or "").strip()) == {7: 1, None: 2}


def test_near_copies_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text), (None, text + " end"), (None, text + " end"), (None, "alone")], "doc_id long, text string")
    got = Counter(tuple(r) for r in similar_texts(docs).collect())
    assert got == {(5, 5, 5, 1): 1, (None, 5, None, 1): 2, (None, None, None, 0): 1}


def test_more_recall_needs_more_runs():
    assert runs_needed(0.9) < runs_needed(0.99) < runs_needed(0.999)


def test_runs_reach_the_recall_with_shared_signatures():
    # Pairs at the threshold: how many of 64 values agree, then four steps in each run.
    rng, runs = np.random.default_rng(4), runs_needed(0.999)
    agree = rng.binomial(64, 0.8, 1_000_000)
    meets = np.ones(65)
    for _ in range(4):
        meets = 1 - (1 - meets / (0.8 * 64)) ** np.arange(65)
    assert ((1 - meets[agree]) ** runs).mean() < 0.001


def test_contamination_matches_every_window(spark, docs, texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = [(7, texts[-1]), (11, "Two, WORDS!"), (12, None), (13, "..."), (13, "one"), (20, texts[8]), (20, texts[8])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got, copied = {r.doc_id: r for r in contamination(docs, bench).collect()}, {}
    for i, text in enumerate(texts):
        own, hit, found = words.findall(lower(text)), set(), set()
        copied[i] = False
        for item, t in items:
            w = words.findall(lower(t))
            wanted, covered = set(windows(w, min(10, len(w)))) if w else set(), set()
            for at, window in enumerate(windows(own, min(10, len(w)))) if w else ():
                if window in wanted:
                    covered |= {at + k for k in range(len(window))}
                    found.add(str(item))
            hit |= covered
            copied[i] |= bool(covered) and (len(w) >= 10 or 2 * len(covered) >= len(own))
        spans = {k for s in got[i].spans for k in range(s["first"], s["last"] + 1)}
        assert (got[i].n_words, spans, got[i]["items"]) == (len(own), hit, sorted(found))
    left = {r.doc_id for r in without_benchmark(docs, bench).collect()}
    assert left == {i for i in got if not copied[i]}
    # Documents that only mention a short item stay, though they are reported.
    assert any(got[i].spans for i in left) and any(copied.values())


def test_contamination_without_an_id(spark):
    passage, big = " ".join(f"w{i}" for i in range(12)), 2 ** 60 + 1
    rows = [(None, f"so {passage}"), (None, "clean"), (big, passage), (big, "clean too"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id int, text string")
    got = Counter((r.doc_id, r.n_words, len(r.spans)) for r in contamination(docs, bench).collect())
    assert got == Counter([(None, 13, 1), (None, 1, 0), (big, 12, 1), (big, 2, 0), (None, 0, 0)])
    assert Counter(tuple(r) for r in without_benchmark(docs, bench).collect()) == Counter([rows[1], rows[3], rows[4]])


def test_passage_common_to_all_items(spark):
    # Made up: every item and every document hold the same twelve words; one
    # column has a name that the filter uses inside.
    passage = " ".join(f"w{i}" for i in range(12))
    bench = spark.createDataFrame([(i, f"i{i} {passage} j{i}") for i in range(200)], "item_id int, text string")
    docs = spark.createDataFrame([(i, f"{passage} d{i}" if i % 2 else f"d{i}", 0) for i in range(100)], "doc_id long, text string, hit_row int")
    got = {r.doc_id: r for r in contamination(docs, bench).collect()}
    everything = sorted(str(i) for i in range(200))
    assert all(got[i]["items"] == (everything if i % 2 else []) for i in range(100))
    assert all([tuple(s) for s in got[i].spans] == [(0, 11)] * (i % 2) for i in range(100))
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == set(range(0, 100, 2))


def test_mix_meets_its_targets(spark, docs, texts):
    rng = random.Random(3)
    rows = [(i, " ".join(made_up_text(rng, rng.randrange(5, 40))), f"s{i % 4 + (i % 3 == 0)}") for i in range(3000)]
    mixed = mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixed.collect()
    taken, target, source = Counter(), {}, {i: s for i, _, s in rows}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1e-3
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)
    assert sorted(mixed.collect()) == sorted(got)
    # Odd rows: repeated ones get equal decisions, and blanks a size of 0.
    twice = docs.unionByName(docs)
    odd = mixed_sizes(twice).collect()
    assert len(odd) == 2 * len(texts) and len({tuple(r) for r in odd}) <= len(texts)
    copies = Counter(r.doc_id for r in mix_documents(docs).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in mixed_sizes(docs).collect())


def test_mix_misses_by_one_text_at_most(spark):
    rng = random.Random(8)
    rows = [(i, f"s{i % 5}", rng.choice([3, 40, 300, 900])) for i in range(1000)]
    rows += [(-1, "s0", 50)] * 60  # one document, delivered many times
    taken, target = Counter(), {}
    copies = {r.doc_id: r for r in copies_to_take(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()}
    for i, source, size in rows:
        taken[source] += copies[i].copies * size
        target[source] = copies[i].target
    assert all(abs(taken[s] - target[s]) <= 3000 if s == "s0" else abs(taken[s] - target[s]) <= 900 for s in target)


def test_mix_takes_whole_copies_once(spark):
    # Rounding leaves the mean number of copies just below one.
    sized = spark.createDataFrame([(i, f"s{i % 2}", i // 2 % 7 + 1) for i in range(1400)], "doc_id long, source string, size long")
    assert {r.copies for r in copies_to_take(sized, weights=(0.7,)).collect()} == {1}


def test_empty_tables(spark, docs):
    none, bench = docs.limit(0), spark.createDataFrame([], "item_id int, text string")
    assert quality_rules(none).count() == 0
    assert similar_texts(none).count() == 0
    assert mixed_sizes(none).count() == 0
    assert contamination(none, bench).count() == 0
    assert contamination(docs, bench).filter("size(spans) > 0").count() == 0


@pytest.mark.parametrize("small, block", [(8, 4), (16, 1024)])
def test_large_buckets_are_split_and_compared_in_blocks(docs, monkeypatch, small, block):
    whole = Counter(map(tuple, similar_texts(docs).collect()))
    monkeypatch.setattr("caregrid.llm.jaccard_join.SMALL", small)
    monkeypatch.setattr("caregrid.llm.jaccard_join.BLOCK", block)
    assert Counter(map(tuple, similar_texts(docs).collect())) == whole
