"""Chat formatting, URL rules and sharding."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caregrid.llm.chat_format import fold_events, format_digests, formatted_text, loss_text, read_turns, render
from caregrid.llm.sharding import assign_shards, fill_slots
from caregrid.llm.url_rules import covering, judge_urls

# Made-up events: a streamed answer, an edit, a new answer, and texts full of
# control strings.
EVENTS = [
    (1, "a", 1, "message", "user", "Hi <|end|> \\<|text|>"),
    (1, "b", 2, "message", "assistant", "Hel"), (1, "b", 3, "delta", None, "lo"), (1, "b", 4, "delta", None, " there"),
    (1, "a", 5, "edit", None, "Hello \\| <\\|start|> <"),
    (1, "b", 6, "regenerate", None, "ignored"), (1, "b", 7, "delta", None, "Good "), (1, "b", 8, "delta", None, "day\\"),
    (1, "c", 9, "message", "assistant", None),
    (2, None, None, None, None, None),
]


def test_events_fold_and_read_back(spark):
    events = spark.createDataFrame(EVENTS, "conv_id long, message string, seq int, kind string, role string, text string")
    out = render(fold_events(events.orderBy(F.rand(3))))
    got = {r.conv_id: r for r in out.select("conv_id", read_turns(formatted_text(F.col("pieces"))).alias("turns"),
                                            loss_text(F.col("pieces")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello \\| <\\|start|> <"), ("assistant", "Good day\\"), ("assistant", "")]
    assert got[1].loss == "Good day\\"
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_repeated_turns_stay(spark):
    rows = [(5, 0, "user", "a"), (5, 0, "user", "a"), (5, 1, "assistant", "b")]
    [row] = format_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row.n_turns, row.loss_chars) == (3, 1)


RULES = [("org", "/", "allow"), ("ex.org", "/a", "block"), ("ex.org", "/a/b", "allow"), ("ex.org", "/a/b/c", "block"),
         ("www.ex.org", "/a/", "block"), ("net", "", "block"), (None, "/", "block")]


def test_longest_rule_wins(spark):
    hosts = ["ex.org", "WWW.ex.org", "nex.org", "org", "a.b.c.net", "com", "", "x" + ".y" * 400]
    paths = ["", "/", "/a", "/ab", "/a/", "/a/b", "/a/b/c/d", "/a/b?x=/c", "/b#/a", "/\U0010ffff"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "no address", "://"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)] + [(0, urls[0], 1)], "page_id long, url string, depth int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules, "none").collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "none"))
        assert (r.rule, r.verdict) == (rule, verdict), r
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_intervals_stay_open_across_ranges(spark):
    # Many ranges, and half of all points have one key.
    rng = random.Random(2)
    keys = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 6))) for _ in range(30)})
    points = [(i, "abba" if i % 2 else "".join(rng.choice("abc") for _ in range(rng.randrange(8)))) for i in range(2000)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        rows = covering(spark.createDataFrame(points, "id long, key string"),
                        spark.createDataFrame([(k, k) for k in keys], "key string, value string")).collect()
    finally:
        spark.conf.set(name, "true")
    assert {r.id: r.stack or [] for r in rows} == {i: [k for k in sorted(keys, key=len) if p.startswith(k)] for i, p in points}


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    before, after = fill_slots(names, 10007), fill_slots(names[:-1], 10007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    kept = [(a, b) for a, b in zip(before, after) if a != 9]
    assert sum(a == b for a, b in kept) > 0.85 * len(kept)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"), F.lit("old").alias("shard"))
    out = assign_shards(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))), names, slots=10007)
    assert out.columns == docs.columns and out.count() == 20_001
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1.15 * min(sizes)
    with pytest.raises(ValueError):
        fill_slots(names, 10006)
