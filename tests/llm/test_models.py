"""Trained models on held-out documents, and on odd rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from caregrid.llm.language_id import document_languages, identify_languages
from caregrid.llm.quality_model import RuleModel, document_quality, fit_rules, score_documents, statistics_of, tree_rules
from caregrid.llm.toxicity import score_toxicity


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_quality(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_rules_come_from_tree_paths():
    text = """Tree 0 (weight 1.0):
    If (feature 0 <= 5.5)
     If (feature 0 <= 2.0)
      Predict: 0.0
     Else (feature 0 > 2.0)
      Predict: 1.0
    Else (feature 0 > 5.5)
     Predict: 1.0"""
    assert tree_rules(text) == {(("words", "<=", 5.5),), (("words", "<=", 2.0),), (("words", ">", 5.5),),
                                (("words", "<=", 5.5), ("words", ">", 2.0))}


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_documents(docs, none).collect()] == [0.5] * 3
    good = spark.createDataFrame([(3, 1.0), (2, None)], "doc_id long, label double")
    assert fit_rules(docs, good) == RuleModel(math.log(2), ())
    assert docs.select(statistics_of(F.col("text")).alias("s")).select("s.words").collect()[0][0] == 0


def test_language_on_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(known, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    rows = [(1, None, "en"), (2, "12 34 !?", "en"), (3, "", None)] + [(i, f"the cat {i}", "en") for i in range(4, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert {got[i][0] for i in range(4, 30)} == {"en"}
    unknown = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_toxicity_finds_marked_words(spark):
    # Made up: "zork" and words beginning with "blag" stand for insults.
    rows = [(i, f"plain text number w{i} and more" + {0: " zork", 1: f" blag{chr(97 + i % 20)}x"}.get(i % 4, "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, ""), (402, "blagqqq again")], "doc_id long, text string")
    labels = spark.range(0, 200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("zorks"),
                                        (F.col("id") % 4 < 2).cast("int").alias("rude"))
    got = {r.doc_id: r for r in score_toxicity(docs, labels, ["zorks", "rude"]).collect()}
    assert all(got[i].toxic == (i % 4 < 2) for i in range(400))
    assert all((got[i].p_zorks > 0.5) == (i % 4 == 0) for i in range(400))
    assert (got[400].toxic, got[401].toxic, got[402].toxic) == (False, False, True)
    nothing = score_toxicity(docs, labels.limit(0), ["zorks", "rude"])
    assert nothing.filter("toxic").count() == 0 and nothing.count() == 403


def test_toxicity_of_a_rare_language(spark):
    # Made up: 300 insults "zork..." of a common language, and "mulp" of a rare one.
    def insult(i: int) -> str:
        return "mulp" if i % 50 == 0 else " ".join(f"zork{chr(97 + k % 20)}{chr(97 + k // 20)}" for k in range(i % 10 * 30, i % 10 * 30 + 30))

    rows = [(i, f"plain text w{i} and more " + (insult(i // 2) if i % 2 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (800, "only mulp here")], "doc_id long, text string")
    labels = spark.range(0, 800).select(F.col("id").alias("doc_id"), (F.col("id") % 2 == 0).cast("int").alias("rude"))
    got = {r.doc_id: r.toxic for r in score_toxicity(docs, labels, ["rude"]).collect()}
    assert got == {i: i % 2 == 0 for i in range(801)}
