"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.text import text_stats

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "on", "are", "this", "be",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "für", "ein", "eine", "nicht", "auf", "zu",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "est", "que", "qui", "dans", "pour",
    "el", "los", "las", "del", "y", "una", "se", "por", "con", "para", "es", "al",
)


class Rule(NamedTuple):
    """Keeps a text when ``part / whole`` lies in [low, high]; the ratio is 0
    where ``whole`` is 0."""
    name: str
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbol_ratio", "n_symbols", "n_words", 0.0, 0.25),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.04, 0.8),
    Rule("repeated_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.3),
)
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def passes(stats: Column, rule: Rule) -> Column:
    whole = stats[rule.whole]
    ratio = F.when(whole > 0, stats[rule.part] / whole).otherwise(0.0)
    return ratio.between(rule.low, rule.high)


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                  keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: its counts, whether the base rule fails, the names of the
    other rules that fail, and whether it is kept.

    The base rule wants at least 10 words and at most 20% of them in repeated
    five-word windows. A NULL or empty text has no words and fails it. Every
    input row gives one row; repeated rows give equal rows. Only ``keys`` and
    the text are read, so other columns may carry any name.
    """
    needed = dict.fromkeys([*BASE_COLUMNS, *(c for r in rules for c in (r.part, r.whole))])
    measured = docs.select(*[F.col(f"`{k}`") for k in keys],
                           text_stats(F.col(f"`{text}`"), needed, STOP_WORDS).alias("_stats"))
    s = F.col("_stats")
    base_failed = (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])
    failed = F.array_compact(F.array(*[F.when(~passes(s, r), F.lit(r.name)) for r in rules]))
    kept = reduce(lambda a, b: a & b, [passes(s, r) for r in rules], ~base_failed)
    return measured.select(*[f"`{k}`" for k in keys], *[s[c].alias(c) for c in BASE_COLUMNS],
                           base_failed.alias("base_failed"), kept.alias("kept"),
                           failed.alias("failed_rules"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table."""
    return quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
