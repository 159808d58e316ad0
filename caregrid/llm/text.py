"""Words and per-text statistics as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often
    ``body`` uses it. NULL values reach ``body`` as NULL."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than space and U+0009 to U+000D.
    NULL and blank texts have none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    none = F.array().cast("array<string>")
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(none)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def words_in_repeats(word_array: Column) -> Column:
    """Number of words that lie in a window of five consecutive words
    found at least twice in the same text, every occurrence included.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    pay for the sort that locates the repeats.
    """
    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def positions(p: Column) -> Column:
            last = F.size(p) - 1
            twice = F.filter(
                F.sequence(F.lit(0), last),
                lambda k: (F.get(p, k)["g"] == F.get(p, k - 1)["g"]) | (F.get(p, k)["g"] == F.get(p, k + 1)["g"]))
            return F.sort_array(F.transform(twice, lambda k: F.get(p, k)["i"]))

        # Windows overlap, so each adds only the words past the previous end.
        return F.aggregate(
            let(ordered, positions),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("end"),
                                  (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n")),
            lambda a: a["n"])

    def from_word(a: Column, start: int) -> Column:
        return F.slice(a, F.lit(start + 1), F.greatest(F.size(a) - start, F.lit(0)))

    def joined(a: Column, b: Column, start: int) -> Column:
        """Hashes of ``a`` paired with ``b`` from ``start`` words later on."""
        both = F.size(b) - start
        return F.zip_with(F.slice(a, F.lit(1), both), from_word(b, start), lambda x, y: F.xxhash64(x, y))

    def count(w: Column) -> Column:
        # Windows of two words, then of four, then of five.
        grams = let(joined(w, w, 1), lambda two: let(joined(two, two, 2), lambda four: joined(four, w, 4)))
        return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))

    return F.when(F.size(word_array) > WINDOW, count(word_array)).otherwise(0).cast("long")


def text_stats(text: Column, names: Sequence[str], stop_words: Sequence[str] = ()) -> Column:
    """The named counts over the whole text as one struct of longs. NULL
    counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_symbols`` the characters ``#*$%&|<>``, and ``n_stop_words`` the words
    in ``stop_words``, written small or with a capital first letter.
    """
    text = F.coalesce(text, F.lit(""))
    stops = sorted({*stop_words, *(w.capitalize() for w in stop_words)})

    def stats(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.btrim(s, F.lit(BLANKS))) > 0)
        found = {
            "n_words": lambda: F.size(w),
            "word_chars": lambda: F.length(F.array_join(w, "")),
            "n_symbols": lambda: F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": lambda: let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": lambda: words_in_repeats(w),
            "n_lines": lambda: F.size(lines),
            "n_distinct_words": lambda: F.size(F.array_distinct(w)),
            "n_stop_words": lambda: F.size(F.filter(w, lambda x: x.isin(*stops))),
            "n_upper": lambda: F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": lambda: F.regexp_count(text, F.lit(r"[0-9]")),
            "n_exclaims": lambda: F.regexp_count(text, F.lit(r"!")),
        }
        return F.struct(*[found[name]().cast("long").alias(name) for name in names])

    return let(words(text), stats)
