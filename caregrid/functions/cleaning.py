"""Text cleaning: header names, missing-value tokens and white space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in provider files. Matching is exact and
# case-sensitive, and happens before any trimming. The first eight are the
# provider's own placeholders; the rest are the default NA strings of the
# pandas CSV reader that provider files are commonly opened with.
MISSING_TOKENS: tuple[str, ...] = (
    "Not Available",
    "Not Applicable",
    "Not Available ",
    "Not Applicable ",
    "N/A",
    "NA",
    "",
    " ",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NON_ALNUM = re.compile(r"[^0-9a-z]+")

# White space stripped from the ends of ids and names: ASCII space and
# controls (tab, newline, vertical tab, form feed, carriage return, the file,
# group, record and unit separators), next line, no-break space and the
# Unicode space separators. Spark's one-argument trim() removes only ' '.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_header(name: str) -> str:
    """Lower-case a header, turn each non-alphanumeric run into ``_`` and
    strip outer underscores: ``"City/Town"`` -> ``"city_town"``."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def nullify_tokens(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens``, else the cell."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove outer white space (including tabs); inner spacing is kept.
    A character-set trim, much cheaper than a regular expression on long
    names."""
    return F.trim(col, F.lit(WHITESPACE))


def is_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for NULL or a missing token; never NULL itself."""
    return col.isNull() | col.isin(list(tokens))
