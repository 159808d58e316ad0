"""Lenient typed parsing of provider text under ANSI Spark.

Every parser returns NULL for text it cannot read instead of failing the job,
using ``try_cast`` / ``try_to_date`` so one bad cell never aborts a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregrid.functions.cleaning import strip_ws

# First signed number in a text: optional sign, then digits with an optional
# fraction, or a point and digits.
SCORE_NUMBER = r"[-+]?\d*\.?\d+"

# A whole cell that reads as a plain or scientific number.
NUMERIC_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"

# Most whole numbers: digits only, few enough for an int.
PLAIN_DIGITS = r"^[0-9]{1,9}\z"

# Period bounds arrive as month/day/year (padded or not) or ISO dates.
DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")

SCORE_TYPE = "decimal(12,4)"


def parse_score(col: Column, dtype: str = SCORE_TYPE) -> Column:
    """Drop every ``%`` and read the first number in the text.

    ``'91%'`` -> 91, ``'168 minutes'`` -> 168, ``'1,042'`` -> 1,
    ``'OP-18'`` -> -18, ``'high'`` -> NULL. Values that do not fit ``dtype``
    (more than eight integer digits for the default) become NULL.
    """
    number = F.regexp_substr(F.replace(col, F.lit("%"), F.lit("")), F.lit(SCORE_NUMBER))
    return number.try_cast(dtype)


def parse_whole_int(col: Column) -> Column:
    """Whole numbers as ``int``: ``'12'``, ``' 12.0 '``, ``'1e3'``; else NULL.

    Thousands separators (``'1,234'``), fractions (``'12.5'``) and words give
    NULL. The regular expression guard keeps Spark from accepting suffixed
    literals such as ``'12d'``. Plain digits, the usual case, are cast at once:
    the other way takes several passes over the text.
    """
    text = strip_ws(col)
    as_double = F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    as_int = as_double.try_cast("int")
    return (F.when(col.rlike(PLAIN_DIGITS), col.try_cast("int"))
            .when(as_int.cast("double") == as_double, as_int))


def parse_flag(col: Column) -> Column:
    """``yes``/``true`` -> true, ``no``/``false`` -> false, else NULL
    (after trimming and lower-casing). ``'Y'`` and ``'1'`` are NULL."""
    text = F.lower(strip_ws(col))
    return (
        F.when(text.isin("yes", "true"), F.lit(True))
        .when(text.isin("no", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First format that yields a real calendar date, else NULL.

    Each format is only tried on text that has its separator, so a value is
    not run through parsers that cannot match it.
    """
    attempts = []
    for fmt in formats:
        sep = "/" if "/" in fmt else "-" if "-" in fmt else None
        parsed = F.try_to_date(col, fmt)
        attempts.append(F.when(col.contains(sep), parsed) if sep else parsed)
    return F.coalesce(*attempts)


def date_key(col: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date column."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
