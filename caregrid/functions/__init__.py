"""Column-level building blocks: cleaning, parsing, rounding and flags.

Everything here returns a ``pyspark.sql.Column`` built from native Spark
expressions, so it stays inside whole-stage code generation and never needs a
Python UDF.
"""

from caregrid.functions.cleaning import (
    MISSING_TOKENS,
    normalize_header,
    nullify_tokens,
    strip_ws,
)
from caregrid.functions.parsing import (
    parse_date,
    parse_flag,
    parse_score,
    parse_whole_int,
    date_key,
)
from caregrid.functions.numeric import benchmark_flag, exact_mean, round2

__all__ = [
    "MISSING_TOKENS",
    "normalize_header",
    "nullify_tokens",
    "strip_ws",
    "parse_date",
    "parse_flag",
    "parse_score",
    "parse_whole_int",
    "date_key",
    "benchmark_flag",
    "exact_mean",
    "round2",
]
