"""Report arithmetic: exact means, report rounding and benchmark labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column) -> Column:
    """Mean of a decimal column as a double, from its exact decimal sum.

    Summing decimals is exact, so the result does not depend on how rows are
    split across tasks (a double ``avg`` can differ in the last bit between
    runs with different partitioning), and dividing them keeps equal means
    equal. NULLs are ignored; an empty group gives NULL.
    """
    return F.try_divide(F.sum(col), F.count(col)).cast("double")


def varies(col: Column | str) -> Column:
    """Aggregate: whether a group holds two different values. A variance in
    doubles can be above 0 for equal ones."""
    return F.coalesce(F.min(col) < F.max(col), F.lit(False))


def round2(col: Column) -> Column:
    """Report rounding: to 10 decimals, then to 2, half away from zero.

    Going through a decimal makes ``1.005`` round to ``1.01`` whatever its
    binary representation, so results agree with SQL engines that round
    decimals.
    """
    return F.round(col.cast("decimal(28,10)"), 2).cast("double")


def benchmark_flag(difference: Column) -> Column:
    """``Above``, ``At`` or ``Below`` by the sign of the rounded difference;
    NULL when the difference is NULL."""
    r = round2(difference)
    return (
        F.when(r > 0, F.lit("Above"))
        .when(r < 0, F.lit("Below"))
        .when(r == 0, F.lit("At"))
    )
