"""What hospitals' results say beyond chance: means adjusted for how little they
rest on, lasting shifts in a series, and measures that move together."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.numeric import varies
from caregrid.plans.build import build_for

SHORTEST = 3  # points between two breaks
PENALTY = 3.0


def reliability_adjusted_scores(facts: DataFrame) -> DataFrame:
    """Each hospital's mean score per measure, pulled towards the mean of all
    results by how unreliable it is (empirical Bayes shrinkage).

    The spread between hospitals beyond what chance explains (B) and the spread
    within them (W) are estimated per measure by the method of moments. A mean
    of n results has the reliability B / (B + W / n). It is NULL where the two
    can't be told apart: one hospital, one result each, or equal scores.
    """
    score, n = F.col("score").cast("double"), F.col("fact_count")
    means = facts.groupBy("measure_id", "facility_id").agg(
        F.count("score").alias("fact_count"), (F.sum("score").cast("double") / F.count("score")).alias("hospital_mean"),
        (F.var_pop(score) * F.count("score")).alias("within"))
    national = facts.groupBy("measure_id").agg((F.sum("score").cast("double") / F.count("score")).alias("m"), varies("score").alias("varied"))
    per_measure = means.join(national, "measure_id").groupBy("measure_id", "m", "varied").agg(
        F.sum(n).alias("N"), F.count(F.lit(1)).alias("K"), F.sum("within").alias("within"),
        F.sum(n * (F.col("hospital_mean") - F.col("m")) ** 2).alias("apart"), F.sum(n * n).alias("squares"))
    told = F.col("varied") & (F.col("K") > 1) & (F.col("N") > F.col("K"))
    per_measure = (per_measure.withColumn("W", F.when(told, F.try_divide("within", F.col("N") - F.col("K"))))
                   .withColumn("B", F.when(told, F.greatest(F.lit(0.0), F.try_divide(
                       F.col("apart") - (F.col("K") - 1) * F.col("W"), F.col("N") - F.col("squares") / F.col("N")))))
                   .select("measure_id", "m", "W", "B"))
    adjusted = means.drop("within").join(per_measure, "measure_id").withColumn(
        "reliability", F.try_divide("B", F.col("B") + F.col("W") / n))
    return adjusted.select("measure_id", "facility_id", "fact_count", "hospital_mean", "reliability",
                           (F.col("m") + F.col("reliability") * (F.col("hospital_mean") - F.col("m"))).alias("adjusted_mean"))


def break_points(values: Sequence[float]) -> list[int]:
    """Where a series is best cut into levels: the squared distances from each
    stretch's mean, plus a price for each break, are least. Of equally good cuts
    the one with fewest breaks, then with the earliest."""
    x, n = np.asarray(values, float), len(values)
    if n < 2 * SHORTEST or (x == x[0]).all():
        return []
    x = x - x.mean()
    price = PENALTY * ((x[1:] - x[:-1]) ** 2).mean() / 2 * math.log(n)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    apart = lambda a, b: max(0.0, squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a))
    equal = 1e-9 * (squares[-1] + price)
    best = {0: (-price, [])}
    for end in range(SHORTEST, n + 1):
        for start in [s for s in best if end - s >= SHORTEST]:
            cost, breaks = best[start][0] + price + apart(start, end), best[start][1] + [start] * (start > 0)
            old = best.get(end)
            if old is None or cost < old[0] - equal or cost <= old[0] + equal and (len(breaks), breaks) < (len(old[1]), old[1]):
                best[end] = cost, breaks
    return best[n][1]


def trend_breaks(facts: DataFrame) -> DataFrame:
    """The dates from which a hospital's results on a measure keep to a new
    level, with the mean before and after. A series has one point a start date,
    so its length is bounded by the calendar."""
    def cut(series: pd.Series) -> pd.Series:
        return pd.Series([break_points([p["score"] for p in points]) for points in series])

    points = facts.groupBy("facility_id", "measure_id", "start_date").agg(
        (F.sum("score").cast("double") / F.count("score")).alias("score"))
    series = (points.groupBy("facility_id", "measure_id").agg(F.sort_array(F.collect_list(F.struct("start_date", "score"))).alias("points"))
              .filter(F.size("points") >= 2 * SHORTEST))
    stops = F.concat(F.array(F.lit(0)), "breaks", F.array(F.size("points")))
    cuts = series.withColumn("breaks", F.pandas_udf(cut, "array<int>")("points")).withColumn("stops", stops)

    def mean(start, end):
        part = F.slice("points", start + 1, end - start)
        return F.aggregate(part, F.lit(0.0), lambda a, p: a + p["score"]) / (end - start)

    at = lambda i: F.get("stops", F.col("place") + i)
    return (cuts.select("*", F.posexplode("breaks").alias("place", "first"))
            .select("facility_id", "measure_id", F.get("points", F.col("first"))["start_date"].alias("break_date"),
                    mean(at(0), at(1)).alias("mean_before"), mean(at(1), at(2)).alias("mean_after"))
            .withColumn("shift", F.col("mean_after") - F.col("mean_before")))


def measure_correlations(facts: DataFrame, fewest: int = 3) -> DataFrame:
    """The correlation of hospitals' mean scores for each two measures that at
    least ``fewest`` hospitals report both. NULL where either doesn't vary. Each
    hospital adds a pair of values for every two measures it reports, so rows
    grow with the number of hospitals."""
    means = facts.groupBy("facility_id", "measure_id").agg((F.sum("score").cast("double") / F.count("score")).alias("x"))
    both = means.groupBy("facility_id").agg(F.sort_array(F.collect_list(F.struct("measure_id", "x"))).alias("m"))
    pairs = (both.select("m", F.posexplode("m").alias("place", "a")).select("a", F.explode(F.slice("m", F.col("place") + 2, F.size("m"))).alias("b"))
             .select(F.col("a.measure_id").alias("measure_id"), F.col("b.measure_id").alias("other_measure_id"),
                     F.col("a.x").alias("x"), F.col("b.x").alias("y")))
    spread = lambda c: F.max(c) - F.min(c)
    together = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = F.when((spread("x") > 1e-9) & (spread("y") > 1e-9), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together)))
    return (pairs.groupBy("measure_id", "other_measure_id").agg(F.count(F.lit(1)).alias("hospital_count"), found.alias("correlation"))
            .filter(F.col("hospital_count") >= fewest))


def reliability_adjusted_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reliability_adjusted_scores(build_for(spark, source_dir).fact_hospital_measures())


def trend_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trend_breaks(build_for(spark, source_dir).fact_hospital_measures())


def measure_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return measure_correlations(build_for(spark, source_dir).fact_hospital_measures())
