"""Hospitals that are listed under two ids.

Records are compared where they share a phone number, an address or a postcode
with the start of the name. How much each agreement says is learned from the
records themselves: expectation maximisation splits the compared pairs into
matches and others, and estimates for both how often each field agrees. A shared
name counts little if many different hospitals share names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.session import scratch_path

FIELDS = ("name", "address", "phone", "zip", "city", "type", "ownership")
LEVELS = 4  # missing, different, alike, equal
CROWD = 200  # records that one block compares with each other
ROUNDS = 200


def plain(column: Column | str) -> Column:
    """Letters and digits in lower case. Nothing left counts as missing."""
    text = F.lower(F.regexp_replace(column, r"[^\p{L}\p{N}]+", ""))
    return F.when(text != "", text)


def agreement(a: Column, b: Column) -> Column:
    """0 if either is missing, 1 different, 2 alike (one edit in eight characters
    at most), 3 equal."""
    edits = F.greatest(F.lit(1), F.floor(F.length(a) / 8)).cast("int")
    return (F.when(a.isNull() | b.isNull(), 0).when(a == b, 3)
            .when((F.length(a) > 4) & (F.levenshtein(a, b) <= edits), 2).otherwise(1))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of records that share a block, each pair once: a, b and the
    agreement of each field. A value that more than ``CROWD`` records share is a
    placeholder or a whole town; it only pairs records that also agree on the
    start of their names, city and state."""
    fields = F.struct("facility_id", *[plain(f).alias(f) for f in FIELDS])
    kept = records.select(fields.alias("r"), F.concat_ws("|", F.substring(plain("name"), 1, 2), plain("city"), "state").alias("place"))
    start = F.substring("r.name", 1, 2)
    keys = {"phone": F.col("r.phone"), "address": F.concat("r.address", F.lit("|"), F.coalesce("r.city", F.lit(""))),
            "zip": F.concat("r.zip", F.lit("|"), start)}
    blocks = kept.select("r", "place", F.explode(F.array(*[
        F.when(key.isNotNull(), F.concat(F.lit(f"{name}|"), key)) for name, key in keys.items()])).alias("block")).filter("block IS NOT NULL")
    crowds = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.join(crowds, "block").select("r", F.when(F.col("n") > CROWD, F.concat_ws("|", "block", "place"))
                                                 .otherwise(F.col("block")).alias("block"))
    left, right = blocks.withColumnRenamed("r", "x"), blocks.withColumnRenamed("r", "y")
    levels = [agreement(F.col(f"x.{f}"), F.col(f"y.{f}")).alias(f) for f in FIELDS]
    pairs = left.join(right, "block").filter("x.facility_id < y.facility_id")
    return (pairs.select(F.col("x.facility_id").alias("a"), F.col("y.facility_id").alias("b"), *levels)
            .dropDuplicates(["a", "b"]))


def match_probabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that pairs with each pattern of agreement are matches.
    Missing fields say nothing either way."""
    seen = (patterns[:, :, None] == np.arange(1, LEVELS)).astype(float)  # pattern, field, level
    good = (patterns >= 2).sum(axis=1) / np.maximum(1, (patterns > 0).sum(axis=1))
    match = np.clip(good ** 2, 0.01, 0.99)
    for _ in range(ROUNDS):
        sides = []
        for weight in (match * counts, (1 - match) * counts):
            levels = np.einsum("p,pfl->fl", weight, seen) + 0.1
            sides.append(np.log(weight.sum() + 0.1) + np.einsum("pfl,fl->p", seen, np.log(levels / levels.sum(axis=1, keepdims=True))))
        match = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
    return match


def duplicate_hospitals(records: DataFrame) -> DataFrame:
    """Pairs of ids that are more likely one hospital than two, with that
    probability. Ids play no part in it; the smaller one comes first.

    Only the patterns of agreement and their counts reach the driver, at most
    ``LEVELS`` to the power of the number of fields.
    """
    spark, path = records.sparkSession, scratch_path(records.sparkSession, "record-pairs")
    candidate_pairs(records).write.parquet(path)
    pairs = spark.read.parquet(path)
    found = pairs.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", match_probability double"
    if not found:
        return spark.createDataFrame([], "facility_id string, other_facility_id string, match_probability double")
    patterns = np.array([r[:-1] for r in found])
    chances = match_probabilities(patterns, np.array([r[-1] for r in found], float))
    known = spark.createDataFrame([(*map(int, p), float(c)) for p, c in zip(patterns, chances)], schema)
    return pairs.join(F.broadcast(known), list(FIELDS)).filter("match_probability > 0.5").select(
        F.col("a").alias("facility_id"), F.col("b").alias("other_facility_id"), "match_probability")
