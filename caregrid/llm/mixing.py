"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times. The
whole part of that number is certain. The fractions are rounded in pairs: two
documents pass words to each other at random until one of them has 0 or 1 and the
other carries the rest on. Groups of documents do this side by side, and what each
leaves over meets in the next level of a tree, until one document per source is
left. No step changes the expected number of words, so only the rounding of that
last document moves a source off its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.llm.text import word_count
from caregrid.session import scratch_path

GROUP = 128
WEIGHTS = (5.0, 2.0, 1.0)
EPS = 1e-9


def draw(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Target size per source: source, source_size, target.

    ``sizes`` has one row per source. Sources in code point order, NULL last,
    take ``weights`` in turn and share the total by weight. None gets more
    than ``most`` times its size; what is over goes to the others by weight
    until all fit. This table has a row per source, not per document, so one
    task orders it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.lit(list(weights)), (turn + 1).cast("int")))
    # The sources that hit their limit are the first by limit per weight.
    limit = most * F.col("source_size")
    first = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = first.rowsBetween(Window.unboundedPreceding, -1), first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = (weighed.withColumn("level", level)
              .withColumn("share", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)))
    return shared.select("source", "source_size", F.least(
        limit, F.coalesce(F.col("share") * F.col("weight"), limit)).alias("target"))


def settle(units: Column, seed: Column) -> Column:
    """Round the ``p`` of all units but one. Returns the units with their
    final ``p`` (0 or 1) as ``done`` and the one that carries the rest as ``rest``."""
    def meet(state: Column, new: Column) -> Column:
        old = state["rest"]
        a, b, p, q = old["words"], new["words"], old["p"], new["p"]
        # Words that can move to the old unit until it is full or the new one
        # empty, and back. The odds keep the expected value of both.
        up, down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
        rises = draw(old["id"], new["id"], seed) * (up + down) < down
        old_settled = F.when(rises, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
        moved = F.when(rises, up).otherwise(-down)
        left = F.when(old_settled, q - moved / b).otherwise(p + moved / a)
        settled = F.when(rises == old_settled, 1.0).otherwise(0.0)
        carrier, other = F.when(old_settled, new).otherwise(old), F.when(old_settled, old).otherwise(new)
        # The other unit is settled. A carrier with 0 or 1 left changes nothing later on.
        return F.struct(F.concat(state["done"], F.array(other.withField("p", settled))).alias("done"),
                        carrier.withField("p", F.greatest(F.lit(0.0), F.least(F.lit(1.0), left))).alias("rest"))

    none = F.filter(units, lambda _: F.lit(False))
    return F.aggregate(F.slice(units, F.lit(2), F.greatest(F.size(units) - 1, F.lit(0))),
                       F.struct(none.alias("done"), units[0].alias("rest")), meet)


def copies_to_take(sized: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Copies to take of each distinct (doc_id, source, size), with source_size
    and target. Equal rows share one decision and take part as one unit."""
    spark = sized.sparkSession
    root = scratch_path(spark, "mix")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    # Strata of similar sizes, the largest first, cut into groups by hash.
    stratum = -F.floor(4 * F.log2(F.col("size") * F.col("rows") + 1.0)).cast("int")
    docs = written(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("stratum", stratum), "documents")
    strata = written(docs.groupBy("source", "stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), F.count(F.lit(1)).alias("n")), "strata")
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    plan = written(
        strata.withColumn("groups", F.ceil(F.col("n") / GROUP))
        .withColumn("offset", F.coalesce(F.sum("groups").over(before), F.lit(0)))
        .withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s", "n", "words")
        .withColumn("mean", F.when(F.col("source_size") > 0, F.least(
            F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("mean") + EPS)), "plan")
    most_groups = plan.agg(F.max(F.col("offset") + F.col("groups"))).first()[0] or 0

    p = plan.withColumnsRenamed({"source": "s", "stratum": "t"})
    words = F.greatest(F.col("size") * F.col("rows"), F.lit(1)).cast("double")
    unit = F.struct(words.alias("words"), "size", F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"), F.col("doc_id").alias("id"),
                    F.greatest(F.col("mean") - F.col("whole"), F.lit(0.0)).alias("p"))
    units = (docs.join(p, F.col("source").eqNullSafe(F.col("s")) & (F.col("stratum") == F.col("t")))
             .select("source", (F.col("offset") + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("groups"))).alias("group"),
                     unit.alias("unit")))
    done, level = [], 0
    while True:
        grouped = (units.groupBy("source", "group")
                   .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
                   .select("source", "group", settle(F.col("units"), F.lit(seed + level)).alias("out")))
        settled = written(grouped.select("source", "group", "out.*"), f"level-{level}")
        done.append(settled.select("source", F.explode("done").alias("unit")))
        rest = settled.select("source", "group", F.col("rest").alias("unit"))
        if most_groups <= 1:
            break
        most_groups, level = -(-most_groups // GROUP), level + 1
        units = rest.withColumn("group", F.floor(F.col("group") / GROUP))
    last = F.when(draw(F.col("unit.id"), F.lit(seed)) < F.col("unit.p") - EPS, 1.0).otherwise(0.0)
    rounded = rest.select("source", F.col("unit").withField("p", last).alias("unit"))
    for part in done:
        rounded = rounded.unionByName(part)

    t = plan.select(F.col("source").alias("s"), "source_size", "target", "whole").distinct()
    return (rounded.join(t, F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("unit.id").alias("doc_id"), "source", F.col("unit.size").alias("size"), "source_size", "target",
                    (F.col("whole") + F.when(F.col("unit.p") > 0.5, 1).otherwise(0)).cast("long").alias("copies")))


def joined_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, source, size) and the decision for each row."""
    c = copies.withColumnsRenamed({"doc_id": "_id", "source": "_source", "size": "_size"})
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("size") == F.col("_size")))
    return docs.join(c, same).drop("_id", "_source", "_size")


def mixed_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document its size in words, its source's size and target, and the
    words the mix takes of it (size times copies).

    Reads doc_id, source and text. NULL texts have size 0; NULL is a source of
    its own. Every row gives one row, and repeated rows equal ones. A source
    without words has target 0. The same input and ``seed`` give the same mix.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    path = scratch_path(docs.sparkSession, "mix-sizes")
    sized.write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    return joined_copies(sized, copies_to_take(sized, seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    copies = copies_to_take(sized.select("doc_id", "source", "size"), seed).filter("copies > 0")
    taken = joined_copies(sized, copies.select("doc_id", "source", "size", "copies"))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table with weights 5, 2, 1 in turn."""
    return mixed_sizes(spark.read.parquet(f"{source_dir}/documents.parquet"))
