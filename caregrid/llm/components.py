"""Connected components of an edge list by repeated local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (columns a and b).

    In each round every node joins the neighbour with the smallest random
    number, and the edges between the joined nodes remain. That leaves a
    fraction of the nodes, so rounds grow with the logarithm of the graph.
    Each round is written to the shared folder; nothing reaches the driver.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    edges = written(edges.select("a", "b"), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not edges.isEmpty():
        near = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                              F.struct("a", F.col("a").alias("b")),
                                              F.struct(F.col("b").alias("a"), "b"))).alias("e")).select("e.*")
        joins = written(near.groupBy(F.col("a").alias("from"))
                        .agg(F.min_by("b", F.xxhash64("b", F.lit(step))).alias("to")), f"joins-{step}")
        roots = written(roots.join(joins, F.col("root") == F.col("from"), "left")
                        .select("node", F.coalesce("to", "root").alias("root")), f"roots-{step}")
        left = joins.withColumnsRenamed({"from": "a", "to": "a2"})
        right = joins.withColumnsRenamed({"from": "b", "to": "b2"})
        edges = written(edges.join(left, "a").join(right, "b").filter("a2 != b2")
                        .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
                        f"edges-{step}")
        step += 1
    return roots
