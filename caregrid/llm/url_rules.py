"""URL filters: a sort-merge range join of page addresses with nested rules.

A rule names a host and the beginning of a path, and covers that host and its
subdomains. Reversed hosts turn both into beginnings: ``org.example.`` begins the
keys of all hosts under example.org, and ``org.example//es/`` those of its pages
below /es/. Keys with a common beginning are an interval, and intervals are nested
or apart. One sweep over sorted host keys finds the hosts with rules that cover
each page, and a second one over addresses the rules that fit its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
RULE_SCHEMA = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address;
    both empty when it is NULL or has no ``://``."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    known = F.instr(url, "://") > 0
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def covering(points: DataFrame, rules: DataFrame) -> DataFrame:
    """``points`` with ``stack``: the ``value`` of every rule whose ``key``
    begins the ``key`` of the point, the shortest first.

    ``rules`` holds distinct keys that are not empty. Points and the ends of the
    rules' intervals are sorted together and cut into ranges of like size, even
    between equal keys. Each range starts with the stack that is open there.
    """
    spark = points.sparkSession
    begins = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))
    outer = rules.select(F.col("key").alias("start"), "value")
    open_rule = F.struct(F.length("start").alias("length"), "value")
    stacks = (rules.select("key", F.explode(begins).alias("start")).join(outer, "start")
              .groupBy("key").agg(F.sort_array(F.collect_list(open_rule)).alias("open")))
    # An interval ends behind all keys that start with its own: no UTF-8 text
    # holds the byte FF. Behind it, the stack is open without its last rule.
    key = F.encode("key", "UTF-8")
    opens = F.struct(key.alias("at"), F.lit(0).alias("order"), F.col("open").alias("open"))
    closes = F.struct(F.concat(key, F.unhex(F.lit("FF"))).alias("at"), F.lit(2).alias("order"),
                      F.slice("open", F.lit(1), F.size("open") - 1).alias("open"))
    edges = stacks.select(F.explode(F.array(opens, closes)).alias("edge")).select("edge.*")

    point = F.struct(*points.columns)
    path = scratch_path(spark, "url-sweep")
    (points.select(key.alias("at"), F.lit(1).alias("order"), point.alias("point"))
     .unionByName(edges, allowMissingColumns=True)
     .repartitionByRange("at", "order", F.xxhash64("point"))
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    # A row per range: the stack that the ranges before it leave open.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("part").agg(F.max_by("open", F.when(F.col("open").isNotNull(), F.struct("at", "order"))).alias("open"))
             .select("part", F.last("open", ignorenulls=True).over(earlier).alias("open"),
                     F.lit(b"").alias("at"), F.lit(-1).alias("order")))
    sweep = Window.partitionBy("part").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.unionByName(first, allowMissingColumns=True)
            .withColumn("open", F.last("open", ignorenulls=True).over(sweep)).filter("order = 1")
            .select("point.*", F.col("open.value").alias("stack")))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct (id, host, path) that has one.

    ``rules`` holds host, path and verdict; for repeated rules the verdict
    ``allow`` wins, and rules with a NULL are ignored.
    """
    rules = (rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path")
             .agg(F.min("verdict").alias("verdict"))
             .withColumn("rev", reversed_host(F.split("host", r"\."))))
    under = covering(urls.withColumn("key", F.concat(reversed_host(F.split("host", r"\.")), F.lit("."))),
                     rules.select(F.concat("rev", F.lit(".")).alias("key"), F.col("rev").alias("value")).distinct())
    # No host holds a slash, so it keeps the keys of different hosts apart.
    address = F.concat("rev", F.lit("/"), "path")
    found = covering(under.select("id", "host", "path", F.explode("stack").alias("rev")).withColumn("key", address),
                     rules.select(address.alias("key"), F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("value")))
    longest = F.element_at("stack", -1)
    return (found.filter(F.size("stack") > 0).groupBy("id", "host", "path")
            .agg(F.max_by(longest, F.struct(F.length(longest["rule"]), F.length("rev"))).alias("rule"))
            .select("id", "host", "path", "rule.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, longest fitting rule and verdict for every page.

    Reads page_id and url only. Pages without a fitting rule get ``otherwise``
    and a NULL rule, as do NULL addresses and those without a host. Repeated
    rows stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").alias("id"), host.alias("host"), path.alias("path"))
    found = matching_rules(urls.distinct(), rules).withColumnsRenamed({"id": "id2", "host": "host2", "path": "path2"})
    same = F.col("id").eqNullSafe(F.col("id2")) & (F.col("host") == F.col("host2")) & (F.col("path") == F.col("path2"))
    return urls.join(found, same, "left").select(
        F.col("id").alias("page_id"), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page of ``pages`` by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)
