"""Building the dimensional warehouse from the five raw provider sources.

The flow is: extract (string columns, file order, missing tokens as NULL) ->
conform each source by its header aliases -> clean and type -> validate
(rejects set aside with a reason) -> keep the first row per key -> assign
surrogate ids. Every step is a lazy DataFrame transformation; nothing is
collected to the driver except header names.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.parsing import (
    date_key,
    parse_date,
    parse_flag,
    parse_score,
    parse_whole_int,
)
from caregrid.functions.cleaning import strip_ws
from caregrid.operators.conform import Resolution, conformed, resolve_columns
from caregrid.operators.dedup import dedup_first
from caregrid.operators.joins import key_list
from caregrid.operators.quality import split_valid
from caregrid.plans.schema import (
    FACT_NATURAL_KEY,
    FACT_REJECT_COLUMNS,
    FACT_REJECT_REASON,
    HOSPITAL_COLUMNS,
    HOSPITAL_REJECT_REASON,
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    MEASURE_SOURCES,
    MEASURE_TARGETS,
    RAW_TABLES,
    REGION_STATES,
    STAGED_COLUMNS,
    STATE_CODES,
)
from caregrid.sources.raw import ORDER_COL

log = logging.getLogger(__name__)


def raw_paths(source_dir: str) -> dict[str, str]:
    """Paths of the five raw sources in a folder of ``<table>.parquet``."""
    root = source_dir.rstrip("/")
    return {t: f"{root}/{t}.parquet" for t in RAW_TABLES}


def measure_ranks() -> dict[str, int]:
    return {s.table: i for i, s in enumerate(MEASURE_SOURCES)}


# ----------------------------------------------------------------------------
# Geography
# ----------------------------------------------------------------------------
def geography_dim(spark: SparkSession) -> DataFrame:
    """The 50 states and DC with their census region (51 rows)."""
    rows = [(s, r) for r, states in REGION_STATES.items() for s in states]
    return spark.createDataFrame(rows, "state string not null, region string not null")


# ----------------------------------------------------------------------------
# Hospitals
# ----------------------------------------------------------------------------
def resolve_hospital_columns(raw: DataFrame) -> Resolution:
    res = resolve_columns(raw.columns, HOSPITAL_TARGETS)
    if res.missing_required:
        raise ValueError(f"{HOSPITAL_SOURCE} lacks required columns: {list(res.missing_required)}")
    return res


def clean_hospitals(raw: DataFrame) -> DataFrame:
    """Conform and clean raw hospital rows, keeping the file order column.

    IDs and names are trimmed (tabs too); state is trimmed and upper-cased;
    other text stays as read. A trimmed empty string is not NULL.
    """
    res = resolve_hospital_columns(raw)
    c = {t.name: conformed(res, t.name) for t in HOSPITAL_TARGETS}
    return raw.select(
        strip_ws(c["facility_id"]).alias("facility_id"),
        strip_ws(c["name"]).alias("name"),
        c["address"], c["city"],
        F.upper(strip_ws(c["state"])).alias("state"),
        c["zip"], c["county"], c["phone"], c["type"], c["ownership"],
        parse_flag(c["emergency_services"]).alias("emergency_services"),
        parse_whole_int(c["overall_rating"]).alias("overall_rating"),
        F.col(ORDER_COL),
    )


def hospital_is_invalid(df: DataFrame):
    return (F.col("facility_id").isNull() | F.col("name").isNull() | F.col("state").isNull()
            | ~F.col("state").isin(list(STATE_CODES)))


def hospital_dim(raw: DataFrame, last: bool = False) -> tuple[DataFrame, DataFrame]:
    """(dim_hospital, rejected rows). Rejects first, then keeps the first (or
    ``last``) valid row per facility, so an invalid first row cannot hide a
    valid later one."""
    cleaned = clean_hospitals(raw)
    valid, rejected = split_valid(cleaned, hospital_is_invalid(cleaned), HOSPITAL_REJECT_REASON)
    dim = dedup_first(valid, ["facility_id"], last=last).select(*HOSPITAL_COLUMNS)
    return dim, rejected.select(*HOSPITAL_COLUMNS, "rejection_reason")


# ----------------------------------------------------------------------------
# Measures
# ----------------------------------------------------------------------------
def stage_measures(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One typed long table of all usable measure sources, tagged with source
    and category, keeping every row and the file order column.

    A source lacking a required column is skipped with a warning; when all
    four are skipped the job fails.
    """
    frames = []
    for src in MEASURE_SOURCES:
        res = resolve_columns(sources[src.table].columns, MEASURE_TARGETS)
        if not res.usable:
            log.warning("skipping %s: missing %s", src.table, list(res.missing_required))
            continue
        c = {t.name: conformed(res, t.name) for t in MEASURE_TARGETS}
        start = parse_date(c["start_date"])
        frames.append(sources[src.table].select(
            F.lit(src.source_file).alias("source_file"),
            F.lit(src.category).alias("category"),
            strip_ws(c["facility_id"]).alias("facility_id"),
            strip_ws(c["measure_id"]).alias("measure_id"),
            strip_ws(c["measure_name"]).alias("measure_name"),
            parse_score(c["score"]).alias("score"),
            parse_whole_int(c["sample_size"]).alias("sample_size"),
            parse_whole_int(c["denominator"]).alias("denominator"),
            start.alias("start_date"),
            parse_date(c["end_date"]).alias("end_date"),
            date_key(start).alias("date_key"),
            c["compared_to_national"],
            F.col(ORDER_COL),
        ))
    if not frames:
        raise ValueError("no usable measure source: every one lacks a required column")
    staged = frames[0]
    for f in frames[1:]:
        staged = staged.unionByName(f)
    return staged


def measure_dim(staged: DataFrame) -> DataFrame:
    """One row per measure id, named and categorised by its first named row
    (earlier sources first). Built from unvalidated rows, so measures with no
    valid fact stay."""
    named = staged.filter(F.col("measure_id").isNotNull() & F.col("measure_name").isNotNull())
    # The first row of each name in each file comes first: only its number is kept
    # for that, in a hash table, and no task has to sort its rows.
    *place, row = staged.schema[ORDER_COL].dataType.names
    names = (named.groupBy("measure_id", "measure_name", "category", *[F.col(f"{ORDER_COL}.{c}").alias(c) for c in place])
             .agg(F.min(f"{ORDER_COL}.{row}").alias(row)))
    first = dedup_first(names.select("measure_id", "measure_name", "category", F.struct(*place, row).alias(ORDER_COL)),
                        ["measure_id"])
    return first.select(
        "measure_id", "measure_name",
        F.col("measure_name").alias("measure_description"), "category",
    )


def time_dim(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL period start date (not a calendar)."""
    dates = staged.select(F.col("start_date").alias("full_date")).filter(
        F.col("full_date").isNotNull()).distinct()
    return dates.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
    )


FACT_TESTS: tuple[str, ...] = (
    "missing_facility_id", "missing_measure_id", "missing_date_key", "missing_score",
    "unknown_facility", "unknown_measure",
)


def check_staged(staged: DataFrame, hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Staged rows with one boolean column per fact validation test.

    Membership in the dimensions is a left join to their known or unknown keys,
    which are broadcast only when their number is proven small.
    """
    joined, unknown = staged, {}
    for key, dim in (("facility_id", hospitals), ("measure_id", measures)):
        keys, known = key_list(dim, key, staged)
        joined = joined.join(keys.withColumn(f"_{key}", F.lit(True)), key, "left")
        listed = F.col(f"_{key}").isNotNull()
        unknown[key] = F.col(key).isNotNull() & (~listed if known else listed)
    tests = {
        "missing_facility_id": F.col("facility_id").isNull(),
        "missing_measure_id": F.col("measure_id").isNull(),
        "missing_date_key": F.col("date_key").isNull(),
        "missing_score": F.col("score").isNull(),
        "unknown_facility": unknown["facility_id"],
        "unknown_measure": unknown["measure_id"],
    }
    return joined.select(*STAGED_COLUMNS, ORDER_COL,
                         *[expr.alias(name) for name, expr in tests.items()])


def fact_is_invalid():
    flag = F.lit(False)
    for t in FACT_TESTS:
        flag = flag | F.col(t)
    return flag


def with_short_order(staged: DataFrame) -> DataFrame:
    """``staged`` with numbers for the files in its order column. Their paths would be
    most of what a task holds of a row while it looks for the first of each key."""
    *place, row = staged.schema[ORDER_COL].dataType.names
    field = {c: F.col(f"{ORDER_COL}.{c}") for c in (*place, row)}
    # A row for each file, or for each part of one that is read in parts.
    files = staged.select(*[field[c].alias(c) for c in place]).distinct().orderBy(*place).collect()
    schema = ", ".join(f"_{c} {staged.schema[ORDER_COL].dataType[c].dataType.simpleString()}" for c in place)
    numbered = staged.sparkSession.createDataFrame([(*f, i) for i, f in enumerate(files)], f"{schema}, _number int")
    same = reduce(lambda a, b: a & b, [field[c].eqNullSafe(F.col(f"_{c}")) for c in place])
    return (staged.join(F.broadcast(numbered), same)
            .select(*[c for c in staged.columns if c != ORDER_COL], F.struct("_number", field[row].alias(row)).alias(ORDER_COL)))


def fact_rows(staged: DataFrame, hospitals: DataFrame, measures: DataFrame, last: bool = False) -> DataFrame:
    """Fact rows without ids: the first (or ``last``) valid row per (facility,
    measure, start, end) in source-then-file order, NULL end dates counting as
    equal.

    Whether the dimensions know a row is the same for all rows of a key, so
    rows are reduced to one per key first. That spreads a facility with very
    many rows over tasks and leaves fewer rows to look up.
    """
    complete = staged.dropna(subset=["facility_id", "measure_id", "date_key", "score"])
    rows = with_short_order(complete).select(*FACT_NATURAL_KEY, "score", "sample_size", "denominator",
                                             "compared_to_national", ORDER_COL)
    facts = dedup_first(rows, list(FACT_NATURAL_KEY), last=last).withColumn("date_key", date_key(F.col("start_date")))
    for key, dim in (("facility_id", hospitals), ("measure_id", measures)):
        keys, known = key_list(dim, key, complete)
        facts = facts.join(keys, key, "left_semi" if known else "left_anti")
    return facts.select(
        "facility_id", "measure_id", "date_key", "score", "sample_size", "denominator",
        "start_date", "end_date", "compared_to_national")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows of :func:`check_staged` that fail a test. Duplicates of valid rows
    are not among them."""
    _, rejected = split_valid(checked, fact_is_invalid(), FACT_REJECT_REASON)
    return rejected.select(*FACT_REJECT_COLUMNS, "rejection_reason")


def with_fact_id(fact: DataFrame) -> DataFrame:
    """Add a unique, non-NULL, opaque 64-bit ``fact_id`` without a global sort
    or a single-task window."""
    return fact.select(F.monotonically_increasing_id().alias("fact_id"), *fact.columns)
