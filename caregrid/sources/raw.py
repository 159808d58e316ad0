"""Reading raw provider sources as all-string DataFrames with a file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caregrid.functions.cleaning import normalize_header, nullify_tokens

ORDER_COL = "_ord"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet",
             multiline: bool | None = None, rank: int | None = None) -> DataFrame:
    """Scan one raw source with every column as a string.

    Parquet sources are read as stored (their columns are text already) and
    any non-string column is cast. CSV sources are read with a header, no
    type inference, doubled quotes as the escape and quoted newlines allowed.
    A file with line breaks inside cells is read by one task, others are split
    over many; ``multiline`` says which it is, and None looks for such breaks.
    With ``rank`` set, the file order column ``_ord`` is added at the scan:
    (source rank, file path, split start, row position). This is what "first"
    means when rows repeat.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        if multiline is None:
            multiline = breaks_inside_cells(spark, path)
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("escape", '"').option("multiLine", multiline)
              .option("mode", "PERMISSIVE").csv(path))
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    return as_strings(df, rank)


def breaks_inside_cells(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file has a quoted cell with a line break: a line where
    such a cell begins has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def as_strings(scan: DataFrame, rank: int | None = None) -> DataFrame:
    """Cast every column of a file scan (batch or streaming) to string and,
    with ``rank`` set, add the file order column ``_ord``."""
    columns = [F.col(f"`{c}`").cast("string").alias(c) for c in scan.columns]
    if rank is not None:
        columns.append(_order_struct(scan, rank).alias(ORDER_COL))
    return scan.select(columns)


def _has_row_index(df: DataFrame) -> bool:
    try:
        df.select(F.col("_metadata.row_index")).schema
        return True
    except AnalysisException:
        return False


def _order_struct(scan: DataFrame, rank: int) -> Column:
    if _has_row_index(scan):
        block, row = F.lit(0).cast("long"), F.col("_metadata.row_index")
    else:
        block, row = F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    return F.struct(
        F.lit(rank).alias("source"),
        F.col("_metadata.file_path").alias("file"),
        block.alias("block"),
        row.alias("row"),
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their normalised form; two headers that normalise to
    the same name are an error rather than a silent overwrite."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen and new != ORDER_COL:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.select([F.col(f"`{c}`").alias(n if c != ORDER_COL else c)
                      for c, n in zip(df.columns, names)])


def nullify(df: DataFrame, exclude: tuple[str, ...] = (ORDER_COL,)) -> DataFrame:
    """Set whole-cell missing tokens to NULL in every string column."""
    return df.select([
        c if name in exclude else nullify_tokens(c).alias(name)
        for name, c in ((n, F.col(f"`{n}`")) for n in df.columns)
    ])


def extract(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet",
            ranks: dict[str, int] | None = None,
            multiline: bool | None = None) -> dict[str, DataFrame]:
    """Read every named source: string columns, file order, normalised headers,
    missing tokens as NULL. A missing path raises before any work runs."""
    out = {}
    for name, path in paths.items():
        raw = read_raw(spark, path, fmt, rank=(ranks or {}).get(name, 0), multiline=multiline)
        out[name] = nullify(normalize_headers(raw))
    return out

