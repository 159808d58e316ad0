"""One warehouse build: every table defined lazily, written once when needed.

Analyses read the built tables rather than re-running the cleaning, the same
way reports read a published warehouse. Each table is written as Parquet to a
fresh folder under the session's checkpoint folder the first time it is
asked for, then read back: that cuts the lineage (a lost executor recomputes
from the written table, not from the raw files), gives the optimizer real
file sizes for join planning, and keeps the opaque ``fact_id`` stable across
every query that reads it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caregrid.plans import warehouse as wh
from caregrid.plans.schema import HOSPITAL_SOURCE, RAW_TABLES, STAGED_COLUMNS, WAREHOUSE_TABLES
from caregrid.session import scratch_path
from caregrid.sources.raw import extract

TABLE_NAMES = tuple(spec.name for spec in WAREHOUSE_TABLES)

# Rows per file. Measure rows take few bytes each in Parquet and twenty times that
# in memory, so a task that read a usual share of one large file would spill. Spark
# puts only so many files into a task, however small they are.
FILE_ROWS = 100_000


class WarehouseTables(Mapping):
    """The five warehouse tables by name, each built when first asked for.
    ``rows`` has the exact row count of those built so far (recorded while
    they were written), so joins can prove a side is small."""

    def __init__(self, build: "WarehouseBuild"):
        self.build = build
        self.rows = build.rows

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self.build, name)()

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


class RawSources(Mapping):
    """The raw sources by name, each opened when first asked for."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], fmt: str, multiline: bool | None):
        self.spark, self.paths, self.fmt, self.multiline = spark, dict(paths), fmt, multiline
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open.update(extract(self.spark, {name: self.paths[name]}, self.fmt, ranks=wh.measure_ranks(),
                                      multiline=self.multiline))
        return self._open[name]

    def __iter__(self):
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)


class WarehouseBuild:
    """Lazily built warehouse tables for one set of raw sources. ``table_path``
    gives the folder of each of the five tables; everything else, and without it
    they as well, goes to scratch."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet",
                 table_path: Callable[[str], str] | None = None, multiline: bool | None = None):
        self.spark = spark
        self.paths = dict(paths)
        self.sources = RawSources(spark, self.paths, fmt, multiline)
        self.scratch = scratch_path(spark, "build")
        self.table_path = table_path
        self._tables: dict[str, DataFrame] = {}
        self.rows: dict[str, int] = {}
        self._lock = threading.RLock()

    # -- materialisation -------------------------------------------------
    def _written(self, name: str, df: DataFrame) -> DataFrame:
        path = self.table_path(name) if self.table_path and name in TABLE_NAMES else f"{self.scratch}/{name}"
        seen = Observation(f"rows_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(path)
        self.rows[name] = int(seen.get["rows"])
        return self.spark.read.parquet(path)

    def _get(self, name: str, define) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = self._written(name, define())
            return self._tables[name]

    # -- tables ------------------------------------------------------------
    def dim_geography(self) -> DataFrame:
        return self._get("dim_geography", lambda: wh.geography_dim(self.spark))

    def _hospitals(self):
        return wh.hospital_dim(self.sources[HOSPITAL_SOURCE])

    def dim_hospital(self) -> DataFrame:
        return self._get("dim_hospital", lambda: self._hospitals()[0])

    def rejected_hospitals(self) -> DataFrame:
        return self._get("rejected_hospitals", lambda: self._hospitals()[1])

    def staged(self) -> DataFrame:
        """Staged measure rows with the file order column."""
        return self._get("staged_measures", lambda: wh.stage_measures(self.sources))

    def staged_measures(self) -> DataFrame:
        return self.staged().select(*STAGED_COLUMNS)

    def dim_measure(self) -> DataFrame:
        return self._get("dim_measure", lambda: wh.measure_dim(self.staged()))

    def dim_time(self) -> DataFrame:
        return self._get("dim_time", lambda: wh.time_dim(self.staged()))

    def checked(self) -> DataFrame:
        """Staged rows with one flag per fact validation test. Not written:
        it is the written staging table plus two key lookups, cheaper to
        recompute for each output than to copy."""
        return wh.check_staged(self.staged(), self.dim_hospital(), self.dim_measure())

    def fact_hospital_measures(self) -> DataFrame:
        # Sorted within each file by facility and measure, so Parquet row
        # group statistics let lookups of a few hospitals skip most data.
        return self._get("fact_hospital_measures",
                         lambda: wh.with_fact_id(wh.fact_rows(self.staged(), self.dim_hospital(), self.dim_measure()))
                         .sortWithinPartitions("facility_id", "measure_id"))

    def rejected_facts(self) -> DataFrame:
        return self._get("rejected_facts", lambda: wh.rejected_rows(self.checked()))

    def tables(self) -> WarehouseTables:
        """The five warehouse tables by name, built as they are asked for."""
        return WarehouseTables(self)

    def check_headers(self) -> None:
        """Open every source and resolve its columns, so that a missing source
        or column stops a job before it writes anything."""
        missing = [t for t in RAW_TABLES if t not in self.paths]
        if missing:
            raise FileNotFoundError(f"raw sources not given: {missing}")
        wh.resolve_hospital_columns(self.sources[HOSPITAL_SOURCE])
        wh.stage_measures(self.sources)


_BUILDS: dict[tuple, WarehouseBuild] = {}
_BUILDS_LOCK = threading.Lock()


def input_state(spark: SparkSession, paths: Iterable[str]) -> tuple:
    """Size and time of change of each input (0 for a missing one)."""
    state = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
        state.append(tuple((f.getLen(), f.getModificationTime()) for f in found or ()))
    return tuple(state)


def build_for(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    """The session's build over the raw sources in ``source_dir``. Replacing
    a source starts a new build."""
    paths = wh.raw_paths(source_dir)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), input_state(spark, paths.values()))
    with _BUILDS_LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = WarehouseBuild(spark, paths)
        return _BUILDS[key]
