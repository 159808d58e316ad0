"""Warehouse schema: source aliases, table specs, regions and constraints."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ----------------------------------------------------------------------------
# Census regions of the 50 states and DC, as used by the geography dimension.
# ----------------------------------------------------------------------------
REGION_STATES: dict[str, tuple[str, ...]] = {
    "Northeast": ("CT", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"),
    "Midwest": ("IA", "IL", "IN", "KS", "MI", "MN", "MO", "ND", "NE", "OH", "SD", "WI"),
    "South": ("AL", "AR", "DC", "DE", "FL", "GA", "KY", "LA", "MD", "MS", "NC", "OK",
              "SC", "TN", "TX", "VA", "WV"),
    "West": ("AK", "AZ", "CA", "CO", "HI", "ID", "MT", "NM", "NV", "OR", "UT", "WA", "WY"),
}
REGIONS: tuple[str, ...] = tuple(REGION_STATES)
STATE_CODES: tuple[str, ...] = tuple(sorted(s for states in REGION_STATES.values() for s in states))


@dataclass(frozen=True)
class Target:
    """One conformed column: its aliases in priority order and whether the
    source is unusable without it."""

    name: str
    aliases: tuple[str, ...]
    required: bool = False


# Hospital file targets. A missing required column aborts the job.
HOSPITAL_TARGETS: tuple[Target, ...] = (
    Target("facility_id", ("facility_id", "provider_id"), True),
    Target("name", ("facility_name", "hospital_name"), True),
    Target("address", ("address",)),
    Target("city", ("city_town", "city")),
    Target("state", ("state",), True),
    Target("zip", ("zip_code", "zip")),
    Target("county", ("county_parish", "county")),
    Target("phone", ("telephone_number", "phone_number", "phone")),
    Target("type", ("hospital_type", "type")),
    Target("ownership", ("hospital_ownership", "ownership")),
    Target("emergency_services", ("emergency_services",)),
    Target("overall_rating", ("hospital_overall_rating", "overall_rating")),
)

# Measure file targets. A measure source lacking a required column is skipped.
# ``footnote`` is the last sample-size alias, so footnote codes load as sample
# sizes when no better column exists; callers may pass their own targets.
MEASURE_TARGETS: tuple[Target, ...] = (
    Target("facility_id", ("facility_id", "provider_id"), True),
    Target("measure_id", ("measure_id", "hcahps_measure_id"), True),
    Target("measure_name", ("measure_name", "hcahps_question", "measure"), True),
    Target("score", ("score", "hcahps_answer_percent", "patient_survey_star_rating",
                     "linear_mean_value"), True),
    Target("sample_size", ("sample_size", "number_of_completed_surveys", "number_of_patients",
                           "footnote")),
    Target("denominator", ("denominator",)),
    Target("start_date", ("start_date", "measure_start_date"), True),
    Target("end_date", ("end_date", "measure_end_date"), True),
    Target("compared_to_national", ("compared_to_national", "comparison_to_national")),
)


@dataclass(frozen=True)
class MeasureSource:
    """A measure source: the raw table, its tag and the category it implies."""

    table: str
    source_file: str
    category: str


# Measure sources in priority order: the first source wins when a measure id
# or a fact key appears in several.
MEASURE_SOURCES: tuple[MeasureSource, ...] = (
    MeasureSource("timely_effective_care", "timely_care", "Timely Care"),
    MeasureSource("complications_deaths", "complications", "Complications and Deaths"),
    MeasureSource("patient_survey", "patient_experience", "Patient Experience"),
    MeasureSource("unplanned_visits", "readmissions", "Readmissions and Deaths"),
)
HOSPITAL_SOURCE = "hospital_info"
RAW_TABLES: tuple[str, ...] = (HOSPITAL_SOURCE,) + tuple(s.table for s in MEASURE_SOURCES)
CATEGORIES: tuple[str, ...] = tuple(s.category for s in MEASURE_SOURCES)

HOSPITAL_REJECT_REASON = "Missing facility_id/name/state or invalid state"
FACT_REJECT_REASON = "Missing key fields, invalid foreign key, invalid date, or non-numeric score"


# ----------------------------------------------------------------------------
# Warehouse tables. ``length`` gives the declared maximum of string columns,
# ``not_null`` the required ones; the first column is the primary key.
# ----------------------------------------------------------------------------
@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, not c.not_null) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
SCORE = T.DecimalType(12, 4)

DIM_GEOGRAPHY = TableSpec("dim_geography", (
    Column("state", S, True, 2),
    Column("region", S, True, 20),
))
DIM_HOSPITAL = TableSpec("dim_hospital", (
    Column("facility_id", S, True, 20),
    Column("name", S, True, 255),
    Column("address", S, False, 255),
    Column("city", S, False, 100),
    Column("state", S, True, 2),
    Column("zip", S, False, 10),
    Column("county", S, False, 100),
    Column("phone", S, False, 20),
    Column("type", S, False, 100),
    Column("ownership", S, False, 150),
    Column("emergency_services", T.BooleanType()),
    Column("overall_rating", I),
))
DIM_MEASURE = TableSpec("dim_measure", (
    Column("measure_id", S, True, 50),
    Column("measure_name", S, True, 500),
    Column("measure_description", S),
    Column("category", S, True, 100),
))
DIM_TIME = TableSpec("dim_time", (
    Column("date_key", I, True),
    Column("full_date", T.DateType(), True),
    Column("year", I, True),
    Column("quarter", I, True),
    Column("month", I, True),
    Column("month_name", S, True, 20),
), unique=(("full_date",),))
FACT = TableSpec("fact_hospital_measures", (
    Column("fact_id", L, True),
    Column("facility_id", S, True, 20),
    Column("measure_id", S, True, 50),
    Column("date_key", I, True),
    Column("score", SCORE),
    Column("sample_size", I),
    Column("denominator", I),
    Column("start_date", T.DateType()),
    Column("end_date", T.DateType()),
    Column("compared_to_national", S, False, 255),
), unique=(("facility_id", "measure_id", "start_date", "end_date"),))

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (DIM_GEOGRAPHY, DIM_HOSPITAL, DIM_MEASURE, DIM_TIME, FACT)
FACT_NATURAL_KEY: tuple[str, ...] = ("facility_id", "measure_id", "start_date", "end_date")

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_hospital", "state", "dim_geography", "state"),
    ("fact_hospital_measures", "facility_id", "dim_hospital", "facility_id"),
    ("fact_hospital_measures", "measure_id", "dim_measure", "measure_id"),
    ("fact_hospital_measures", "date_key", "dim_time", "date_key"),
)

HOSPITAL_COLUMNS: tuple[str, ...] = tuple(DIM_HOSPITAL.names)
STAGED_COLUMNS: tuple[str, ...] = (
    "source_file", "category", "facility_id", "measure_id", "measure_name", "score",
    "sample_size", "denominator", "start_date", "end_date", "date_key", "compared_to_national",
)
FACT_REJECT_COLUMNS: tuple[str, ...] = (
    "facility_id", "measure_id", "score", "sample_size", "denominator", "start_date",
    "end_date", "compared_to_national", "source_file", "date_key",
)
