"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW = ("hospital_info", "timely_effective_care", "complications_deaths", "patient_survey",
       "unplanned_visits")


def duck_rows(source_dir: str, sql: str, tables=RAW) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{round(x, 3):.3f}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, duck_cols, duck_rows_, drop=(), rel: float = 1e-9):
    """Spark and DuckDB give the same rows: order ignored, floats equal
    within a relative tolerance."""
    cols = [c for c in spark_df.columns if c not in drop]
    assert cols == [c for c in duck_cols if c not in drop], (cols, duck_cols)
    keep = [duck_cols.index(c) for c in cols]
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_sort_key)
    right = sorted((tuple(_norm(r[i]) for i in keep) for r in duck_rows_), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right)
           if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, bad[:5]
