"""Warehouse builds read only what a question needs, and notice new inputs."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from caregrid.plans import build, jobs
from caregrid.plans.warehouse import measure_dim


def test_hospital_reports_need_the_hospital_source_only(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, "hospital_info.parquet")
    shutil.copyfile(os.path.join(sf0001, "hospital_info.parquet"), path)
    before = jobs.dim_hospital(spark, folder).count()
    assert sum(r.hospital_count for r in jobs.rating_by_region(spark, folder).collect()) == before
    assert jobs.top_bottom_hospitals_by_state(spark, folder).count() > 0

    # A replaced source gives the new answer in the same session.
    half = spark.read.parquet(path).limit(10).toPandas()
    half.to_parquet(path)
    assert jobs.dim_hospital(spark, folder).count() <= 10 < before


def test_measures_are_found_without_sorting_the_rows(spark, capsys):
    # Made up: the first name counts by source, then file, then row.
    rows = [("m", "later row", 0, "a", 7), ("m", "first", 0, "a", 2), ("m", "other file", 0, "b", 0), ("m", "other source", 1, "a", 0), ("m", None, 0, "a", 1)]
    staged = spark.createDataFrame(rows, "measure_id string, measure_name string, source int, file string, row long").select(
        "measure_id", "measure_name", F.lit("c").alias("category"), F.struct("source", "file", F.lit(0).alias("block"), "row").alias("_ord"))
    found = measure_dim(staged)
    assert [r.measure_name for r in found.collect()] == ["first"]
    measure_dim(staged).explain()
    operators = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line]
    assert "HashAggregate" in operators[-1]  # the one that reads the staged rows


def test_built_tables_are_cut_into_files_of_bounded_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(build, "FILE_ROWS", 500)
    staged = build.WarehouseBuild(spark, build.wh.raw_paths(sf0001)).staged()
    assert staged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 500
