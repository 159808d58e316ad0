"""Header handling of raw sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caregrid.sources.raw import normalize_headers


def test_header_collisions_are_refused(spark):
    df = spark.createDataFrame([("a", "b")], "`Facility ID` string, `facility-id` string")
    with pytest.raises(ValueError, match="facility_id"):
        normalize_headers(df)


def test_headers_are_normalised(spark):
    df = spark.createDataFrame([("a", "b", "c")], "`Facility ID` string, `City/Town` string, "
                               "`HCAHPS Answer Percent` string")
    assert normalize_headers(df).columns == ["facility_id", "city_town", "hcahps_answer_percent"]
    assert normalize_headers(df).select(F.col("city_town")).first()[0] == "b"
