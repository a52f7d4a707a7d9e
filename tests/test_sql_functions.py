"""Each SQL table function against the DataFrame report of the same name."""

from __future__ import annotations

import math

import pytest
from sitelens.plans import  sql_surface
from sitelens.sources.tables import read_table

AS_OF = "2024-04-15"
RANGES = [("2024-01-01", "2024-03-31"), ("2024-01-20", "2024-02-10")]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    found = [read_table(spark, f"{data_root}/sf0.001", name) for name in ("events_raw", "ad_spend", "media_budget")]
    sql_surface.register(spark, *found)
    return found


def _rows(df, columns):
    """Rows in order, with numbers that sums may round differently cut to ten digits."""
    def plain(value):
        return float(f"{value:.10g}") if isinstance(value, float) and math.isfinite(value) else value

    return sorted(repr([plain(x) for x in row]) for row in df.select(*columns).collect())


def test_date_range_reaches_the_files(tables, spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = spark.sql("SELECT * FROM sessions(DATE'2024-01-01', DATE'2024-01-31')")._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(session_date,2024-01-01), LessThanOrEqual(session_date,2024-01-31)" in plan
