"""Data-health checks over the event log: daily volumes and ingestion delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.days import date_lit
from sitelens.operators.params import ingest_delay_millis
from sitelens.sources.tables import read_table

COUNTED = (("clients", "client_id"), ("sessions", "session_id"), ("pages", "page_id"), ("events", "event_id"))


def daily_health(log: DataFrame, as_of: str = "2024-03-31", days: int = 7) -> DataFrame:
    """Exact distinct clients, sessions, pages and events per event date from `as_of - days`, newest first.

    The date filter is on the partition column of a stored log, so only the
    last days are read.
    """
    lo, hi = F.date_sub(date_lit(as_of), days), date_lit(as_of)
    rows = log.where(F.col("event_date").between(lo, hi))
    g = rows.groupBy("event_date").agg(*[F.count_distinct(c).alias(n) for n, c in COUNTED])
    return g.orderBy(F.col("event_date").desc())


def daily_health_approx(log: DataFrame, precision: int = 13) -> DataFrame:
    """Approximate distinct counts per event date over the whole log.

    Each count is a HyperLogLog sketch that grows up to 2**`precision` slots and is merged
    across tasks, so a date with billions of events costs no more memory than a small one.
    The standard error is about 1.04 / sqrt(2**precision), here 1.1 %.
    """
    g = log.groupBy("event_date").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, precision)).alias(n) for n, c in COUNTED]
    )
    return g.orderBy(F.col("event_date").desc())


def latency_percentiles_daily(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile ingestion delay per event date and origin."""
    delay = ingest_delay_millis()
    d = log.select("event_date", "event_origin", delay.alias("delay")).where(F.col("delay").isNotNull())
    g = d.groupBy("event_date", "event_origin").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "event_date",
        "event_origin",
        "events",
        F.col("q")[0].cast("bigint").alias("p50_delay_ms"),
        F.col("q")[1].cast("bigint").alias("p95_delay_ms"),
        F.col("q")[2].cast("bigint").alias("p99_delay_ms"),
    )


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_health(read_table(spark, data_dir, "events_raw"))


def run_daily_health_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_health_approx(read_table(spark, data_dir, "events_raw"))


def run_latency_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_percentiles_daily(read_table(spark, data_dir, "events_raw"))


# The daily volume check in DuckDB SQL over a view `events_raw`, as of 2024-03-31 over 7 days.
DAILY_HEALTH_SQL = """
SELECT event_date,
       count(DISTINCT client_id) AS clients,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT page_id) AS pages,
       count(DISTINCT event_id) AS events
FROM events_raw
WHERE event_date BETWEEN DATE '2024-03-24' AND DATE '2024-03-31'
GROUP BY event_date
ORDER BY event_date DESC
"""
