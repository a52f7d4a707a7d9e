"""Per-event and per-page reports built from session and page windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.operators import params, traffic, windows
from sitelens.operators.scan import scoped_scan, session_scope
from sitelens.operators.sessions import SITE, trunc_div
from sitelens.sources.tables import read_table

START, END = "2024-01-01", "2024-03-31"


def pages(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per page view: its place in the session, load and unload times, time on page and status."""
    rows = session_scope(log, start, end).select(
        "session_id",
        "page_id",
        "event_name",
        "event_timestamp",
        "event_origin",
        param("page_data", "page_load_timestamp", "int").alias("load_ts"),
        param("page_data", "page_status_code", "int").alias("status"),
        param("event_data", "total_page_load_time", "int").alias("load_time"),
    )
    g = rows.groupBy("session_id", "page_id").agg(
        F.max("load_ts").alias("page_load_timestamp"),
        F.max(F.when(F.col("event_origin") == SITE, F.col("event_timestamp"))).alias("page_unload_timestamp"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("status").alias("page_status_code"),
        F.max("load_time").alias("max_load_time"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
    )
    rank = F.dense_rank().over(Window.partitionBy("session_id").orderBy(F.col("page_load_timestamp").asc_nulls_first()))
    return g.select(
        "page_id",
        "session_id",
        "page_load_timestamp",
        rank.cast("bigint").alias("page_view_number"),
        "page_unload_timestamp",
        trunc_div(F.col("page_unload_timestamp") - F.col("first_ts"), 1000).alias("time_on_page"),
        "page_status_code",
        (F.col("max_load_time") / F.lit(1000.0)).alias("page_load_time_sec"),
        "page_views",
    )


def run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages(read_table(spark, data_dir, "events_raw"))


def run_scoped_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoped_scan(read_table(spark, data_dir, "events_raw"), "2024-01-01", "2024-01-31", "session")


def run_flatten_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return params.flatten_params(read_table(spark, data_dir, "events_raw"))


def run_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return params.visitor_type(read_table(spark, data_dir, "events_raw"))


def run_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return params.ingest_latency(read_table(spark, data_dir, "events_raw"))


def run_channel_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.channel_grouping(read_table(spark, data_dir, "events_raw"))


def run_campaign_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = read_table(spark, data_dir, "ad_spend").select("campaign")
    return traffic.campaign_taxonomy(spend, "campaign")


def run_session_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.session_user_id(read_table(spark, data_dir, "events_raw"))


def run_user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.user_recency(read_table(spark, data_dir, "events_raw"))


def run_session_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.session_end_state(read_table(spark, data_dir, "events_raw"))


def run_page_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.page_timing(read_table(spark, data_dir, "events_raw"))


def run_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.event_sequence(read_table(spark, data_dir, "events_raw"))


def run_custom_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.custom_dimension(read_table(spark, data_dir, "events_raw"))


def run_orphan_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.orphan_filter(read_table(spark, data_dir, "events_raw"))
