"""Jobs that write or rewrite stored tables: log appends, profiles, erasure, payload export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.documents import json_params, merge_params, profile_snapshot
from sitelens.operators.hits import allow_duplicate_keys, geo_columns, parse_hits, validate_hits
from sitelens.plans.collector import run_stamp_state
from sitelens.sources.event_log import EventStore, event_log_write
from sitelens.sources.payloads import payload_export
from sitelens.sources.tables import new_run_dir, read_table


def run_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_export(read_table(spark, data_dir, "events_raw"))


def run_json_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_params(read_table(spark, data_dir, "events_raw"))


def run_merge_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameters of every landed hit, with the user and session state that collecting it gives."""
    states = run_stamp_state(spark, data_dir)
    hits = parse_hits(read_table(spark, data_dir, "hits"))
    return merge_params(hits.select("*", *geo_columns()).where(F.col("is_object")), states)


def run_event_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole stored log as one incoming batch to a new log; returns the refused rows."""
    out = new_run_dir(spark, "event_log_write")
    return event_log_write(read_table(spark, data_dir, "events_raw"), f"{out}/events_raw", f"{out}/refused")


def write_profile_snapshot(log: DataFrame, path: str) -> DataFrame:
    """Write the profile snapshot keyed by client_id (clustered by it) and return it as stored."""
    profile_snapshot(log).repartition("client_id").sortWithinPartitions("client_id").write.parquet(path)
    return log.sparkSession.read.parquet(path)


def run_profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "profile_snapshot")
    return write_profile_snapshot(read_table(spark, data_dir, "events_raw"), f"{out}/profiles")


def run_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store (log, profiles, refused hits) from the tables, then erase the requested clients."""
    allow_duplicate_keys(spark)
    log = read_table(spark, data_dir, "events_raw")
    hits = read_table(spark, data_dir, "hits")
    refused = validate_hits(hits).where(~F.col("accepted")).join(
        hits.select("hit_id", "client_id", "received_at"), "hit_id"
    )
    store = EventStore.create(spark, new_run_dir(spark, "erase_users"), log, profile_snapshot(log), refused)
    return store.erase(read_table(spark, data_dir, "erasure_requests"))


def run_deduplicate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log and clean it of events stored more than once; returns those events."""
    log = read_table(spark, data_dir, "events_raw")
    none = log.select("client_id").limit(0)
    return EventStore.create(spark, new_run_dir(spark, "deduplicate_log"), log, none, none).deduplicate()
