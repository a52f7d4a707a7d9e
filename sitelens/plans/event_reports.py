"""The flat event report and the debug view: one enriched row per event.

Session and page values are windows over the session (page windows are keyed
by (session_id, page_id), so they reuse the session shuffle).  Client-wide
values (visit recency, the client's latest user bag) are grouped aggregates
per client joined back, so a heavy client is combined partially and split by
adaptive execution rather than windowed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.functions.days import as_of_millis, elapsed_days
from sitelens.functions.ecommerce import parse_order
from sitelens.functions.json_entries import document_entries
from sitelens.functions.traffic import campaign_parts, channel_grouping, cleaned_source
from sitelens.operators.params import STANDARD_PARAMS, lift_all
from sitelens.operators.scan import scoped_scan
from sitelens.operators.sessions import OFFLINE, SITE, event_order, trunc_div
from sitelens.sources.tables import read_table, written

START, END, AS_OF = "2024-01-01", "2024-03-31", "2024-04-15T00:00:00Z"
FULL = (Window.unboundedPreceding, Window.unboundedFollowing)
SESSION_END_STRINGS = (
    "cross_domain_session", "session_exit_page_category", "session_exit_page_url", "session_exit_page_path",
    "session_exit_page_title",
)


def events(log: DataFrame, start: str = START, end: str = END, date_scope: str = "session",
           as_of: str = AS_OF) -> DataFrame:
    """Every event in the date scope with user, session, page, event, consent and request columns."""
    ev = lift_all(scoped_scan(log, start, end, date_scope))
    ordered = Window.partitionBy("session_id").orderBy("event_timestamp", "event_id")
    session_all = ordered.rowsBetween(*FULL)
    page = Window.partitionBy("session_id", "page_id")
    site = F.col("event_origin") != OFFLINE
    latest = written(ev.groupBy("client_id").agg(
        F.max_by("user_last_session_timestamp", event_order()).alias("__last_session_ts")
    ))
    ev = ev.join(latest, "client_id", "left")
    now = as_of_millis(as_of)
    n = F.col("session_number")
    end_ts = F.last(F.when(site, F.col("session_end_timestamp")), ignorenulls=True).over(session_all)
    end_start = F.last(
        F.when(site & F.col("session_end_timestamp").isNotNull(), F.col("session_start_timestamp")), ignorenulls=True
    ).over(session_all)
    unload = F.max(F.when(site, F.col("event_timestamp"))).over(page)
    first_event = F.min("event_timestamp").over(page)
    delay = F.col("processing_event_timestamp") - F.col("event_timestamp")
    skip = {"user_id", "user_last_session_timestamp", "session_end_timestamp", *SESSION_END_STRINGS}
    lifted = [c for c, *_ in STANDARD_PARAMS if c not in skip]
    return ev.select(
        "client_id",
        "user_date",
        "session_id",
        "session_date",
        "page_id",
        "page_date",
        "event_name",
        "event_id",
        "event_date",
        "event_timestamp",
        "event_origin",
        *lifted,
        F.last("user_id", ignorenulls=True).over(session_all).alias("user_id"),
        F.when(n == 1, "new_user").when(n > 1, "returning_user").alias("user_type"),
        F.when(n == 1, F.col("client_id")).alias("new_user_client_id"),
        F.when(n > 1, F.col("client_id")).alias("returning_user_client_id"),
        F.when(n == 1, "New session").otherwise("Returning session").alias("session_type"),
        F.when(n == 1, 1).otherwise(0).cast("bigint").alias("new_session"),
        F.when(n > 1, 1).otherwise(0).cast("bigint").alias("returning_session"),
        channel_grouping(F.col("user_source"), F.col("user_campaign")).alias("user_custom_channel_grouping"),
        channel_grouping(F.col("session_source"), F.col("session_campaign")).alias(
            "session_custom_channel_grouping"),
        channel_grouping(F.col("source"), F.col("campaign")).alias("custom_channel_grouping"),
        cleaned_source(F.col("user_tld_source")).alias("user_source_cleaned"),
        cleaned_source(F.col("session_tld_source")).alias("session_source_cleaned"),
        *campaign_parts("user_campaign", "user_"),
        *campaign_parts("session_campaign", "session_"),
        *campaign_parts("campaign", ""),
        F.col("__last_session_ts").alias("user_last_session_timestamp"),
        elapsed_days(F.col("__last_session_ts"), F.col("user_first_session_timestamp")).alias(
            "days_from_first_to_last_visit"),
        elapsed_days(now, F.col("user_first_session_timestamp")).alias("days_from_first_visit"),
        elapsed_days(now, F.col("__last_session_ts")).alias("days_from_last_visit"),
        end_ts.alias("session_end_timestamp"),
        *[F.last(F.when(site, F.col(c)), ignorenulls=True).over(session_all).alias(c) for c in
          SESSION_END_STRINGS],
        trunc_div(end_ts - end_start, 1000).alias("session_duration_sec"),
        F.dense_rank().over(Window.partitionBy("session_id").orderBy(F.col("page_load_timestamp").asc_nulls_first()))
        .cast("bigint").alias("page_view_number"),
        F.rank().over(Window.partitionBy("session_id").orderBy("event_timestamp")).cast("bigint")
        .alias("event_number"),
        unload.alias("page_unload_timestamp"),
        trunc_div(unload - first_event, 1000).alias("time_on_page"),
        delay.alias("delay_in_millis"),
        (delay / F.lit(1000.0)).alias("delay_in_sec"),
        (F.col("content_length") / F.lit(1024.0)).alias("content_length_in_kb"),
        F.timestamp_millis("event_timestamp").alias("event_datetime"),
        "ecommerce",
        "datalayer",
    )


def events_debug(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per event in event-date scope: the client's and session's latest bags, its own bags, sequence numbers
    and the typed entries shredded from its ecommerce and dataLayer documents."""
    ev = scoped_scan(log, start, end, "event")
    client_latest = written(ev.groupBy("client_id").agg(F.max_by("user_data", event_order()).alias("latest_user_data")))
    session_latest = ev.groupBy("session_id").agg(
        F.max_by("session_data", event_order()).alias("latest_session_data")
    )
    # One more row per session and client brings both bags to its events, so these are shuffled once, by session.
    states = (
        ev.select("session_id", "client_id").distinct()
        .join(client_latest, "client_id", "left").join(session_latest, "session_id", "left")
        .select("session_id", "client_id", F.lit(False).alias("is_event"),
                F.struct("latest_user_data", "latest_session_data").alias("latest"))
    )
    rows = ev.drop("user_data", "session_data").withColumn("is_event", F.lit(True)).unionByName(states, allowMissingColumns=True)
    rows = rows.repartition("session_id")
    load = param("page_data", "page_load_timestamp", "int")
    session = Window.partitionBy("session_id", "is_event")
    numbered = rows.select(
        "*",
        F.first("latest").over(Window.partitionBy("session_id", "client_id").orderBy("is_event")).alias("state"),
        F.dense_rank().over(session.orderBy(load.asc_nulls_first())).cast("bigint").alias("page_view_number"),
        F.rank().over(session.orderBy("event_timestamp")).cast("bigint").alias("event_number"),
    )
    seq = numbered.where("is_event").select(
        "*",
        parse_order("ecommerce").alias("order"),
        document_entries(F.col("ecommerce"), F.col("datalayer")).alias("json_entries"),
    )
    return seq.select(
        "user_date", "session_date", "page_date", "event_date",
        "client_id", "session_id", "page_id", "event_id",
        F.col("state.latest_user_data").alias("user_data"),
        F.col("state.latest_session_data").alias("session_data"),
        "page_data",
        "event_data",
        "page_view_number",
        F.timestamp_millis("event_timestamp").alias("event_datetime"),
        "event_timestamp",
        "event_origin",
        "event_name",
        "event_number",
        F.col("order.transaction_id").alias("transaction_id"),
        F.col("order.items").alias("items"),
        F.array_sort(F.filter("json_entries", lambda e: e["source"] != "datalayer")).alias("ecommerce_data"),
        F.array_sort(F.filter("json_entries", lambda e: e["source"] == "datalayer")).alias("datalayer_data"),
        "consent_data",
    )


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(read_table(spark, data_dir, "events_raw"))


def run_events_debug(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_debug(read_table(spark, data_dir, "events_raw"))
