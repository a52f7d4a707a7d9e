"""Per-event values that depend on other events of the same session, page or client.

Session and page windows are bounded by the size of one visit, so they run as
ordinary windows.  Client-wide values are never windowed over the client (one
client may hold a large share of all rows): they are computed with a grouped
aggregate, which combines partially before the shuffle, written as a table and joined
back on client_id, where adaptive execution splits a skewed client across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.functions.days import as_of_millis, elapsed_days
from sitelens.operators.sessions import OFFLINE, SITE, event_order, trunc_div
from sitelens.sources.tables import written

FULL = (Window.unboundedPreceding, Window.unboundedFollowing)


def _session_window():
    return Window.partitionBy("session_id").orderBy("event_timestamp", "event_id").rowsBetween(*FULL)


def session_user_id(log: DataFrame) -> DataFrame:
    """Each session's latest non-NULL login id, spread over all of its events."""
    uid = param("session_data", "user_id")
    return log.select(
        "event_id", F.last(uid, ignorenulls=True).over(_session_window()).alias("session_user_id")
    )


def event_sequence(log: DataFrame) -> DataFrame:
    """Page number (dense rank of page load time) and event number (rank of event time) within a session."""
    load = param("page_data", "page_load_timestamp", "int")
    return log.select(
        "event_id",
        F.dense_rank().over(Window.partitionBy("session_id").orderBy(load.asc_nulls_first())).cast("bigint")
        .alias("page_view_number"),
        F.rank().over(Window.partitionBy("session_id").orderBy("event_timestamp")).cast("bigint")
        .alias("event_number"),
    )


def custom_dimension(
    log: DataFrame,
    name: str = "session_source",
    bag: str = "session_data",
    slot: str = "string",
    level: str = "session",
    touch: str = "last",
    ignore_nulls: bool = True,
    include_offline: bool = False,
) -> DataFrame:
    """First- or last-touch value of a parameter over the session (or the client), on every row.

    With `include_offline` false, backend events count as having NULL but still
    receive the value.  At session level this is a bounded window; at user level
    the touch value is a per-client aggregate joined back.
    """
    v = param(bag, name, slot)
    if not include_offline:
        v = F.when(F.col("event_origin") != OFFLINE, v)
    if level == "session":
        w = _session_window()
        pick = F.first(v, ignorenulls=ignore_nulls) if touch == "first" else F.last(v, ignorenulls=ignore_nulls)
        return log.select("event_id", pick.over(w).alias("value"))
    if level != "user":
        raise ValueError(f"unknown level {level!r}")
    rows = log.select("client_id", "event_id", "event_timestamp", v.alias("v"))
    order = F.when(F.col("v").isNotNull(), event_order()) if ignore_nulls else event_order()
    agg = F.min_by("v", order) if touch == "first" else F.max_by("v", order)
    per_client = written(rows.groupBy("client_id").agg(agg.alias("value")))
    return rows.join(per_client, "client_id", "left").select("event_id", "value")


def user_recency(log: DataFrame, as_of: str = "2024-04-15T00:00:00Z") -> DataFrame:
    """Last-session time from the client's latest event, and elapsed whole days between visits.

    The client's latest row decides the last-session time even when it is NULL there.
    """
    rows = log.select(
        "client_id",
        "event_id",
        "event_timestamp",
        param("user_data", "user_first_session_timestamp", "int").alias("first"),
        param("user_data", "user_last_session_timestamp", "int").alias("last"),
    )
    latest = written(rows.groupBy("client_id").agg(F.max_by("last", event_order()).alias("user_last_session_timestamp")))
    now = as_of_millis(as_of)
    last, first = F.col("user_last_session_timestamp"), F.col("first")
    return rows.join(latest, "client_id", "left").select(
        "event_id",
        "user_last_session_timestamp",
        elapsed_days(last, first).alias("days_from_first_to_last_visit"),
        elapsed_days(now, first).alias("days_from_first_visit"),
        elapsed_days(now, last).alias("days_from_last_visit"),
    )


SESSION_END_FIELDS = (
    ("session_end_timestamp", "int"),
    ("cross_domain_session", "string"),
    ("session_exit_page_category", "string"),
    ("session_exit_page_url", "string"),
    ("session_exit_page_path", "string"),
    ("session_exit_page_title", "string"),
)


def session_end_state(log: DataFrame) -> DataFrame:
    """Per session: the latest on-site value of each end-state field, chosen on its own, and the duration.

    Backend events never move the end of a session.
    """
    site = F.col("event_origin") == SITE
    rows = log.select(
        "session_id",
        "event_timestamp",
        "event_id",
        site.alias("site"),
        param("session_data", "session_start_timestamp", "int").alias("start_ts"),
        *[param("session_data", n, s).alias(n) for n, s in SESSION_END_FIELDS],
    )
    aggs = [F.max_by(n, F.when(F.col("site") & F.col(n).isNotNull(), event_order())).alias(n) for n, _ in
            SESSION_END_FIELDS]
    end_and_start = F.max_by(
        F.col("session_end_timestamp") - F.col("start_ts"),
        F.when(F.col("site") & F.col("session_end_timestamp").isNotNull(), event_order()),
    )
    g = rows.groupBy("session_id").agg(*aggs, end_and_start.alias("duration_ms"))
    return g.select(
        "session_id", *[n for n, _ in SESSION_END_FIELDS], trunc_div(F.col("duration_ms"), 1000).alias(
            "session_duration_sec")
    )


def page_timing(log: DataFrame) -> DataFrame:
    """Per page: first event time, unload time from its last on-site event, and whole seconds on page."""
    g = log.groupBy("page_id").agg(
        F.min("event_timestamp").alias("first_event_timestamp"),
        F.max(F.when(F.col("event_origin") != OFFLINE, F.col("event_timestamp"))).alias("page_unload_timestamp"),
    )
    return g.select(
        "page_id",
        "first_event_timestamp",
        "page_unload_timestamp",
        trunc_div(F.col("page_unload_timestamp") - F.col("first_event_timestamp"), 1000).alias("time_on_page"),
    )


def orphan_filter(log: DataFrame) -> DataFrame:
    """Flag site events that no page view of their session opened at or before them."""
    first_pv = F.min(F.when(F.col("event_name") == "page_view", F.col("event_timestamp"))).over(
        Window.partitionBy("session_id")
    )
    orphan = (
        (F.col("event_origin") == SITE)
        & (F.col("event_name") != "page_view")
        & (first_pv.isNull() | (first_pv > F.col("event_timestamp")))
    )
    return log.select("event_id", orphan.alias("orphan"))
