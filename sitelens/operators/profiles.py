"""Client profiles: what earlier visits tell about a client when new hits arrive.

A profile holds the client's user parameters as of its latest event (first touch and session
times), how many sessions it had, and the latest hit that was merged into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.operators.sessions import SITE, event_order


def _per_client(events: DataFrame, *further) -> DataFrame:
    known = F.when(F.col("user_data").isNotNull(), event_order())
    sessions = F.coalesce(F.max(param("session_data", "session_number", "int")), F.lit(0).cast("bigint"))
    site = events.where(F.col("event_origin") == SITE)
    return site.groupBy("client_id").agg(F.max_by("user_data", known).alias("user_data"), sessions.alias("session_count"), *further)


def profiles_of(log: DataFrame) -> DataFrame:
    """The profile of every client with site events in the log."""
    return _per_client(log).select(
        "client_id", F.lit(True).alias("returning"), param("user_data", "user_source").alias("source"),
        param("user_data", "user_first_session_timestamp", "int").alias("first_session_timestamp"),
        param("user_data", "user_last_session_timestamp", "int").alias("last_session_timestamp"),
        F.lit(0).cast("bigint").alias("new_sessions"), "session_count", "user_data", F.lit(None).cast("bigint").alias("last_hit_id"),
    )


def not_merged(hits: DataFrame, profiles: DataFrame) -> DataFrame:
    """The hits that landed after the last one merged into their client's profile."""
    merged = profiles.where("last_hit_id is not null").select(F.col("client_id").alias("known_client"), "last_hit_id")
    joined = hits.join(merged, F.col("client_id") == F.col("known_client"), "left")
    return joined.where("last_hit_id is null or hit_id > last_hit_id").select(*hits.columns)


def merged_profiles(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """`profiles` after new site events, which were stamped with those profiles and carry their hit_id.

    A known client keeps its source and first session; clients without new events stay as they are.
    """
    new = _per_client(events, F.count_distinct("session_id").alias("new_sessions"), F.max("hit_id").alias("last_hit_id"))
    p, n = profiles.alias("p"), new.alias("n")
    is_known, has_new = F.col("p.client_id").isNotNull(), F.col("n.client_id").isNotNull()
    first = param("n.user_data", "user_first_session_timestamp", "int")
    last = param("n.user_data", "user_last_session_timestamp", "int")
    return p.join(n, F.col("p.client_id") == F.col("n.client_id"), "full").select(
        F.coalesce("p.client_id", "n.client_id").alias("client_id"),
        is_known.alias("returning"),
        F.when(is_known, F.col("p.source")).otherwise(param("n.user_data", "user_source")).alias("source"),
        F.when(is_known, F.col("p.first_session_timestamp")).otherwise(first).alias("first_session_timestamp"),
        F.greatest("p.last_session_timestamp", last).alias("last_session_timestamp"),
        F.coalesce("n.new_sessions", F.lit(0).cast("bigint")).alias("new_sessions"),
        (F.coalesce("p.session_count", F.lit(0)) + F.coalesce("n.new_sessions", F.lit(0))).cast("bigint").alias("session_count"),
        F.when(has_new, F.col("n.user_data")).otherwise(F.col("p.user_data")).alias("user_data"),
        F.coalesce("n.last_hit_id", "p.last_hit_id").alias("last_hit_id"),
    )
