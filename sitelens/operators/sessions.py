"""Per-session facts: one grouped aggregation shared by the session-level reports.

Everything is a grouped aggregate on `session_id`, so Spark runs a partial
aggregation before the shuffle and no session is ever collected whole.  "First
row" and "latest row" values are `min_by` / `max_by` on the ordering
(event_timestamp, event_id); a condition on the ordering (NULL when it fails)
restricts which rows compete, since rows with a NULL ordering are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.functions.ecommerce import order_value, parse_order
from sitelens.operators.params import CONSENT_CATEGORIES

SITE = "Website"
OFFLINE = "Streaming Protocol"


def event_order() -> Column:
    """The order of events within a session or client: event time, then event id."""
    return F.struct("event_timestamp", "event_id")

# Event names counted per session; the first three become page_views, purchases and refunds.
COUNTED_EVENTS = (
    "page_view",
    "purchase",
    "refund",
    "view_promotion",
    "select_promotion",
    "view_item_list",
    "select_item",
    "view_item",
    "add_to_wishlist",
    "add_to_cart",
    "remove_from_cart",
    "view_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "sign_up",
    "newsletter_sign_up",
    "new_lead",
)

# First-row session dimensions carried by the session reports.
FIRST_ROW_PARAMS = (
    ("session_source", "session_data", "session_source", "string"),
    ("session_tld_source", "session_data", "session_tld_source", "string"),
    ("session_campaign", "session_data", "session_campaign", "string"),
    ("session_campaign_id", "session_data", "session_campaign_id", "string"),
    ("session_channel_grouping", "session_data", "session_channel_grouping", "string"),
    ("session_number", "session_data", "session_number", "int"),
    ("session_start_timestamp", "session_data", "session_start_timestamp", "int"),
    ("session_landing_page_path", "session_data", "session_landing_page_path", "string"),
    ("session_device_type", "session_data", "session_device_type", "string"),
    ("session_country", "session_data", "session_country", "string"),
    ("session_city", "session_data", "session_city", "string"),
)


def money_sum(c: Column) -> Column:
    """Sum of money amounts, exact in decimal so that the result does not depend on row order."""
    return F.sum(c.try_cast("decimal(38,9)")).cast("double")


def trunc_div(c: Column, n: int) -> Column:
    """Integer division truncated toward zero."""
    return (c / F.lit(float(n))).cast("bigint")


def session_facts(scoped: DataFrame) -> DataFrame:
    """One row per session_id of an already scoped log, with every session measure.

    Columns: counts per event name, revenues, duration from the latest on-site
    row, engagement, first-row dimensions and the session's consent state.
    """
    name = F.col("event_name")
    value = order_value(parse_order("ecommerce"))
    rows = scoped.select(
        "session_id",
        "client_id",
        "session_date",
        "event_name",
        "event_timestamp",
        "event_id",
        "event_origin",
        F.when(name.isin("purchase", "refund"), F.coalesce(value, F.lit(0.0))).alias("value"),
        param("session_data", "session_end_timestamp", "int").alias("end_ts"),
        param("session_data", "session_start_timestamp", "int").alias("start_ts"),
        param("consent_data", "consent_type").alias("consent_type"),
        *[param("consent_data", c).alias(c) for c in CONSENT_CATEGORIES],
        F.struct(*[param(b, n, s).alias(c) for c, b, n, s in FIRST_ROW_PARAMS]).alias("dims"),
    )
    order = event_order()
    is_update = F.col("consent_type") == "Update"
    latest_site_end = F.when((F.col("event_origin") == SITE) & F.col("end_ts").isNotNull(), order)
    aggs = [
        F.min("client_id").alias("client_id"),
        F.min("session_date").alias("session_date"),
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(name == e).alias(f"n_{e}") for e in COUNTED_EVENTS],
        money_sum(F.when(name == "purchase", F.col("value"))).alias("purchase_revenue_raw"),
        money_sum(F.when(name == "refund", F.col("value"))).alias("refund_revenue_raw"),
        F.max_by(F.col("end_ts") - F.col("start_ts"), latest_site_end).alias("duration_ms"),
        F.min_by(F.col("dims"), order).alias("first"),
        F.count_if(is_update).alias("updates"),
        F.min(F.when(is_update, F.col("event_timestamp"))).alias("first_update_ts"),
    ]
    for c in CONSENT_CATEGORIES:
        aggs.append(F.min_by(F.col(c), F.when(is_update & F.col(c).isNotNull(), order)).alias(f"{c}__update"))
        aggs.append(F.min_by(F.col(c), order).alias(f"{c}__first"))
    g = rows.groupBy("session_id").agg(*aggs)
    duration = trunc_div(F.col("duration_ms"), 1000)
    expressed = F.col("updates") > 0
    return g.select(
        "session_id",
        "client_id",
        "session_date",
        "events",
        F.col("n_page_view").alias("page_views"),
        F.col("n_purchase").alias("purchases"),
        F.col("n_refund").alias("refunds"),
        *[F.col(f"n_{e}").alias(e) for e in COUNTED_EVENTS[3:]],
        F.coalesce(F.col("purchase_revenue_raw"), F.lit(0.0)).alias("purchase_revenue"),
        F.coalesce(F.col("refund_revenue_raw"), F.lit(0.0)).alias("refund_revenue"),
        duration.alias("session_duration_sec"),
        F.when(
            (F.col("n_page_view") >= 2) | (F.coalesce(duration, F.lit(0)) >= 10) | (F.col("n_purchase") >= 1), 1
        )
        .otherwise(0)
        .cast("bigint")
        .alias("engaged_session"),
        "first.*",
        expressed.alias("consent_expressed"),
        F.col("first_update_ts").alias("consent_update_timestamp"),
        *[
            F.when(expressed, F.col(f"{c}__update")).otherwise(F.col(f"{c}__first")).alias(f"{c}_state")
            for c in CONSENT_CATEGORIES
        ],
    )
