"""Lifting named parameters out of the bags into typed columns, and per-row measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.functions.ecommerce import parse_order

ACQUISITION = (
    "channel_grouping", "source", "tld_source", "campaign", "campaign_id",
    "campaign_click_id", "campaign_term", "campaign_content",
)
CONSENT_CATEGORIES = (
    "ad_user_data",
    "ad_personalization",
    "ad_storage",
    "analytics_storage",
    "functionality_storage",
    "personalization_storage",
    "security_storage",
)


def _specs() -> list[tuple[str, str, str, str]]:
    """(output column, bag, parameter name, slot) for every standard parameter."""
    s: list[tuple[str, str, str, str]] = []
    for a in ("channel_grouping", "source", "tld_source", "campaign", "campaign_id"):
        s.append((f"user_{a}", "user_data", f"user_{a}", "string"))
    for a in ("device_type", "country", "city", "language"):
        s.append((f"user_{a}", "user_data", f"user_{a}", "string"))
    for a in ("first_session_timestamp", "last_session_timestamp"):
        s.append((f"user_{a}", "user_data", f"user_{a}", "int"))
    s.append(("user_id", "session_data", "user_id", "string"))
    s.append(("cross_domain_session", "session_data", "cross_domain_session", "string"))
    for a in ACQUISITION:
        s.append((f"session_{a}", "session_data", f"session_{a}", "string"))
    for a in ("device_type", "country", "city", "language", "browser_name", "hostname"):
        s.append((f"session_{a}", "session_data", f"session_{a}", "string"))
    for edge in ("landing", "exit"):
        for a in ("category", "url", "path", "title"):
            s.append((f"session_{edge}_page_{a}", "session_data", f"session_{edge}_page_{a}", "string"))
    for a in ("number", "start_timestamp", "end_timestamp"):
        s.append((f"session_{a}", "session_data", f"session_{a}", "int"))
    for a in (
        "category", "title", "language", "hostname_protocol", "hostname", "url", "path",
        "fragment", "query", "extension", "referrer",
    ):
        s.append((f"page_{a}", "page_data", f"page_{a}", "string"))
    s.append(("page_load_timestamp", "page_data", "page_load_timestamp", "int"))
    s.append(("page_status_code", "page_data", "page_status_code", "int"))
    s.append(("event_type", "event_data", "event_type", "string"))
    for a in ACQUISITION:
        s.append((a, "event_data", a, "string"))
    for a in (
        "browser_name", "browser_version", "browser_language", "user_agent", "device_type",
        "device_model", "device_vendor", "os_name", "os_version", "screen_size", "viewport_size",
        "country", "city", "cross_domain_id", "search_term", "lead_type",
    ):
        s.append((a, "event_data", a, "string"))
    s.append(("total_page_load_time", "event_data", "total_page_load_time", "int"))
    for a in ("consent_type", "respect_consent_mode") + CONSENT_CATEGORIES:
        s.append((a, "consent_data", a, "string"))
    for a in ("cs_hostname", "cs_container_id", "cs_tag_name", "ss_hostname", "ss_container_id", "ss_tag_name"):
        s.append((a, "gtm_data", a, "string"))
    for a in ("cs_tag_id", "ss_tag_id", "content_length", "processing_event_timestamp"):
        s.append((a, "gtm_data", a, "int"))
    return s


STANDARD_PARAMS = tuple(_specs())
STANDARD_BY_NAME = {c: (b, n, sl) for c, b, n, sl in STANDARD_PARAMS}


def lift(log: DataFrame, columns: Iterable[str], extra: Iterable[tuple[str, str, str, str]] = ()) -> DataFrame:
    """Keep the log's columns and add the named standard parameters plus `extra` ones.

    `extra` holds (column, bag, name, slot) tuples for custom dimensions.
    """
    specs = [(c, *STANDARD_BY_NAME[c]) for c in columns] + list(extra)
    return log.select("*", *[param(b, n, sl).alias(c) for c, b, n, sl in specs])


def lift_all(log: DataFrame, with_order: bool = True) -> DataFrame:
    """Every standard parameter as a column, plus the parsed ecommerce order as `order`.

    Unused columns cost nothing: the optimizer prunes them from the projection.
    """
    cols = [param(b, n, sl).alias(c) for c, b, n, sl in STANDARD_PARAMS]
    if with_order:
        cols.append(parse_order("ecommerce").alias("order"))
    return log.select("*", *cols)


# The ten parameters of the flat parameter listing, in output order.
FLAT_PARAMS = (
    ("session_number", "session_data", "session_number", "int"),
    ("session_source", "session_data", "session_source", "string"),
    ("session_start_timestamp", "session_data", "session_start_timestamp", "int"),
    ("user_first_session_timestamp", "user_data", "user_first_session_timestamp", "int"),
    ("page_status_code", "page_data", "page_status_code", "int"),
    ("page_url", "page_data", "page_url", "string"),
    ("total_page_load_time", "event_data", "total_page_load_time", "int"),
    ("search_term", "event_data", "search_term", "string"),
    ("consent_type", "consent_data", "consent_type", "string"),
    ("processing_event_timestamp", "gtm_data", "processing_event_timestamp", "int"),
)


def flatten_params(log: DataFrame, extra: Iterable[tuple[str, str, str, str]] = ()) -> DataFrame:
    """One row per event: its id and typed values lifted from the six bags."""
    specs = list(FLAT_PARAMS) + list(extra)
    return log.select("event_id", *[param(b, n, sl).alias(c) for c, b, n, sl in specs])


def visitor_type(log: DataFrame) -> DataFrame:
    """New or returning labels and flags from the stored session number.

    A missing session number gives a NULL user type, both flags 0 and a
    'Returning session' label.
    """
    n = param("session_data", "session_number", "int")
    return log.select(
        "event_id",
        F.when(n == 1, "new_user").when(n > 1, "returning_user").alias("user_type"),
        F.when(n == 1, F.col("client_id")).alias("new_user_client_id"),
        F.when(n > 1, F.col("client_id")).alias("returning_user_client_id"),
        F.when(n == 1, "New session").otherwise("Returning session").alias("session_type"),
        F.when(n == 1, 1).otherwise(0).cast("bigint").alias("new_session"),
        F.when(n > 1, 1).otherwise(0).cast("bigint").alias("returning_session"),
    )


def ingest_delay_millis():
    """Server processing time minus event time, in milliseconds; may be negative."""
    return param("gtm_data", "processing_event_timestamp", "int") - F.col("event_timestamp")


def ingest_latency(log: DataFrame) -> DataFrame:
    """Delay between event time and server processing (may be negative), and payload size in KB."""
    c = param("gtm_data", "content_length", "int")
    delay = ingest_delay_millis()
    return log.select(
        "event_id",
        delay.alias("delay_in_millis"),
        (delay / F.lit(1000.0)).alias("delay_in_sec"),
        (c / F.lit(1024.0)).alias("content_length_in_kb"),
    )
