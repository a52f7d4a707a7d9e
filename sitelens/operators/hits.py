"""Landed collector hits: parsing, validation, filtering and enrichment.

A hit body is parsed once into a VARIANT, which keeps JSON types (integer,
decimal, string, boolean, object, null), so checks such as "event_timestamp is
a JSON integer" are type tests rather than text matching.  Duplicate keys are
accepted with the last occurrence winning, as a JSON object parser normally
does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.json_entries import bag_entries

SITE = "Website"
OFFLINE = "Streaming Protocol"
SENDER_AGENT = "Backend Sender - Streaming Protocol"
BAG_OBJECTS = ("user_data", "session_data", "page_data", "event_data", "consent_data", "gtm_data")
REQUIRED_FIELDS = (
    "page_id", "page_date", "page_data", "event_origin", "event_date", "event_timestamp", "event_name",
    "event_id", "event_data",
)

ID15 = "[A-Za-z0-9]{15}"
CLIENT_ID_RE = rf"^{ID15}\z"
SESSION_COOKIE_RE = rf"^{ID15}_{ID15}-{ID15}\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# User-agent keywords of bots, crawlers, HTTP libraries and automation tools (matched as substrings, any case).
BOT_KEYWORDS = (
    "gptbot chatgpt anthropic claude perplexity bytspider ccbot ahrefs semrush dotbot mj12 rogerbot bot "
    "crawler spider scraper curl wget python requests httpie go-http-client java okhttp libwww perl axios "
    "node fetch php guzzle ruby faraday rest-client nmap zgrab masscan shodan headless phantomjs selenium "
    "puppeteer playwright cypress electron"
).split()


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept repeated keys (the last occurrence wins) instead of rejecting the body."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _v(path: str) -> Column:
    return F.try_variant_get(F.col("v"), path, "variant")


def _text(path: str) -> Column:
    """A JSON string field as text; NULL when absent or not a string."""
    x = _v(path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _absent(path: str) -> Column:
    x = _v(path)
    return x.isNull() | F.is_variant_null(x)


def _is_type(path: str, type_name: str) -> Column:
    return F.coalesce(F.schema_of_variant(_v(path)) == type_name, F.lit(False))


def _real_date(text: Column) -> Column:
    return F.coalesce(text.rlike(DATE_RE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def parse_hits(hits: DataFrame) -> DataFrame:
    """Hits with the body parsed (`v`) and its scalar fields typed.

    `is_object` is true when the body is valid JSON whose top level is an object.
    """
    # As the row of a generator, the document is parsed once: a filter on its fields can't be moved before the parsing,
    # where it would parse the body anew for each field it names.
    parsed = hits.select("*", F.inline(F.array(F.struct(F.try_parse_json("body").alias("v")))))
    is_object = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
    return parsed.select(
        "*",
        is_object.alias("is_object"),
        _text("$.event_name").alias("b_event_name"),
        _text("$.event_id").alias("b_event_id"),
        _text("$.event_origin").alias("b_event_origin"),
        _text("$.event_date").alias("b_event_date"),
        _text("$.page_id").alias("b_page_id"),
        _text("$.page_date").alias("b_page_date"),
        F.when(_is_type("$.event_timestamp", "BIGINT"), F.try_variant_get(_v("$.event_timestamp"), "$", "bigint"))
        .alias("b_event_timestamp"),
    )


def check_columns(parsed: DataFrame, sender_agent: str = SENDER_AGENT) -> DataFrame:
    """One boolean column per documented rejection, each true when the hit fails that check."""
    origin = F.col("b_event_origin")
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | _absent(f"$.{f}")
    bad_format = (
        ~_real_date(F.col("b_event_date"))
        | ~_real_date(F.col("b_page_date"))
        | F.col("b_event_timestamp").isNull()
        | ~F.coalesce(F.col("client_id").rlike(CLIENT_ID_RE), F.lit(False))
        | (F.col("session_cookie").isNotNull() & ~F.coalesce(F.col("session_cookie").rlike(SESSION_COOKIE_RE),
                                                              F.lit(False)))
    )
    offline = origin == OFFLINE
    return parsed.select(
        "*",
        (~F.coalesce(F.col("method") == "POST", F.lit(False))).alias("bad_method"),
        (F.col("body").isNull() | ~F.col("is_object")).alias("malformed_json"),
        missing.alias("missing_fields"),
        (~F.coalesce(origin.isin(SITE, OFFLINE), F.lit(False))).alias("bad_origin"),
        bad_format.alias("bad_format"),
        F.coalesce(offline & (F.col("b_event_name") == "page_view"), F.lit(False)).alias("offline_page_view"),
        F.coalesce(
            offline & ~(F.coalesce(F.col("api_key_valid"), F.lit(False)) & F.coalesce(F.col("user_agent") == sender_agent, F.lit(False))),
            F.lit(False),
        ).alias("offline_auth"),
    )


VALIDATION_ORDER = (
    ("bad_method", "method"),
    ("malformed_json", "malformed_json"),
    ("missing_fields", "missing_fields"),
    ("bad_origin", "bad_origin"),
    ("bad_format", "bad_format"),
    ("offline_page_view", "offline_page_view"),
    ("offline_auth", "offline_auth"),
)


def first_reason(order) -> Column:
    """The reason of the first failing check in `order`, a sequence of (check column, reason)."""
    out = None
    for c, reason in order:
        out = F.when(F.col(c), F.lit(reason)) if out is None else out.when(F.col(c), F.lit(reason))
    return out


def validate_hits(hits: DataFrame, sender_agent: str = SENDER_AGENT) -> DataFrame:
    """Accepted or rejected with the first failing documented check, per hit."""
    checked = check_columns(parse_hits(hits), sender_agent)
    reason = first_reason(VALIDATION_ORDER)
    return checked.select("hit_id", reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def bot_pattern(keywords=BOT_KEYWORDS) -> str:
    return "(?i)(" + "|".join(re.escape(k) for k in keywords) + ")"


def is_bot(user_agent: Column, keywords=BOT_KEYWORDS) -> Column:
    """True when the user agent is missing, empty or names a bot, crawler, library or automation tool."""
    return user_agent.isNull() | (user_agent == "") | user_agent.rlike(bot_pattern(keywords))


def bot_filter(hits: DataFrame) -> DataFrame:
    return hits.select("hit_id", is_bot(F.col("user_agent")).alias("is_bot"))


def _header(name: str) -> Column:
    return F.try_element_at(F.col("geo_headers"), F.lit(name))


def geo_columns() -> list[Column]:
    """Country and city from whichever geo headers the host logged."""
    out = []
    for field in ("Country", "City"):
        primary = _header(f"X-Appengine-{field}")
        out.append(
            F.when(primary.isNotNull() & (primary != ""), primary).otherwise(_header(f"X-Gclb-{field}"))
            .alias(field.lower())
        )
    return out


def geo_enrich(hits: DataFrame) -> DataFrame:
    """Country and city per hit; the raw address is not carried."""
    return hits.select("hit_id", *geo_columns())


def access_checks(hits: DataFrame, lists: DataFrame) -> DataFrame:
    """Hits with `access_reason`: 'origin' outside a non-empty allow list, else 'banned_ip', else NULL.

    A NULL origin (as from a backend sender) passes the origin check; an empty
    list disables its check; a repeated entry changes nothing.
    """
    allowed = lists.where(F.col("list_name") == "allowed_origin").select(F.col("value").alias("__origin")).distinct()
    banned = lists.where(F.col("list_name") == "banned_ip").select(F.col("value").alias("__ip")).distinct()
    has_allowed = allowed.limit(1).count() > 0
    allowed = allowed.select("__origin", F.lit(True).alias("__allowed"))
    banned = banned.select("__ip", F.lit(True).alias("__banned"))
    j = hits.join(allowed, hits.origin == allowed.__origin, "left").join(banned, hits.ip == banned.__ip, "left")
    reason = F.when(
        F.lit(has_allowed) & F.col("origin").isNotNull() & F.col("__allowed").isNull(), F.lit("origin")
    ).when(F.col("__banned").isNotNull(), F.lit("banned_ip"))
    return j.select(*hits.columns, reason.alias("access_reason"))


def access_filter(hits: DataFrame, lists: DataFrame) -> DataFrame:
    checked = access_checks(hits.select("hit_id", "origin", "ip"), lists)
    return checked.select(
        "hit_id", F.col("access_reason").isNull().alias("allowed"), F.col("access_reason").alias("reason")
    )


BASE64_RE = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
TOKEN_TEXT_RE = rf"^({ID15}_{ID15})\.([0-9]+)\z"
TOKEN_MAX_AGE_MS = 300_000


def link_token_status(token: Column, event_ts: Column) -> tuple[Column, Column]:
    """(status, session id) of a cross-domain link token: base64 of `session_id.millis`."""
    decoded = F.try_to_binary(token, F.lit("base64")).cast("string")
    well_encoded = token.rlike(BASE64_RE) & decoded.isNotNull() & F.is_valid_utf8(decoded)
    sid = F.regexp_extract(decoded, TOKEN_TEXT_RE, 1)
    digits = F.regexp_extract(decoded, TOKEN_TEXT_RE, 2)
    millis = F.when(F.length(digits) <= 18, digits.try_cast("bigint"))
    status = (
        F.when(~F.coalesce(well_encoded, F.lit(False)), "not_base64")
        .when(~decoded.rlike(TOKEN_TEXT_RE), "bad_format")
        .when(millis.isNull() | (millis > event_ts), "future")
        .when(event_ts - millis > TOKEN_MAX_AGE_MS, "expired")
        .otherwise("valid")
    )
    return status, F.when(status == "valid", sid)


def cross_domain_stitch(hits: DataFrame) -> DataFrame:
    """Decode link tokens on landing page views and name the session each one continues."""
    p = parse_hits(hits)
    query = F.try_variant_get(F.col("v"), "$.page_data.page_query", "string")
    rows = p.where(
        (F.col("b_event_name") == "page_view")
        & F.col("b_event_timestamp").isNotNull()
        & F.coalesce(query.contains("na_id="), F.lit(False))
    ).select("hit_id", "b_event_timestamp", F.regexp_extract(query, "na_id=([^&]*)", 1).alias("token"))
    status, sid = link_token_status(F.col("token"), F.col("b_event_timestamp"))
    return rows.select("hit_id", status.alias("token_status"), sid.alias("cross_domain_id"))


def consent_gate(hits: DataFrame, sender_agent: str = SENDER_AGENT) -> DataFrame:
    """With consent mode respected, drop hits without consent state and hold denied ones.

    A denied hit is released when a later hit of the same client and page grants
    analytics storage; the lookup is a window over (client, page), which is
    bounded by one page's hits.
    """
    checked = check_columns(parse_hits(hits), sender_agent)
    rows = checked.where(first_reason(VALIDATION_ORDER).isNull() & (F.col("b_event_origin") == SITE)).select(
        "hit_id",
        "client_id",
        "b_page_id",
        "b_event_timestamp",
        F.try_variant_get(F.col("v"), "$.consent_data.respect_consent_mode", "string").alias("mode"),
        F.try_variant_get(F.col("v"), "$.consent_data.analytics_storage", "string").alias("analytics"),
    )
    later_grant = F.max(F.when(F.col("analytics") == "Granted", F.col("b_event_timestamp"))).over(
        Window.partitionBy("client_id", "b_page_id")
    )
    respected = F.coalesce(F.col("mode") == "Yes", F.lit(False))
    released = (
        respected
        & F.col("analytics").isNotNull()
        & (F.col("analytics") != "Granted")
        & F.coalesce(later_grant > F.col("b_event_timestamp"), F.lit(False))
    )
    kept = ~respected | (F.col("analytics") == "Granted") | released
    return rows.select("hit_id", F.coalesce(kept, F.lit(False)).alias("kept"), released.alias("released_late"))


def _slot(x: Column) -> Column:
    t = F.schema_of_variant(x)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BIGINT", "int")
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), "float")
        .when(t == "BOOLEAN", "bool")
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), "json")
    )


def _value_text(x: Column) -> Column:
    t = F.schema_of_variant(x)
    return F.when(t == "STRING", F.try_variant_get(x, "$", "string")).when(t != "VOID", F.to_json(x))


def typed_entries(obj: Column) -> Column:
    """An object's keys as (name, slot, value text) structs; JSON null values are left out."""
    m = F.try_variant_get(obj, "$", "map<string,variant>")
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.struct(
            e["key"].alias("name"),
            _slot(e["value"]).alias("slot"),
            _value_text(e["value"]).alias("value"),
        ),
    )
    return F.filter(entries, lambda e: e["slot"].isNotNull())


def payload_load(hits: DataFrame) -> DataFrame:
    """Typed parameter entries of each bag object in the hit bodies, one row per key with a value."""
    return hits.select("hit_id", F.inline(bag_entries(BAG_OBJECTS)(F.col("body"))))
