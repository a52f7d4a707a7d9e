"""Typed entries shredded from JSON documents, client profiles, and parameter layering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import SLOTS, first_of_each_name, param
from sitelens.functions.json_entries import document_entries
from sitelens.operators.hits import typed_entries
from sitelens.operators.sessions import SITE, event_order


def json_params(log: DataFrame) -> DataFrame:
    """Top-level keys of the ecommerce order (except items), of each item, and of the dataLayer, typed."""
    return log.select("event_id", F.inline(document_entries(F.col("ecommerce"), F.col("datalayer"))))


def profile_snapshot(log: DataFrame) -> DataFrame:
    """Latest profile per client from site events: first visit, session count and ordered sessions.

    Sessions are reduced to one row each by a grouped aggregate before the
    per-client step, so the client step only gathers one small struct per session.
    """
    site = log.where(F.col("event_origin") == SITE).select(
        "client_id",
        "session_id",
        "event_timestamp",
        "event_id",
        param("user_data", "user_first_session_timestamp", "int").alias("first_ts"),
        param("session_data", "session_number", "int").alias("session_number"),
        param("session_data", "session_start_timestamp", "int").alias("start_timestamp"),
        param("session_data", "session_end_timestamp", "int").alias("end_timestamp"),
    )
    per_session = site.groupBy("client_id", "session_id").agg(
        F.max_by(F.struct("session_number", "start_timestamp", "end_timestamp"), event_order()).alias("s"),
        F.max_by(F.struct("event_timestamp", "event_id", "first_ts"), event_order()).alias("latest"),
    )
    per_client = per_session.groupBy("client_id").agg(
        F.max_by(F.col("latest.first_ts"), F.struct("latest.event_timestamp", "latest.event_id"))
        .alias("first_session_timestamp"),
        F.count(F.lit(1)).alias("session_count"),
        F.collect_list(
            F.struct(
                "s.start_timestamp", "session_id", "s.session_number", "s.end_timestamp"
            )
        ).alias("raw"),
    )
    ordered = F.array_sort(F.col("raw"))
    return per_client.select(
        "client_id",
        "first_session_timestamp",
        "session_count",
        F.transform(
            ordered,
            lambda s: F.struct(
                s["session_id"].alias("session_id"),
                s["session_number"].alias("session_number"),
                s["start_timestamp"].alias("start_timestamp"),
                s["end_timestamp"].alias("end_timestamp"),
            ),
        ).alias("sessions"),
    )


# Parameters no lower layer may override: ids and the standard event parameters.
PROTECTED = (
    "client_id", "session_id", "page_id", "event_id", "event_name", "event_date", "event_timestamp", "event_origin",
    "event_type", "source", "tld_source", "campaign", "campaign_id", "campaign_click_id", "campaign_term",
    "campaign_content", "browser_name", "browser_version", "browser_language", "user_agent", "device_type",
    "device_model", "device_vendor", "os_name", "os_version", "screen_size", "viewport_size", "country", "city",
    "cross_domain_id", "total_page_load_time",
)


#: Layers that site owners fill with whatever they like.
CUSTOM_LAYERS = ("datalayer",)


def merge_layers(layers: list[tuple[str, Column]], protected=PROTECTED) -> Column:
    """Merge entry arrays (name, slot, value), highest priority first, into one array with the winning layer.

    A name takes the value of the highest layer that has it.  Protected names
    are never taken from a custom layer, even if no other layer has them.
    """
    def tag(layer: str):
        return lambda e: F.struct(
            e["name"].alias("name"), e["slot"].alias("slot"), e["value"].alias("value"), F.lit(layer).alias("layer")
        )

    tagged = [F.transform(entries, tag(layer)) for layer, entries in layers]
    allowed = [
        F.filter(t, lambda e: ~e["name"].isin(*protected)) if layer in CUSTOM_LAYERS else t
        for (layer, _), t in zip(layers, tagged)
    ]
    return first_of_each_name(F.concat(*[F.coalesce(a, F.array()) for a in allowed]))


def stored_entries(bag: Column) -> Column:
    """A stored bag's parameters as (name, slot, value) entries, without those that have no value."""
    def typed(e: Column) -> Column:
        value = e["value"]
        slot = reduce(lambda found, s: found.when(value[s].isNotNull(), s), SLOTS[1:], F.when(value[SLOTS[0]].isNotNull(), SLOTS[0]))
        return F.struct(e["name"].alias("name"), slot.alias("slot"), F.coalesce(*[value[s].cast("string") for s in SLOTS]).alias("value"))

    return F.filter(F.transform(bag, typed), lambda e: e["slot"].isNotNull())


def merge_params(hits: DataFrame, states: DataFrame) -> DataFrame:
    """Resolve layered parameters of each hit, one row per (scope, name) with the winning layer.

    Events: values set by the server (the geo fields) over the tag's event_data, over
    page_data, which all events of a page share, over the dataLayer.  Users and sessions:
    the server's state in `states` (hit_id, user_data, session_data) over the user_data and
    session_data that the tracker shares.  Refused hits have no state.
    """
    def sent(name: str) -> Column:
        return typed_entries(F.try_variant_get(F.col("v"), f"$.{name}", "variant"))

    geo = F.array(*[F.struct(F.lit(n).alias("name"), F.lit("string").alias("slot"), F.col(n).alias("value")) for n in ("country", "city")])
    layers = {
        "event": [("server", F.filter(geo, lambda e: e["value"].isNotNull())), ("tag", sent("event_data")),
                  ("shared", sent("page_data")), ("datalayer", sent("dataLayer"))],
        "user": [("server", stored_entries(F.col("state.user_data"))), ("shared", sent("user_data"))],
        "session": [("server", stored_entries(F.col("state.session_data"))), ("shared", sent("session_data"))],
    }
    scopes = F.array(*[F.struct(F.lit(scope).alias("scope"), merge_layers(found).alias("entries")) for scope, found in layers.items()])
    known = states.select("hit_id", F.struct("user_data", "session_data").alias("state"))
    return hits.join(known, "hit_id", "left").select("hit_id", F.inline(scopes)).select("hit_id", "scope", F.inline("entries"))
