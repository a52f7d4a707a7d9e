"""JSON payloads in and out of the typed parameter bags.

Export is the inverse of loading: each stored bag becomes a JSON object of
name to value, taking the first non-NULL of the string, int, float, json and
bool slots; a json slot is embedded as parsed JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import BAG_COLUMNS, first_of_each_name

ENVELOPE = ("event_name", "event_id", "event_origin", "event_date", "event_timestamp", "page_id", "page_date")


def _slot_variant(value: Column, slot: str) -> Column:
    x = value.getField(slot)
    return F.try_parse_json(x) if slot == "json" else x.cast("variant")


def bag_object(bag: str, slots) -> Column:
    """A bag as map<name, variant>: valueless entries dropped, the first entry of a repeated name kept."""
    b = F.col(bag)

    def value_of(e):
        return F.coalesce(*[_slot_variant(e["value"], s) for s in slots])

    with_value = F.filter(
        F.transform(b, lambda e: F.struct(e["name"].alias("name"), value_of(e).alias("v"))),
        lambda e: e["v"].isNotNull() & e["name"].isNotNull(),
    )
    return F.map_from_entries(first_of_each_name(with_value))


BAG_SLOTS = {
    "user_data": ("string", "int", "float", "json", "bool"),
    "session_data": ("string", "int", "float", "json", "bool"),
    "page_data": ("string", "int", "float", "json", "bool"),
    "event_data": ("string", "int", "float", "json", "bool"),
    "consent_data": ("string",),
    "gtm_data": ("string", "int"),
}


def payload_export(log: DataFrame) -> DataFrame:
    """One JSON payload per stored event: its envelope plus one object per non-NULL bag."""
    fields = [
        F.col("event_name"),
        F.col("event_id"),
        F.col("event_origin"),
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        F.col("event_timestamp"),
        F.col("page_id"),
        F.date_format("page_date", "yyyy-MM-dd").alias("page_date"),
    ]
    objects = [F.when(F.col(b).isNotNull(), bag_object(b, BAG_SLOTS[b])).alias(b) for b in BAG_COLUMNS]
    return log.select("event_id", F.to_json(F.struct(*fields, *objects)).alias("payload"))
