"""The event log's files, erasure, numbers as written, layered parameters and days in any time zone."""

from __future__ import annotations

import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitelens.functions.days import as_of_millis, utc_date
from sitelens.operators.documents import json_params, merge_params
from sitelens.operators.hits import check_columns, parse_hits, payload_load
from sitelens.plans.event_reports import events_debug
from sitelens.sources.tables import read_table
from tests.conftest import bag, event_rows

HIT = "hit_id long, method string, user_agent string, api_key_valid boolean, country string, city string, body string"


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_numbers_stay_as_written(spark):
    log = event_rows(spark, [{"event_id": "e", "ecommerce": '{"value": 66.0, "items": [{"price": 5.0, "quantity": 2}]}', "datalayer": '{"x": 7}'}])
    assert {r.name: r.value for r in json_params(log).collect()} == {"value": "66.0", "price": "5.0", "quantity": "2", "x": "7"}
    hits = spark.createDataFrame([(1, "POST", "a", None, None, None, '{"event_name": "x", "event_data": {"a": 3.0, "b": "3.0"}}')], HIT)
    assert {r.name: r.value for r in payload_load(hits).collect()} == {"a": "3.0", "b": "3.0"}


def test_numbers_keep_their_text_and_the_last_of_repeated_keys_counts(spark):
    body = r"""{"event_data": {"p": 12.50, "q": 1e3, "big": 12345678901234567890, "r": 1, "n": null, "r": 2.50, "f": true,
               "o": {"x": 1.0, "y": [2.10, "é\ud800", null]}}, "page_data": 5}"""
    hits = spark.createDataFrame([(1, "POST", "a", None, None, None, body), (2, "POST", "a", None, None, None, '{"event_data": {"a": NaN}}')], HIT)
    assert {r.name: (r.slot, r.value) for r in payload_load(hits).collect()} == {
        "p": ("float", "12.50"), "q": ("float", "1e3"), "big": ("int", "12345678901234567890"), "r": ("float", "2.50"), "f": ("bool", "true"),
        "o": ("json", '{"x":1.0,"y":[2.10,"é\ufffd",null]}'),
    }
    log = event_rows(spark, [
        {"event_id": "a", "ecommerce": '{"value": 12345678901234567890, "items": [7, {"q": -1}], "t": null}', "datalayer": '{"cut'},
        {"event_id": "a", "ecommerce": "[1]"}, {"event_id": "b"},
    ])
    assert sorted(map(tuple, json_params(log).collect()), key=str) == [
        ("a", "ecommerce", None, "t", None, None), ("a", "ecommerce", None, "value", "float", "12345678901234567890"), ("a", "item", 2, "q", "int", "-1"),
    ]


def test_layers_of_parameters_in_order(spark):
    body = """{"event_data": {"source": "mail", "own": "1"}, "page_data": {"own": "4", "page_title": "T", "deep": 5}, "user_data": {"plan": "a", "tier": "x"},
              "session_data": {"ab": "b"}, "dataLayer": {"source": "x", "campaign": "y", "own": "2", "deep": 6, "more": "3"}}"""
    hits = parse_hits(spark.createDataFrame([(1, "POST", "a", None, "FR", None, body), (2, "POST", "a", None, None, None, '{"session_data": {"ab": "b"}}')], HIT))
    states = event_rows(spark, [{"user_data": bag(plan="b", user_source="mail"), "session_data": bag(session_number=3, ab=None)}])
    merged = {(r.hit_id, r.scope, r.name): (r.value, r.layer) for r in merge_params(hits, states.withColumn("hit_id", F.lit(1))).collect()}
    assert merged == {
        (1, "event", "country"): ("FR", "server"), (1, "event", "source"): ("mail", "tag"), (1, "event", "own"): ("1", "tag"),
        (1, "event", "page_title"): ("T", "shared"), (1, "event", "deep"): ("5", "shared"), (1, "event", "more"): ("3", "datalayer"),
        (1, "user", "plan"): ("b", "server"), (1, "user", "user_source"): ("mail", "server"), (1, "user", "tier"): ("x", "shared"),
        (1, "session", "session_number"): ("3", "server"), (1, "session", "ab"): ("b", "shared"), (2, "session", "ab"): ("b", "shared"),
    }


def test_a_backend_hit_without_user_agent_is_refused(spark):
    body = '{"event_origin": "Streaming Protocol", "event_name": "purchase"}'
    hits = parse_hits(spark.createDataFrame([(1, "POST", None, True, None, None, body), (2, "POST", "sender", True, None, None, body)], HIT))
    hits = hits.selectExpr("*", "'c' as client_id", "cast(null as string) as session_cookie")
    assert {r.hit_id: r.offline_auth for r in check_columns(hits, "sender").collect()} == {1: True, 2: False}


def test_days_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(utc_date(F.lit(86_400_000 * 3)).cast("string"), utc_date(F.lit(-1)).cast("string"), as_of_millis("1970-01-02")).first()
        assert tuple(row) == ("1970-01-04", "1969-12-31", 86_400_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _shuffled(df, column):
    """How many shuffles of the plan of `df` move `column`."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return sum(f"{column}#" in row for row in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


@pytest.fixture
def no_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_the_debug_view_moves_each_event_once(spark, data_root, no_broadcasts):
    assert _shuffled(events_debug(read_table(spark, f"{data_root}/sf0.001", "events_raw")), "event_data") == 1
