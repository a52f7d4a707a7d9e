"""JSON payloads of stored events."""

from __future__ import annotations

import json

from tests.conftest import bag, event_rows

from sitelens.sources.payloads import payload_export


def test_the_first_value_of_a_name_counts_and_bags_are_read_once(spark):
    entries = [*bag(a=None), *bag(a=1), *bag(b="x"), *bag(a="later"), {"name": None, "value": bag(c=1)[0]["value"]}]
    rows = [{"event_id": "1", "event_data": entries}, {"event_id": "2", "event_data": bag(a=1, b="x")}, {"event_id": "3", "event_data": []}, {"event_id": "4"}]
    payloads = payload_export(event_rows(spark, rows))
    found = {r.event_id: json.loads(r.payload).get("event_data") for r in payloads.collect()}
    assert found == {"1": {"a": 1, "b": "x"}, "2": {"a": 1, "b": "x"}, "3": {}, "4": None}
    plan = payloads._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 4  # one for each bag with JSON values
