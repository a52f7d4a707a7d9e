"""Journeys, page flow, volume alerts and the parameter catalog on small made-up logs and against plain models."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from sitelens.plans.tracking_reports import parameter_catalog, tracking_alerts
from sitelens.sources.tables import read_table
from tests.conftest import bag, event_rows

DAY = 86_400_000


def visit(n, client, day, channel, value=None):
    return {
        "event_id": f"e{n}", "event_name": "page_view" if value is None else "purchase", "event_timestamp": day * DAY + n,
        "client_id": client, "session_id": f"s{n:03}", "session_date": "2024-01-10", "event_origin": "Website",
        "ecommerce": None if value is None else json.dumps({"value": value}),
        "session_data": bag(session_channel_grouping=channel, session_start_timestamp=day * DAY + n),
    }


def chance_to_convert(journeys, removed=()):
    """By repeated steps through the chain, where entering a removed channel loses the journey."""
    steps = defaultdict(Counter)
    for channels, end in journeys:
        path = ["start", *[("at", c) for c in channels], end]
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1
    chance = defaultdict(float, converted=1.0)
    for _ in range(2000):
        for a, following in steps.items():
            chance[a] = sum(k * chance[b] for b, k in following.items() if b not in removed) / following.total()
    return chance["start"]


def test_alerts_equal_a_plain_model(spark):
    start = dt.date(2024, 1, 1)
    volumes = {"stops": [5] * 30, "surges": [2, 3] * 20 + [30], "new": [0] * 35 + [4]}
    rows = [
        {"event_id": f"{name}{day}-{i}", "event_name": name, "event_date": start + dt.timedelta(day)}
        for name, counts in volumes.items() for day, n in enumerate(counts) for i in range(n)
    ]
    got = {(r.event_date, r.event_name): r[2:] for r in tracking_alerts(event_rows(spark, rows + rows[:50]), end="2024-02-20").collect()}
    expected = {}
    for name, counts in volumes.items():
        counts = counts + [0] * 60
        for day in range(28, 51):
            before, now = counts[day - 28 : day], counts[day]
            if now or any(before):
                mean, spread = np.mean(before), np.std(before)
                alert = "drop" if now < mean - 3 * spread else "surge" if now > mean + 3 * spread else None
                expected[start + dt.timedelta(day), name] = (now, pytest.approx(mean), pytest.approx(spread), alert)
    assert got == expected
    assert {a[3] for a in expected.values()} == {"drop", "surge", None}


def test_parameter_catalog(spark, data_root):
    log = read_table(spark, f"{data_root}/odd", "events_raw")
    expected = defaultdict(lambda: [0, 0, 0, set(), []])
    bags = ["user_data", "session_data", "page_data", "event_data", "consent_data", "gtm_data"]
    for row in log.select("event_date", *bags).collect():
        for held in bags:
            names = Counter(e.name for e in row[held] or [])
            for name, n in names.items():
                slots = {s for e in row[held] if e.name == name and e.value for s, v in e.value.asDict().items() if v is not None}
                found = expected[held, name]
                found[0] += 1
                found[1] += bool(slots)
                found[2] += n > 1
                found[3] |= slots
                found[4] += [row.event_date] if slots else []
    got = {(r.bag, r.name): tuple(r)[2:] for r in parameter_catalog(log).collect()}
    assert got == {k: (a, b, c, sorted(s), min(d, default=None), max(d, default=None)) for k, (a, b, c, s, d) in expected.items()}
