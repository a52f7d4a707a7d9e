"""Operators checked against brute-force models and hand-computed cases."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import bag
from sitelens.operators.ranking import percent_ranks

MIN = 60_000


def sequential_sessions(hits, timeout=30 * MIN):
    """The documented rule applied hit by hit: reference model for the distributed version."""
    out, state = {}, {}
    for hit_id, client, ts, pv in sorted(hits, key=lambda h: (h[1], h[2], h[0])):
        last_kept, sessions, pages = state.get(client, (None, 0, 0))
        alive = last_kept is not None and ts - last_kept <= timeout
        if pv:
            sessions, pages = (sessions, pages + 1) if alive else (sessions + 1, 1)
            out[hit_id] = (sessions, pages, False)
            last_kept = ts
        elif alive:
            out[hit_id] = (sessions, pages, False)
            last_kept = ts
        else:
            out[hit_id] = (None, None, True)
        state[client] = (last_kept, sessions, pages)
    return out


def test_percent_ranks_equal_spark(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 30), rng.choice([1.5, 2.0, rng.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long, m double")
    mine = percent_ranks(df, {"p": "-k", "q": "m"})
    ref = df.select(
        "id", F.percent_rank().over(Window.orderBy(F.col("k").desc())).alias("a"), F.percent_rank().over(Window.orderBy("m")).alias("b")
    )
    assert mine.join(ref, "id").where("abs(p - a) < 1e-12 and abs(q - b) < 1e-12").count() == 500
    lone = spark.createDataFrame([(1, 5)], "id long, k long")
    assert percent_ranks(lone, {"p": "k"}).collect()[0]["p"] == 1.0


def _session_rows(session, client, start, names, origin="Website", gap=1000, end_delta=None, **extra):
    rows = []
    for i, name in enumerate(names):
        ts = start + i * gap
        end = start + (end_delta if end_delta is not None else i * gap)
        rows.append(
            dict(
                client_id=client, user_date="2024-01-01", session_id=session, session_date="2024-01-10",
                page_id=f"{session}-p", page_date="2024-01-10", event_name=name, event_id=f"{session}-p_{i:03d}",
                event_date="2024-01-10", event_timestamp=ts, event_origin=origin,
                session_data=bag(session_start_timestamp=start, session_end_timestamp=end, session_number=1,
                                 **extra),
            )
        )
    return rows
