"""Abandoned carts, cohorts, site search, product pairs and ad conversions on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitelens.plans.commerce_reports import product_affinity
from tests.conftest import bag, event_rows

GRANTED = [{"name": n, "value": {"string": "Granted"}} for n in ("ad_storage", "ad_user_data", "ad_personalization")]


def event(n, name, ts, session="s1", client="c1", order=None, day="2024-01-10", first_day="2024-01-10", session_data=None, **params):
    return {
        "event_id": f"e{n}", "event_name": name, "event_timestamp": ts, "session_id": session, "client_id": client,
        "session_date": day, "event_date": day, "user_date": first_day, "event_origin": "Website",
        "ecommerce": None if order is None else order if isinstance(order, str) else json.dumps(order),
        "event_data": bag(**params), "session_data": session_data or [], "consent_data": GRANTED if client != "refuses" else [],
    }


def items(*found):
    return {"items": [{"item_id": i, "quantity": q, "price": p} for i, q, p in found]}


def test_repeated_purchases_do_not_change_product_pairs(spark):
    def buy(n, transaction, *ids):
        order = items(*[(i, 1, 1.0) for i in ids])
        return event(n, "purchase", n, order=order | ({"transaction_id": transaction} if transaction else {}))

    rows = [buy(1, "t1", "a", "b"), buy(2, "t1", "b", "a", "b"), buy(3, None, "b", "c", None), buy(4, None, "b"),
            buy(5, "t5"), event(6, "purchase", 6, order='{"transaction_id": "t6", "items": [{"item_id"')]
    found = {r[:2]: tuple(r)[2:] for r in product_affinity(event_rows(spark, rows)).collect()}
    assert set(found) == {("a", "b"), ("b", "c")}
    assert found["a", "b"] == pytest.approx((1, 3, 1, 1 / 3, 1.0, 1 / 3, 1.0))
    assert found["b", "c"] == pytest.approx((3, 1, 1, 1 / 3, 1 / 3, 1.0, 1.0))
