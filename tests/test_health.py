"""Approximate daily volumes against exact ones."""

from __future__ import annotations

import pytest

from sitelens.plans.health_reports import COUNTED, daily_health, daily_health_approx
from sitelens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approximate_counts_are_close_to_exact_ones(spark, data_root, scale):
    log = read_table(spark, f"{data_root}/{scale}", "events_raw")
    exact = daily_health(log, "2100-01-01", 100_000).collect()
    close = daily_health_approx(log).collect()
    assert [r.event_date for r in close] == [r.event_date for r in exact]
    for a, b in zip(close, exact):
        for name, _ in COUNTED:
            assert abs(a[name] - b[name]) <= max(2 if b[name] < 40 else 0, 0.05 * b[name])
