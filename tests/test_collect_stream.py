"""Collecting hits as a stream: the same result as in batch, across micro-batches and restarts."""

from __future__ import annotations

import random
from sitelens.sources.tables import new_run_dir, read_table
from sitelens.streaming.offline import append_backend_events

MINUTE = 60_000


def test_backend_events_reach_the_log_and_unknown_pages_the_reject_table(spark, data_root):
    hits, log = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("hits", "events_raw"))
    backend = hits.where("user_agent = 'Backend Sender - Streaming Protocol'")
    log = log.where("crc32(page_id) % 3 > 0")  # so that some of the pages are unknown
    out = new_run_dir(spark, "test")
    for batch_id in (0, 0):  # a repeated micro-batch
        append_backend_events(backend, batch_id, log, out)
    attached = {r.hit_id for r in spark.read.parquet(f"{out}/attached").collect()}
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert attached and rejects and {r.reject_reason for r in rejects} == {"unknown_page"}
    assert attached.isdisjoint(r.hit_id for r in rejects)
    stored = spark.read.parquet(f"{out}/events_raw")
    assert stored.count() + spark.read.parquet(f"{out}/refused_events").count() == len(attached)
    assert stored.where("event_origin != 'Streaming Protocol' or consent_data is not null or exists(page_data, x -> x.name = 'page_status_code')").isEmpty()
