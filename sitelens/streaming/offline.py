"""Backend events as a stream: each is attached to the page it names and appended to the event log.

Hits that name an unknown page go to the reject table.  Only valid hits of the backend
sender are taken; all others in the stream are left alone.  A repeated micro-batch, as
after a restart, stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.hits import OFFLINE, SENDER_AGENT, VALIDATION_ORDER, allow_duplicate_keys, check_columns, first_reason, parse_hits
from sitelens.operators.offline import OFFLINE_COLUMNS, attach_offline
from sitelens.plans.collector import collected, log_of_named_pages, refuse_unknown_pages, write_collected
from sitelens.sources.tables import new_run_dir, read_table
from sitelens.streaming.sources import run_to_end, table_stream


def append_backend_events(batch: DataFrame, batch_id: int, log: DataFrame, store: str, sender_agent: str = SENDER_AGENT) -> None:
    """Store one micro-batch: its attached events, the refused hits, and the rows of `attached` in a folder of the batch."""
    checked = check_columns(parse_hits(batch), sender_agent)
    # Several tables are written from the few hits of the backend: check the whole batch once.
    backend = checked.where(first_reason(VALIDATION_ORDER).isNull() & (F.col("b_event_origin") == OFFLINE)).withColumns(
        {"pre_reason": F.lit(None).cast("string"), "visit_reason": F.lit(None).cast("string")}).persist()
    named_log = log_of_named_pages(backend, log)
    write_collected(collected(refuse_unknown_pages(backend, named_log), None, named_log), store)
    attach_offline(backend.select(*batch.columns), named_log, sender_agent).select(*OFFLINE_COLUMNS).write.mode("overwrite").parquet(f"{store}/attached/batch={batch_id}")
    backend.unpersist()


def attach_stream(hits: DataFrame, log: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Start attaching the backend events of a stream of hits; it appends to the tables below `store`."""
    allow_duplicate_keys(hits.sparkSession)
    return (
        hits.writeStream.foreachBatch(lambda batch, batch_id: append_backend_events(batch, batch_id, log, store))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def run_offline_events_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed hits and return the events that were attached to a page."""
    out = new_run_dir(spark, "offline_events_attach")
    run_to_end(attach_stream(table_stream(spark, data_dir, "hits"), read_table(spark, data_dir, "events_raw"), out, f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/attached").select(*OFFLINE_COLUMNS)
