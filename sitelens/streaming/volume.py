"""Streaming daily volume and event forwarding over a growing event log.

Both use `foreachBatch` with one output folder per micro-batch id, overwritten
when a batch is retried, so a restart from the checkpoint neither loses nor
doubles a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.sources.payloads import payload_export
from sitelens.sources.tables import new_run_dir
from sitelens.streaming.sources import run_to_end, table_stream


def daily_volume_state(batch: DataFrame) -> DataFrame:
    """Per-date state contributed by one micro-batch: event counts per (date, session, client)."""
    return batch.groupBy("event_date", "session_id", "client_id").agg(F.count(F.lit(1)).alias("events"))


def daily_volume(state: DataFrame) -> DataFrame:
    """Events, exact distinct sessions and clients per event date from the accumulated state."""
    return state.groupBy("event_date").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("client_id").alias("clients"),
    )


def live_daily_volume(stream: DataFrame, state_dir: str, checkpoint: str):
    """Start the stream that keeps per-date volume state without any lateness cutoff.

    A row updates its own event_date whenever it arrives; the state is the
    (date, session, client) counts written per micro-batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        daily_volume_state(batch).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def run_live_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "live_daily_volume")
    run_to_end(live_daily_volume(table_stream(spark, data_dir, "events_raw"), f"{out}/state", f"{out}/checkpoint"))
    return daily_volume(spark.read.parquet(f"{out}/state"))


@dataclass
class FolderSender:
    """Delivers messages by writing them, with the custom headers, to one folder per micro-batch.

    A retried micro-batch overwrites its own folder: delivery is at least once
    for the consumer and never loses a message.
    """

    path: str
    headers: dict[str, str] = field(default_factory=dict)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        hdr = F.create_map(*[x for k, v in sorted(self.headers.items()) for x in (F.lit(k), F.lit(v))])
        messages.select("event_id", "body", hdr.alias("headers")).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )


def forward_events(stream: DataFrame, sender: Callable[[DataFrame, int], None], checkpoint: str):
    """Start the stream that turns each stored event into its JSON payload and hands it to `sender`."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        sender(payload_export(batch).withColumnRenamed("payload", "body"), batch_id)

    return (
        stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


FORWARD_HEADERS = {"Content-Type": "application/json", "X-Forwarded-By": "sitelens"}


def run_forward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "forward_events")
    sender = FolderSender(f"{out}/delivered", FORWARD_HEADERS)
    run_to_end(forward_events(table_stream(spark, data_dir, "events_raw"), sender, f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/delivered").select("event_id", "body")
