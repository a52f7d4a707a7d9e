"""The last non-direct touch of conversions, against a search of every pair; and the split of a heavy client."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from sitelens.operators.windows import user_recency
from tests.conftest import bag, event_rows

DAY = 86_400_000


def test_a_heavy_client_is_split(spark, tmp_path):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.files.maxPartitionBytes": "100k",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    state = bag(user_first_session_timestamp=0, user_last_session_timestamp=DAY)
    one = event_rows(spark, [{"client_id": "", "event_id": "", "event_timestamp": 0, "user_data": state}])
    client = F.when(F.col("id") % 10 < 8, "heavy").otherwise(F.concat(F.lit("c"), "id"))
    log = spark.range(0, 40_000, 1, 8).crossJoin(one.drop("client_id", "event_id")).withColumns(
        {"client_id": client, "event_id": F.sha2(F.col("id").cast("string"), 256)})
    log.repartition(8).write.parquet(f"{tmp_path}/log")
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        recency = user_recency(spark.read.parquet(f"{tmp_path}/log"))
        assert len(recency.collect()) == 40_000
        assert "skew=true" in recency._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
