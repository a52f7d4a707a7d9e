"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitelens.sources.tables import new_run_dir


def stored(df: DataFrame, job: str = "corpus") -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    The plan behind it runs once, and later stages survive the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
