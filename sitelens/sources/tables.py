"""Reading the stored tables and resolving where jobs may write.

Tables are Parquet datasets named after the table under one data directory.
Jobs that write (the event log, reject tables, snapshots, stream checkpoints)
write below the folder the cluster names in `spark.checkpoint.dir`, which is a
shared file system on a real cluster.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder named `<name>.parquet`)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs that write place their output below it.

    Where it is unset, a session that runs in one process gets a temporary folder of its
    own; on a cluster that is an error, since executors don't share local folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs that write tables or checkpoints need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, below the shared folder."""
    return f"{shared_dir(spark)}/sitelens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` with a reliable checkpoint in the shared checkpoint folder.

    Used before a DataFrame is read several times (for example by quantile
    sketches and the joins that follow), so its plan runs once.
    """
    sc = df.sparkSession.sparkContext
    path = shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write `df` as a table of its own in the shared folder and read it back.

    Used for per-client values that are joined to all rows of the clients: adaptive
    execution splits a heavy client only if no aggregate lies directly under the join.
    """
    path = new_run_dir(df.sparkSession, "written")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
