"""Client state carried from the stored log into newly collected hits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sitelens.sources.tables import new_run_dir, read_table
from sitelens.sources.versions import VersionedTable


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """The stored tables, with 40 clients of the log renamed so that they come back in the hits."""
    hits, lists, log = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("hits", "access_lists", "events_raw"))
    new, old = ([r[0] for r in t.where("client_id is not null").select("client_id").distinct().orderBy("client_id").limit(40).collect()] for t in (hits, log))
    names = F.create_map(*[F.lit(x) for pair in zip(old, new) for x in pair])
    return hits, lists, log.withColumn("client_id", F.coalesce(F.try_element_at(names, F.col("client_id")), F.col("client_id")))


def test_a_failed_write_leaves_the_old_version(spark):
    table = VersionedTable(spark, new_run_dir(spark, "versions"))
    assert table.current() is None
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(table.current().select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")))
    assert table.current().count() == 3
