"""Layers of parameters."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.operators.documents import merge_layers


def test_the_highest_layer_wins_and_each_is_made_once(spark):
    entries = F.expr("array(named_struct('name', upper('a'), 'slot', 'int', 'value', '1'))")
    merged = spark.range(1).select(merge_layers([("tag", entries), ("shared", entries)]).alias("entries"))
    assert [tuple(e) for e in merged.first().entries] == [("A", "int", "1", "tag")]
    assert merged._jdf.queryExecution().analyzed().toString().count("upper(") == 2
