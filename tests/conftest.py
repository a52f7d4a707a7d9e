"""Shared Spark session and helpers for building small event-log rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sitelens.functions.bags import BAG, CONSENT_BAG, GTM_BAG


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sitelens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def bag(**params):
    """A parameter bag from keyword values: str -> string slot, int -> int slot, float -> float slot."""
    out = []
    for name, v in params.items():
        slots = {"string": None, "int": None, "float": None, "json": None, "bool": None}
        if isinstance(v, bool):
            slots["bool"] = v
        elif isinstance(v, int):
            slots["int"] = v
        elif isinstance(v, float):
            slots["float"] = v
        elif v is not None:
            slots["string"] = v
        out.append({"name": name, "value": slots})
    return out


EVENT_SCHEMA = (
    f"client_id string, user_date date, user_data {BAG.simpleString()}, session_id string, session_date date, "
    f"session_data {BAG.simpleString()}, page_id string, page_date date, page_data {BAG.simpleString()}, "
    f"event_name string, event_id string, event_date date, event_timestamp bigint, event_origin string, "
    f"event_data {BAG.simpleString()}, ecommerce string, datalayer string, "
    f"consent_data {CONSENT_BAG.simpleString()}, gtm_data {GTM_BAG.simpleString()}"
)


def event_rows(spark, rows):
    """Event-log rows from dicts; missing columns are NULL, dates are ISO strings or date objects."""
    import datetime as dt

    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(EVENT_SCHEMA)
    full = []
    for r in rows:
        rec = {f.name: r.get(f.name) for f in schema.fields}
        for k in ("user_date", "session_date", "page_date", "event_date"):
            if isinstance(rec[k], str):
                rec[k] = dt.date.fromisoformat(rec[k])
        full.append(rec)
    return spark.createDataFrame(full, schema)
