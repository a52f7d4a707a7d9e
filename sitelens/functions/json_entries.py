"""Typed entries of JSON objects, with every number exactly as it was written.

Spark's own JSON functions turn 12.50 into 12.5 and 1e3 into 1000.0, and keep the first of
repeated keys in some places and the last in others.  These functions read documents in
Arrow batches instead: numbers keep their text and the last of repeated keys wins.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAG_ENTRY = T.StructType([T.StructField(name, T.StringType()) for name in ("bag", "name", "slot", "value")])
DOCUMENT_ENTRY = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("item_number", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ("name", "slot", "value")]
)


class Number(str):
    """A JSON number as written."""

    __slots__ = ()


def _refuse(text: str):
    raise ValueError(f"{text} is not JSON")


_read = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse).decode


def read_object(text: str | None) -> dict | None:
    """The object that `text` holds; None if it is null, no valid JSON, nested too deeply, or something else."""
    try:
        value = _read(text) if text else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def compact(value) -> str:
    """`value` as JSON without white space."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def slot_and_text(value) -> tuple[str | None, str | None]:
    """The slot for a JSON value and its text; a null has neither."""
    if value is None:
        return None, None
    if isinstance(value, Number):
        return "float" if set(value) & set(".eE") else "int", value
    if isinstance(value, bool):
        return "bool", "true" if value else "false"
    if isinstance(value, str):
        return "string", value
    return "json", compact(value)


def _clean(text: str | None) -> str | None:
    """`text` with halves of surrogate pairs replaced, which no UTF-8 text can hold."""
    return text if text is None or text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _lists(rows: list[list[tuple]], entry: T.StructType) -> pa.Array:
    """One array of structs per row, with the fields of `entry`."""
    columns = list(zip(*(x for row in rows for x in row))) or [()] * len(entry)
    whole = [isinstance(field.dataType, T.LongType) for field in entry]
    values = [pa.array(c, pa.int64()) if w else pa.array(map(_clean, c), pa.string()) for c, w in zip(columns, whole)]
    ends = [0]
    for row in rows:
        ends.append(ends[-1] + len(row))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, entry.names))


def bag_entries(bags: tuple[str, ...]) -> Callable[[Column], Column]:
    """A function of a JSON document that gives the entries of the named objects in it, JSON nulls left out."""

    @F.arrow_udf(T.ArrayType(BAG_ENTRY))
    def entries(documents: pa.Array) -> pa.Array:
        rows = []
        for text in documents.to_pylist():
            found = read_object(text) or {}
            typed = [(bag, name, *slot_and_text(value)) for bag in bags if isinstance(found.get(bag), dict) for name, value in found[bag].items()]
            rows.append([x for x in typed if x[2]])
        return _lists(rows, BAG_ENTRY)

    return entries


def _document_rows(order: dict, datalayer: dict) -> Iterator[tuple]:
    items = order.get("items")
    parts = [("ecommerce", None, {k: v for k, v in order.items() if k != "items"})]
    parts += [("item", i, item) for i, item in enumerate(items if isinstance(items, list) else [], 1) if isinstance(item, dict)]
    for source, number, values in [*parts, ("datalayer", None, datalayer)]:
        for name, value in values.items():
            slot, text = slot_and_text(value)
            if slot == "int" and not (len(text) <= 20 and -(2**63) <= int(text) < 2**63):
                slot = "float"  # whole numbers beyond 64 bits don't fit the slot for them
            yield source, number, name, slot, text


@F.arrow_udf(T.ArrayType(DOCUMENT_ENTRY))
def document_entries(ecommerce: pa.Array, datalayer: pa.Array) -> pa.Array:
    """The entries of an order, of each of its items, and of the dataLayer, JSON nulls included."""
    pairs = zip(ecommerce.to_pylist(), datalayer.to_pylist())
    return _lists([list(_document_rows(read_object(a) or {}, read_object(b) or {})) for a, b in pairs], DOCUMENT_ENTRY)
