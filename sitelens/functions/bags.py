"""Parameter bags: arrays of (name, value) entries whose value has typed slots.

A bag never needs exploding to read one parameter: the entry is found by its
position in the array of names, so every lookup stays a codegen'd expression
evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = T.StructType(
    [
        T.StructField("string", T.StringType()),
        T.StructField("int", T.LongType()),
        T.StructField("float", T.DoubleType()),
        T.StructField("json", T.StringType()),
        T.StructField("bool", T.BooleanType()),
    ]
)
BAG = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", VALUE)]))
CONSENT_BAG = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("value", T.StructType([T.StructField("string", T.StringType())])),
        ]
    )
)
GTM_BAG = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField(
                "value",
                T.StructType([T.StructField("string", T.StringType()), T.StructField("int", T.LongType())]),
            ),
        ]
    )
)

BAG_COLUMNS = ("user_data", "session_data", "page_data", "event_data", "consent_data", "gtm_data")
SLOTS = ("string", "int", "float", "json", "bool")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entry(bag, name: str) -> Column:
    """The first entry of `bag` called `name`, or NULL.

    `array_position` is 1-based and 0 when absent; `get` is 0-based and gives
    NULL for -1, so an absent name or a NULL bag both give NULL.
    """
    b = _col(bag)
    return F.get(b, F.array_position(b.getField("name"), F.lit(name)) - 1)


def param(bag, name: str, slot: str = "string") -> Column:
    """Value of parameter `name` in `slot`; NULL if absent or stored in another slot."""
    return entry(bag, name).getField("value").getField(slot)


def first_value(value: Column, slots) -> Column:
    """The first non-NULL of the given slots of an entry value."""
    return F.coalesce(*[value.getField(s).cast("string") if s != "json" else value.getField(s) for s in slots])


def first_of_each_name(entries: Column) -> Column:
    """Named entries without those whose name is null or stands earlier in the array."""
    def first(found: Column) -> Column:
        names = found["name"]
        differ = F.size(F.array_distinct(F.array_compact(names))) == F.size(names)
        return F.when(differ, found).otherwise(F.filter(found, lambda e, i: F.array_position(names, e["name"]) == i + 1))

    # As a lambda's variable the entries are made once; named directly, they would be made anew for each entry.
    return F.get(F.transform(F.array(entries), first), F.lit(0))
