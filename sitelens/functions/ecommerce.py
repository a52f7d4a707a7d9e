"""The `ecommerce` JSON document: one parse per row, tolerant numbers.

Every leaf is read as text, so a number and a quoted number give the same
string, and numbers are then cast with `try_cast`.  A document that is not
valid JSON (for example truncated in transit) is caught by the corrupt-record
column and treated as absent as a whole: nothing is read from its prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen ecommerce event names.
ECOMMERCE_EVENTS = (
    "view_promotion",
    "select_promotion",
    "view_item_list",
    "select_item",
    "view_item",
    "add_to_wishlist",
    "remove_from_wishlist",
    "add_to_cart",
    "remove_from_cart",
    "view_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "purchase",
    "refund",
)

ORDER_TEXT_KEYS = (
    "transaction_id",
    "value",
    "tax",
    "shipping",
    "currency",
    "coupon",
    "item_list_id",
    "item_list_name",
    "creative_name",
    "creative_slot",
    "promotion_id",
    "promotion_name",
)
ITEM_TEXT_KEYS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_variant",
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
    "item_list_id",
    "item_list_name",
    "affiliation",
    "coupon",
    "price",
    "discount",
    "quantity",
)
CORRUPT = "_corrupt_record"

ORDER_SCHEMA = (
    "struct<"
    + ", ".join(f"{k}: string" for k in ORDER_TEXT_KEYS)
    + ", items: array<struct<"
    + ", ".join(f"{k}: string" for k in ITEM_TEXT_KEYS)
    + f">>, {CORRUPT}: string>"
)


def parse_order(doc) -> Column:
    """Parse an ecommerce document; NULL when the text is NULL or not a valid JSON object."""
    d = F.col(doc) if isinstance(doc, str) else doc
    parsed = F.from_json(d, ORDER_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return F.when(parsed.isNotNull() & parsed.getField(CORRUPT).isNull(), parsed)


def to_double(text: Column) -> Column:
    """A number or quoted number as a double; NULL otherwise."""
    return text.try_cast("double")


def whole_quantity(text: Column) -> Column:
    """A quantity as a whole number: a fractional, non-numeric or missing one counts 0."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def item_revenue(item: Column) -> Column:
    """Price times whole quantity, discount ignored; a missing or bad price counts 0."""
    return F.coalesce(item.getField("price").try_cast("double"), F.lit(0.0)) * whole_quantity(
        item.getField("quantity")
    )


def items_revenue(order: Column) -> Column:
    """Sum of item revenue over the order's items; 0 without items."""
    total = F.aggregate(order.getField("items"), F.lit(0.0), lambda acc, it: acc + item_revenue(it))
    return F.coalesce(total, F.lit(0.0))


def order_value(order: Column) -> Column:
    """The order's `value` as a double (a quoted number parses); NULL if absent or not numeric."""
    return order.getField("value").try_cast("double")
