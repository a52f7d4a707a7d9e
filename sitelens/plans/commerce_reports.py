"""Ecommerce reports: products, items, transactions and order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.ecommerce import items_revenue, order_value, parse_order
from sitelens.operators.commerce import ITEM_COLUMNS, ecommerce_items, transactions
from sitelens.operators.scan import session_scope
from sitelens.operators.sessions import money_sum
from sitelens.sources.tables import materialize, read_table

START, END = "2024-01-01", "2024-03-31"


def items(log: DataFrame) -> DataFrame:
    """Ecommerce events exploded to one row per item, with routed quantity and revenue columns."""
    return ecommerce_items(log).select(*ITEM_COLUMNS)


def ec_products(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per (event, item): quantity, item revenue, entries and unique item purchases."""
    it = ecommerce_items(session_scope(log, start, end))
    g = it.groupBy("event_id", "event_name", "item_id").agg(
        F.sum("quantity").alias("quantity"),
        money_sum(F.col("item_revenue")).alias("item_revenue"),
        F.count(F.lit(1)).alias("entries"),
    )
    return g.select(
        "event_id",
        "event_name",
        "item_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        "item_revenue",
        "entries",
        F.when(F.col("event_name") == "purchase", F.col("entries")).otherwise(0).cast("bigint")
        .alias("unique_item_purchases"),
    )


def item_performance(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per product: views, cart additions, purchased and refunded quantities and revenue."""
    it = ecommerce_items(session_scope(log, start, end)).where(F.col("item_id").isNotNull())
    return it.groupBy("item_id").agg(
        F.max("item_name").alias("item_name"),
        F.count_if(F.col("event_name") == "view_item").alias("views"),
        F.sum("add_to_cart_quantity").cast("bigint").alias("add_to_cart_quantity"),
        F.sum("purchase_quantity").cast("bigint").alias("purchase_quantity"),
        money_sum(F.col("purchase_revenue")).alias("purchase_revenue"),
        F.sum("refund_quantity").cast("bigint").alias("refund_quantity"),
        money_sum(F.col("refund_revenue")).alias("refund_revenue"),
    )


def ec_transactions(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One row per purchase or refund event, flagging missing and repeated transaction ids."""
    return transactions(session_scope(log, start, end)).select(
        "event_id",
        "event_name",
        "session_id",
        "transaction_id",
        "value",
        "tax",
        "shipping",
        "currency",
        "coupon",
        "missing_transaction_id",
        "duplicate_purchase",
        "duplicate_refund",
    )


def transaction_diagnostics(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per transaction id (NULL ids together): purchase and refund rows and their values."""
    t = transactions(session_scope(log, start, end))
    purchase, refund = F.col("event_name") == "purchase", F.col("event_name") == "refund"
    g = t.groupBy("transaction_id").agg(
        F.count_if(purchase).alias("purchase_rows"),
        F.count_if(refund).alias("refund_rows"),
        money_sum(F.when(purchase, F.col("value"))).alias("pv"),
        money_sum(F.when(refund, F.col("value"))).alias("rv"),
    )
    return g.select(
        "transaction_id",
        "purchase_rows",
        "refund_rows",
        F.coalesce(F.col("pv"), F.lit(0.0)).alias("purchase_value"),
        F.coalesce(F.col("rv"), F.lit(0.0)).alias("refund_value"),
        (F.col("purchase_rows") > 1).alias("duplicated"),
    )


def order_item_reconciliation(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Compare each purchase's order value with the sum of its items' price times quantity."""
    rows = session_scope(log, start, end).where(F.col("event_name") == "purchase").select(
        "event_id", parse_order("ecommerce").alias("order")
    )
    rows = rows.where(F.col("order").isNotNull())
    value = order_value(F.col("order"))
    total = items_revenue(F.col("order"))
    diff = value - total
    return rows.select(
        "event_id",
        value.alias("order_value"),
        total.alias("items_total"),
        diff.alias("difference"),
        F.coalesce(F.abs(diff) <= 0.005, F.lit(False)).alias("matches"),
    )


def product_affinity(log: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Item pairs that share an order, with support, confidence in both directions and lift.

    Purchase rows with one transaction id are one order; a row without an id is its own.
    Orders without item ids count nowhere.
    """
    rows = session_scope(log, start, end).where(F.col("event_name") == "purchase").select(
        "event_id", parse_order("ecommerce").alias("order")
    )
    transaction = F.col("order.transaction_id")
    bought = rows.select(
        transaction.alias("transaction_id"),
        F.when(transaction.isNull(), F.col("event_id")).alias("single_event"),
        F.explode("order.items.item_id").alias("item"),
    ).where("item is not null")
    orders = materialize(
        bought.groupBy("transaction_id", "single_event").agg(F.sort_array(F.collect_set("item")).alias("items")).select("items")
    )
    total = F.lit(orders.count())
    per_item = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    pairs = F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), b -> struct(a as item_a, b as item_b))))"
    )
    together = (
        orders.select(F.explode(pairs).alias("pair")).groupBy("pair.item_a", "pair.item_b").agg(F.count("*").alias("orders_together"))
    )
    both = F.col("orders_together")
    return (
        together.join(per_item.toDF("item_a", "orders_a"), "item_a")
        .join(per_item.toDF("item_b", "orders_b"), "item_b")
        .select(
            "item_a", "item_b", "orders_a", "orders_b", "orders_together",
            (both / total).alias("support"),
            (both / F.col("orders_a")).alias("confidence_a_to_b"),
            (both / F.col("orders_b")).alias("confidence_b_to_a"),
            (both * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def run_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_affinity(read_table(spark, data_dir, "events_raw"))


def run_ecommerce_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(read_table(spark, data_dir, "events_raw"))


def run_ec_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec_products(read_table(spark, data_dir, "events_raw"))


def run_item_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_performance(read_table(spark, data_dir, "events_raw"))


def run_ec_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec_transactions(read_table(spark, data_dir, "events_raw"))


def run_transaction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_diagnostics(read_table(spark, data_dir, "events_raw"))


def run_order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_item_reconciliation(read_table(spark, data_dir, "events_raw"))
