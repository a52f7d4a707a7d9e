"""Column rules: channel grouping, campaign taxonomy, tolerant ecommerce numbers, day arithmetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.functions.days import elapsed_days, midnights_between
from sitelens.functions.ecommerce import items_revenue, order_value, parse_order
from sitelens.functions.traffic import campaign_parts, channel_grouping


def test_channel_rules_in_order(spark):
    cases = [
        (None, None, "direct"),
        ("direct", "x", "direct"),
        ("tagassistant.google.com", None, "gtm_debugger"),
        ("chatgpt.com", None, "ai"),
        ("perplexity.ai", None, "ai"),
        ("perplexity.ai/search", None, "ai"),
        ("example.aix", None, "referral"),
        ("Google", "", "organic_search_engine"),
        ("google", "2024|IT", "paid_search_engine"),
        ("walmart.com", None, "organic_social"),
        ("naver.shopping", None, "organic_search_engine"),
        ("amazon", "c", "paid_shopping"),
        ("youtube", None, "organic_video"),
        ("newsletter", None, "email"),
        ("partnerblog", "spring", "affiliate"),
        ("partnerblog", None, "referral"),
    ]
    df = spark.createDataFrame([(s, c) for s, c, _ in cases], "source string, campaign string")
    got = [r[0] for r in df.select(channel_grouping(F.col("source"), F.col("campaign"))).collect()]
    assert got == [e for _, _, e in cases]


def test_campaign_parts(spark):
    df = spark.createDataFrame(
        [("2024|IT|upper|search|brand|sales|winter",), ("no_pipes",), (None,), ("a||c",), ("1|2|3|4|5|6|7|8",)],
        "campaign string",
    )
    rows = df.select(*campaign_parts("campaign")).collect()
    assert tuple(rows[0]) == ("2024", "IT", "upper", "search", "brand", "sales", "winter")
    assert tuple(rows[1]) == ("no_pipes", None, None, None, None, None, None)
    assert tuple(rows[2]) == (None,) * 7
    assert tuple(rows[3])[:3] == ("a", "", "c") and rows[3][3] is None
    assert rows[4][6] == "7"


def test_tolerant_order_numbers(spark):
    docs = [
        ('{"value": "10.20", "items": [{"price": "5.5", "quantity": "2"}, {"price": 3, "quantity": 1.5}]}',),
        # A document cut off in transit: nothing may be read from its prefix.
        ('{"currency": "EUR", "value": 12.5, "items": [{"item_id": "SKU-1',),
        ('{"value": 72.05, "items": [{"price": 30.03, "quantity": 1}, {"price": 42.02, "quantity": 1}]}',),
        (None,),
    ]
    df = spark.createDataFrame(docs, "doc string").select(parse_order("doc").alias("o"))
    rows = df.select(order_value(F.col("o")), items_revenue(F.col("o"))).collect()
    assert rows[0][0] == 10.2 and rows[0][1] == 11.0
    assert rows[1][0] is None
    assert rows[2][0] == 72.05 and abs(rows[2][1] - 72.05) < 1e-9
    assert rows[3][0] is None


def test_two_kinds_of_day(spark):
    day = 86_400_000
    df = spark.createDataFrame([(42 * day + 5 * 3_600_000, 0), (day - 1, 0), (0, day - 1)], "later long, earlier long")
    rows = df.select(elapsed_days(F.col("later"), F.col("earlier")),
                     midnights_between(F.col("later"), F.col("earlier"))).collect()
    assert [tuple(r) for r in rows] == [(42, 42), (0, 0), (0, -0)]
