"""The reports in SQL: table functions with parameters, and the two scalar rules as functions.

`SELECT * FROM sessions(DATE'2024-01-01', DATE'2024-01-31')` gives the same rows as the
DataFrame report of that name.  `report_functions.sql` holds the functions; they read views
of the log with its parameters lifted by the DataFrame code.  Spark puts a function's query
into the query that calls it, so date ranges and column selection reach the stored files.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.ecommerce import items_revenue, order_value
from sitelens.functions.json_entries import document_entries
from sitelens.functions.traffic import CAMPAIGN_PARTS, DEBUGGER_SOURCE, DEFAULT_RULES, keyword_pattern
from sitelens.operators import params
from sitelens.operators.commerce import ecommerce_items
from sitelens.operators.params import STANDARD_PARAMS
from sitelens.operators.ranking import PERCENT_RANKS_SQL
from sitelens.operators.sessions import event_order
from sitelens.plans import event_reports
from sitelens.sources.tables import read_table


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def channel_function_sql(name: str = "get_custom_channel_grouping") -> str:
    """CREATE statement of the channel rule as a SQL function of (source, campaign)."""
    paid = "(campaign IS NOT NULL AND campaign != '')"
    cases = [
        "WHEN source IS NULL OR source = 'direct' THEN 'direct'",
        f"WHEN source = {_sql_string(DEBUGGER_SOURCE)} THEN 'gtm_debugger'",
    ]
    for rule in DEFAULT_RULES:
        label = (
            f"CASE WHEN {paid} THEN 'paid_{rule.name}' ELSE 'organic_{rule.name}' END"
            if rule.paid_aware
            else f"'{rule.name}'"
        )
        cases.append(f"WHEN source RLIKE {_sql_string(keyword_pattern(rule))} THEN {label}")
    cases.append(f"WHEN {paid} THEN 'affiliate'")
    body = "CASE " + " ".join(cases) + " ELSE 'referral' END"
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(source STRING, campaign STRING) RETURNS STRING RETURN {body}"


def campaign_part_function_sql(name: str = "get_campaign_part") -> str:
    """CREATE statement of the campaign splitter as a SQL function of (campaign, part_name)."""
    cases = " ".join(
        f"WHEN part_name = '{p}' THEN get(split(campaign, '[|]', -1), {i})" for i, p in enumerate(CAMPAIGN_PARTS)
    )
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(campaign STRING, part_name STRING) RETURNS STRING "
        f"RETURN CASE {cases} ELSE NULL END"
    )


def _report_columns() -> dict[str, str]:
    """Texts for the marks in `report_functions.sql` that stand for long lists of columns."""
    ends = ("session_end_timestamp", *event_reports.SESSION_END_STRINGS)
    skipped = {"user_id", "user_last_session_timestamp", *ends}
    latest = "max_by({0}, CASE WHEN event_origin <> 'Streaming Protocol' AND {0} IS NOT NULL THEN event_order END) AS {0},"
    parts = [(f"{level}campaign", part, level + part) for level in ("user_", "session_", "") for part in CAMPAIGN_PARTS]
    return {
        "percent_ranks": PERCENT_RANKS_SQL,
        "lifted": " ".join(f"{name}," for name, *_ in STANDARD_PARAMS if name not in skipped),
        "session_end": " ".join(latest.format(name) for name in ends),
        "session_end_columns": " ".join(f"v.{name}," for name in ends),
        "campaign_parts": " ".join(f"get_campaign_part({campaign}, '{part}') AS {name}," for campaign, part, name in parts),
    }


def register(spark: SparkSession, log: DataFrame, spend: DataFrame, plan: DataFrame) -> list[str]:
    """Register the tables and all functions in the session; returns the names of the functions."""
    order = F.col("order")
    rows = params.lift_all(log).select(
        "*", event_order().alias("event_order"), order_value(order).alias("order_value"), items_revenue(order).alias("items_total"),
        document_entries(F.col("ecommerce"), F.col("datalayer")).alias("json_entries"),
    )
    views = {"events_raw": log, "ad_spend": spend, "media_budget": plan, "log_rows": rows, "item_rows": ecommerce_items(log)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    text = Path(__file__).with_name("report_functions.sql").read_text()
    for mark, columns in _report_columns().items():
        text = text.replace(f"{{{mark}}}", columns)
    statements = [channel_function_sql(), campaign_part_function_sql(), *re.split(r";\n", text)]
    for statement in filter(str.strip, statements):
        spark.sql(statement)
    return [name for statement in statements for name in re.findall(r"TEMPORARY FUNCTION (\w+)", statement)]


#: Sessions and revenue of January per channel, from the report functions.
ANALYST_QUERY = """
SELECT get_custom_channel_grouping(t.source, t.campaign) AS channel, count(*) AS sessions, sum(s.engaged_session) AS engaged_sessions,
       sum(s.purchase_revenue) AS purchase_revenue, count(u.client_id) AS sessions_of_buyers
FROM sessions(DATE'2024-01-01', DATE'2024-01-31') s
JOIN (SELECT session_id, first(session_source) AS source, first(session_campaign) AS campaign
      FROM events(DATE'2024-01-01', DATE'2024-01-31') WHERE event_number = 1 GROUP BY session_id) t USING (session_id)
LEFT JOIN (SELECT DISTINCT client_id FROM users_rfm(DATE'2024-01-01', DATE'2024-01-31')) u ON s.client_id = u.client_id
GROUP BY ALL
"""


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the functions and answer an analyst's question with them."""
    register(spark, *(read_table(spark, data_dir, name) for name in ("events_raw", "ad_spend", "media_budget")))
    return spark.sql(ANALYST_QUERY)
