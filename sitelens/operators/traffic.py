"""Channel grouping and campaign taxonomy applied to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bags import param
from sitelens.functions.traffic import DEFAULT_RULES, ChannelRule, campaign_parts
from sitelens.functions.traffic import channel_grouping as channel_of


def channel_grouping(log: DataFrame, rules: tuple[ChannelRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Reclassify every event at user, session and event level from raw source and campaign."""
    return log.select(
        "event_id",
        channel_of(param("user_data", "user_source"), param("user_data", "user_campaign"), rules).alias(
            "user_custom_channel_grouping"
        ),
        channel_of(param("session_data", "session_source"), param("session_data", "session_campaign"), rules).alias(
            "session_custom_channel_grouping"
        ),
        channel_of(param("event_data", "source"), param("event_data", "campaign"), rules).alias(
            "custom_channel_grouping"
        ),
    )


def campaign_taxonomy(df: DataFrame, column: str = "campaign", prefix: str = "") -> DataFrame:
    """Add the seven taxonomy parts of `column` to every row."""
    return df.select("*", *campaign_parts(column, prefix))
