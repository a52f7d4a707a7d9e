"""Traffic classification: channel grouping, campaign taxonomy and cleaned source.

The channel rules are data: an ordered list of (channel, keywords, paid-aware)
entries.  A caller can pass a different list; the default reproduces the
fourteen standard channels.  Keywords are matched as plain, case-insensitive
substrings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChannelRule:
    """One keyword rule. With `paid_aware`, the channel becomes `paid_<name>` or `organic_<name>`."""

    name: str
    keywords: tuple[str, ...]
    paid_aware: bool = False
    pattern_suffix: str = ""


# Source of the tag debugger's preview traffic.
DEBUGGER_SOURCE = "tagassistant.google.com"

# Keyword lists of the default rules, in the order they are tried.
AI_KEYWORDS = ("chatgpt", "gemini", "bard", "claude", "alexa", "siri", "assistant")
SEARCH_KEYWORDS = (
    "360.cn", "alice", "aol", "ar.search.yahoo.com", "ask", "bing", "google", "yahoo",
    "yandex", "baidu", "ecosia", "duckduckgo", "sogou", "naver", "seznam",
)
SOCIAL_KEYWORDS = (
    "facebook", "twitter", "t.co", "bsky.app", "instagram", "pinterest", "linkedin", "reddit",
    "vk.com", "tiktok", "snapchat", "tumblr", "wechat", "whatsapp",
)
SHOPPING_KEYWORDS = (
    "amazon", "ebay", "etsy", "shopify", "stripe", "walmart", "mercadolibre", "alibaba", "naver.shopping",
)
VIDEO_KEYWORDS = ("youtube", "vimeo", "netflix", "twitch", "dailymotion", "hulu", "disneyplus", "wistia", "youku")
EMAIL_KEYWORDS = ("email", "e-mail", "newsletter", "mailchimp", "sendgrid", "sparkpost")

DEFAULT_RULES: tuple[ChannelRule, ...] = (
    # `.ai` counts only as a domain ending: followed by '/' or the end of the source.
    ChannelRule("ai", AI_KEYWORDS, pattern_suffix=r"|\.ai(/|$)"),
    ChannelRule("search_engine", SEARCH_KEYWORDS, paid_aware=True),
    ChannelRule("social", SOCIAL_KEYWORDS, paid_aware=True),
    ChannelRule("shopping", SHOPPING_KEYWORDS, paid_aware=True),
    ChannelRule("video", VIDEO_KEYWORDS, paid_aware=True),
    ChannelRule("email", EMAIL_KEYWORDS),
)

CHANNELS = (
    "direct", "gtm_debugger", "ai",
    "paid_search_engine", "organic_search_engine", "paid_social", "organic_social",
    "paid_shopping", "organic_shopping", "paid_video", "organic_video",
    "email", "affiliate", "referral",
)


def keyword_pattern(rule: ChannelRule) -> str:
    """Case-insensitive, unanchored alternation of the rule's literal keywords."""
    return "(?i)(" + "|".join(re.escape(k) for k in rule.keywords) + rule.pattern_suffix + ")"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(campaign) -> Column:
    """A campaign is paid when it is neither NULL nor empty."""
    c = _col(campaign)
    return c.isNotNull() & (c != "")


def channel_grouping(source, campaign, rules: tuple[ChannelRule, ...] = DEFAULT_RULES) -> Column:
    """Channel of a raw source and campaign; the first matching rule wins."""
    s, paid = _col(source), is_paid(campaign)
    out = F.when(s.isNull() | (s == "direct"), F.lit("direct")).when(s == DEBUGGER_SOURCE, F.lit("gtm_debugger"))
    for rule in rules:
        label = (
            F.when(paid, F.lit("paid_" + rule.name)).otherwise(F.lit("organic_" + rule.name))
            if rule.paid_aware
            else F.lit(rule.name)
        )
        out = out.when(s.rlike(keyword_pattern(rule)), label)
    return out.when(paid, F.lit("affiliate")).otherwise(F.lit("referral"))


# The seven pipe-separated parts of a campaign name, in order.
CAMPAIGN_PARTS = (
    "campaign_year",
    "campaign_country",
    "campaign_funnel_stage",
    "campaign_platform",
    "campaign_type",
    "campaign_marketing_objective",
    "campaign_name",
)


def campaign_parts(campaign, prefix: str = "") -> list[Column]:
    """The seven taxonomy parts of a campaign, split on the literal '|'; missing parts are NULL."""
    pieces = F.split(_col(campaign), r"\|", -1)
    return [F.get(pieces, i).alias(prefix + name) for i, name in enumerate(CAMPAIGN_PARTS)]


def cleaned_source(tld_source) -> Column:
    """The registrable source name: the text of `tld_source` before its first dot."""
    return F.substring_index(_col(tld_source), ".", 1)
