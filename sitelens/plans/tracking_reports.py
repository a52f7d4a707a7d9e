"""Whether event collection works: unusual daily volumes, and the parameters that events carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.days import date_lit
from sitelens.sources.tables import read_table

BAGS = ("user_data", "session_data", "page_data", "event_data", "consent_data", "gtm_data")


def tracking_alerts(
    log: DataFrame, start: str = "2024-01-29", end: str = "2024-03-31", window: int = 28, limit: float = 3.0
) -> DataFrame:
    """Daily volume of each event name against the `window` days before, with an alert if it drops or surges.

    Each day's volume is handed on to the days that look back on it, so an event that stops
    altogether still has rows, and days without events count as 0.
    """
    rows = log.where(F.col("event_date").between(F.date_sub(date_lit(start), window), date_lit(end)))
    volumes = rows.groupBy("event_name", "event_date").agg(F.count_distinct("event_id").alias("n"))
    ahead = volumes.select("event_name", "event_date", "n", F.explode(F.sequence(F.lit(0), F.lit(window))).alias("ahead"))
    seen = ahead.select("event_name", F.date_add("event_date", F.col("ahead")).alias("event_date"), "ahead", "n")
    earlier = F.when(F.col("ahead") > 0, F.col("n").cast("decimal(19,0)"))
    sums = seen.where(F.col("event_date").between(date_lit(start), date_lit(end))).groupBy("event_date", "event_name").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).alias("events"),
        F.coalesce(F.sum(earlier), F.lit(0)).cast("double").alias("total"),
        F.coalesce(F.sum(earlier * earlier), F.lit(0)).cast("double").alias("squares"),
    )
    expected = F.col("total") / window
    spread = F.greatest(F.col("squares") * window - F.col("total") * F.col("total"), F.lit(0.0))
    found = sums.select("event_date", "event_name", "events", expected.alias("expected"), (F.sqrt(spread) / window).alias("deviation"))
    reach = F.col("deviation") * limit
    alert = F.when(F.col("events") < F.col("expected") - reach, "drop").when(F.col("events") > F.col("expected") + reach, "surge")
    return found.withColumn("alert", alert)


def _entries(log: DataFrame, bag: str) -> Column:
    """The bag's name and, for each entry, its name and the value slots that are filled."""
    slots = sorted(log.schema[bag].dataType.elementType["value"].dataType.names)

    def entry(e: Column) -> Column:
        filled = F.array_compact(F.array(*[F.when(e["value"][s].isNotNull(), F.lit(s)) for s in slots]))
        return F.struct(e["name"].alias("name"), filled.alias("slots"))

    return F.struct(F.lit(bag).alias("bag"), F.transform(bag, entry).alias("entries"))


def parameter_catalog(log: DataFrame) -> DataFrame:
    """Every parameter per bag: rows that hold it, fill it or repeat it, its value slots and its dates of use."""
    bags = log.select("event_date", F.explode(F.array(*[_entries(log, b) for b in BAGS])).alias("held")).select("event_date", "held.*")
    names = F.array_distinct("entries.name")

    def merged(name: Column) -> Column:
        same = F.filter("entries", lambda e: e["name"].eqNullSafe(name))
        slots = F.array_sort(F.array_distinct(F.flatten(F.transform(same, lambda e: e["slots"]))))
        return F.struct(name.alias("name"), slots.alias("slots"), (F.size(same) > 1).alias("repeated"))

    single = F.transform("entries", lambda e: F.struct(e["name"].alias("name"), e["slots"].alias("slots"), F.lit(False).alias("repeated")))
    # few bags repeat a name, and only those need their entries merged
    own = F.when(F.size(names) == F.size("entries"), single).otherwise(F.transform(names, merged))
    named = bags.select("event_date", "bag", F.explode(own).alias("own")).select("event_date", "bag", "own.*")
    filled = F.size("slots") > 0
    return named.groupBy("bag", "name").agg(
        F.count("*").alias("rows"),
        F.count_if(filled).alias("filled_rows"),
        F.count_if("repeated").alias("repeated_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("slots")))).alias("slots"),
        F.min(F.when(filled, F.col("event_date"))).alias("first_event_date"),
        F.max(F.when(filled, F.col("event_date"))).alias("last_event_date"),
    )


def run_tracking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_alerts(read_table(spark, data_dir, "events_raw"))


def run_parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return parameter_catalog(read_table(spark, data_dir, "events_raw"))
