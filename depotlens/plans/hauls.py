"""Deliveries found by a text search, and weekday-by-hour grids of short and long hauls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import month_start, weekday_mon1
from depotlens.functions.labels import DAY_NAMES, month_name
from depotlens.operators.stats import median_from_counts, value_counts
from depotlens.plans.delivery import delivery_counts_by_type, logistics_base
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables


def delivery_search(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    audience: str = "ALL",
    courier: str | None = None,
    customer: str | None = "mecanica",
) -> DataFrame:
    """Stops per store and month whose courier or customer matches a search pattern.

    Patterns are regular expressions found anywhere in the name; case does not matter, accents do. A
    missing name never matches.
    """
    rows = delivery_counts_by_type(spark, source, period, rules).where(F.col("audience") == audience)
    for column, pattern in (("courier_name", courier), ("party_name", customer)):
        if pattern is not None:
            rows = rows.where(F.col(column).rlike("(?iu)" + pattern))
    found = rows.groupBy("store_id", month_start("trip_created_at").alias("month")).agg(F.sum("stops").cast("bigint").alias("stops"))
    return found.select("store_id", "month", month_name("month", "pt").alias("month_name"), "stops")


def haul_hours(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stops and median minutes of short hauls within the target, and of long hauls, by weekday and hour of departure.

    Each store and haul has a full grid of the weekdays (Monday to Saturday) and hours that occur in its
    rows; hours count even if only a Sunday has them.
    """
    short = (F.col("band") == "UP_TO_7KM") & (F.col("total_min") <= rules.target_minutes)
    haul = F.when(short, "SHORT_WITHIN_40").when(F.col("band") == "OVER_40KM", "LONG")
    keys = ["store_id", "haul", "weekday", "hour"]
    rows = logistics_base(as_tables(spark, source), period, rules).select(
        "store_id", haul.alias("haul"), weekday_mon1("trip_created_at").alias("weekday"), F.hour("trip_created_at").cast("bigint").alias("hour"), "total_min"
    )
    counts = value_counts(rows.where("haul is not null"), keys, "total_min")
    axes = counts.groupBy("store_id", "haul").agg(F.collect_set("weekday").alias("weekdays"), F.collect_set("hour").alias("hours"))  # 7 and 24 values at most
    grid = axes.select("store_id", "haul", F.explode("weekdays").alias("weekday"), "hours").where("weekday <= 6")
    grid = grid.select("store_id", "haul", "weekday", F.explode("hours").alias("hour"))
    sizes = counts.groupBy(*keys).agg(F.sum("cnt").alias("stops"))
    filled = grid.join(sizes, keys, "left").join(median_from_counts(counts, keys, "total_min"), keys, "left")
    name = F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES["pt"]]), F.col("weekday").cast("int"))
    return filled.select(
        *keys,
        name.alias("weekday_name"),
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        F.coalesce("median", F.lit(0.0)).alias("median_total_min"),
    )
