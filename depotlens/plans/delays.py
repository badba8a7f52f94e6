"""Why deliveries are late, and how many trips are on the road at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import month_start, whole_minutes
from depotlens.plans.facts import trip_stops, vehicle_stores, with_orders
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

SECOND_US, HOUR_US = 10**6, 3600 * 10**6


def _elapsed_us(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def late_delivery_causes(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store, month and cause: deliveries over the target time, by the phase that took longest.

    The phases are picking, waiting for departure and the road. A delivery whose times are incomplete or out of
    order counts as 'UNCLEAR'.
    """
    t = as_tables(spark, source)
    trips = t.trips.where(period.contains(F.col("created_at")))
    delivered = with_orders(t, trip_stops(t, trips, t.stops.where(F.col("status") == rules.delivered)), None)
    late = delivered.where(whole_minutes("order_created_at", "delivered_at") > rules.target_minutes)

    picking, waiting, road = (
        _elapsed_us(*pair) for pair in (("order_created_at", "picked_at"), ("picked_at", "departed_at"), ("departed_at", "delivered_at"))
    )
    clear = F.coalesce((picking >= 0) & (waiting >= 0) & (road >= 0), F.lit(False))
    longest = F.greatest(picking, waiting, road)
    cause = F.when(~clear, "UNCLEAR").when(picking == longest, "PICKING").when(waiting == longest, "WAITING").otherwise("ROAD")
    counts = late.groupBy("store_id", month_start("trip_created_at").alias("month"), cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_stops"), (F.avg(F.when(clear, longest)) / (60 * SECOND_US)).alias("mean_cause_min")
    )
    share = 100 * F.col("late_stops") / F.sum("late_stops").over(Window.partitionBy("store_id", "month"))
    return counts.select("store_id", "month", "cause", "late_stops", share.alias("share_pct"), "mean_cause_min")


def trips_under_way(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per store, weekday (1 is Monday) and hour: the most trips on the road at one moment, their mean number, and the store's vehicles.

    Departures and returns are first netted per moment. Every hour then starts from the trips still out, which a
    running sum over one row per store and hour tells; so no task sorts all trips of a store.
    """
    t = as_tables(spark, source)
    start, end = F.greatest("departed_at", period.start_ts()), F.least("returned_at", period.end_ts())
    # least and greatest skip NULLs, so incomplete trips go first
    whole = t.trips.where("departed_at < returned_at").select("store_id", start.alias("start"), end.alias("end")).where("start < end")
    left = whole.select("store_id", F.col("start").alias("at"), F.lit(1).alias("change"))
    returned = whole.where(F.col("end") < period.end_ts()).select("store_id", F.col("end").alias("at"), F.lit(-1).alias("change"))
    stores = whole.select("store_id").distinct()
    hours = F.sequence(period.start_ts(), period.end_ts() - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    marks = stores.select("store_id", F.explode(hours).alias("at"), F.lit(0).alias("change"))
    net = left.unionByName(returned).unionByName(marks).groupBy("store_id", "at").agg(F.sum("change").alias("change"))
    net = net.withColumn("hour", F.date_trunc("HOUR", "at").cast("timestamp_ntz"))

    earlier = Window.partitionBy("store_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    still_out = net.groupBy("store_id", "hour").agg(F.sum("change").alias("change"))
    still_out = still_out.select("store_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("store_id", "hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(inside), F.col("hour") + F.expr("interval 1 hour"))
    levels = net.join(still_out, ["store_id", "hour"]).select(
        "store_id", "hour", (F.col("before") + F.sum("change").over(inside)).alias("trips"), _elapsed_us("at", until).alias("lasted")
    )
    by_hour = levels.groupBy("store_id", "hour").agg(F.max("trips").alias("peak"), F.sum(F.col("trips") * F.col("lasted")).alias("busy"))

    week = stores.select("store_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    cells = week.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = by_hour.groupBy("store_id", (F.weekday("hour") + 1).alias("weekday"), F.hour("hour").alias("hour")).agg(
        F.max("peak").alias("peak"), (F.sum("busy") / (F.lit(HOUR_US) * F.count(F.lit(1)))).alias("mean_trips")
    )
    fleet = vehicle_stores(t).groupBy("store_id").agg(F.count_distinct("vehicle_id").alias("vehicles"))
    return cells.join(found, ["store_id", "weekday", "hour"], "left").join(fleet, "store_id", "left").select(
        "store_id",
        F.col("weekday").cast("bigint").alias("weekday"),
        F.col("hour").cast("bigint").alias("hour"),
        F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
        F.coalesce("mean_trips", F.lit(0.0)).alias("mean_trips"),
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
    )
