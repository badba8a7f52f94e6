"""Delivery service reports: the stop timeline, service levels within 40
minutes, picking times, courier efficiency, distance bands, stop counts by
audience and delivery success."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import (
    month_start,
    seconds_between,
    starts_with_ci,
    weekday_mon1,
    whole_minutes,
)
from depotlens.functions.columns import pct
from depotlens.operators.reshape import share_of, with_axis
from depotlens.operators.stats import median_from_counts, positional_values, tile_quartiles, value_counts
from depotlens.plans.facts import routed_trips, trip_stops, with_orders
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

DAY_CAP = DEFAULT_RULES.day_cap_s


def _round0(c: Column) -> Column:
    return F.round(c).cast("bigint")


def clock_seconds(rules: Rules = DEFAULT_RULES) -> Column:
    """Absolute departure-to-return seconds capped at one day; a full day when either time is missing."""
    s = F.abs(seconds_between("departed_at", "returned_at"))
    return F.when(s.isNull(), F.lit(rules.day_cap_s)).otherwise(F.least(s, F.lit(rules.day_cap_s))).cast("bigint")


def audience(rules: Rules = DEFAULT_RULES) -> Column:
    """'CUSTOMER' for a named non-own party, else 'ROUTE' (own branch or unknown address)."""
    own = starts_with_ci("party_name", rules.own_company_prefix)
    return F.when(F.col("party_name").isNotNull() & ~own, F.lit("CUSTOMER")).otherwise(F.lit("ROUTE"))


# ---------------------------------------------------------------- stop timeline


def timeline_rows(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Stops of routed trips carrying a sales order created in the period, with their minute measures."""
    # Orders first: the period filter on orders reaches their scan and
    # shrinks the stops before they meet the trips.
    rows = trip_stops(t, routed_trips(t), with_orders(t, t.stops, period, "inner", rules))
    secs = F.abs(seconds_between("departed_at", "returned_at"))
    return rows.select(
        "store_id",
        "trip_id",
        "item",
        "order_id",
        "order_store_id",
        "trip_created_at",
        "order_created_at",
        "status",
        "courier_name",
        whole_minutes("order_created_at", "picked_at").alias("picking_min"),
        whole_minutes("order_created_at", "delivered_at").alias("total_min"),
        whole_minutes("departed_at", "delivered_at").alias("road_min"),
        (F.col("odometer_in") - F.col("odometer_out")).alias("odometer_km"),
        clock_seconds(rules).alias("clock_seconds"),
        F.when(F.col("route_seconds").isNotNull(), F.least(F.col("route_seconds"), F.lit(rules.day_cap_s)))
        .cast("bigint")
        .alias("planned_seconds"),
        F.when(F.col("route_seconds") == 0, F.lit(None)).otherwise(secs / F.col("route_seconds")).cast("double").alias(
            "clock_ratio"
        ),
    )


def delivery_timeline(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stop-level picking, total and road minutes, odometer distance and clocked versus planned time."""
    return timeline_rows(as_tables(spark, source), period, rules)


def delivery_sla_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delivered stops within 40 minutes per store and trip month, with each store's share of the month."""
    rows = delivery_timeline(spark, source, period, rules).where(F.col("status") == rules.delivered)
    cells = rows.groupBy("store_id", month_start("trip_created_at").alias("month")).agg(
        F.count("total_min").alias("delivered"),
        F.count(F.when(F.col("total_min") <= rules.target_minutes, 1)).alias("within_40"),
    )
    months = cells.select("month").distinct()
    grid = with_axis(months, "store_id", list(rules.stores))
    dense = grid.join(cells, ["month", "store_id"], "left").fillna(0, ["delivered", "within_40"])
    return dense.select(
        "month",
        "store_id",
        F.col("delivered").cast("bigint").alias("delivered"),
        F.col("within_40").cast("bigint").alias("within_40"),
        pct("within_40", "delivered", when_zero=F.lit(0.0)).alias("pct_within_40"),
        share_of(["month"], "delivered").alias("store_share_pct"),
    )


def delivery_minutes_quantiles_approx(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median, p90 and p99 of order-to-delivery minutes per store and trip month.

    Uses Spark's mergeable quantile sketch (relative rank error 1/accuracy),
    so a month of any size costs one bounded sketch per task.
    """
    rows = delivery_timeline(spark, source, period, rules).where(
        (F.col("status") == rules.delivered) & F.col("total_min").isNotNull()
    )
    q = F.percentile_approx("total_min", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("store_id", month_start("trip_created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    ).select(
        "store_id",
        "month",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# ---------------------------------------------------------------- near and far customer stops


def customer_road_rows(t: Tables, period: Period, rules: Rules) -> DataFrame:
    trips = t.trips.where(period.contains(F.col("created_at")))
    rows = trip_stops(t, trips).where(
        F.col("delivered_at").isNotNull()
        & F.col("route_meters").isNotNull()
        & (F.col("sale_type") == rules.order_sale_type)
        & ~starts_with_ci("buyer_name", rules.own_company_prefix)
    )
    near = F.round(F.col("route_meters") / 1000.0) < rules.short_haul_km
    return rows.select(
        "store_id",
        "trip_created_at",
        whole_minutes("departed_at", "delivered_at").alias("road_min"),
        near.alias("near"),
    )


def _near_far(rows: DataFrame, keys: list[str]) -> DataFrame:
    def mean_of(flag: Column) -> Column:
        return F.coalesce(_round0(F.avg(F.when(flag, F.col("road_min")))), F.lit(0)).cast("bigint")

    return rows.groupBy(*keys).agg(
        mean_of(F.col("near")).alias("near_mean_min"),
        mean_of(~F.col("near")).alias("far_mean_min"),
        F.count(F.when(F.col("near"), 1)).cast("bigint").alias("near_stops"),
        F.count(F.when(~F.col("near"), 1)).cast("bigint").alias("far_stops"),
    )


def delivery_time_by_distance(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mean departure-to-delivery minutes and counts of near and far customer stops per store and month."""
    rows = customer_road_rows(as_tables(spark, source), period, rules)
    rows = rows.withColumn("month", month_start("trip_created_at"))
    return _near_far(rows, ["store_id", "month"])


def delivery_time_heatmap(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mean near and far road minutes per store, weekday (Monday-Saturday) and hour of trip creation."""
    rows = customer_road_rows(as_tables(spark, source), period, rules).select(
        "*",
        weekday_mon1("trip_created_at").alias("weekday"),
        F.hour("trip_created_at").cast("bigint").alias("hour"),
    )
    cells = _near_far(rows.where(F.col("weekday") <= 6), ["store_id", "weekday", "hour"])
    grid = with_axis(rows.select("store_id", "hour").distinct(), "weekday", list(range(1, 7)))
    return (
        grid.join(cells, ["store_id", "weekday", "hour"], "left")
        .fillna(0, ["near_mean_min", "far_mean_min"])
        .select("store_id", "weekday", "hour", "near_mean_min", "far_mean_min")
    )


# ---------------------------------------------------------------- picking medians


def picking_values(t: Tables, period: Period, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One picking time per stop carrying an order created in the period (NULL if never picked)."""
    rows = trip_stops(t, t.trips, with_orders(t, t.stops, period, "inner", rules))
    return rows.select(
        F.col("order_store_id").alias("store_id"),
        "order_created_at",
        whole_minutes("order_created_at", "picked_at").alias("value"),
    )


def picking_median_trimmed(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Median picking minutes per order store, weekday and hour after a tile-based high fence capped at 50."""
    vals = picking_values(as_tables(spark, source), period).select(
        "store_id",
        weekday_mon1("order_created_at").alias("weekday"),
        F.hour("order_created_at").cast("bigint").alias("hour"),
        "value",
    )
    keys = ["store_id", "weekday", "hour"]
    counts = value_counts(vals, keys, "value")
    fence = (
        tile_quartiles(counts, keys, "value")
        .where(F.col("q1").isNotNull() & F.col("q3").isNotNull())
        .select(
            *keys,
            F.least(
                F.col("q3") + rules.fence_k * (F.col("q3") - F.col("q1")), F.lit(float(rules.picking_cap_minutes))
            ).alias("cap"),
        )
    )
    kept = counts.join(fence, keys, "inner").where(F.col("value").isNotNull() & (F.col("value") <= F.col("cap")))
    med = median_from_counts(kept.select(*keys, "value", "cnt"), keys, "value")
    return med.select(*keys, _round0(F.col("median")).alias("median_min"))


def picking_median_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Monthly median picking minutes per order store, missing times sorting first (they pull it down)."""
    vals = picking_values(as_tables(spark, source), period).select(
        "store_id", month_start("order_created_at").alias("month"), "value"
    )
    keys = ["store_id", "month"]
    mids = positional_values(
        value_counts(vals, keys, "value"),
        keys,
        "value",
        {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.ceil((n + 1) / 2)},
    )
    both = (F.col("lo") + F.col("hi")) / 2
    med = F.coalesce(both, F.col("lo"), F.col("hi"))
    return mids.select(*keys, F.coalesce(_round0(med), F.lit(0)).cast("bigint").alias("median_min"))


# ---------------------------------------------------------------- delivered, routed stops


def logistics_base(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Delivered stops of trips with a route and a courier, carrying an order created in the period."""
    trips = t.trips.where(F.col("route_meters").isNotNull() & F.col("courier_id").isNotNull())
    delivered = with_orders(t, t.stops.where(F.col("status") == rules.delivered), period, "inner", rules)
    rows = trip_stops(t, trips, delivered)
    rows = rows.select(
        "*",
        whole_minutes("order_created_at", "picked_at").alias("picking_min"),
        whole_minutes("order_created_at", "delivered_at").alias("total_min"),
        (F.col("trip_route_meters") / 1000.0).alias("trip_km"),
    ).where((F.col("picking_min") > 0) & (F.col("total_min") > 0))
    band = (
        F.when(F.col("trip_km") <= rules.short_haul_km, F.lit("UP_TO_7KM"))
        .when(F.col("trip_km") > rules.long_haul_km, F.lit("OVER_40KM"))
        .otherwise(F.lit("FROM_7_TO_40KM"))
    )
    return rows.withColumn("band", band)


def logistics_overview(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store: delivered routed stops, distinct couriers, mean total minutes and kilometres, stops per band."""
    base = logistics_base(as_tables(spark, source), period, rules)

    def in_band(b: str) -> Column:
        return F.count(F.when(F.col("band") == b, 1)).cast("bigint")

    return base.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.count_distinct("courier_id").cast("bigint").alias("couriers"),
        F.avg("total_min").alias("mean_total_min"),
        F.avg("trip_km").alias("mean_trip_km"),
        in_band("UP_TO_7KM").alias("stops_up_to_7km"),
        in_band("FROM_7_TO_40KM").alias("stops_7_to_40km"),
        in_band("OVER_40KM").alias("stops_over_40km"),
    )


def _courier() -> Column:
    return F.upper(F.trim(F.col("courier_name")))


def courier_efficiency(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store and courier: stops, mean minutes and distance, odometer kilometres, deliveries per hour."""
    base = logistics_base(as_tables(spark, source), period, rules).withColumn("courier", _courier())
    agg = base.where(F.col("courier").isNotNull()).groupBy("store_id", "courier").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.avg("total_min").alias("_mt"),
        F.avg("picking_min").alias("_mp"),
        F.avg("trip_km").alias("_mk"),
        F.sum(F.col("odometer_in") - F.col("odometer_out")).cast("bigint").alias("odometer_km"),
    )
    mt_int = F.round(F.col("_mt"))
    return agg.select(
        "store_id",
        "courier",
        "stops",
        F.round("_mt", 2).alias("mean_total_min"),
        F.round("_mp", 2).alias("mean_picking_min"),
        F.round("_mk", 2).alias("mean_trip_km"),
        "odometer_km",
        F.when(mt_int == 0, F.lit(None)).otherwise(F.round(60.0 / mt_int, 2)).cast("double").alias("deliveries_per_hour"),
    )


def _metric_rows(base: DataFrame, *extra: str) -> DataFrame:
    metrics = F.array(
        F.struct(F.lit("total").alias("metric"), F.col("total_min").alias("value")),
        F.struct(F.lit("picking").alias("metric"), F.col("picking_min").alias("value")),
    )
    return base.select("store_id", *extra, F.inline(metrics))


def duration_profile_summary(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mean, exact median, minimum and maximum of total and picking minutes per store."""
    rows = _metric_rows(logistics_base(as_tables(spark, source), period, rules))
    return rows.groupBy("store_id", "metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.avg("value").alias("mean_min"),
        F.median("value").cast("double").alias("median_min"),
        F.min("value").cast("bigint").alias("min_min"),
        F.max("value").cast("bigint").alias("max_min"),
    )


def duration_profile_by_hour(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, mean and median per store, metric and trip hour (weekday 0) and per weekday 1-6 and hour."""
    base = logistics_base(as_tables(spark, source), period, rules).select(
        "*",
        F.hour("trip_created_at").cast("bigint").alias("hour"),
        weekday_mon1("trip_created_at").alias("_wd"),
    )
    rows = _metric_rows(base, "hour", "_wd")
    days = F.when(F.col("_wd") <= 6, F.array(F.lit(0).cast("bigint"), F.col("_wd"))).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    rows = rows.withColumn("weekday", F.explode(days))
    return rows.groupBy("store_id", "metric", "weekday", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.avg("value").alias("mean_min"),
        F.median("value").cast("double").alias("median_min"),
    )


def short_haul_sla(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stops within and over 40 minutes on trips up to 7 km, with means, medians and percentage met."""
    base = logistics_base(as_tables(spark, source), period, rules).where(F.col("band") == "UP_TO_7KM")
    base = base.withColumn(
        "class", F.when(F.col("total_min") <= rules.target_minutes, F.lit("WITHIN_40")).otherwise(F.lit("OVER_40"))
    )
    per_class = base.groupBy("store_id", "class").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.round(F.avg("total_min"), 2).alias("mean_total_min"),
        F.round(F.median("total_min"), 2).cast("double").alias("median_total_min"),
        F.round(F.avg("trip_km"), 2).alias("mean_trip_km"),
    )
    w = Window.partitionBy("store_id")
    met = F.sum(F.when(F.col("class") == "WITHIN_40", F.col("stops")).otherwise(0)).over(w)
    return per_class.withColumn("pct_met", F.round(100.0 * met / F.sum("stops").over(w), 2))


def long_haul_profile(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stops, mean minutes and kilometres on trips over 40 km, per store and courier plus a store total '*'."""
    base = logistics_base(as_tables(spark, source), period, rules).where(F.col("band") == "OVER_40KM")
    base = base.withColumn("courier", _courier())
    rolled = base.rollup("store_id", "courier").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.round(F.avg("total_min"), 2).alias("mean_total_min"),
        F.round(F.avg("trip_km"), 2).alias("mean_trip_km"),
        F.grouping("store_id").alias("_gs"),
        F.grouping("courier").alias("_gc"),
    )
    return rolled.where(F.col("_gs") == 0).select(
        "store_id",
        F.when(F.col("_gc") == 1, F.lit("*")).otherwise(F.col("courier")).alias("courier"),
        "stops",
        "mean_total_min",
        "mean_trip_km",
    )


# ---------------------------------------------------------------- counts by audience


def delivery_counts_by_type(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stop counts per audience (all, customer, own route) and trip, courier and recipient attributes."""
    t = as_tables(spark, source)
    trips = t.trips.where(period.contains(F.col("created_at")))
    rows = trip_stops(t, trips).withColumn("audience", F.explode(F.array(F.lit("ALL"), audience(rules))))
    return rows.groupBy(
        "audience", "store_id", "trip_status", "kind", "courier_name", "party_name", "departed_at", "trip_created_at"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("stops"))


def delivery_kpis(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Per audience: total stops, median daily stops, busiest and quietest store and courier; of some stores or all."""
    t = as_tables(spark, source)
    trips = t.trips.where(period.contains(F.col("created_at")))
    if stores:
        trips = trips.where(F.col("store_id").isin(list(stores)))
    rows = trip_stops(t, trips).withColumn("audience", F.explode(F.array(F.lit("ALL"), audience(rules))))
    # One row per store, courier and day; every figure below adds these up.
    counts = rows.groupBy("audience", "store_id", "courier_name", F.to_date("trip_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops")
    )
    daily = (
        counts.groupBy("audience", "day")
        .agg(F.sum("stops").alias("n"))
        .groupBy("audience")
        .agg(F.sum("n").cast("bigint").alias("total_stops"), F.median("n").cast("double").alias("median_daily_stops"))
    )

    def extremes(key: str, name: str) -> DataFrame:
        per = counts.where(F.col(key).isNotNull()).groupBy("audience", key).agg(F.sum("stops").alias("n"))
        return per.groupBy("audience").agg(
            F.min_by(F.col(key), F.struct(-F.col("n"), F.col(key))).alias(f"busiest_{name}"),
            F.min_by(F.col(key), F.struct(F.col("n"), F.col(key))).alias(f"quietest_{name}"),
        )

    audiences = counts.sparkSession.range(1).select(
        F.explode(F.array(F.lit("ALL"), F.lit("CUSTOMER"), F.lit("ROUTE"))).alias("audience")
    )
    return (
        audiences.join(daily, "audience", "left")
        .join(extremes("store_id", "store"), "audience", "left")
        .join(extremes("courier_name", "courier"), "audience", "left")
        .select(
            "audience",
            "total_stops",
            "median_daily_stops",
            "busiest_store",
            "quietest_store",
            "busiest_courier",
            "quietest_courier",
        )
    )


def delivery_type_comparison(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store and month: customer stops, route stops, tied purchase orders and fast short deliveries."""
    t = as_tables(spark, source)
    trips = t.trips.where(period.contains(F.col("created_at")))
    stops = trip_stops(t, trips).withColumn("audience", audience(rules))
    by_audience = stops.groupBy("store_id", month_start("trip_created_at").alias("month")).agg(
        F.count(F.when(F.col("audience") == "CUSTOMER", 1)).alias("customers"),
        F.count(F.when(F.col("audience") == "ROUTE", 1)).alias("route"),
    )
    orders = t.sales_orders.where(period.contains(F.col("created_at"))).select(
        "order_id", "store_id", month_start("created_at").alias("month")
    )
    pos = t.purchase_order_lines.select(
        F.col("order_id"), F.col("order_store_id").alias("store_id"), "purchase_order_id", F.col("store_id").alias("po_store")
    ).distinct()
    tied = (
        orders.join(pos, ["order_id", "store_id"], "inner")
        .groupBy("store_id", "month")
        .agg(F.count(F.lit(1)).alias("tied"))
    )
    fast = (
        trip_stops(t, routed_trips(t), with_orders(t, t.stops, period, "inner", rules))
        .where(
            (F.col("status") == rules.delivered)
            & ((F.col("odometer_in") - F.col("odometer_out")) <= rules.short_haul_km)
            & (whole_minutes("order_created_at", "delivered_at") <= rules.target_minutes)
        )
        .groupBy("store_id", month_start("order_created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("fast_short"))
    )
    keys = ["store_id", "month"]
    main = by_audience.join(tied, keys, "full").fillna(0, ["customers", "route", "tied"])
    out = main.join(fast, keys, "left").fillna(0, ["fast_short"])
    return out.select(
        *keys,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("route").cast("bigint").alias("route"),
        F.col("tied").cast("bigint").alias("tied"),
        F.col("fast_short").cast("bigint").alias("fast_short"),
        (F.col("customers") + F.col("route") + F.col("tied")).cast("bigint").alias("total"),
    )


# ---------------------------------------------------------------- delivery success


def success_rows(t: Tables, period: Period, rules: Rules) -> DataFrame:
    trips = routed_trips(t, t.trips.where(period.contains(F.col("created_at"))))
    return (
        trip_stops(t, trips)
        .where(F.col("kind") == rules.delivery_kind)
        .select(
            "store_id",
            "vehicle_id",
            "status",
            month_start("trip_created_at").alias("month"),
            clock_seconds(rules).alias("round_trip_s"),
        )
    )


def vehicle_success_index(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delivered and failed stops on round trips of at most 40 minutes per month, store and plate."""
    t = as_tables(spark, source)
    rows = success_rows(t, period, rules).where(
        (F.col("round_trip_s") <= rules.round_trip_limit_s) & F.col("status").isin(rules.delivered, rules.failed)
    )
    rows = rows.join(t.vehicles.select("vehicle_id", "plate"), "vehicle_id", "inner")
    agg = rows.groupBy("month", "store_id", "plate").agg(
        F.count(F.when(F.col("status") == rules.delivered, 1)).cast("bigint").alias("delivered"),
        F.count(F.when(F.col("status") == rules.failed, 1)).cast("bigint").alias("failed"),
    )
    att = F.col("delivered") + F.col("failed")
    return agg.withColumn("delivered_pct", 100.0 * F.col("delivered") / att).withColumn(
        "failed_pct", 100.0 * F.col("failed") / att
    )


def store_success_index(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delivered, failed and attempted stops per store and month, and deliveries on round trips within 40 minutes."""
    rows = success_rows(as_tables(spark, source), period, rules).where(
        F.col("status").isin(rules.delivered, rules.failed)
    )
    delivered = F.col("status") == rules.delivered
    agg = rows.groupBy("store_id", "month").agg(
        F.count(F.when(delivered, 1)).cast("bigint").alias("delivered"),
        F.count(F.when(~delivered, 1)).cast("bigint").alias("failed"),
        F.count(F.when(delivered & (F.col("round_trip_s") <= rules.round_trip_limit_s), 1))
        .cast("bigint")
        .alias("delivered_within_40"),
    )
    att = F.col("delivered") + F.col("failed")
    return agg.select(
        "store_id",
        "month",
        "delivered",
        "failed",
        att.alias("attempts"),
        (100.0 * F.col("delivered") / att).alias("delivered_pct"),
        (100.0 * F.col("failed") / att).alias("failed_pct"),
        "delivered_within_40",
    )


# ---------------------------------------------------------------- order channels


def order_channel_rows(t: Tables, period: Period) -> DataFrame:
    """Each order paired with each distinct purchase order tied to it, or once without one."""
    orders = t.sales_orders.where(period.contains(F.col("created_at"))).select(
        "order_id", "store_id", "operation_kind", month_start("created_at").alias("month")
    )
    pos = t.purchase_order_lines.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("order_store_id").alias("store_id"), "purchase_order_id", F.col("store_id").alias("po_store")
    ).distinct()
    return orders.join(pos, ["order_id", "store_id"], "left").withColumn(
        "tied", F.col("purchase_order_id").isNotNull() | F.col("po_store").isNotNull()
    )


def _channel_counts() -> list[Column]:
    return [
        F.count(F.when(F.col("operation_kind") == "TRANSFER", 1)).cast("bigint").alias("transfer_rows"),
        F.count(F.when(F.col("tied"), 1)).cast("bigint").alias("tied_rows"),
    ]


def order_channel_counts(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per store and month: transfer order rows, purchase-tied rows and plain sales without a purchase."""
    rows = order_channel_rows(as_tables(spark, source), period)
    return rows.groupBy("store_id", "month").agg(
        *_channel_counts(),
        F.count(F.when((F.col("operation_kind") == "SALE") & ~F.col("tied"), 1)).cast("bigint").alias("plain_sales"),
    )


def order_channel_by_order(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per transfer or purchase-tied order: its transfer and tied row counts."""
    rows = order_channel_rows(as_tables(spark, source), period)
    agg = rows.groupBy("store_id", "order_id", "month").agg(*_channel_counts())
    return agg.where((F.col("transfer_rows") > 0) | (F.col("tied_rows") > 0))


# ---------------------------------------------------------------- courier scorecard


def courier_monthly_scorecard(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per courier and month: trips, stops, success, share within 40 minutes and median total minutes.

    Trips are counted on the trip side, so a trip without stops still
    counts; stop measures are aggregated separately and joined on the
    (courier, month) key, which keeps trips from being multiplied by stops.
    """
    t = as_tables(spark, source)
    trips = (
        t.trips.where(period.contains(F.col("created_at")))
        .withColumn("courier", _courier())
        .where(F.col("courier").isNotNull() & (F.col("courier") != ""))
        .select("trip_id", "store_id", "courier", month_start("created_at").alias("month"))
    )
    trip_counts = trips.groupBy("courier", "month").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    stops = t.stops.where(F.col("kind") == rules.delivery_kind).join(trips, ["trip_id", "store_id"], "inner")
    stops = with_orders(t, stops, None, "left", rules).withColumn(
        "total_min", whole_minutes("order_created_at", "delivered_at")
    )
    delivered = F.col("status") == rules.delivered
    stop_stats = stops.groupBy("courier", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.count(F.when(delivered, 1)).cast("bigint").alias("delivered"),
        F.count(F.when(F.col("status") == rules.failed, 1)).cast("bigint").alias("failed"),
        F.count(F.when(delivered & (F.col("total_min") <= rules.target_minutes), 1)).alias("_w"),
        F.count(F.when(delivered, F.col("total_min"))).alias("_n"),
        F.median(F.when(delivered, F.col("total_min"))).cast("double").alias("median_total_min"),
    )
    out = trip_counts.join(stop_stats, ["courier", "month"], "left").fillna(0, ["stops", "delivered", "failed"])
    return out.select(
        "courier",
        "month",
        "trips",
        "stops",
        "delivered",
        "failed",
        pct("delivered", F.col("delivered") + F.col("failed")).alias("success_pct"),
        pct("_w", "_n").alias("within_40_pct"),
        "median_total_min",
    )


def distinct_buyers_approx(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rsd: float = 0.02,
) -> DataFrame:
    """Approximate distinct buyers per store and trip month with a HyperLogLog++ sketch."""
    t = as_tables(spark, source)
    trips = t.trips.where(period.contains(F.col("created_at")))
    rows = trip_stops(t, trips).withColumn("buyer", F.upper(F.trim("buyer_name")))
    rows = rows.where(F.col("buyer").isNotNull() & (F.col("buyer") != ""))
    agg = rows.groupBy("store_id", month_start("trip_created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"), F.approx_count_distinct("buyer", rsd).alias("_b")
    )
    return agg.select("store_id", "month", "stops", F.least("_b", "stops").cast("bigint").alias("buyers"))
