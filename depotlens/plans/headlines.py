"""The headline figures of expenses, delivery cost and deliveries for every store in one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import month_start
from depotlens.functions.columns import money_sum
from depotlens.plans.costs import cost_per_delivery
from depotlens.plans.expenses import distinct_expenses
from depotlens.plans.facts import trip_stops
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables


def _best(key: str, measure: Column) -> Column:
    """The key with the smallest measure, ties to the smaller key; missing keys do not count."""
    return F.min_by(F.col(key), F.when(F.col(key).isNotNull(), F.struct(measure, F.col(key))))


def _expenses(t: Tables, period: Period, rules: Rules, stores: Sequence[int] | None) -> DataFrame:
    # one row per store, day and centre; every figure adds these up
    detail = distinct_expenses(t, period, rules, stores, ["cost_center"]).groupBy("store_id", "expense_date", "cost_center").agg(F.sum("amount").alias("t"))

    def totals(key: Column, name: str) -> DataFrame:
        return detail.groupBy("store_id", key.alias(name)).agg(F.sum("t").alias("t"))

    months = totals(month_start("expense_date"), "month").groupBy("store_id").agg(
        F.sum("t").alias("expense_total"), F.median(F.col("t").cast("double")).alias("median_month")
    )
    days = totals(F.col("expense_date"), "day").groupBy("store_id").agg(_best("day", -F.col("t")).alias("top_day"))
    centers = totals(F.col("cost_center"), "center").groupBy("store_id").agg(_best("center", -F.col("t")).alias("top_center"))
    return months.join(days, "store_id").join(centers, "store_id")


def _deliveries(t: Tables, period: Period, stores: Sequence[int] | None) -> DataFrame:
    trips = t.trips.where(period.contains(F.col("created_at")))
    if stores:
        trips = trips.where(F.col("store_id").isin(list(stores)))
    counts = trip_stops(t, trips).groupBy("store_id", "courier_name", F.to_date("trip_created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = counts.groupBy("store_id", "day").agg(F.sum("n").alias("n")).groupBy("store_id").agg(
        F.sum("n").alias("stops"), F.median("n").cast("double").alias("median_daily_stops")
    )
    couriers = counts.groupBy("store_id", "courier_name").agg(F.sum("n").alias("n")).groupBy("store_id").agg(
        _best("courier_name", -F.col("n")).alias("busiest_courier"), _best("courier_name", F.col("n")).alias("quietest_courier")
    )
    return daily.join(couriers, "store_id")


def store_headlines(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Per store: expense total, median month, costliest day and centre; trips and their cost; stops and couriers.

    Each figure is that of the headline report of its area for this store alone. A store that is missing
    from an area has 0 for its totals and NULL for its other figures.
    """
    t = as_tables(spark, source)
    costs = cost_per_delivery(spark, t, period, rules)
    if stores:
        costs = costs.where(F.col("store_id").isin(list(stores)))
    costs = costs.groupBy("store_id").agg(
        F.sum("trips").alias("trips"), money_sum("total_cost").alias("delivery_cost"), F.median(F.col("cost_per_delivery").cast("double")).alias("median_cost_per_delivery")
    )
    rows = _expenses(t, period, rules, stores).join(costs, "store_id", "full").join(_deliveries(t, period, stores), "store_id", "full")

    def total(name: str, kind: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return rows.select(
        "store_id",
        total("expense_total", "decimal(18,2)"), "median_month", "top_day", "top_center",
        total("trips", "bigint"), total("delivery_cost", "decimal(18,2)"), "median_cost_per_delivery",
        total("stops", "bigint"), "median_daily_stops", "busiest_courier", "quietest_courier",
    )
