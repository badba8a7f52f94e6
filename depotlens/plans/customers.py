"""What delivering to each customer costs beside what it buys, and which customers unregistered buyers may be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import month_start, starts_with_ci
from depotlens.operators.matching import near_texts
from depotlens.plans.costs import cost_per_delivery
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

TRIP = ["trip_id", "store_id"]


def stop_costs(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Stops of the trips created in the period, each with an equal share (``cost``) of its trip's cost.

    A trip costs what a delivery costs on average in its store and month, so the shares of all stops add
    up to the cost of all trips that have one.
    """
    unit = cost_per_delivery(t.spark, t, period, rules).select("store_id", "month", F.col("cost_per_delivery").cast("double").alias("unit"))
    trips = t.trips.where(period.contains(F.col("created_at"))).select(*TRIP, month_start("created_at").alias("month"))
    sizes = t.stops.groupBy(*TRIP).agg(F.count(F.lit(1)).alias("stops"))
    shares = trips.join(unit, ["store_id", "month"]).join(sizes, TRIP).select(*TRIP, (F.col("unit") / F.col("stops")).alias("cost"))
    return t.stops.join(shares, TRIP)


def customer_cost_to_serve(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Visits, delivered orders, their sales and the delivery cost per customer; own branches are left out."""
    t = as_tables(spark, source)
    named = F.col("party_id").isNotNull() & ~starts_with_ci("party_name", rules.own_company_prefix)
    visits = stop_costs(t, period, rules).where(named)
    delivered = (F.col("sale_type") == rules.order_sale_type) & (F.col("status") == rules.delivered)
    # a customer may get one order on several stops; it counts once
    orders = visits.where(delivered & F.col("order_id").isNotNull() & F.col("order_store_id").isNotNull())
    orders = orders.select("party_id", "order_id", F.col("order_store_id").alias("store_id")).distinct()
    value = F.sum(F.col("quantity") * F.coalesce("unit_price", F.lit(0))).alias("value")
    per_order = t.sales_order_items.groupBy("order_id", "store_id").agg(value)
    sales = orders.join(per_order, ["order_id", "store_id"], "left").groupBy("party_id").agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum("value"), 2).alias("sales")
    )
    served = visits.groupBy("party_id").agg(
        F.min("party_name").alias("party_name"), F.count(F.lit(1)).alias("visits"), F.sum("cost").alias("delivery_cost")
    )
    bought = F.coalesce("sales", F.lit(0)).cast("decimal(18,2)")
    return served.join(sales, "party_id", "left").select(
        "party_id",
        "party_name",
        "visits",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        bought.alias("sales"),
        "delivery_cost",
        F.when(bought > 0, 100 * F.col("delivery_cost") / bought.cast("double")).alias("cost_pct"),
    )


def clean_name(name: str) -> Column:
    """A typed name in upper case with single blanks, without the note that it was sold over the counter."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.upper(name), r"\s+", " ")), r" *- BALCAO\z", "")


def unknown_buyers(spark: SparkSession, source: str | Tables, max_distance: int = 1) -> DataFrame:
    """Buyers without a registered customer, each with the customer whose name is at most ``max_distance`` typing errors away.

    Of several customers equally near, the one with the most stops is proposed; ``candidates`` tells how many there are.
    """
    stops = as_tables(spark, source).stops
    buyers = stops.where("party_id is null").groupBy(clean_name("buyer_name").alias("buyer")).agg(F.count(F.lit(1)).alias("stops")).where("buyer <> ''")
    named = stops.where("party_id is not null").groupBy("party_id", "party_name").agg(F.count(F.lit(1)).alias("n"))
    sizes = named.groupBy("party_id").agg(F.sum("n").alias("party_stops"))
    names = named.where("party_name is not null").select("party_id", clean_name("party_name").alias("name")).distinct().join(sizes, "party_id")

    near = near_texts(buyers, names, "buyer", "name", max_distance)
    # only the nearest names of a buyer count
    nearest = near.groupBy("buyer").agg(F.min("distance").alias("distance"))
    parties = near.join(nearest, ["buyer", "distance"]).join(names, "name").select("buyer", "distance", "party_id", "party_stops").distinct()
    proposed = parties.groupBy("buyer", "distance").agg(
        F.count(F.lit(1)).alias("candidates"), F.min_by("party_id", F.struct(-F.col("party_stops"), F.col("party_id"))).alias("party_id")
    )
    return buyers.join(proposed, "buyer", "left").select("buyer", "stops", "party_id", "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))
