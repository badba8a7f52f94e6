"""Shared joins that several reports start from.

Document numbers restart in every store, so every document join uses the
(number, store) pair. Dimension tables (vehicles) are joined without hints:
Spark broadcasts them when their measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions import contains_ci, normalized_text
from depotlens.rules import DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables


def allocation_rows(t: Tables, period: Period) -> DataFrame:
    """One row per element of ``purchase_invoices.allocations`` of invoices created in the period."""
    inv = t.purchase_invoices.where(period.contains(F.col("created_at")))
    return inv.select(
        F.col("invoice_id"),
        F.col("store_id").alias("invoice_store_id"),
        F.col("created_at"),
        F.col("total").alias("invoice_total"),
        F.inline("allocations"),
    )


def vehicle_stores(t: Tables) -> DataFrame:
    """One row per vehicle and store that uses it; vehicles without stores have none."""
    return t.vehicles.select("vehicle_id", "plate", "kind", F.explode("store_ids").alias("store_id"))


def routed_vehicles(t: Tables) -> DataFrame:
    """Vehicles whose model is known: the only ones a routed trip may use."""
    return t.vehicles.where(F.col("model").isNotNull()).select("vehicle_id")


def routed_trips(t: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Trips with a planned route, a courier and a registered vehicle with a model."""
    trips = t.trips if trips is None else trips
    return trips.where(F.col("route_meters").isNotNull() & F.col("courier_id").isNotNull()).join(
        routed_vehicles(t), "vehicle_id", "left_semi"
    )


def trip_stops(t: Tables, trips: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Stops (all, or the given subset) joined to their trip; trip columns carry a ``trip_`` prefix where names clash."""
    tr = trips.select(
        "trip_id",
        "store_id",
        F.col("created_at").alias("trip_created_at"),
        "departed_at",
        "returned_at",
        "odometer_out",
        "odometer_in",
        F.col("route_meters").alias("trip_route_meters"),
        "route_seconds",
        "courier_id",
        "courier_name",
        "vehicle_id",
        F.col("status").alias("trip_status"),
    )
    return (t.stops if stops is None else stops).join(tr, ["trip_id", "store_id"], "inner")


def with_orders(t: Tables, stops: DataFrame, period: Period | None, how: str = "inner", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attach the sales order a 'ROMANEIO' stop carries; ``period`` filters on the order's created_at."""
    orders = t.sales_orders
    if period is not None:
        orders = orders.where(period.contains(F.col("created_at")))
    orders = orders.select(
        F.col("order_id").alias("o_order_id"),
        F.col("store_id").alias("o_store_id"),
        F.col("created_at").alias("order_created_at"),
        F.col("picked_at"),
        F.lit(True).alias("has_order"),
    )
    cond = (
        (stops["sale_type"] == F.lit(rules.order_sale_type))
        & (stops["order_id"] == orders["o_order_id"])
        & (stops["order_store_id"] == orders["o_store_id"])
    )
    return stops.join(orders, cond, how).drop("o_order_id", "o_store_id")


def fleet_allocations(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Allocation rows whose description names the fleet keyword, ignoring case."""
    return allocation_rows(t, period).where(contains_ci("description", rules.fleet_keyword))


def normalized_plates(t: Tables) -> DataFrame:
    """Distinct normalised plates with the smallest vehicle kind that carries each."""
    return (
        t.vehicles.select(normalized_text("plate").alias("norm_plate"), "kind")
        .where(F.length("norm_plate") > 0)
        .groupBy("norm_plate")
        .agg(F.min("kind").alias("kind"))
    )
