"""Nightly load of raw records into a clean warehouse, with rejected rows set aside."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.rules import DEFAULT_RULES, Rules
from depotlens.session import scratch_dir
from depotlens.sources import Tables, as_tables

LOADED = "LOADED"


def _missing(rows: DataFrame, keys: dict[str, str], parents: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: every column of ``keys`` is filled, but no parent has these values."""
    known = parents.select(*[F.col(parent).alias(f"_{parent}") for parent in keys.values()]).distinct().withColumn("_known", F.lit(True))
    same, filled = F.lit(True), F.lit(True)
    for own, parent in keys.items():
        same, filled = same & (F.col(own) == F.col(f"_{parent}")), filled & F.col(own).isNotNull()
    joined = rows.join(known, same, "left").withColumn(flag, filled & F.col("_known").isNull())
    return joined.drop("_known", *[f"_{parent}" for parent in keys.values()])


def _outcome(**reasons: Column) -> Column:
    """Name of the first reason that applies, else LOADED."""
    found = F.lit(LOADED)
    for name, applies in reversed(reasons.items()):
        found = F.when(applies, F.lit(name)).otherwise(found)
    return found.alias("outcome")


def judged_records(t: Tables, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Rows of each loaded table with their ``outcome``.

    References are checked against all records read, also those that are set aside themselves. An order
    line must have its order; purchases, stops, trips and refuellings may leave a reference empty.
    """
    own_order = {"order_id": "order_id", "store_id": "store_id"}
    sold_order = {"order_id": "order_id", "order_store_id": "store_id"}
    product, vehicle = {"product_id": "product_id"}, {"vehicle_id": "vehicle_id"}

    items = _missing(_missing(t.sales_order_items, own_order, t.sales_orders, "_o"), product, t.products, "_p")
    purchases = _missing(_missing(t.purchase_order_lines, sold_order, t.sales_orders, "_o"), product, t.products, "_p")
    stops = _missing(_missing(t.stops, {"trip_id": "trip_id", "store_id": "store_id"}, t.trips, "_t"), sold_order, t.sales_orders, "_o")
    half = F.col("order_id").isNotNull() & F.col("order_store_id").isNull()  # an order number without its store names no order
    unordered = F.col("_o") | half
    # copies of a refuelling are alike, so it does not matter which of them is the first
    copies = t.refuels.withColumn("_n", F.row_number().over(Window.partitionBy("refuel_id").orderBy("fueled_at")))
    refuels = _missing(copies, vehicle, t.vehicles, "_v")
    trips = _missing(t.trips, vehicle, t.vehicles, "_v")
    outcomes = {
        "sales_orders": (t.sales_orders, _outcome()),
        "sales_order_items": (items, _outcome(NO_ORDER=F.col("_o") | F.col("order_id").isNull(), NO_PRODUCT=F.col("_p") | F.col("product_id").isNull())),
        "purchase_order_lines": (purchases, _outcome(NO_ORDER=unordered, NO_PRODUCT=F.col("_p") | F.col("product_id").isNull())),
        "trips": (trips, _outcome(NO_VEHICLE=F.col("_v"))),
        "stops": (stops, _outcome(NO_TRIP=F.col("_t"), NO_ORDER=(F.col("sale_type") == rules.order_sale_type) & unordered)),
        "refuels": (refuels, _outcome(COPY=F.col("_n") > 1, NO_VEHICLE=F.col("_v"))),
    }
    return {name: rows.select(*t.get(name).columns, outcome) for name, (rows, outcome) in outcomes.items()}


def warehouse_load(
    spark: SparkSession, source: str | Tables, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load sales, delivery and fuel records, set rows with broken references aside, and count every outcome.

    Clean rows go to ``<out_dir>/clean/<table>`` unchanged, rejected ones to ``<out_dir>/quarantine/<table>``
    with their outcome; further copies of a refuelling are left out of both. A rerun replaces both. The
    counts are read back from what was written. ``out_dir`` defaults to a folder of the session's
    checkpoint folder that is named after the source.
    """
    t = as_tables(spark, source)
    base = (out_dir or scratch_dir(spark, f"warehouse/{hashlib.sha1(str(t.root).encode()).hexdigest()[:12]}")).rstrip("/")
    counts = []
    for name, rows in judged_records(t, rules).items():
        clean, aside = f"{base}/clean/{name}", f"{base}/quarantine/{name}"
        rows.where(F.col("outcome") == LOADED).drop("outcome").write.mode("overwrite").parquet(clean)
        rows.where(F.startswith("outcome", F.lit("NO_"))).write.mode("overwrite").parquet(aside)
        loaded = spark.read.schema(t.get(name).schema).parquet(clean).select(F.lit(LOADED).alias("outcome"))
        rejected = spark.read.schema(rows.schema).parquet(aside).select("outcome")
        copies = rows.where(F.col("outcome") == "COPY").select("outcome")
        counts.append(loaded.union(rejected).union(copies).groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.count(F.lit(1)).alias("rows")))
    found = counts[0]
    for more in counts[1:]:
        found = found.union(more)
    return found
