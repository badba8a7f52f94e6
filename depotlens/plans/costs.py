"""Delivery and fleet cost reports: cost per delivery, allocated invoice
costs, and the vehicle cost-centre ledger (maintenance, tracker fees, tolls,
fuel and outsourced couriers)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import contains_ci, month_start, normalized_text, starts_with_ci
from depotlens.functions.columns import money, money_sum
from depotlens.operators.matching import mention_join
from depotlens.operators.reshape import apply_rate, one_row, rates_frame
from depotlens.operators.stats import exact_median_global
from depotlens.plans.facts import allocation_rows, fleet_allocations, normalized_plates, vehicle_stores
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.session import scratch_dir
from depotlens.sources.datasets import write_datasets
from depotlens.sources import Tables, as_tables

LEDGER_CATEGORIES = ("maintenance", "tracker", "toll", "fuel", "outsourced_couriers")


# ---------------------------------------------------------------- cost per delivery


def courier_payroll(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Courier payroll paid per store and month."""
    return (
        t.expenses.where(
            (F.col("cost_center_id") == rules.courier_cost_center_id)
            & (F.upper("payee") == rules.courier_payee.upper())
            & period.contains(F.col("paid_at"))
        )
        .groupBy("store_id", month_start("paid_at").alias("month"))
        .agg(F.sum("amount").alias("courier_cost"))
    )


def fleet_cost_by_store(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Fleet allocations charged in full to every store of their vehicle, per invoice month."""
    charged = fleet_allocations(t, period, rules).join(
        vehicle_stores(t).select("vehicle_id", "store_id"), "vehicle_id", "inner"
    )
    return (
        charged.dropDuplicates(["store_id", "invoice_id", "invoice_store_id", "asset_id", "amount", "description"])
        .groupBy("store_id", month_start("created_at").alias("month"))
        .agg(F.sum("amount").alias("fleet_cost"))
    )


def trip_counts(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Trips per store and month with the item sum of their customer stops.

    Stops are aggregated per trip before the join so trips are not multiplied.
    """
    stops = (
        t.stops.where(
            F.col("route_meters").isNotNull()
            & (F.col("sale_type") == rules.order_sale_type)
            & period.contains(F.col("created_at"))
            & ~starts_with_ci("buyer_name", rules.own_company_prefix)
        )
        .groupBy("trip_id", "store_id")
        .agg(F.sum("item").alias("items"))
    )
    trips = t.trips.where(period.contains(F.col("created_at"))).select("trip_id", "store_id", "created_at")
    return (
        trips.join(stops, ["trip_id", "store_id"], "left")
        .groupBy("store_id", month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("items"), F.lit(0)).alias("item_sum"))
    )


def cost_per_delivery(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Courier payroll plus fleet cost per store and month, divided by the month's trips."""
    t = as_tables(spark, source)
    keys = ["store_id", "month"]
    parts = [
        courier_payroll(t, period, rules),
        fleet_cost_by_store(t, period, rules),
        trip_counts(t, period, rules),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    merged = stacked.groupBy(*keys).agg(
        money_sum("courier_cost").alias("courier_cost"),
        money_sum("fleet_cost").alias("fleet_cost"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.sum("item_sum"), F.lit(0)).cast("bigint").alias("item_sum"),
    )
    total = money(F.col("courier_cost") + F.col("fleet_cost"))
    return merged.select(
        *keys,
        "courier_cost",
        "fleet_cost",
        "trips",
        "item_sum",
        total.alias("total_cost"),
        F.when(F.col("trips") == 0, total)
        .otherwise(F.bround(total / F.col("trips"), 2))
        .cast("decimal(18,2)")
        .alias("cost_per_delivery"),
    )


def cost_per_delivery_overall(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """One row: stores, trips, total cost and the exact median store-month cost per delivery; of some stores or all."""
    rows = cost_per_delivery(spark, source, period, rules)
    if stores:
        rows = rows.where(F.col("store_id").isin(list(stores)))
    return rows.agg(
        F.count_distinct("store_id").cast("bigint").alias("stores"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"),
        money_sum("total_cost").alias("total_cost"),
        F.median(F.col("cost_per_delivery").cast("double")).alias("median_cost_per_delivery"),
    )


def cost_per_delivery_by_store(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store: total cost, trips and the unweighted mean of its monthly cost per delivery."""
    rows = cost_per_delivery(spark, source, period, rules)
    return rows.groupBy("store_id").agg(
        money_sum("total_cost").alias("total_cost"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.avg(F.col("cost_per_delivery").cast("double")).alias("mean_cost_per_delivery"),
    )


def fleet_cost_by_delivery_type(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fleet cost per stop item for all, customer and own-route stops, with a store ranking per kind.

    Route items are all minus customer items per (trip time, store) group, and
    only groups that have customer stops contribute, as the source report did.
    """
    t = as_tables(spark, source)
    cost = (
        fleet_allocations(t, period, rules)
        .groupBy(F.col("invoice_store_id").alias("store_id"))
        .agg(F.sum("amount").alias("cost"))
    )
    trips = t.trips.where(period.contains(F.col("created_at"))).select(
        "trip_id", "store_id", F.col("created_at").alias("trip_created_at")
    )
    is_customer = F.col("party_name").isNotNull() & ~contains_ci("party_name", rules.own_company_prefix)
    groups = (
        t.stops.join(trips, ["trip_id", "store_id"], "inner")
        .groupBy("trip_created_at", "store_id")
        .agg(
            F.sum("item").alias("all_items"),
            F.sum(F.when(is_customer, F.col("item"))).alias("customer_items"),
        )
    )
    items = groups.groupBy("store_id").agg(
        F.coalesce(F.sum("all_items"), F.lit(0)).alias("ALL"),
        F.coalesce(F.sum("customer_items"), F.lit(0)).alias("CUSTOMER"),
        F.coalesce(
            F.sum(F.when(F.col("customer_items").isNotNull(), F.col("all_items") - F.col("customer_items"))), F.lit(0)
        ).alias("ROUTE"),
    )
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("items")) for k in ("ALL", "CUSTOMER", "ROUTE")])
    stores = (
        t.purchase_invoices.select("store_id", F.explode("allocations").alias("a"))
        .where(contains_ci(F.col("a.description"), rules.fleet_keyword))
        .select("store_id")
        .distinct()
    )
    per_kind = stores.join(cost, "store_id", "left").join(items, "store_id", "left").select(
        "store_id", F.coalesce("cost", F.lit(0)).cast("decimal(18,2)").alias("cost"), F.inline(kinds)
    )
    per_kind = per_kind.withColumn("items", F.coalesce("items", F.lit(0)).cast("bigint")).withColumn(
        "cost_per_item",
        F.when(F.col("items") == 0, F.lit(0.0)).otherwise(F.col("cost").cast("double") / F.col("items")),
    )
    rank_w = Window.partitionBy("kind").orderBy(
        F.when(F.col("cost_per_item") > 0, F.lit(0)).otherwise(F.lit(1)), "cost_per_item", "store_id"
    )
    return per_kind.withColumn(
        "rank", F.when(F.col("cost_per_item") > 0, F.row_number().over(rank_w)).cast("bigint")
    ).select("store_id", "kind", "cost", "items", "cost_per_item", "rank")


# ---------------------------------------------------------------- allocated costs


def allocated_cost_detail(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    stores: Sequence[int] | None = None,
    descriptions: Sequence[str] | None = None,
    plate_contains: str | None = None,
) -> DataFrame:
    """Invoice cost shares allocated to assets, charged to every store of their vehicle."""
    t = as_tables(spark, source)
    alloc = allocation_rows(t, period)
    vs = vehicle_stores(t).select("vehicle_id", "store_id", "plate")
    rows = alloc.join(vs, "vehicle_id", "left")
    if stores:
        rows = rows.where(F.col("store_id").isin(list(stores)))
    if descriptions:
        rows = rows.where(F.col("description").isin(list(descriptions)))
    if plate_contains:
        rows = rows.where(contains_ci("plate", plate_contains))
    cols = ["store_id", "invoice_id", "asset_id", "plate", "amount", "description", "created_at", "invoice_total"]
    return (
        rows.select(*cols)
        .distinct()
        .withColumn(
            "share",
            F.when(
                F.col("invoice_total").isNull() | (F.col("invoice_total") == 0), F.lit(None).cast("double")
            ).otherwise(F.col("amount").cast("double") / F.col("invoice_total").cast("double")),
        )
    )


def allocated_cost_kept(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Detail rows with one row kept per (store, created_at, amount): lowest invoice, then asset."""
    detail = allocated_cost_detail(spark, source, period)
    keys = ["store_id", "created_at", "amount"]
    others = [c for c in detail.columns if c not in keys]
    # Lowest invoice, then asset, NULLs last: a mergeable min_by over an ordering struct.
    order = F.struct(
        F.col("invoice_id").isNull(), F.col("invoice_id"), F.col("asset_id").isNull(), F.col("asset_id")
    )
    kept = detail.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_k"))
    return kept.select(*keys, "_k.*").select(*detail.columns)


SUMMARY_GRAINS = ("store", "day", "month", "description", "asset")


def allocated_cost_summary(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Allocated cost summed, averaged and counted per grain, plus an overall row with the median."""
    kept = allocated_cost_kept(spark, source, period)
    valued = kept.select(
        F.col("store_id").cast("string").alias("store"),
        F.date_format("created_at", "yyyy-MM-dd").alias("day"),
        F.date_format("created_at", "yyyy-MM").alias("month"),
        F.col("description"),
        F.col("asset_id").cast("string").alias("asset"),
        "amount",
    )
    measures = [
        money_sum("amount").alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ]
    by_grain = valued.groupingSets([[g] for g in SUMMARY_GRAINS], *SUMMARY_GRAINS).agg(
        *measures, F.grouping_id(*SUMMARY_GRAINS).alias("_gid")
    )
    n = len(SUMMARY_GRAINS)
    grain_of = F.lit(None).cast("string")
    value_of = F.lit(None).cast("string")
    for i, g in enumerate(SUMMARY_GRAINS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        grain_of = F.when(F.col("_gid") == gid, F.lit(g)).otherwise(grain_of)
        value_of = F.when(F.col("_gid") == gid, F.col(g)).otherwise(value_of)
    grains = by_grain.select(
        grain_of.alias("grain"),
        value_of.alias("value"),
        "total",
        "mean_amount",
        "rows",
        F.lit(None).cast("double").alias("median_amount"),
        F.lit(None).cast("bigint").alias("stores"),
    )
    overall = kept.agg(
        *measures,
        F.count_distinct("store_id").cast("bigint").alias("stores"),
    )
    # The median runs over every allocation row, so it uses the two-pass
    # bucketed selection instead of one task holding every distinct amount.
    median = exact_median_global(kept, "amount").select(F.col("median").alias("median_amount"))
    overall = one_row([overall, median], ["total", "mean_amount", "rows", "median_amount", "stores"]).select(
        F.lit("all").alias("grain"), F.lit(None).cast("string").alias("value"),
        "total", "mean_amount", "rows", "median_amount", "stores",
    )
    return grains.unionByName(overall)


def allocated_cost_by_store_distinct_amounts(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    descriptions: Sequence[str] | None = None,
) -> DataFrame:
    """Per charged store: sum, mean and count of its distinct allocation amounts."""
    t = as_tables(spark, source)
    rows = allocation_rows(t, period)
    if descriptions:
        rows = rows.where(F.col("description").isin(list(descriptions)))
    pairs = (
        rows.join(vehicle_stores(t).select("vehicle_id", "store_id"), "vehicle_id", "inner")
        .select("store_id", "amount")
        .where(F.col("amount").isNotNull())
        .distinct()
    )
    return pairs.groupBy("store_id").agg(
        money_sum("amount").alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
    )


# ---------------------------------------------------------------- cost-centre ledger


def plate_mentions(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Vehicle plates named in outbound documents' notes, whatever their spelling, case or spacing."""
    t = as_tables(spark, source)
    docs = t.outbound_documents.select(
        "doc_type", "doc_id", "store_id", normalized_text("notes").alias("norm_notes")
    )
    plates = normalized_plates(t)
    found = mention_join(docs, "norm_notes", plates, "norm_plate")
    return found.select("doc_type", "doc_id", "store_id", F.col("norm_plate").alias("plate"), "kind")


def _in_stores(col: str, rules: Rules) -> F.Column:
    return F.col(col).between(min(rules.stores), max(rules.stores))


def write_off_plate_costs(t: Tables, period: Period, rules: Rules, kinds: Sequence[str] | None = None) -> DataFrame:
    """Stock write-off invoices counted in full once per plate their notes name, of all vehicles or only of ``kinds``."""
    docs = t.outbound_documents.where(
        _in_stores("store_id", rules)
        & period.contains(F.col("issued_at"))
        & (F.upper("status") == "NORMAL")
        & (F.col("doc_type") == "INVOICE")
        & (F.upper("operation") == rules.writeoff_invoice_operation.upper())
    ).select("doc_type", "doc_id", "store_id", "issued_at", "total", normalized_text("notes").alias("norm_notes"))
    plates = normalized_plates(t)
    if kinds is not None:
        plates = plates.where(F.col("kind").isin(list(kinds)))
    return mention_join(docs, "norm_notes", plates, "norm_plate")


def maintenance_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fleet maintenance per store and month: plate-naming write-off invoices plus repair orders.

    The month's repair orders are added once per plate row, and once when the
    month has no plate rows, as the source report summed them.
    """
    t = as_tables(spark, source)
    inv = (
        write_off_plate_costs(t, period, rules, rules.maintenance_vehicle_kinds)
        .groupBy("store_id", month_start("issued_at").alias("month"), "norm_plate")
        .agg(F.sum("total").alias("inv"))
    )
    plate_rows = inv.groupBy("store_id", "month").agg(
        F.sum("inv").alias("inv_sum"), F.count(F.lit(1)).alias("plates")
    )
    orders = (
        t.outbound_documents.where(
            _in_stores("store_id", rules)
            & period.contains(F.col("issued_at"))
            & (F.upper("status") == "NORMAL")
            & (F.col("doc_type") == "ORDER")
            & (F.col("operation") == rules.writeoff_order_operation)
            & (F.col("cost_center") == rules.repair_cost_center)
        )
        .groupBy("store_id", month_start("issued_at").alias("month"))
        .agg(F.sum("total").alias("ord"))
    )
    both = plate_rows.join(orders, ["store_id", "month"], "full")
    cost = F.coalesce(F.col("inv_sum"), F.lit(0)) + F.coalesce(F.col("ord"), F.lit(0)) * F.greatest(
        F.coalesce(F.col("plates"), F.lit(0)), F.lit(1)
    )
    return both.select("store_id", "month", cost.cast("decimal(18,2)").alias("cost"))


def tracker_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Tracker fees per store and month: vehicles seen in the feed that month times the fee in force."""
    t = as_tables(spark, source)
    seen = (
        t.tracker_pings.where(period.contains(F.col("captured_at")))
        .select(month_start("captured_at").alias("month"), "plate")
        .distinct()
    )
    charged = seen.join(vehicle_stores(t).select("plate", "vehicle_id", "store_id"), "plate", "inner")
    counts = charged.groupBy("store_id", "month").agg(F.count(F.lit(1)).cast("bigint").alias("vehicles"))
    fees = rates_frame(counts, rules.tracker_fees)
    return apply_rate(counts, "month", fees, "fee").select(
        "store_id", "month", "vehicles", (F.col("vehicles") * F.col("fee")).cast("decimal(18,2)").alias("cost")
    )


def toll_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Toll cost per store and due month."""
    t = as_tables(spark, source)
    return (
        t.expenses.where((F.col("cost_center") == rules.toll_cost_center) & period.contains(F.col("due_at")))
        .groupBy("store_id", month_start("due_at").alias("month"))
        .agg(money_sum("amount").alias("cost"))
    )


def fuel_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fuel cost per store and month for registered vehicles refuelled at the chain's own stations."""
    t = as_tables(spark, source)
    return (
        t.refuels.where(period.contains(F.col("fueled_at")) & _in_stores("station_store_id", rules))
        .join(t.vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
        .groupBy("store_id", month_start("fueled_at").alias("month"))
        .agg(money_sum("total").alias("cost"))
    )


def outsourced_courier_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Outsourced courier invoices selected by entry date, bucketed by issue month."""
    t = as_tables(spark, source)
    return (
        t.purchase_invoices.where(
            (F.col("cost_center") == rules.outsourced_courier_center)
            & _in_stores("store_id", rules)
            & period.contains(F.col("created_at"))
        )
        .groupBy("store_id", month_start("issued_at").alias("month"))
        .agg(money_sum("total").alias("cost"))
    )


def cost_center_ledger(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The five vehicle cost categories stacked as one long ledger."""
    t = as_tables(spark, source)
    parts = {
        "maintenance": maintenance_cost(spark, t, period, rules),
        "tracker": tracker_cost(spark, t, period, rules),
        "toll": toll_cost(spark, t, period, rules),
        "fuel": fuel_cost(spark, t, period, rules),
        "outsourced_couriers": outsourced_courier_cost(spark, t, period, rules),
    }
    out = None
    for cat, df in parts.items():
        part = df.select(F.lit(cat).alias("category"), "store_id", "month", F.col("cost").alias("amount"))
        out = part if out is None else out.unionByName(part)
    return out


def cost_center_matrix(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Dense category x store x month grid of the ledger, with each store's total per category."""
    ledger = cost_center_ledger(spark, source, period, rules)
    months = [m.isoformat() for m in period.months()]
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in LEDGER_CATEGORIES])).alias("category"))
        .withColumn("store_id", F.explode(F.array(*[F.lit(s).cast("bigint") for s in rules.stores])))
        .withColumn("month", F.explode(F.array(*[F.lit(m).cast("date") for m in months])))
    )
    cells = grid.join(ledger, ["category", "store_id", "month"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    )
    return cells.withColumn(
        "store_total", F.sum("amount").over(Window.partitionBy("category", "store_id")).cast("decimal(18,2)")
    )


def cost_center_store_totals(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Total vehicle cost per store 1-13 over the period, 0 for stores without cost."""
    ledger = cost_center_ledger(spark, source, period, rules).where(F.col("month").isin(period.months()))
    stores = spark.range(1).select(F.explode(F.array(*[F.lit(s).cast("bigint") for s in rules.stores])).alias("store_id"))
    totals = ledger.groupBy("store_id").agg(F.sum("amount").alias("total"))
    return stores.join(totals, "store_id", "left").select(
        "store_id", F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total")
    )


def vehicle_monthly_cost(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per vehicle and month: fuel, fleet allocations, plate-naming write-offs, trip kilometres, cost per km."""
    t = as_tables(spark, source)
    fuel = (
        t.refuels.where(period.contains(F.col("fueled_at")))
        .groupBy("vehicle_id", month_start("fueled_at").alias("month"))
        .agg(F.sum("total").alias("fuel"))
    )
    fleet = (
        fleet_allocations(t, period, rules)
        .groupBy("vehicle_id", month_start("created_at").alias("month"))
        .agg(F.sum("amount").alias("fleet"))
    )
    plate_of = t.vehicles.select("vehicle_id", normalized_text("plate").alias("norm_plate"))
    maint = (
        write_off_plate_costs(t, period, rules)
        .join(plate_of, "norm_plate", "inner")
        .groupBy("vehicle_id", month_start("issued_at").alias("month"))
        .agg(F.sum("total").alias("maintenance"))
    )
    km = (
        t.trips.where(period.contains(F.col("created_at")))
        .groupBy("vehicle_id", month_start("created_at").alias("month"))
        .agg(F.sum(F.col("odometer_in") - F.col("odometer_out")).alias("km"))
        .where(F.col("km").isNotNull())
    )
    stacked = fuel.unionByName(fleet, allowMissingColumns=True)
    stacked = stacked.unionByName(maint, allowMissingColumns=True).unionByName(km, allowMissingColumns=True)
    merged = stacked.join(t.vehicles.select("vehicle_id"), "vehicle_id", "left_semi").groupBy("vehicle_id", "month").agg(
        money_sum("fuel").alias("fuel"),
        money_sum("fleet").alias("fleet"),
        money_sum("maintenance").alias("maintenance"),
        F.coalesce(F.sum("km"), F.lit(0)).cast("bigint").alias("km"),
    )
    total = money(F.col("fuel") + F.col("fleet") + F.col("maintenance"))
    return merged.select(
        "vehicle_id",
        "month",
        "fuel",
        "fleet",
        "maintenance",
        "km",
        total.alias("total"),
        F.when(F.col("km") > 0, total.cast("double") / F.col("km")).alias("cost_per_km"),
    )


EXPORT_GRAINS = {"store": "by_store", "day": "by_day", "month": "by_month", "description": "by_description", "asset": "by_asset"}


def cost_report_export(
    spark: SparkSession,
    source: str | Tables,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write allocated-cost detail and one dataset per summary grain; return each dataset's row count.

    Datasets land in ``<out_dir>/<start>_<end>/<name>`` and replace earlier
    output of the same period. Without ``out_dir`` they go under the
    session's checkpoint folder.
    """
    if out_dir is None:
        out_dir = scratch_dir(spark, "cost_report_export")
    t = as_tables(spark, source)
    # Six datasets are cut from one summary: keep it (memory, spilling to
    # disk) for the writes instead of aggregating the allocations six times.
    summary = allocated_cost_summary(spark, t, period).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = {"detail": allocated_cost_detail(spark, t, period)}
        for grain, name in EXPORT_GRAINS.items():
            frames[name] = summary.where(F.col("grain") == grain)
        frames["overall"] = summary.where(F.col("grain") == "all")
        written = write_datasets(spark, frames, f"{out_dir.rstrip('/')}/{period.start}_{period.end}")
    finally:
        summary.unpersist()
    return written
