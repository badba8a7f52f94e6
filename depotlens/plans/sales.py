"""Sales-mode reports: lines of closed orders labelled as sold from stock,
future sale, or tied to a purchase order, and their shares over time and by
product sales class (ABC curve)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import iso_week, iso_year, month_start, week_of_month, week_start
from depotlens.operators.reshape import share_of, with_axis
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

LINE_COLUMNS = ["store_id", "order_id", "created_at", "product_id", "quantity", "unit_price", "mode"]


def qualifying_orders(t: Tables, period: Period, rules: Rules) -> DataFrame:
    return t.sales_orders.where((F.col("status") == rules.closed_status) & period.contains(F.col("created_at"))).select(
        "order_id", "store_id", "created_at", "operation_id"
    )


def _own_lines(t: Tables, orders: DataFrame, rules: Rules) -> DataFrame:
    sale_orders = orders.where(F.col("operation_id").isin(list(rules.sale_operations)))
    mode = F.when(F.col("operation_id") == rules.future_sale_operation, F.lit(rules.mode_future)).otherwise(
        F.lit(rules.mode_stock)
    )
    return (
        t.sales_order_items.join(sale_orders, ["order_id", "store_id"], "inner")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .select("store_id", "order_id", "created_at", "product_id", "quantity", "unit_price", mode.alias("mode"))
    )


def _tied_lines(t: Tables, orders: DataFrame, rules: Rules) -> DataFrame:
    pol = t.purchase_order_lines.select(
        "order_id",
        F.col("order_store_id").alias("store_id"),
        "product_id",
        "quantity",
        F.col("resale_price").alias("unit_price"),
    )
    return (
        pol.join(orders.select("order_id", "store_id", "created_at"), ["order_id", "store_id"], "inner")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .select("store_id", "order_id", "created_at", "product_id", "quantity", "unit_price", F.lit(rules.mode_tied).alias("mode"))
    )


def _distinct_with_tied(rows: DataFrame, rules: Rules) -> DataFrame:
    """Drop identical rows, then make every row of an order that has a tied row tied.

    Duplicates are removed by hashing whole rows, which spreads even a very
    large order over many tasks; the orders that have a tied row are
    collected by a map-side combined aggregate and joined back, a join that
    adaptive execution splits if one order is hot. Rows are not merged again
    after relabelling.
    """
    lines = rows.distinct()
    tied = (
        lines.where(F.col("mode") == rules.mode_tied)
        .groupBy("store_id", "order_id")
        .agg(F.lit(True).alias("_t"))
    )
    return lines.join(tied, ["store_id", "order_id"], "left").withColumn(
        "mode", F.when(F.col("_t"), F.lit(rules.mode_tied)).otherwise(F.col("mode"))
    ).drop("_t")


def sales_mode_lines(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Lines of closed orders labelled by sales mode (stock, future, tied to a purchase order)."""
    t = as_tables(spark, source)
    orders = qualifying_orders(t, period, rules)
    lines = _own_lines(t, orders, rules).unionByName(_tied_lines(t, orders, rules))
    return _distinct_with_tied(lines, rules).select(*LINE_COLUMNS)


def sales_mode_orders(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Closed orders labelled by sales mode, one row per order and branch (an order in both counts twice)."""
    t = as_tables(spark, source)
    orders = qualifying_orders(t, period, rules)
    cols = ["store_id", "order_id", "created_at", "mode"]
    own = _own_lines(t, orders, rules).select(*cols)
    tied = _tied_lines(t, orders, rules).select(*cols)
    return _distinct_with_tied(own.unionByName(tied), rules).select(*cols)


def _mode_mix(rows: DataFrame, bucket: list[Column], rules: Rules) -> DataFrame:
    """Line count and share per (store, bucket) for each of the three modes, absent modes as 0."""
    bucketed = rows.select("store_id", *bucket, "mode")
    keys = ["store_id", *[c for c in bucketed.columns if c not in ("store_id", "mode")]]
    counts = bucketed.groupBy(*keys, "mode").agg(F.count(F.lit(1)).alias("lines"))
    cells = with_axis(counts.select(*keys).distinct(), "mode", F.array(*[F.lit(m) for m in rules.modes]))
    dense = cells.join(counts, [*keys, "mode"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    w = Window.partitionBy(*keys)
    return dense.withColumn("total_lines", F.sum("lines").over(w).cast("bigint")).withColumn(
        "pct", share_of(keys, "lines")
    )


def sales_mode_mix_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of closed-order lines by sales mode per store and month."""
    lines = sales_mode_lines(spark, source, period, rules)
    return _mode_mix(lines, [month_start("created_at").alias("month")], rules)


def sales_mode_mix_week_of_month(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of closed-order lines by sales mode per store, month and seven-day block of the month."""
    lines = sales_mode_lines(spark, source, period, rules)
    return _mode_mix(
        lines, [month_start("created_at").alias("month"), week_of_month("created_at").alias("week_of_month")], rules
    )


def sales_mode_mix_iso_week(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of closed-order lines by sales mode per store and ISO week."""
    lines = sales_mode_lines(spark, source, period, rules)
    mix = _mode_mix(
        lines,
        [
            week_start("created_at").alias("week_start"),
            iso_year("created_at").alias("iso_year"),
            iso_week("created_at").alias("iso_week"),
        ],
        rules,
    )
    return mix.select("store_id", "week_start", "iso_year", "iso_week", "mode", "lines", "total_lines", "pct")


def sales_mode_order_mix_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of closed orders by sales mode per store and month, counting order-level rows."""
    orders = sales_mode_orders(spark, source, period, rules)
    return _mode_mix(orders, [month_start("created_at").alias("month")], rules)


def sales_mode_totals_by_store(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sales-mode line counts and shares per store over the whole period."""
    lines = sales_mode_lines(spark, source, period, rules)
    return _mode_mix(lines, [], rules).select("store_id", "mode", "lines", "total_lines", "pct")


def sales_mode_totals_by_month(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per month and mode: counts over stores and the unweighted mean of the stores' rounded shares."""
    mix = sales_mode_mix_monthly(spark, source, period, rules)
    return mix.groupBy("month", "mode").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total_lines").cast("bigint").alias("total_lines"),
        F.round(F.avg("pct"), 2).alias("mean_store_pct"),
    )


def _curve_mix(
    spark: SparkSession, source: str | Tables, period: Period, rules: Rules, bucket: Column
) -> DataFrame:
    t = as_tables(spark, source)
    lines = sales_mode_lines(spark, t, period, rules).where(F.col("mode").isin(rules.mode_stock, rules.mode_tied))
    cls = F.trim("abc_class")
    rows = lines.join(t.products.select("product_id", "abc_class"), "product_id", "inner").select(
        "store_id",
        "mode",
        bucket,
        F.when(cls.isNull() | (cls == ""), F.lit("SEM_CURVA")).otherwise(cls).alias("class"),
    )
    keys = [c for c in rows.columns if c != "class"]
    counts = rows.groupBy(*keys, "class").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    return counts.withColumn("pct", share_of(keys, "lines"))


def sales_curve_mix_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of stock and tied lines by product sales class per store, mode and month."""
    return _curve_mix(spark, source, period, rules, month_start("created_at").alias("month"))


def sales_curve_mix_daily(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Share of stock and tied lines by product sales class per store, mode and day."""
    return _curve_mix(spark, source, period, rules, F.to_date("created_at").alias("day"))
