"""Heat maps of sales orders and their picking, total and road minutes on
weekday-by-hour and month-by-weekday grids.

Durations come in three metrics: 'picking' (order to picking done, one value
per order), 'total' (order to delivery) and 'road' (trip departure to
delivery), the last two one value per delivery stop carrying the order, or
one NULL value when no stop carries it. Outliers are removed with an IQR
fence over each store's positive values; the hourly maps only do so when the
store's data spans enough distinct hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from depotlens.functions import week_of_year, weekday_mon1, whole_minutes
from depotlens.operators.reshape import with_axis
from depotlens.operators.stats import iqr_fence
from depotlens.rules import DEFAULT_RULES, Rules
from depotlens.sources import Tables, as_tables

METRICS = ("picking", "total", "road")


def selected_orders(
    t: Tables,
    year: int,
    month: int | None = None,
    week: int | None = None,
    business_hours: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Orders created in the year (month, week) on Monday-Saturday, within business hours if asked.

    The year and month become a range on created_at, which Spark pushes to
    the Parquet scan; the week (0-53, clamped ISO week) filters afterwards.
    """
    lo, hi = (f"{year}-01-01", f"{year + 1}-01-01")
    if month is not None:
        lo = f"{year}-{month:02d}-01"
        hi = f"{year + 1}-01-01" if month == 12 else f"{year}-{month + 1:02d}-01"
    ts = F.col("created_at")
    rows = t.sales_orders.where(
        (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))
    ).withColumn("weekday", weekday_mon1("created_at"))
    rows = rows.where(F.col("weekday") <= 6)
    if business_hours:
        h0, h1 = rules.business_hours
        rows = rows.where(F.hour("created_at").between(h0, h1))
    if week is not None:
        rows = rows.where(week_of_year("created_at") == week)
    return rows.select(
        "order_id",
        "store_id",
        "created_at",
        "picked_at",
        "weekday",
        F.hour("created_at").cast("bigint").alias("hour"),
        F.month("created_at").cast("bigint").alias("month"),
    )


def duration_rows(t: Tables, orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per metric value: order keys, cell columns, ``metric``, ``value`` and the gate flag ``counted``."""
    keys = ["order_id", "store_id", "created_at", "weekday", "hour", "month"]
    picking = orders.select(
        *keys,
        F.lit("picking").alias("metric"),
        whole_minutes("created_at", "picked_at").alias("value"),
    ).withColumn("counted", F.coalesce(F.col("value") > 0, F.lit(False)))
    # Keep only stops that carry a selected order before meeting the trips, so
    # a one-year map never joins the whole stop history to the trips.
    stops = (
        t.stops.where(F.col("sale_type") == rules.order_sale_type)
        .select(
            F.col("order_id"), F.col("order_store_id").alias("store_id"), "trip_id", F.col("store_id").alias("trip_store"), "delivered_at"
        )
        .join(orders.select("order_id", "store_id"), ["order_id", "store_id"], "left_semi")
    )
    trips = t.trips.select("trip_id", F.col("store_id").alias("trip_store"), "departed_at")
    carried = stops.join(trips, ["trip_id", "trip_store"], "left")
    delivered = orders.join(carried, ["order_id", "store_id"], "left")
    metrics = F.array(
        F.struct(F.lit("total").alias("metric"), whole_minutes("created_at", "delivered_at").alias("value")),
        F.struct(F.lit("road").alias("metric"), whole_minutes("departed_at", "delivered_at").alias("value")),
    )
    later = delivered.select(*keys, F.col("delivered_at").isNotNull().alias("counted"), F.inline(metrics))
    return picking.unionByName(later)


def by_metric() -> WindowSpec:
    return Window.partitionBy("store_id", "metric")


def minute_counts(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """How often each whole-minute value occurs per store, metric and cell (``axes``), and whether any such row is ``counted``.

    Minutes repeat a lot, so this table hardly grows with the orders; fences and medians are taken from it.
    """
    return rows.groupBy("store_id", "metric", *axes, "value").agg(F.count(F.lit(1)).alias("cnt"), F.max("counted").alias("counted"))


def enough_hours(rules: Rules) -> Column:
    """Whether the counted rows of a store and metric span at least the minimum number of distinct hours."""
    return F.size(F.collect_set(F.when(F.col("counted"), F.col("hour"))).over(by_metric())) >= rules.gate_min_hours


def fenced(counts: DataFrame, rules: Rules = DEFAULT_RULES, gate: Column | None = None) -> DataFrame:
    """Positive values of ``counts`` within the IQR fence of their store (only where ``gate`` holds, when given)."""
    positive = F.when(F.col("value") > 0, F.col("value"))
    quartiles = F.percentile(positive, [0.25, 0.75], F.col("cnt")).over(by_metric())
    placed = counts.withColumn("gate", F.lit(True) if gate is None else gate).withColumn("_q", quartiles)
    placed = iqr_fence(placed.withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1]), rules.fence_k)
    return placed.where((F.col("value") > 0) & (~F.col("gate") | F.col("value").between(F.col("lo"), F.col("hi"))))


def median_of_counts() -> Column:
    """Median of ``value``, each taken ``cnt`` times."""
    return F.percentile("value", 0.5, F.col("cnt"))


def _grid(spark: SparkSession, rules: Rules, axes: dict[str, list]) -> DataFrame:
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(s).cast("bigint") for s in rules.stores])).alias("store_id"))
    for name, values in axes.items():
        if values and isinstance(values[0], str):
            grid = with_axis(grid, name, F.array(*[F.lit(v) for v in values]))
        else:
            grid = with_axis(grid, name, values)
    return grid


def hourly_heatmap_orders(
    spark: SparkSession,
    source: str | Tables,
    year: int = 2024,
    month: int | None = None,
    week: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sales orders per store on the full Monday-Saturday by business-hour grid."""
    t = as_tables(spark, source)
    orders = selected_orders(t, year, month, week, True, rules)
    counts = orders.groupBy("store_id", "weekday", "hour").agg(F.count_distinct("order_id", "store_id").alias("orders"))
    h0, h1 = rules.business_hours
    grid = _grid(spark, rules, {"weekday": list(range(1, 7)), "hour": list(range(h0, h1 + 1))})
    return grid.join(counts, ["store_id", "weekday", "hour"], "left").select(
        "store_id", "weekday", "hour", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def hourly_heatmap_durations(
    spark: SparkSession,
    source: str | Tables,
    year: int = 2024,
    month: int | None = None,
    week: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Median picking, total and road minutes per store on the weekday-by-hour business grid."""
    t = as_tables(spark, source)
    rows = duration_rows(t, selected_orders(t, year, month, week, True, rules), rules)
    kept = fenced(minute_counts(rows, ["weekday", "hour"]), rules, enough_hours(rules))
    med = kept.groupBy("store_id", "metric", "weekday", "hour").agg(median_of_counts().alias("median_min"))
    h0, h1 = rules.business_hours
    grid = _grid(spark, rules, {"metric": list(METRICS), "weekday": list(range(1, 7)), "hour": list(range(h0, h1 + 1))})
    return grid.join(med, ["store_id", "metric", "weekday", "hour"], "left").select(
        "store_id", "metric", "weekday", "hour", F.coalesce("median_min", F.lit(0.0)).cast("double").alias("median_min")
    )


def hourly_detail(
    spark: SparkSession,
    source: str | Tables,
    year: int = 2024,
    month: int | None = None,
    week: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct orders and untrimmed median minutes per store, metric, date and hour behind the hourly maps."""
    t = as_tables(spark, source)
    orders = selected_orders(t, year, month, week, True, rules)
    order_rows = orders.select(
        "order_id", "store_id", "created_at", "weekday", "hour", "month", F.lit("orders").alias("metric"),
        F.lit(None).cast("bigint").alias("value"), F.lit(False).alias("counted"),
    )
    # Each cell is computed both ways; its store's gate, known once the cells are, picks one.
    cells = duration_rows(t, orders, rules).unionByName(order_rows).groupBy(
        "store_id",
        "metric",
        F.to_date("created_at").alias("date"),
        week_of_year("created_at").alias("week"),
        "weekday",
        "hour",
    ).agg(
        F.count_distinct("order_id").alias("_all"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("order_id"))).alias("_valued"),
        F.median("value").alias("_m"),
        F.max("counted").alias("counted"),
    )
    cells = cells.withColumn("_g", enough_hours(rules)).where(~F.col("_g") | (F.col("_valued") > 0))
    return cells.select(
        "store_id", "metric", "date", "week", "weekday", "hour",
        F.when(F.col("_g"), F.col("_valued")).otherwise(F.col("_all")).cast("bigint").alias("orders"),
        F.when(F.col("_g"), F.col("_m")).cast("double").alias("median_min"),
    )


def monthly_heatmap(
    spark: SparkSession, source: str | Tables, year: int = 2024, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Orders and fenced median minutes per store on the full month-by-weekday grid of one year."""
    t = as_tables(spark, source)
    orders = selected_orders(t, year, None, None, False, rules)
    rows = duration_rows(t, orders, rules)
    kept = fenced(minute_counts(rows, ["month", "weekday"]), rules)
    med = kept.groupBy("store_id", "metric", "month", "weekday").agg(median_of_counts().alias("value"))
    counts = (
        orders.groupBy("store_id", "month", "weekday")
        .agg(F.count_distinct("order_id").cast("double").alias("value"))
        .withColumn("metric", F.lit("orders"))
    )
    cells = med.unionByName(counts)
    grid = _grid(spark, rules, {"metric": ["orders", *METRICS], "month": list(range(1, 13)), "weekday": list(range(1, 7))})
    return grid.join(cells, ["store_id", "metric", "month", "weekday"], "left").select(
        "store_id", "metric", "month", "weekday", F.coalesce("value", F.lit(0.0)).cast("double").alias("value")
    )


def monthly_detail(
    spark: SparkSession, source: str | Tables, year: int = 2024, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Distinct orders and untrimmed median minutes per store, metric, month and weekday behind the monthly map."""
    t = as_tables(spark, source)
    rows = duration_rows(t, selected_orders(t, year, None, None, False, rules), rules)
    positive = F.col("value") > 0
    cells = rows.groupBy("store_id", "metric", "month", "weekday").agg(
        F.count_distinct("order_id").alias("_all"),
        F.count_distinct(F.when(positive, F.col("order_id"))).alias("_positive"),
        F.median(F.when(positive, F.col("value"))).alias("_m"),
        F.count("value").alias("_known"),
    )
    # A store without any value of a metric keeps its order counts, with median 0.
    cells = cells.withColumn("_h", F.sum("_known").over(by_metric()) > 0).where(~F.col("_h") | (F.col("_positive") > 0))
    return cells.select(
        "store_id", "metric", "month", "weekday",
        F.when(F.col("_h"), F.col("_positive")).otherwise(F.col("_all")).cast("bigint").alias("orders"),
        F.when(F.col("_h"), F.col("_m")).otherwise(F.lit(0.0)).cast("double").alias("median_min"),
    )
