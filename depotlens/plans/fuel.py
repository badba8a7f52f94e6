"""Fuel reports: spend, litres and kilometres per store, vehicle and month,
and year-over-year comparisons on fixed month and week grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import month_start, week_of_month
from depotlens.functions.columns import money_sum
from depotlens.operators.reshape import change_pct, with_axis
from depotlens.rules import DEFAULT_PERIOD, Period
from depotlens.sources import Tables, as_tables

DEFAULT_AS_OF = "2025-12-31"


def fuel_by_vehicle_month(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Litres of the first fuel, money and kilometres per store, registered vehicle and month."""
    t = as_tables(spark, source)
    rows = t.refuels.where(period.contains(F.col("fueled_at"))).join(
        t.vehicles.select("vehicle_id", "plate"), "vehicle_id", "inner"
    )
    return rows.groupBy("store_id", "vehicle_id", month_start("fueled_at").alias("month")).agg(
        F.max("plate").alias("plate"),
        money_sum("litres_1").alias("litres"),
        money_sum("total").alias("value"),
        F.coalesce(F.sum("km"), F.lit(0)).cast("bigint").alias("km"),
    ).select("store_id", "vehicle_id", "plate", "month", "litres", "value", "km")


def fuel_by_store_month(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Money spent on fuel and kilometres per store and month, all refuellings."""
    t = as_tables(spark, source)
    return (
        t.refuels.where(period.contains(F.col("fueled_at")))
        .groupBy("store_id", month_start("fueled_at").alias("month"))
        .agg(money_sum("total").alias("value"), F.coalesce(F.sum("km"), F.lit(0)).cast("bigint").alias("km"))
    )


def _years(as_of: str) -> tuple[int, int, int]:
    y = dt.date.fromisoformat(as_of).year
    return y - 2, y - 1, y


def _three_years(df: DataFrame, ts: str, as_of: str) -> DataFrame:
    y0, _, y = _years(as_of)
    return df.where(
        (F.col(ts) >= F.lit(f"{y0}-01-01").cast("timestamp_ntz")) & (F.col(ts) < F.lit(f"{y + 1}-01-01").cast("timestamp_ntz"))
    )


def fuel_yoy_all_stores(spark: SparkSession, source: str | Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Chain-wide fuel spend and kilometres on a three-year month grid, year-to-date rows and change."""
    t = as_tables(spark, source)
    y0, _, y = _years(as_of)
    as_of_month = dt.date.fromisoformat(as_of).month
    monthly = (
        _three_years(t.refuels, "fueled_at", as_of)
        .groupBy(F.year("fueled_at").cast("bigint").alias("year"), F.month("fueled_at").cast("bigint").alias("month"))
        .agg(F.sum("total").alias("value"), F.sum("km").alias("km"))
    )
    grid = with_axis(with_axis(spark.range(1).select(), "year", [y0, y0 + 1, y]), "month", list(range(1, 13)))
    months = grid.join(monthly, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("value", F.lit(0)).cast("decimal(18,2)").alias("value"),
        F.coalesce("km", F.lit(0)).cast("bigint").alias("km"),
    )
    in_ytd = (F.col("year") < y) | (F.col("month") <= as_of_month)
    years = months.where(in_ytd).groupBy("year").agg(
        F.sum("value").cast("decimal(18,2)").alias("value"), F.sum("km").cast("bigint").alias("km")
    ).withColumn("month", F.lit(0).cast("bigint"))
    rows = months.unionByName(years)
    prev = F.lag("value").over(Window.partitionBy("month").orderBy("year"))
    change = F.when((F.col("year") == y0) | prev.isNull() | (prev <= 0), F.lit(0.0)).otherwise(
        F.round(100.0 * (F.col("value") - prev).cast("double") / prev.cast("double"), 2)
    )
    return rows.withColumn("change_pct", change).select("year", "month", "value", "km", "change_pct")


def _measured_refuels(t: Tables, as_of: str) -> DataFrame:
    """Distinct refuel rows of registered vehicles in the three years, one row per measure."""
    rows = _three_years(t.refuels, "fueled_at", as_of).distinct().join(
        t.vehicles.select("vehicle_id"), "vehicle_id", "left_semi"
    )
    measures = F.array(
        F.struct(F.lit("value").alias("measure"), F.col("total").alias("amount")),
        F.struct(
            F.lit("litres").alias("measure"),
            (F.coalesce("litres_1", F.lit(0)) + F.coalesce("litres_2", F.lit(0))).cast("decimal(18,2)").alias("amount"),
        ),
    )
    return rows.select(
        "store_id",
        F.year("fueled_at").cast("bigint").alias("year"),
        F.month("fueled_at").cast("bigint").alias("month"),
        F.dayofmonth("fueled_at").alias("day"),
        week_of_month("fueled_at").alias("week"),
        F.inline(measures),
    )


def _yoy(cells: DataFrame, keys: list[str], slot: str, y0: int) -> DataFrame:
    prev = F.lag("amount").over(Window.partitionBy(*keys, slot).orderBy("year"))
    prev = F.when(F.col("year") == y0, F.lit(None)).otherwise(prev)
    return cells.withColumn("change_pct", change_pct(F.col("amount"), prev))


def fuel_yoy_monthly(spark: SparkSession, source: str | Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per store and measure: amounts per year and month over three years, year rows, change on last year."""
    t = as_tables(spark, source)
    y0, y1, y = _years(as_of)
    rows = _measured_refuels(t, as_of)
    sums = rows.groupBy("store_id", "measure", "year", "month").agg(F.sum("amount").alias("amount"))
    store_months = rows.select("store_id", "month").distinct()
    grid = with_axis(
        with_axis(store_months, "measure", F.array(F.lit("value"), F.lit("litres"))), "year", [y0, y1, y]
    )
    months = grid.join(sums, ["store_id", "measure", "year", "month"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    )
    years = months.groupBy("store_id", "measure", "year").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    cells = months.unionByName(years.withColumn("month", F.lit(0).cast("bigint")))
    return _yoy(cells, ["store_id", "measure"], "month", y0).select(
        "store_id", "measure", "year", "month", "amount", "change_pct"
    )


def fuel_yoy_weekly(
    spark: SparkSession, source: str | Tables, as_of: str = DEFAULT_AS_OF, month: int = 12
) -> DataFrame:
    """Per store and measure: amounts of one calendar month by seven-day block over three years, with change."""
    t = as_tables(spark, source)
    y0, y1, y = _years(as_of)
    rows = _measured_refuels(t, as_of).where(F.col("month") == month)
    sums = rows.groupBy("store_id", "measure", "year", "week").agg(F.sum("amount").alias("amount"))
    grid = with_axis(
        with_axis(
            with_axis(rows.select("store_id").distinct(), "measure", F.array(F.lit("value"), F.lit("litres"))),
            "year",
            [y0, y1, y],
        ),
        "week",
        [1, 2, 3, 4, 5],
    )
    weeks = grid.join(sums, ["store_id", "measure", "year", "week"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    )
    total = weeks.groupBy("store_id", "measure", "year").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    cells = weeks.unionByName(total.withColumn("week", F.lit(0).cast("bigint")))
    return _yoy(cells, ["store_id", "measure"], "week", y0).select(
        "store_id", "measure", "year", "week", "amount", "change_pct"
    )




def fuel_efficiency_by_vehicle(spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Litres per 100 km and money per km per registered vehicle and month, beside its stated consumption.

    Litres are both fuels of the vehicle's refuellings (exact duplicate rows
    once) in the month; kilometres are the odometer distance of its trips
    created in the month, leaving out trips whose odometer is missing or runs
    backwards. Ratios are NULL without kilometres.
    """
    t = as_tables(spark, source)
    fuel = (
        t.refuels.where(period.contains(F.col("fueled_at")))
        .distinct()
        .groupBy("vehicle_id", month_start("fueled_at").alias("month"))
        .agg(
            F.sum(F.coalesce("litres_1", F.lit(0)) + F.coalesce("litres_2", F.lit(0))).alias("litres"),
            F.sum("total").alias("value"),
        )
    )
    dist = F.col("odometer_in") - F.col("odometer_out")
    km = (
        t.trips.where(period.contains(F.col("created_at")) & (dist >= 0))
        .groupBy("vehicle_id", month_start("created_at").alias("month"))
        .agg(F.sum(dist).alias("km"))
    )
    stated = t.vehicles.select(
        "vehicle_id",
        "plate",
        F.when(
            F.col("tracker.fuel.consumption_per_km").rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"),
            F.trim(F.col("tracker.fuel.consumption_per_km")).cast("double"),
        ).alias("stated_consumption"),
    )
    rows = fuel.join(km, ["vehicle_id", "month"], "full").join(stated, "vehicle_id", "inner")
    litres = F.coalesce("litres", F.lit(0)).cast("decimal(18,2)")
    value = F.coalesce("value", F.lit(0)).cast("decimal(18,2)")
    km_col = F.coalesce("km", F.lit(0)).cast("bigint")
    return rows.select(
        "vehicle_id",
        "plate",
        "month",
        litres.alias("litres"),
        value.alias("value"),
        km_col.alias("km"),
        F.when(km_col > 0, 100.0 * litres.cast("double") / km_col).alias("litres_per_100km"),
        F.when(km_col > 0, value.cast("double") / km_col).alias("cost_per_km"),
        "stated_consumption",
    )
