"""The shared calendar and the filter value lists reports offer their users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import (
    calendar_week,
    iso_week,
    iso_year,
    week_of_month,
    week_of_year,
    week_start,
    weekday_mon0,
    weekday_sun1,
)
from depotlens.sources import Tables, as_tables


def calendar_weeks(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row per date of the sales orders' span, with every week and weekday numbering the reports use."""
    t = as_tables(spark, source)
    span = t.sales_orders.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        weekday_sun1(d).alias("weekday_sun1"),
        weekday_mon0(d).alias("weekday_mon0"),
        week_of_month(d).alias("week_of_month"),
        week_start(d).alias("week_start"),
        iso_year(d).alias("iso_year"),
        iso_week(d).alias("iso_week"),
        week_of_year(d).alias("week_of_year"),
        calendar_week(d).alias("calendar_week"),
    )


def filter_options(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Sorted value lists for the store, cost-centre, allocation-description and week filters."""
    t = as_tables(spark, source)
    stores = (
        t.trips.select("store_id")
        .unionByName(t.expenses.select("store_id"))
        .where(F.col("store_id").isNotNull())
        .distinct()
        .select(F.lit("store").alias("dimension"), F.col("store_id").cast("string").alias("value"), F.col("store_id").alias("_n"))
    )
    centers = (
        t.expenses.where(F.col("cost_center").isNotNull())
        .select("cost_center")
        .distinct()
        .select(F.lit("cost_center").alias("dimension"), F.col("cost_center").alias("value"), F.lit(None).cast("bigint").alias("_n"))
    )
    descriptions = (
        t.purchase_invoices.select(F.explode("allocations.description").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .select(F.lit("allocation_description").alias("dimension"), F.col("d").alias("value"), F.lit(None).cast("bigint").alias("_n"))
    )
    weeks = (
        t.trips.select(week_of_year("created_at").alias("w"))
        .distinct()
        .select(F.lit("week").alias("dimension"), F.col("w").cast("string").alias("value"), F.col("w").alias("_n"))
    )
    values = stores.unionByName(centers).unionByName(descriptions).unionByName(weeks)
    # Strings compare by UTF-8 bytes in Spark, which orders like code points.
    w = Window.partitionBy("dimension").orderBy(F.col("_n").asc_nulls_last(), F.col("value"))
    return values.withColumn("position", F.row_number().over(w).cast("bigint")).select("dimension", "value", "position")
