"""Forecast of each store's orders per day, a week ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.plans.arrival import model_folder
from depotlens.rules import Period
from depotlens.sources import Tables, as_tables

NEXT_YEAR = Period("2025-01-01", "2026-01-01")
# A forecast is made when the day eight days before it is over, from at most this many days.
LEAD_DAYS, HISTORY_DAYS = 8, 1100
FEATURES = ["weekday_recent", "weekday_usual", "recent", "year_ago"]


def daily_orders(t: Tables, period: Period) -> DataFrame:
    """One row per store and day from its first order (or the start of the history) to the end of the period, with ``orders``.

    Only stores with orders before the period have rows.
    """
    first = F.date_sub(F.lit(period.start).cast("date"), HISTORY_DAYS)
    last = F.date_sub(F.lit(period.end).cast("date"), 1)
    counts = t.sales_orders.where(F.col("created_at") < period.end_ts()).groupBy("store_id", F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("orders"))
    opened = counts.groupBy("store_id").agg(F.min("date").alias("opened")).where(F.col("opened") < F.lit(period.start).cast("date"))
    days = opened.select("store_id", F.explode(F.sequence(F.greatest("opened", first), last)).alias("date"))
    return days.join(counts, ["store_id", "date"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def with_history(days: DataFrame) -> DataFrame:
    """``days`` with the means that a forecast rests on; none of them looks at the ``LEAD_DAYS - 1`` days before, or later."""
    same_weekday = Window.partitionBy("store_id", F.weekday("date")).orderBy("date")
    every_day = Window.partitionBy("store_id").orderBy("date")
    recent = F.avg("orders").over(every_day.rowsBetween(-LEAD_DAYS - 27, -LEAD_DAYS))
    # the weekday two weeks ago is the latest that is known
    usual = F.avg("orders").over(same_weekday.rowsBetween(-27, -2))
    known = days.withColumn("recent", F.coalesce(recent, F.lit(0.0))).withColumn("weekday_usual", F.coalesce(usual, "recent"))
    return known.withColumn("weekday_recent", F.coalesce(F.avg("orders").over(same_weekday.rowsBetween(-9, -2)), "recent")).withColumn(
        "year_ago", F.coalesce(F.avg("orders").over(same_weekday.rowsBetween(-54, -50)), "weekday_usual")
    )


def fit_demand_model(days: DataFrame) -> PipelineModel:
    """Linear model of a day's orders."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="orders", regParam=0.01, solver="normal")]
    return Pipeline(stages=steps).fit(days)


def order_forecast(spark: SparkSession, source: str | Tables, period: Period = NEXT_YEAR, model_dir: str | None = None) -> DataFrame:
    """Actual and predicted orders per store and day of the period.

    The model learns from the days that are over when the first forecast is made, and is saved under ``model_dir``:
    ``PipelineModel.load`` forecasts later weeks with it. Without such days the mean of the weekday is predicted.
    """
    t = as_tables(spark, source)
    days = with_history(daily_orders(t, period))
    start = F.lit(period.start).cast("date")
    past, ahead = days.where(F.col("date") <= F.date_sub(start, LEAD_DAYS)), days.where(F.col("date") >= start)
    if past.isEmpty():
        found = ahead.withColumn("prediction", F.col("weekday_recent"))
    else:
        folder = model_dir or model_folder(t, "demand")
        fit_demand_model(past).write().overwrite().save(folder)
        found = PipelineModel.load(folder).transform(ahead)
    return found.select("store_id", "date", F.col("orders").alias("actual_orders"), F.greatest("prediction", F.lit(0.0)).alias("predicted_orders"))


def forecast_errors(spark: SparkSession, source: str | Tables, forecast: DataFrame) -> DataFrame:
    """One row: root mean squared error of ``forecast``, and of repeating the count of the same weekday a year (364 days) earlier."""
    orders = as_tables(spark, source).sales_orders
    earlier = orders.groupBy("store_id", F.date_add(F.to_date("created_at"), 364).alias("date")).agg(F.count(F.lit(1)).alias("repeated"))
    repeated = F.coalesce("repeated", F.lit(0))
    return forecast.join(earlier, ["store_id", "date"], "left").agg(
        F.count(F.lit(1)).alias("days"),
        F.sqrt(F.avg(F.pow(F.col("actual_orders") - F.col("predicted_orders"), 2))).alias("model_error"),
        F.sqrt(F.avg(F.pow(F.col("actual_orders") - repeated, 2))).alias("repeat_error"),
    )
