"""Predicted delivery times: a model of the minutes from a trip's departure to each of its stops."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import seconds_between, whole_minutes
from depotlens.rules import DEFAULT_RULES, Rules
from depotlens.session import scratch_dir
from depotlens.sources import Tables, as_tables

TRIP = ["trip_id", "store_id"]
SPLIT = "2025-07-01"
# What is known when a trip departs, besides its store.
FEATURES = ["item", "stops", "stop_km", "trip_km", "route_min", "unrouted", "planned_min", "waited_min", "hour", "sunday"]


def deliveries(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Delivered orders with their minutes from order to delivery (``actual_min``) and the model's features."""
    done = (F.col("sale_type") == rules.order_sale_type) & (F.col("status") == rules.delivered) & F.col("delivered_at").isNotNull()
    stops = t.stops.where(done).select(*TRIP, "item", "order_id", "order_store_id", "delivered_at", "planned_at", F.col("route_meters").alias("stop_m"))
    sizes = t.stops.groupBy(*TRIP).agg(F.count(F.lit(1)).alias("stops"))
    trips = t.trips.where("departed_at is not null").select(*TRIP, "departed_at", "route_meters", "route_seconds")
    orders = t.sales_orders.select("order_id", F.col("store_id").alias("order_store_id"), F.col("created_at").alias("ordered_at"))
    rows = stops.join(trips, TRIP).join(sizes, TRIP).join(orders, ["order_id", "order_store_id"])

    def known(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    return rows.select(
        *TRIP,
        "item",
        "departed_at",
        "delivered_at",
        whole_minutes("ordered_at", "delivered_at").alias("actual_min"),
        (seconds_between("departed_at", "delivered_at") / 60).alias("road_min"),
        F.col("stops").cast("double").alias("stops"),
        (known(F.col("stop_m")) / 1000).alias("stop_km"),
        (known(F.col("route_meters")) / 1000).alias("trip_km"),
        (known(F.col("route_seconds")) / 60).alias("route_min"),
        F.col("route_meters").isNull().cast("double").alias("unrouted"),
        known(seconds_between("departed_at", "planned_at") / 60).alias("planned_min"),
        (seconds_between("ordered_at", "departed_at") / 60).alias("waited_min"),
        F.hour("departed_at").cast("double").alias("hour"),
        (F.weekday("departed_at") == 6).cast("double").alias("sunday"),
    ).where("actual_min > 0")


def learned_from(rows: DataFrame, split: str) -> DataFrame:
    """Deliveries of trips that were over before ``split``: nothing of a later trip reaches the model."""
    end = F.lit(split).cast("timestamp_ntz")
    return rows.where((F.col("delivered_at") < end) & (F.col("departed_at") < end))


def fit_arrival_model(rows: DataFrame) -> PipelineModel:
    """Linear model of the logarithm of the road minutes, so that a few very slow trips do not pull it up."""
    target = F.log1p(F.greatest("road_min", F.lit(0.0))).alias("target")
    store = StringIndexer(inputCol="store_id", outputCol="store_index", handleInvalid="keep", stringOrderType="alphabetAsc")
    steps = [
        store,
        OneHotEncoder(inputCol="store_index", outputCol="store"),
        VectorAssembler(inputCols=["store", *FEATURES], outputCol="features"),
        LinearRegression(labelCol="target", regParam=0.001, solver="normal"),
    ]
    return Pipeline(stages=steps).fit(rows.select("store_id", *FEATURES, target))


def predict_arrivals(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``predicted_min``: the minutes waited before departure and the predicted minutes on the road."""
    road = F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(10.0)))
    waited = F.greatest("waited_min", F.lit(0.0))
    return model.transform(rows).withColumn("predicted_min", waited + road).select(*rows.columns, "predicted_min")


def model_folder(t: Tables, kind: str = "arrival") -> str:
    """Where the model of a source is kept unless the caller names another folder."""
    return scratch_dir(t.spark, f"{kind}/{hashlib.sha1(str(t.root).encode()).hexdigest()[:12]}")


def delivery_eta_model(
    spark: SparkSession, source: str | Tables, split: str = SPLIT, model_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predicted and actual minutes from order to delivery for trips from ``split`` on, learned from those before.

    The fitted model is saved under ``model_dir``; ``PipelineModel.load`` and :func:`predict_arrivals` score
    later trips with it. Without any earlier delivery only the minutes waited are predicted.
    """
    t = as_tables(spark, source)
    rows = deliveries(t, rules)
    later = rows.where(F.col("departed_at") >= F.lit(split).cast("timestamp_ntz"))
    past = learned_from(rows, split)
    if past.isEmpty():
        found = later.withColumn("predicted_min", F.greatest("waited_min", F.lit(0.0)))
    else:
        folder = model_dir or model_folder(t)
        fit_arrival_model(past).write().overwrite().save(folder)
        found = predict_arrivals(later, PipelineModel.load(folder))
    return found.select(*TRIP, "item", "actual_min", "predicted_min")


def arrival_errors(spark: SparkSession, source: str | Tables, predictions: DataFrame, split: str = SPLIT, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: mean absolute error of ``predictions``, and that of always naming the store's median minutes."""
    past = learned_from(deliveries(as_tables(spark, source), rules), split)
    medians = past.groupBy("store_id").agg(F.percentile("actual_min", F.lit(0.5)).alias("usual"))
    overall = past.agg(F.percentile("actual_min", F.lit(0.5)).alias("usual"))
    usual = F.coalesce("usual", overall.scalar())
    return predictions.join(medians, "store_id", "left").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(F.abs(F.col("actual_min") - F.col("predicted_min"))).alias("model_error_min"),
        F.avg(F.abs(F.col("actual_min") - usual)).alias("median_error_min"),
    )
