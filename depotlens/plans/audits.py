"""Checks of trips against their vehicle's tracker, and of refuellings against the trips before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import month_start
from depotlens.operators.ranges import span_join, time_bucket, with_previous
from depotlens.operators.stats import median_from_counts, value_counts
from depotlens.sources import Tables, as_tables

EARTH_RADIUS_KM = 6371.0
HOUR_S, WEEK_S = 3600, 7 * 86_400


def has_fix() -> Column:
    """Whether a position report has a usable place; never NULL."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def great_circle_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Distance of two places on a sphere, by the haversine formula."""
    up, across = F.sin(F.radians(lat_2 - lat_1) / 2), F.sin(F.radians(lon_2 - lon_1) / 2)
    chord = up * up + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * across * across
    # rounding may lift the chord of opposite places just above 1
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def trip_tracking_audit(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per trip: position reports, odometer and tracked distance, top speed, and whether another driver was at the wheel.

    A trip's reports are those of its vehicle's tracker from departure to return. Reports are spread by
    device and hour, so a device that reports far more often than others does not burden one task.
    """
    t = as_tables(spark, source)
    devices = t.vehicles.select("vehicle_id", F.col("tracker.device_id").alias("device_id")).where("device_id is not null")
    name = F.upper(F.trim("courier_name")).alias("courier")
    spans = t.trips.join(devices, "vehicle_id").select("trip_id", "store_id", "device_id", "departed_at", "returned_at", name)
    # one exchange serves the removal of copies and the join
    pings = t.tracker_pings.withColumn("bucket", time_bucket("captured_at", HOUR_S)).repartition("device_id", "bucket").dropDuplicates()
    rows = span_join(pings, "captured_at", spans, "departed_at", "returned_at", "device_id", HOUR_S, closed=True)

    line = Window.partitionBy("trip_id", "store_id", "fix").orderBy("captured_at", "received_at", "latitude", "longitude")
    placed = rows.withColumn("fix", has_fix())
    step = great_circle_km(F.lag("latitude").over(line), F.lag("longitude").over(line), F.col("latitude"), F.col("longitude"))
    tracked = placed.withColumn("km", F.when(F.col("fix"), step)).groupBy("trip_id", "store_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.sum("km").alias("gps_km"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.max(F.upper(F.trim("driver_name")) != F.col("courier")).alias("other_driver"),
    )
    return t.trips.join(tracked, ["trip_id", "store_id"], "left").select(
        "trip_id",
        "store_id",
        F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"),
        (F.col("odometer_in") - F.col("odometer_out")).alias("odometer_km"),
        "gps_km",
        "max_speed_kmh",
        "other_driver",
    )


def refuel_audit(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per refuelling: trips and kilometres since the vehicle's last one, and its price beside the month's median."""
    t = as_tables(spark, source)
    litres = F.col("litres_1") + F.coalesce("litres_2", F.lit(0))
    price = F.when(litres > 0, F.col("total").cast("double") / litres.cast("double"))
    fills = t.refuels.where("vehicle_id is not null").dropDuplicates(["refuel_id"])
    fills = fills.select("refuel_id", "vehicle_id", "fueled_at", price.alias("price_per_litre"), month_start("fueled_at").alias("month"))
    usual = median_from_counts(value_counts(fills, ["month"], "price_per_litre"), ["month"], "price_per_litre")

    spans = with_previous(fills, "vehicle_id", "fueled_at", "refuel_id")
    trips = t.trips.select("vehicle_id", "departed_at", (F.col("odometer_in") - F.col("odometer_out")).alias("km"))
    found = span_join(trips, "departed_at", spans.select("refuel_id", "vehicle_id", "previous", "fueled_at"), "previous", "fueled_at", "vehicle_id", WEEK_S, closed=False)
    driven = found.groupBy("refuel_id").agg(F.count(F.lit(1)).alias("trips"), F.sum(F.when(F.col("km") >= 0, F.col("km"))).alias("km"))

    def since(name: str) -> Column:
        return F.when(F.col("previous").isNotNull(), F.coalesce(name, F.lit(0)).cast("bigint"))

    rows = spans.join(driven, "refuel_id", "left").join(usual, "month", "left")
    return rows.select(
        "refuel_id",
        "vehicle_id",
        "fueled_at",
        since("trips").alias("trips_since"),
        since("km").alias("km_since"),
        "price_per_litre",
        F.when(F.col("median") > 0, 100 * (F.col("price_per_litre") / F.col("median") - 1)).alias("price_gap_pct"),
    )
