"""Logbook of the drives that trackers saw, and whether a dispatched trip explains each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.operators.ranges import with_session_start
from depotlens.plans.audits import great_circle_km, has_fix
from depotlens.plans.telematics import without_copies
from depotlens.rules import DEFAULT_RULES, Rules
from depotlens.sources import Tables, as_tables

DRIVE = ["device_id", "started_at"]
PLACE = ["captured_at", "received_at", "latitude", "longitude"]


def drives(pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of linked position reports with any speed: start, end, tracked kilometres and top speed.

    Reports are sorted per device and day, and summed up to one row per run of that day. Only a day's first and last
    run can go on over midnight, so a device has at most two rows a day to be linked in one task.
    """
    device_day = ["device_id", "day"]
    timed = pings.dropna(subset=["device_id", "captured_at"]).withColumn("day", F.to_date("captured_at"))
    distinct = without_copies(timed, *device_day)
    rows = with_session_start(distinct, device_day, "captured_at", "captured_at", rules.ping_link_gap_s).withColumn("fix", has_fix())

    line = Window.partitionBy(*device_day, "started_at", "fix").orderBy(*PLACE)
    step = great_circle_km(F.lag("latitude").over(line), F.lag("longitude").over(line), F.col("latitude"), F.col("longitude"))
    place = F.when(F.col("fix"), F.struct(*PLACE))
    runs = rows.withColumn("km", F.when(F.col("fix"), step)).groupBy(*device_day, F.col("started_at").alias("begun_at")).agg(
        F.max("captured_at").alias("ended_at"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum("km").alias("km"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
    )
    whole_day = Window.partitionBy(*device_day)
    inside = (F.col("begun_at") > F.min("begun_at").over(whole_day)) & (F.col("begun_at") < F.max("begun_at").over(whole_day))
    linked = runs.withColumn("inner_day", F.when(inside, F.col("day")))
    linked = with_session_start(linked, ["device_id", "inner_day"], "begun_at", "ended_at", rules.ping_link_gap_s)

    # with the inner day among the keys, the rows of a drive are where the linking left them
    drive = ["device_id", "inner_day", "started_at"]
    earlier = Window.partitionBy(*drive).orderBy("begun_at").rowsBetween(Window.unboundedPreceding, -1)
    linked = linked.withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    across = great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("first.latitude"), F.col("first.longitude"))
    km = F.when(F.col("km").isNotNull() | across.isNotNull(), F.coalesce("km", F.lit(0.0)) + F.coalesce(across, F.lit(0.0)))
    found = linked.withColumn("km", km).groupBy(*drive).agg(
        F.max("ended_at").alias("ended_at"), F.sum("km").alias("gps_km"), F.max("max_speed_kmh").alias("max_speed_kmh")
    )
    return found.where("max_speed_kmh > 0").drop("inner_day")


def vehicle_logbook(spark: SparkSession, source: str | Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every drive with its dispatch: 'TRIP' if a trip of the vehicle overlaps it, 'UNCLEAR' if one of that day lacks usable times, else 'NO_TRIP'."""
    t = as_tables(spark, source)
    found = drives(t.tracker_pings, rules)
    devices = t.vehicles.select("vehicle_id", F.col("tracker.device_id").alias("device_id")).where("device_id is not null").distinct()
    trips = t.trips.join(devices, "vehicle_id").select("device_id", "created_at", "departed_at", "returned_at")

    # drives and trips meet on the days that both touch; trips without usable times count once, on the day of their creation
    usable = F.coalesce(F.col("departed_at") <= F.col("returned_at"), F.lit(False))
    days = F.when(usable, F.sequence(F.to_date("departed_at"), F.to_date("returned_at"))).otherwise(F.array(F.to_date("created_at")))
    times = [F.when(usable, F.col(c)).alias(c) for c in ("departed_at", "returned_at")]
    out = trips.select("device_id", F.explode(days).alias("day"), *times, usable.alias("usable")).distinct()
    touched = found.withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))))
    explained = (F.col("departed_at") <= F.col("ended_at")) & (F.col("returned_at") >= F.col("started_at"))
    unclear = ~F.col("usable") & (F.col("day") == F.to_date("started_at"))

    rows = touched.join(out, ["device_id", "day"], "left").groupBy(*DRIVE).agg(
        *[F.first(c).alias(c) for c in ("ended_at", "gps_km", "max_speed_kmh")],
        F.max(explained).alias("trip"),
        F.max(unclear).alias("unclear"),
    )
    dispatch = F.when(F.col("trip"), "TRIP").when(F.col("unclear"), "UNCLEAR").otherwise("NO_TRIP")
    return rows.select(*DRIVE, "ended_at", "gps_km", "max_speed_kmh", dispatch.alias("dispatch"))
