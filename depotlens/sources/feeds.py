"""Readers for telematics data landed as files by an export or API dump.

Vehicle listings arrive as JSON pages (``{"data": [...]}``), idle reports as
one JSON array, and monthly tracker cost reports as CSV. Each reader applies
a declared schema (no inference), so a malformed file yields NULL fields
rather than a different table shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from depotlens.rules import Period
from depotlens.sources.tables import schema_of

SNAPSHOT = (
    "device_id string, received_at timestamp_ntz, last_location struct<latitude: double, longitude: double, speed: double, "
    "ignition_on: boolean, is_plugged: boolean, time: bigint>, unreadable string"
)
# Vehicles as the provider's listing pages name them.
LISTED_VEHICLE = "vehicle_id bigint, plate string, device_id string, groups array<struct<name: string>>"


def read_data_pages(spark: SparkSession, path: str, item_schema: StructType) -> DataFrame:
    """Rows of the ``data`` array of every JSON page under ``path`` (one page per file)."""
    page = StructType([StructField("data", ArrayType(item_schema))])
    return spark.read.schema(page).option("multiLine", True).json(path).select(F.inline("data"))


def read_json_array(spark: SparkSession, path: str, item_schema: StructType) -> DataFrame:
    """Rows of files that each hold one top-level JSON array of records."""
    return spark.read.schema(item_schema).option("multiLine", True).json(path)


def listed_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Vehicles on the listing pages under ``path``, with the columns of ``vehicles``; what pages do not tell is NULL."""
    pages = read_data_pages(spark, path, StructType.fromDDL(LISTED_VEHICLE))
    known = {"device_id": F.col("device_id"), "groups": F.col("groups.name")}
    schema = schema_of("vehicles")
    tracker = F.struct(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema["tracker"].dataType.fields])
    columns = {"vehicle_id": F.col("vehicle_id"), "plate": F.col("plate"), "tracker": tracker}
    return pages.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def positions_of(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """Position reports, with the columns of ``tracker_pings``, from snapshots of each device's last location.

    Times are epoch seconds and become local times of ``zone``. Snapshots tell neither plate nor driver; these are NULL. Devices that have
    not been located, and lines that cannot be read, give no row. Works on batch and streaming frames.
    """
    place = F.col("last_location")
    at = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_seconds(place["time"]).cast("timestamp_ntz"))
    known = {
        "device_id": F.col("device_id"),
        "received_at": F.col("received_at"),
        "captured_at": at,
        "latitude": place["latitude"],
        "longitude": place["longitude"],
        "speed_kmh": place["speed"],
        "ignition_on": place["ignition_on"],
        "is_plugged": place["is_plugged"],
    }
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of("tracker_pings").fields]
    return snapshots.where(F.col("unreadable").isNull() & F.col("device_id").isNotNull() & place["time"].isNotNull()).select(*columns)


def read_positions(spark: SparkSession, path: str, zone: str = "UTC") -> DataFrame:
    """Position reports from all snapshot files (one JSON object a line) under ``path``."""
    return positions_of(spark.read.schema(SNAPSHOT).option("columnNameOfCorruptRecord", "unreadable").json(path), zone)


def land_positions(spark: SparkSession, path: str, table: str, checkpoint: str, zone: str = "UTC", unreadable: str | None = None) -> None:
    """Append the position reports of snapshot files that are new under ``path`` to the Parquet table ``table``.

    Lines that cannot be read are added to the JSON files under ``unreadable``, if given. ``checkpoint`` holds
    the progress: each file is read once, also after a stop.
    """
    reader = spark.readStream.schema(SNAPSHOT).option("maxFileAge", "36500d").option("columnNameOfCorruptRecord", "unreadable")

    def append(rows: DataFrame, form: str, target: str, progress: str) -> None:
        writer = rows.writeStream.format(form).option("checkpointLocation", progress)
        writer.trigger(availableNow=True).start(target).awaitTermination()

    append(positions_of(reader.json(path), zone), "parquet", table, checkpoint)
    if unreadable:
        append(reader.json(path).where("unreadable is not null").select("unreadable", "device_id"), "json", unreadable, f"{checkpoint}-unreadable")


def read_tracker_reports(
    spark: SparkSession,
    path: str,
    period: Period,
    day_column: str = "day",
    plate_column: str = "plate",
    day_format: str = "yyyy-MM-dd",
    skip_marker: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Stack monthly tracker cost reports (CSV with a header) into (day, plate, ...) rows.

    Rows whose day does not parse, falls outside the period, or whose any
    field equals ``skip_marker`` (the reports' "no spending" line) are dropped.
    Missing required columns raise before any data is read.
    """
    # each month's file has its own column order, so files are read one by one and stacked by name
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").distinct().orderBy("path").collect()]
    reports = [spark.read.option("header", True).option("inferSchema", False).csv(f) for f in files]
    if not reports:
        raise ValueError(f"no tracker reports under {path}")
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    missing = [c for c in (day_column, plate_column, *required) if c not in raw.columns]
    if missing:
        raise ValueError(f"tracker reports lack columns {missing}")
    day = F.to_date(F.try_to_timestamp(F.col(day_column), F.lit(day_format)))
    rows = raw.withColumn("_day", day).where(F.col("_day").isNotNull() & period.contains_date(F.col("_day")))
    if skip_marker is not None:
        hit = F.lit(False)
        for c in raw.columns:
            hit = hit | F.coalesce(F.trim(F.col(c)) == skip_marker, F.lit(False))
        rows = rows.where(~hit)
    others = [c for c in raw.columns if c not in (day_column, plate_column)]
    return rows.select(F.col("_day").alias("day"), F.col(plate_column).alias("plate"), *others)
