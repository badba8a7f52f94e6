"""Alerts for trackers that run unplugged, raised at once and corrected when late reports arrive.

Three tables lie under the output folder. ``pings`` holds every distinct report by capture date. ``turns``
sums each device's day up in a few rows: where its tracker was unplugged or plugged in again, and its last
known place. A batch sums up again only the dates that it touches, so its cost does not grow with the number
of batches before it. ``alerts`` is a log of new, changed and withdrawn alerts, one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.operators.partitions import repartition_by_size
from depotlens.plans.audits import has_fix
from depotlens.plans.telematics import without_copies
from depotlens.streaming.pings import FEED_COLUMNS, _append_new, _is_dir, _paths, _read, feed_stream

PLACE = "struct<captured_at: timestamp_ntz, received_at: timestamp_ntz, latitude: double, longitude: double>"
TURNS = f"device_id string, unplugged boolean, since timestamp_ntz, pings bigint, place {PLACE}, last_place {PLACE}, capture_date date"
ALERT = "device_id string, unplugged_at timestamp_ntz, replugged_at timestamp_ntz, pings bigint, latitude double, longitude double"
ALERT_COLUMNS = ["device_id", "unplugged_at", "replugged_at", "pings", "latitude", "longitude"]


def daily_turns(pings: DataFrame) -> DataFrame:
    """Per device and date: each stretch of unplugged or plugged moments, in the columns of :data:`TURNS`.

    Copies in ``pings`` count once. ``place`` is the last known place of that date when the stretch began,
    ``last_place`` the date's last. A date without any plug state has one row without ``since``.
    """
    day = ["device_id", "capture_date"]
    place = F.when(has_fix(), F.struct("captured_at", "received_at", "latitude", "longitude"))
    moments = without_copies(pings, *day).groupBy(*day, "captured_at").agg(
        F.max(~F.col("is_plugged")).alias("unplugged"), F.count_if(~F.col("is_plugged")).alias("pings"), F.max(place).alias("place")
    )
    so_far = Window.partitionBy(*day).orderBy("captured_at").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    known = moments.withColumn("place", F.max("place").over(so_far)).withColumn("_before", F.last("unplugged", ignorenulls=True).over(before))
    turn = F.col("unplugged").isNotNull() & ~F.col("unplugged").eqNullSafe(F.col("_before"))
    marked = known.withColumn("since", F.max(F.when(turn, F.col("captured_at"))).over(so_far))
    return marked.groupBy(*day, "since").agg(
        F.first("unplugged", ignorenulls=True).alias("unplugged"),
        F.sum("pings").alias("pings"),
        F.min_by("place", "captured_at").alias("place"),
        F.max("place").alias("last_place"),
    ).select("device_id", "unplugged", "since", "pings", "place", "last_place", "capture_date")


def spells(turns: DataFrame) -> DataFrame:
    """Unplugged spells of each device over all its dates, in the columns of :data:`ALERT`.

    The windows per device run over its days and turns, never over its reports.
    """
    device = Window.partitionBy("device_id")
    earlier_days = device.orderBy(F.unix_date("capture_date")).rangeBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("place", F.coalesce("place", F.max("last_place").over(earlier_days))).where("since is not null")
    line = device.orderBy("since")
    after = line.rowsBetween(1, Window.unboundedFollowing)
    starts = F.col("unplugged") & ~F.coalesce(F.lag("unplugged").over(line), F.lit(False))
    numbered = (
        placed.withColumn("_start", F.when(starts, F.col("since")))
        .withColumn("replugged_at", F.min(F.when(~F.col("unplugged"), F.col("since"))).over(after))
        .withColumn("unplugged_at", F.max("_start").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    )
    found = numbered.where("unplugged").groupBy("device_id", "unplugged_at").agg(
        F.min("replugged_at").alias("replugged_at"), F.sum("pings").alias("pings"), F.min_by("place", "since").alias("place")
    )
    return found.select("device_id", "unplugged_at", "replugged_at", "pings", "place.latitude", "place.longitude")


def current_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Alerts as the log at ``path`` leaves them, after all batches or those before a given one."""
    schema = f"{ALERT}, withdrawn boolean, batch bigint"
    log = spark.read.schema(schema).parquet(path) if _is_dir(spark, path) else spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("batch") < before)
    rest = [*ALERT_COLUMNS[2:], "withdrawn"]
    latest = log.groupBy("device_id", "unplugged_at").agg(F.max_by(F.struct(*rest), "batch").alias("_last"))
    return latest.select("device_id", "unplugged_at", "_last.*").where("not withdrawn").select(*ALERT_COLUMNS)


def alert_changes(known: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts of ``now`` that are new or differ from those ``known``, and the known ones that are ``withdrawn`` since."""
    key = ALERT_COLUMNS[:2]
    alert = F.struct(*ALERT_COLUMNS[2:])
    both = known.select(*key, alert.alias("_known")).join(now.select(*key, alert.alias("_now")), key, "full")
    changed = both.where(~F.col("_now").eqNullSafe(F.col("_known"))).withColumn("withdrawn", F.col("_now").isNull())
    return changed.select(*key, F.coalesce("_now", "_known").alias("_alert"), "withdrawn").select(*key, "_alert.*", "withdrawn")


def unplugged_alerts_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per spell in which a device's tracker ran unplugged, with its last known place.

    An alert is logged when its spell begins, with ``replugged_at`` NULL until the tracker is plugged in
    again. Late reports may change or withdraw it, so the arrival order does not matter. A batch that is
    replayed after a failure writes the same rows to the same folders: no alert is lost or repeated.
    """
    checkpoint, base = _paths(spark, "unplugged_alerts", root, out_dir)
    staged, turns_path, log_path = f"{base}/pings", f"{base}/turns", f"{base}/alerts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("captured_at is not null").withColumn("capture_date", F.to_date("captured_at")).persist()
        counts = dict(rows.groupBy("capture_date").count().collect())  # at most one per day of history
        if counts:
            # the batch is at hand, so only earlier reports of its dates are read
            held = _read(spark, staged, "capture_date date").where(F.col("capture_date").isin([*counts]))
            touched = rows.select(*FEED_COLUMNS, "capture_date").unionByName(held)
            count = sum(counts.values()) + held.count()
            placed = repartition_by_size(touched, count, "device_id", "capture_date")
            fresh = daily_turns(placed).hint("rebalance", "capture_date")
            fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("capture_date").parquet(turns_path)
            _append_new(spark, rows, staged, "capture_date date", held, count)

            devices = rows.select("device_id").distinct()
            now = spells(spark.read.schema(TURNS).parquet(turns_path).join(devices, "device_id", "left_semi"))
            known = current_alerts(spark, log_path, batch_id).join(devices, "device_id", "left_semi")
            alert_changes(known, now).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        rows.unpersist()

    query = (
        feed_stream(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alerts(spark, log_path)
