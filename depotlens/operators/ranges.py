"""Joins of moments to time spans, and the previous moment of a key, without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions import month_start, seconds_between


def time_bucket(at: Column | str, seconds: int) -> Column:
    """Number of the bucket of ``seconds`` that a moment falls into."""
    return F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), at) / seconds)


def span_join(moments: DataFrame, at: str, spans: DataFrame, start: str, end: str, key: str, seconds: int, closed: bool) -> DataFrame:
    """Rows of ``moments`` x ``spans`` of equal ``key`` where the moment lies in the span.

    Spans reach from ``start`` to ``end``, which is included if ``closed``; spans that lack one of them or
    end before they start hold nothing. A moment lies in one bucket of ``seconds``, a span is repeated for
    every bucket it touches, and the join runs on key and bucket: a busy key is spread over its buckets.
    Choose buckets about as long as the usual span. ``moments`` may already have the column ``bucket``.
    """
    if "bucket" not in moments.columns:
        moments = moments.withColumn("bucket", time_bucket(at, seconds))
    touched = F.explode(F.sequence(time_bucket(start, seconds), time_bucket(end, seconds)))
    placed = spans.where(F.col(start) <= F.col(end)).withColumn("bucket", touched)
    before_end = F.col(at) <= F.col(end) if closed else F.col(at) < F.col(end)
    return moments.join(placed, [key, "bucket"]).where((F.col(at) >= F.col(start)) & before_end).drop("bucket")


def with_previous(rows: DataFrame, key: str, at: str, tie: str) -> DataFrame:
    """``rows`` with ``previous``, the ``at`` of the row before in the order of ``at`` and ``tie`` per ``key``.

    Rows are sorted per key and month; the first of a month takes the latest moment of the months before.
    """
    placed = rows.withColumn("_month", month_start(at))
    months = placed.groupBy(key, "_month").agg(F.max(at).alias("_latest"))
    before = months.select(key, "_month", F.lag("_latest").over(Window.partitionBy(key).orderBy("_month")).alias("_before"))
    inside = F.lag(at).over(Window.partitionBy(key, "_month").orderBy(at, tie))
    found = placed.withColumn("previous", inside).join(before, [key, "_month"])
    return found.withColumn("previous", F.coalesce("previous", "_before")).drop("_month", "_before")


def with_session_start(rows: DataFrame, keys: Sequence[str], at: str, until: str, gap_s: int) -> DataFrame:
    """``rows`` with ``started_at``: the first moment of the row's session.

    Rows last from ``at`` to ``until``, which may be the same column. A session is a maximal run of rows with equal ``keys``
    in which each begins at most ``gap_s`` seconds after the end of the one before. The rows of a key are sorted in one
    task: where a key can have very many, find the sessions of each of its days first, and then link those.
    """
    line = Window.partitionBy(*keys).orderBy(at)
    apart = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag(until).over(line), at) > gap_s * 10**6, F.lit(True))
    return rows.withColumn("_start", F.when(apart, F.col(at))).withColumn("started_at", F.max("_start").over(line)).drop("_start")
