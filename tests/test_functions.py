"""Labels, lenient parsing, month spines, pivots, rate lookup and parameterised SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from depotlens.operators.reshape import apply_rate, edge_periods, month_spine, pivot_wide, rates_frame
from depotlens.sources.sql import run_sql


def test_month_spine_clips_the_edges(spark):
    rows = month_spine(spark.range(1), "2024-01-15", "2024-03-10").collect()
    assert [(r.month, r.month_start, r.month_end) for r in rows] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 2, 1)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 10)),
    ]


def test_pivot_and_edge_periods(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, m, 1), "A", 1) for m in range(1, 9)] + [(2, dt.date(2024, 8, 1), "B", 5)],
        "store bigint, month date, mode string, n bigint",
    )
    wide = {r.store: (r.A, r.B, r.C) for r in pivot_wide(df, ["store"], "mode", ["A", "B", "C"], F.sum("n")).collect()}
    assert wide == {1: (8, 0, 0), 2: (0, 5, 0)}
    last = {r.month for r in edge_periods(df, "month", 3).collect()}
    assert last == {dt.date(2024, m, 1) for m in (6, 7, 8)}


def test_apply_rate_picks_the_rate_in_force(spark):
    fees = rates_frame(spark.range(1), [("1900-01-01", "69.90"), ("2024-08-01", "73.05")])
    df = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2024, 8, 1),), (dt.date(2025, 1, 1),)], "month date")
    got = {r.month: r.fee for r in apply_rate(df, "month", fees, "fee").collect()}
    assert got == {dt.date(2024, 7, 1): Decimal("69.90"), dt.date(2024, 8, 1): Decimal("73.05"), dt.date(2025, 1, 1): Decimal("73.05")}


def test_run_sql_binds_parameters(spark, sf001):
    df = run_sql(
        spark, sf001,
        "SELECT store_id, count(*) AS n FROM trips WHERE created_at >= :start AND created_at < :end GROUP BY store_id",
        tables=["trips"], start=dt.datetime(2024, 1, 1), end=dt.datetime(2025, 1, 1),
    )
    total = spark.read.parquet(f"{sf001}/trips.parquet").where(
        (F.col("created_at") >= F.lit("2024-01-01").cast("timestamp_ntz")) & (F.col("created_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    ).count()
    assert sum(r.n for r in df.collect()) == total
