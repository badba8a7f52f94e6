"""Span joins, running totals, unplugged trackers and the warehouse load, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.ranges import span_join, with_previous
from depotlens.operators.stats import running_total_before
from depotlens.plans.warehouse import warehouse_load
from depotlens.sources import Tables
from depotlens.sources.tables import SCHEMAS
from depotlens.streaming import unplugged_alerts_stream
from depotlens.streaming.alerts import ALERT, alert_changes, daily_turns
from tests.conftest import make_table

DAY = dt.datetime(2024, 2, 28)


def _time(rnd: random.Random, hours: int = 72) -> dt.datetime:
    return DAY + dt.timedelta(minutes=rnd.randrange(hours * 60))


@pytest.mark.parametrize("closed", [True, False])
def test_span_join_equals_a_nested_loop(spark, closed):
    rnd = random.Random(1)
    moments = [(i, rnd.choice("aab"), _time(rnd)) for i in range(150)]
    spans = [(i, rnd.choice("abc"), rnd.choice([None, _time(rnd)]), _time(rnd)) for i in range(80)]
    spans += [(100 + i, k, at, at) for i, k, at in moments[:5]]
    found = span_join(
        spark.createDataFrame(moments, "m int, key string, at timestamp_ntz"),
        "at", spark.createDataFrame(spans, "s int, key string, begin timestamp_ntz, stop timestamp_ntz"), "begin", "stop", "key", 3600, closed,
    )
    expected = [(m, s) for m, k, at in moments for s, j, a, b in spans if k == j and a and a <= at and (at < b or closed and at == b)]
    assert sorted((r["m"], r["s"]) for r in found.collect()) == sorted(expected)


def test_previous_moment_crosses_months_and_keeps_ties(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice("ab"), DAY + dt.timedelta(days=rnd.randrange(100))) for i in range(60)]
    found = {r["id"]: r["previous"] for r in with_previous(spark.createDataFrame(rows, "id int, key string, at timestamp_ntz"), "key", "at", "id").collect()}
    for key in "ab":
        line = sorted((at, i) for i, k, at in rows if k == key)
        assert [found[i] for _, i in line] == [None, *(at for at, _ in line[:-1])]


def test_running_total_equals_a_sorted_sum(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([5, 5, 0.25, 1000, -3, rnd.randrange(1, 10**6)])) for i in range(300)]
    found = {r["id"]: r["before"] for r in running_total_before(spark.createDataFrame([(i, float(v)) for i, v in rows], "id int, v double"), "v", "id").collect()}
    total = 0
    for i, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        assert found[i] == pytest.approx(total)
        total += v


def _feed() -> list[dict]:
    rnd, rows = random.Random(4), []
    for device in ("dev-a", "dev-b", "dev-c"):
        for _ in range(60):
            lat, lon = rnd.choice([(-23.5, -46.6), (-23.6, -46.5), (None, -46.5), (0.0, 0.0), (95.0, 10.0)])
            at = _time(rnd).replace(minute=0)
            rows.append({"device_id": device, "plate": "P", "captured_at": at, "received_at": at + dt.timedelta(seconds=rnd.randrange(3)),
                         "latitude": lat, "longitude": lon, "is_plugged": rnd.choice([True, False, None])})
    lacking = [rows[0] | {"device_id": None, "is_plugged": False}, rows[1] | {"captured_at": None, "is_plugged": False}]
    return rows + rows[::7] + lacking


def test_turns_of_a_day_take_one_shuffle_and_ignore_copies(spark):
    pings = make_table(spark, "tracker_pings", _feed()).withColumn("capture_date", F.to_date("captured_at"))
    turns = daily_turns(pings)
    assert turns._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(repr, turns.collect())) == sorted(map(repr, daily_turns(pings.distinct()).collect()))


def test_changed_alerts_come_from_one_comparison(spark):
    def alerts(*rows: tuple) -> DataFrame:
        return spark.createDataFrame([("a", DAY + dt.timedelta(days=day), back, n, None, None) for day, back, n in rows], ALERT)

    known, now = alerts((1, None, 5), (2, DAY, 5), (3, None, 5)), alerts((1, None, 5), (2, DAY, 6), (4, None, 1))
    changes = alert_changes(known, now)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 2
    assert {(r["unplugged_at"].day, r["pings"], r["withdrawn"]) for r in changes.collect()} == {(1, 6, False), (2, 5, True), (3, 1, False)}
    assert changes.columns == [*now.columns, "withdrawn"]


def test_warehouse_load_counts_every_row_and_replaces_earlier_output(spark, tmp_path):
    order, line = {"order_id": 1, "store_id": 1}, {"order_id": 1, "store_id": 1, "product_id": 5}
    frames = {name: [] for name in SCHEMAS} | {
        "products": [{"product_id": 5}],
        "vehicles": [{"vehicle_id": 7}],
        "sales_orders": [order],
        "sales_order_items": [line, line, line | {"store_id": 2}, line | {"product_id": 6}, line | {"store_id": 2, "product_id": 6}],
        "purchase_order_lines": [{"product_id": 5}, {"product_id": 5, "order_id": 1, "order_store_id": 9}],
        "trips": [{"trip_id": 1, "store_id": 1, "vehicle_id": 8}, {"trip_id": 2, "store_id": 1}],
        "stops": [
            {"trip_id": 1, "store_id": 1, "sale_type": "ROMANEIO", "order_id": 4, "order_store_id": 1},
            {"trip_id": 1, "store_id": 1, "sale_type": "NFE", "order_id": 4, "order_store_id": 1},
            {"trip_id": 3, "store_id": 1, "sale_type": "ROMANEIO", "order_id": 4, "order_store_id": 1},
        ],
        "refuels": [{"refuel_id": 1, "vehicle_id": 8}, {"refuel_id": 1, "vehicle_id": 8}, {"refuel_id": 2, "vehicle_id": 7}],
    }
    tables = Tables.of(spark, **{name: make_table(spark, name, rows) for name, rows in frames.items()})
    for _ in range(2):
        counts = {(r["table_name"], r["outcome"]): r["rows"] for r in warehouse_load(spark, tables, str(tmp_path / "w")).collect()}
        assert counts == {
            ("sales_orders", "LOADED"): 1,
            ("sales_order_items", "LOADED"): 2, ("sales_order_items", "NO_ORDER"): 2, ("sales_order_items", "NO_PRODUCT"): 1,
            ("purchase_order_lines", "LOADED"): 1, ("purchase_order_lines", "NO_ORDER"): 1,
            ("trips", "LOADED"): 1, ("trips", "NO_VEHICLE"): 1,
            ("stops", "LOADED"): 1, ("stops", "NO_ORDER"): 1, ("stops", "NO_TRIP"): 1,
            ("refuels", "LOADED"): 1, ("refuels", "COPY"): 1, ("refuels", "NO_VEHICLE"): 1,
        }
    clean = spark.read.parquet(str(tmp_path / "w" / "clean" / "sales_order_items"))
    assert clean.columns == tables.sales_order_items.columns and clean.count() == 2
