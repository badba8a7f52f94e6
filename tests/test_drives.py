"""Drives, trips on the road at once, causes of delay and buyers' names, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from depotlens.operators.matching import near_texts
from depotlens.plans.customers import unknown_buyers
from depotlens.plans.delays import late_delivery_causes, trips_under_way
from depotlens.plans.logbook import drives, vehicle_logbook
from depotlens.sources import Tables
from tests.conftest import make_table

NIGHT = dt.datetime(2024, 5, 6, 23, 50)  # a Monday


def _minutes(n: float) -> dt.datetime:
    return NIGHT + dt.timedelta(minutes=n)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_near_texts_equal_a_nested_loop(spark, limit):
    rnd = random.Random(limit)
    left, right = ({"".join(rnd.choices("abÇ", k=rnd.randrange(6))) for _ in range(60)} for _ in range(2))
    found = near_texts(
        spark.createDataFrame([(x,) for x in left] + [(None,)], "a string"), spark.createDataFrame([(x,) for x in right], "b string"), "a", "b", limit
    )
    expected = {(a, b, _distance(a, b)) for a in left for b in right if _distance(a, b) <= limit}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_buyers_get_the_nearest_customer_with_most_stops(spark):
    stops = [("ana  souza - Balcao", None, None), ("ANA SOUZA", None, None), ("Ana Sousa", None, None), ("JOÃO", None, None), ("- balcao", None, None), (None, None, None)]
    stops += [("x", 7, "Ana Souza"), ("x", 7, "Ana Souzas"), ("x", 5, "ANA SOUZA"), ("x", 3, "JOAO"), ("x", 2, "JOÃOS"), ("x", 2, None), ("x", 1, None)]
    rows = [{"buyer_name": b, "party_id": p, "party_name": n} for b, p, n in stops]
    found = {r[0]: tuple(r)[1:] for r in unknown_buyers(spark, Tables.of(spark, stops=make_table(spark, "stops", rows))).collect()}
    assert found == {"ANA SOUZA": (2, 7, 0, 2), "ANA SOUSA": (1, 7, 1, 2), "JOÃO": (1, 2, 1, 2)}
    exact = unknown_buyers(spark, Tables.of(spark, stops=make_table(spark, "stops", rows)), max_distance=0)
    assert {r[0]: tuple(r)[1:] for r in exact.collect()}["JOÃO"] == (1, None, None, 0)


def test_a_drive_over_midnight_is_one_drive(spark):
    def ping(device: str, minute: float, speed: float, lat: float | None) -> dict:
        return {"device_id": device, "captured_at": _minutes(minute), "received_at": _minutes(minute), "speed_kmh": speed, "latitude": lat, "longitude": 10.0}

    pings = [ping("a", m, 10.0 + m, m / 100 if m != 10 else None) for m in range(0, 21, 5)]
    pings += [pings[1], ping("a", 25.1, 5.0, 1.0), ping("a", 60, 0.0, 1.0), ping("b", 0, 3.0, None)]
    trips = [{"trip_id": 1, "store_id": 1, "vehicle_id": 1, "created_at": _minutes(0), "departed_at": _minutes(-60), "returned_at": _minutes(0)},
             {"trip_id": 2, "store_id": 1, "vehicle_id": 1, "created_at": _minutes(30), "departed_at": _minutes(30)}]
    vehicles = [{"vehicle_id": 1, "tracker": {"device_id": "a"}}]
    tables = Tables.of(spark, **{n: make_table(spark, n, r) for n, r in {"tracker_pings": pings, "trips": trips, "vehicles": vehicles}.items()})
    found = {(r["device_id"], r["started_at"]): r for r in vehicle_logbook(spark, tables).collect()}
    assert set(found) == {("a", _minutes(0)), ("a", _minutes(25.1)), ("b", _minutes(0))}
    night = found["a", _minutes(0)]
    assert (night["ended_at"], night["max_speed_kmh"], night["dispatch"]) == (_minutes(20), 30.0, "TRIP")
    assert night["gps_km"] == pytest.approx(0.2 * 111.19, rel=1e-3)  # 0.2 degrees of latitude
    assert (found["a", _minutes(25.1)]["gps_km"], found["a", _minutes(25.1)]["dispatch"]) == (None, "UNCLEAR")
    assert (found["b", _minutes(0)]["gps_km"], found["b", _minutes(0)]["dispatch"]) == (None, "NO_TRIP")


def _km(a: dict, b: dict) -> float:
    (lat_1, lon_1), (lat_2, lon_2) = ((math.radians(p["latitude"]), math.radians(p["longitude"])) for p in (a, b))
    chord = math.sin((lat_2 - lat_1) / 2) ** 2 + math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_2 - lon_1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def _expected_logbook(pings: list[dict], trips: list[dict]) -> dict[tuple, tuple]:
    """Drives of the devices and their dispatch, by sorting each device's reports; all trips are of device a."""
    found, distinct = {}, [dict(p) for p in {tuple(p.items()) for p in pings} if p[0][1] and p[1][1]]
    for device in {p["device_id"] for p in distinct}:
        drives: list[list[dict]] = []
        for p in sorted((p for p in distinct if p["device_id"] == device), key=lambda p: (p["captured_at"], p["latitude"] or 0)):
            if not drives or p["captured_at"] - drives[-1][-1]["captured_at"] > dt.timedelta(seconds=300):
                drives.append([])
            drives[-1].append(p)
        for drive in (d for d in drives if any(p["speed_kmh"] for p in d)):
            start, end, fixes = drive[0]["captured_at"], drive[-1]["captured_at"], [p for p in drive if p["latitude"]]
            own = [t for t in trips if device == "a"]
            usable = [t for t in own if t["departed_at"] and t["returned_at"] and t["departed_at"] <= t["returned_at"]]
            trip = any(t["departed_at"] <= end and t["returned_at"] >= start for t in usable)
            unclear = any(t["created_at"].date() == start.date() for t in own if t not in usable)
            km = sum(_km(*pair) for pair in itertools.pairwise(fixes)) if len(fixes) > 1 else None
            found[device, start] = (end, km and pytest.approx(km), max(p["speed_kmh"] or 0 for p in drive), "TRIP" if trip else "UNCLEAR" if unclear else "NO_TRIP")
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_logbook_equals_sorting_each_device(spark, seed):
    # Made-up reports: copies, others that differ from one in the driver only, lacking devices, times and places, and a run over three days.
    rnd, pings = random.Random(seed), []
    for device, count in (("a", 500), ("b", 120), (None, 5)):
        for _ in range(count):
            at = rnd.choice([None, *[_minutes(rnd.randrange(0, 5 * 1440, 5) + rnd.choice([0, 0, 1 / 60]))] * 40])
            place = rnd.choice([None, 1 + rnd.random()])
            pings.append({"device_id": device, "captured_at": at, "received_at": at, "latitude": place, "longitude": 5.0, "speed_kmh": rnd.choice([None, 0.0, 0.0, 9.0]), "driver_name": "x"})
    pings += [{**pings[0], "device_id": "b", "captured_at": _minutes(m), "received_at": _minutes(m), "latitude": 1 + m / 9000} for m in range(7200, 7200 + 2000, 5)]
    pings += pings[::5] + [p | {"driver_name": None} for p in pings[::9]]
    trips = []
    for i in range(40):
        created, gone, back = (_minutes(rnd.randrange(5 * 1440)) for _ in range(3))
        trips.append({"trip_id": i, "store_id": 1, "vehicle_id": 1, "created_at": created, "departed_at": rnd.choice([gone, None]), "returned_at": rnd.choice([gone + dt.timedelta(minutes=30), back, None])})
    vehicles = [{"vehicle_id": 1, "tracker": {"device_id": "a"}}, {"vehicle_id": 2, "tracker": {"device_id": None}}, {"vehicle_id": 3}]
    tables = Tables.of(spark, **{n: make_table(spark, n, r) for n, r in {"tracker_pings": pings, "trips": trips, "vehicles": vehicles}.items()})
    rows = [tuple(r) for r in vehicle_logbook(spark, tables).collect()]
    expected = _expected_logbook(pings, trips)
    assert len(rows) == len(expected) and {r[:2]: r[2:] for r in rows} == expected


def test_logbook_shuffles_reports_once(spark, sf001):
    pings = Tables(spark, sf001).tracker_pings
    plan = drives(pings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2  # the reports, then one row per run and day
    plan = vehicle_logbook(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "speed_kmh" in line for line in plan.splitlines()) == 1


def test_reports_are_shuffled_without_a_second_copy_of_their_columns(spark, sf001):
    plan = drives(Tables(spark, sf001).tracker_pings)._jdf.queryExecution().executedPlan().toString()
    assert "struct(" not in plan.rpartition("Exchange")[2]  # what is made of the reports before they are shuffled


def test_trips_that_follow_each_other_are_not_under_way_together(spark):
    spans = [(-10, 20), (20, 40), (5, 5), (30, 25), (None, 60)]
    trips = [{"trip_id": i, "store_id": 1, "departed_at": a if a is None else _minutes(a), "returned_at": _minutes(b)} for i, (a, b) in enumerate(spans)]
    vehicles = [{"vehicle_id": 1, "store_ids": [1, 2]}, {"vehicle_id": 2, "store_ids": [2]}]
    tables = Tables.of(spark, trips=make_table(spark, "trips", trips), vehicles=make_table(spark, "vehicles", vehicles))
    rows = trips_under_way(spark, tables).collect()
    busy = {(r["weekday"], r["hour"]): (r["peak"], r["mean_trips"]) for r in rows if r["peak"]}
    days = {1: 157, 2: 157}  # Mondays and Tuesdays of 2023 to 2025
    assert len(rows) == 168 and {r["vehicles"] for r in rows} == {1}
    assert busy == {(1, 23): (1, pytest.approx(20 / 60 / days[1])), (2, 0): (1, pytest.approx(30 / 60 / days[2]))}


def test_the_longest_phase_causes_the_delay(spark):
    times = {1: (10, 20, 60), 2: (30, 60, 70), 3: (None, 20, 60), 4: (20, 10, 60), 5: (10, 20, 40)}  # picked, departed, delivered
    frames = {
        "sales_orders": [{"order_id": i, "store_id": 9, "created_at": _minutes(0), "picked_at": p if p is None else _minutes(p)} for i, (p, _, _) in times.items()],
        "trips": [{"trip_id": i, "store_id": 1, "created_at": NIGHT, "departed_at": _minutes(d)} for i, (_, d, _) in times.items()],
        "stops": [{"trip_id": i, "store_id": 1, "item": 1, "sale_type": "ROMANEIO", "status": "ENTREGUE", "order_id": i, "order_store_id": 9, "delivered_at": _minutes(e)}
                  for i, (_, _, e) in times.items()],
    }
    found = late_delivery_causes(spark, Tables.of(spark, **{n: make_table(spark, n, r) for n, r in frames.items()})).collect()
    assert {(r["cause"], r["late_stops"], r["share_pct"], r["mean_cause_min"]) for r in found} == {("ROAD", 1, 25.0, 40.0), ("PICKING", 1, 25.0, 30.0), ("UNCLEAR", 2, 50.0, None)}
