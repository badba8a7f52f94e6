"""Hand-built cases for the fuel reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from depotlens.plans.fuel import fuel_efficiency_by_vehicle, fuel_yoy_all_stores
from depotlens.sources import Tables
from tests.conftest import make_table

TS = dt.datetime(2024, 5, 10, 9, 0)


def test_fuel_efficiency_counts_copies_once_and_skips_backward_odometers(spark):
    # Made-up vehicle, refuellings and trips for the test.
    vehicles = make_table(spark, "vehicles", [
        {"vehicle_id": 7, "plate": "ABC1D23", "year": 2020, "store_ids": [2],
         "tracker": {"device_id": "d7", "groups": [], "last_driver_name": None,
                     "fuel": {"type": "flex", "consumption_per_km": "12.5", "price": 6.0}}},
    ])
    refuel = {"refuel_id": 1, "store_id": 2, "fueled_at": TS, "vehicle_id": 7, "total": Decimal("120.00"),
              "litres_1": Decimal("20.00"), "litres_2": Decimal("5.00")}
    refuels = make_table(spark, "refuels", [refuel, dict(refuel), {**refuel, "refuel_id": 2, "vehicle_id": None}])
    trips = make_table(spark, "trips", [
        {"trip_id": 1, "store_id": 2, "created_at": TS, "status": "CLOSED", "vehicle_id": 7, "odometer_out": 1000, "odometer_in": 1200},
        {"trip_id": 2, "store_id": 2, "created_at": TS, "status": "CLOSED", "vehicle_id": 7, "odometer_out": 1300, "odometer_in": 1250},
        {"trip_id": 3, "store_id": 2, "created_at": TS, "status": "CLOSED", "vehicle_id": 7, "odometer_out": None, "odometer_in": 1400},
    ])
    row = fuel_efficiency_by_vehicle(spark, Tables.of(spark, vehicles=vehicles, refuels=refuels, trips=trips)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.litres, r.value, r.km) == (Decimal("25.00"), Decimal("120.00"), 200)
    assert r.litres_per_100km == 12.5 and r.cost_per_km == 0.6 and r.stated_consumption == 12.5


def test_year_rows_compare_with_the_previous_year(spark):
    refuels = make_table(spark, "refuels", [
        {"refuel_id": i, "store_id": 1, "fueled_at": dt.datetime(y, m, 3), "total": Decimal(v), "litres_1": Decimal("1.00"), "km": 10}
        for i, (y, m, v) in enumerate([(2023, 1, "100.00"), (2024, 1, "150.00"), (2025, 1, "75.00"), (2025, 12, "25.00")])
    ])
    rows = {(r.year, r.month): r for r in fuel_yoy_all_stores(spark, Tables.of(spark, refuels=refuels)).collect()}
    assert len(rows) == 39
    assert rows[(2024, 1)].change_pct == 50.0 and rows[(2025, 1)].change_pct == -50.0
    assert rows[(2023, 1)].change_pct == 0.0 and rows[(2024, 2)].change_pct == 0.0
    assert rows[(2025, 0)].value == Decimal("100.00") and rows[(2025, 0)].change_pct == -33.33
