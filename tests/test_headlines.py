"""Headline figures of single stores, duration maps and catalogue totals on hand-built rows."""

from __future__ import annotations

import datetime as dt

from depotlens.plans import catalog, costs, delivery, expenses, heatmaps
from depotlens.rules import DEFAULT_RULES
from depotlens.sources import Tables, as_tables
from tests.conftest import make_table


def test_one_store_headlines_equal_those_of_its_rows_alone(spark, sf001):
    t = as_tables(spark, sf001)
    alone = Tables.of(spark, **{name: getattr(t, name).where("store_id = 3") for name in ("expenses", "trips", "stops")})
    for report in (expenses.expense_insights, expenses.expense_summary, delivery.delivery_kpis):
        rows = sorted(map(str, report(spark, t, stores=[3]).collect()))
        assert rows == sorted(map(str, report(spark, alone).collect())) != sorted(map(str, report(spark, t).collect()))
    overall = costs.cost_per_delivery_overall(spark, t, stores=[3]).first()
    by_store = costs.cost_per_delivery_by_store(spark, t).where("store_id = 3").first()
    assert (overall.stores, overall.trips, overall.total_cost) == (1, by_store.trips, by_store.total_cost)


def test_catalogue_without_products_has_a_total(spark):
    t = Tables.of(spark, products=make_table(spark, "products", []))
    assert [tuple(r) for r in catalog.catalog_coverage(spark, t).collect()] == [("TOTAL", 0, 0, 0, 0.0)]


def test_duration_maps_trim_outliers_only_where_enough_hours_are_covered(spark):
    first_hour, monday = DEFAULT_RULES.business_hours[0], dt.datetime(2024, 7, 8)
    minutes = [(2, first_hour, m) for m in (10, 10, 12, 500)]  # one hour only: nothing is trimmed
    minutes += [(3, first_hour + i, 10) for i in range(DEFAULT_RULES.gate_min_hours)] + [(3, first_hour, 500)]
    minutes += [(4, first_hour, None)]
    orders = []
    for number, (store, hour, taken) in enumerate(minutes):
        at = monday + dt.timedelta(hours=hour)
        picked = None if taken is None else at + dt.timedelta(minutes=taken)
        orders.append({"order_id": number, "store_id": store, "created_at": at, "picked_at": picked})
    empty = {name: make_table(spark, name, []) for name in ("stops", "trips")}
    t = Tables.of(spark, sales_orders=make_table(spark, "sales_orders", orders), **empty)

    cells = heatmaps.hourly_heatmap_durations(spark, t).where(f"metric = 'picking' and weekday = 1 and hour = {first_hour}")
    assert {r.store_id: r.median_min for r in cells.collect() if r.store_id in (2, 3, 4)} == {2: 11.0, 3: 10.0, 4: 0.0}
    detail = heatmaps.hourly_detail(spark, t).where(f"metric = 'picking' and hour = {first_hour}")
    assert {r.store_id: (r.orders, r.median_min) for r in detail.collect()} == {2: (4, None), 3: (2, 255.0), 4: (1, None)}
    months = heatmaps.monthly_detail(spark, t).where("metric = 'picking'")
    stores = {r.store_id: (r.orders, r.median_min) for r in months.collect()}
    assert stores == {2: (4, 11.0), 3: (DEFAULT_RULES.gate_min_hours + 1, 10.0), 4: (1, 0.0)}
