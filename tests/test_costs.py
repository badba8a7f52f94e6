"""Hand-built cases for the cost reports' rules and quirks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from depotlens.plans import costs
from depotlens.plans.costs import cost_per_delivery, maintenance_cost, tracker_cost, cost_report_export
from depotlens.rules import Period
from depotlens.sources import Tables
from tests.conftest import make_table

TS = dt.datetime(2024, 7, 10, 10, 0)


def _vehicles(spark):
    # Made-up vehicles for the test.
    return make_table(
        spark,
        "vehicles",
        [
            {"vehicle_id": 1, "plate": "abc-1234", "kind": "CARRO", "year": 2020, "store_ids": [3]},
            {"vehicle_id": 2, "plate": "XYZ9K88", "kind": "MOTO", "year": 2021, "store_ids": [3, 4]},
            {"vehicle_id": 3, "plate": "TRK0001", "kind": "CAMINHAO", "year": 2019, "store_ids": [3]},
        ],
    )


def test_maintenance_counts_an_invoice_once_per_plate_and_orders_once_per_plate(spark):
    docs = make_table(
        spark,
        "outbound_documents",
        [
            {"doc_id": 1, "doc_type": "INVOICE", "store_id": 3, "issued_at": TS, "status": "normal",
             "operation": "lancamento efetuado a titulo de baixa de estoque (consumo)", "total": Decimal("100.00"),
             "notes": "pecas ABC 1234 / xyz9k88 e TRK-0001"},
            {"doc_id": 2, "doc_type": "ORDER", "store_id": 3, "issued_at": TS, "status": "NORMAL",
             "operation": "BAIXA PARA CONSUMO", "cost_center": "FROTA REPAROS/CONSERTOS", "total": Decimal("30.00")},
            {"doc_id": 3, "doc_type": "ORDER", "store_id": 5, "issued_at": TS, "status": "NORMAL",
             "operation": "BAIXA PARA CONSUMO", "cost_center": "FROTA REPAROS/CONSERTOS", "total": Decimal("12.00")},
            {"doc_id": 4, "doc_type": "INVOICE", "store_id": 3, "issued_at": TS, "status": "CANCELADA",
             "operation": "LANCAMENTO EFETUADO A TITULO DE BAIXA DE ESTOQUE (CONSUMO)", "total": Decimal("999.00"),
             "notes": "ABC1234"},
        ],
    )
    t = Tables.of(spark, outbound_documents=docs, vehicles=_vehicles(spark))
    got = {(r.store_id, r.month): r.cost for r in maintenance_cost(spark, t).collect()}
    # 100 for each of the two car/motorbike plates plus 30 of orders once per plate; the truck is not counted
    assert got == {(3, dt.date(2024, 7, 1)): Decimal("260.00"), (5, dt.date(2024, 7, 1)): Decimal("12.00")}


def test_tracker_fee_changes_in_august_2024(spark):
    pings = make_table(
        spark,
        "tracker_pings",
        [
            {"device_id": "d1", "plate": "abc-1234", "captured_at": dt.datetime(2024, 7, 3), "received_at": dt.datetime(2024, 7, 3)},
            {"device_id": "d1", "plate": "abc-1234", "captured_at": dt.datetime(2024, 7, 9), "received_at": dt.datetime(2024, 7, 9)},
            {"device_id": "d3", "plate": "TRK0001", "captured_at": dt.datetime(2024, 7, 5), "received_at": dt.datetime(2024, 7, 5)},
            {"device_id": "d1", "plate": "abc-1234", "captured_at": dt.datetime(2024, 8, 3), "received_at": dt.datetime(2024, 8, 3)},
            {"device_id": "d3", "plate": "TRK0001", "captured_at": dt.datetime(2024, 8, 5), "received_at": dt.datetime(2024, 8, 5)},
            {"device_id": "dx", "plate": "ABC1234", "captured_at": dt.datetime(2024, 8, 5), "received_at": dt.datetime(2024, 8, 5)},
        ],
    )
    t = Tables.of(spark, tracker_pings=pings, vehicles=_vehicles(spark))
    got = {(r.store_id, r.month): (r.vehicles, r.cost) for r in tracker_cost(spark, t).collect()}
    assert got == {
        (3, dt.date(2024, 7, 1)): (2, Decimal("139.80")),
        (3, dt.date(2024, 8, 1)): (2, Decimal("146.10")),
    }


def test_cost_per_delivery_falls_back_to_total_without_trips_and_rounds_half_even(spark):
    expenses = make_table(
        spark,
        "expenses",
        [
            {"expense_id": 1, "store_id": 3, "expense_date": dt.date(2024, 7, 1), "due_at": TS, "paid_at": TS,
             "cost_center_id": 14, "payee": "own company (couriers)", "amount": Decimal("1.01")},
            {"expense_id": 2, "store_id": 4, "expense_date": dt.date(2024, 7, 1), "due_at": TS, "paid_at": TS,
             "cost_center_id": 14, "payee": "OWN COMPANY (COURIERS)", "amount": Decimal("50.00")},
            {"expense_id": 3, "store_id": 3, "expense_date": dt.date(2024, 7, 1), "due_at": TS, "paid_at": TS,
             "cost_center_id": 14, "payee": "SOMEONE ELSE", "amount": Decimal("70.00")},
        ],
    )
    trips = make_table(
        spark,
        "trips",
        [
            {"trip_id": 1, "store_id": 3, "created_at": TS, "status": "CLOSED"},
            {"trip_id": 2, "store_id": 3, "created_at": TS, "status": "CLOSED"},
        ],
    )
    stops = make_table(
        spark,
        "stops",
        [
            {"trip_id": 1, "store_id": 3, "item": 1, "created_at": TS, "kind": "ENTREGA", "sale_type": "ROMANEIO",
             "route_meters": 100, "planned_at": TS, "buyer_name": "Customer 1"},
            {"trip_id": 1, "store_id": 3, "item": 2, "created_at": TS, "kind": "ENTREGA", "sale_type": "ROMANEIO",
             "route_meters": 100, "planned_at": TS, "buyer_name": "own company branch 2"},
            {"trip_id": 2, "store_id": 3, "item": 3, "created_at": TS, "kind": "ENTREGA", "sale_type": "ROMANEIO",
             "route_meters": 100, "planned_at": TS, "buyer_name": None},
        ],
    )
    invoices = make_table(spark, "purchase_invoices", [])
    t = Tables.of(spark, expenses=expenses, trips=trips, stops=stops, purchase_invoices=invoices, vehicles=_vehicles(spark))
    got = {r.store_id: r for r in cost_per_delivery(spark, t).collect()}
    # 1.01 / 2 = 0.505 rounds half to even
    assert got[3].cost_per_delivery == Decimal("0.50")
    assert (got[3].trips, got[3].item_sum) == (2, 1)
    assert got[4].trips == 0 and got[4].cost_per_delivery == Decimal("50.00")


def test_cost_report_export_round_trips_and_replaces(spark, sf001, tmp_path):
    first = {r.dataset: r.rows for r in cost_report_export(spark, sf001, str(tmp_path)).collect()}
    again = {r.dataset: r.rows for r in cost_report_export(spark, sf001, str(tmp_path)).collect()}
    assert first == again
    assert set(first) == {"detail", "by_store", "by_day", "by_month", "by_description", "by_asset", "overall"}
    from depotlens.plans.costs import allocated_cost_detail

    folder = tmp_path / "2023-01-01_2026-01-01" / "detail"
    written = spark.read.parquet(str(folder))
    assert written.exceptAll(allocated_cost_detail(spark, sf001)).count() == 0
    assert allocated_cost_detail(spark, sf001).exceptAll(written).count() == 0
    assert first["overall"] == 1


def test_store_totals_count_a_first_month_that_starts_midway(spark, sf001):
    period = Period("2024-01-15", "2024-04-01")
    totals = costs.cost_center_store_totals(spark, sf001, period).agg({"total": "sum"}).first()[0]
    ledger = costs.cost_center_ledger(spark, sf001, period).where("store_id between 1 and 13 and month between '2024-01-01' and '2024-03-01'")
    assert totals == ledger.agg({"amount": "sum"}).first()[0] > 0
