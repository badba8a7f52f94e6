"""Predicted delivery times and the per-store headlines against the reports that they must agree with."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from depotlens.plans import arrival, costs, delivery, expenses
from depotlens.plans.headlines import store_headlines
from depotlens.sources import Tables, as_tables
from depotlens.sources.tables import SCHEMAS
from tests.conftest import make_table


def test_predictions_beat_the_median_and_ignore_the_outcome(spark, sf001, tmp_path):
    t, folder = as_tables(spark, sf001), str(tmp_path / "model")
    found = arrival.delivery_eta_model(spark, t, model_dir=folder)
    error = arrival.arrival_errors(spark, t, found).first()
    assert error.deliveries > 100 and error.model_error_min < 0.8 * error.median_error_min
    assert found.where("predicted_min is null or predicted_min < 0 or isnan(predicted_min)").isEmpty()

    # made up: stops of late trips are delivered at other times, one of them before the split
    later = F.col("delivered_at") >= F.lit("2025-07-01").cast("timestamp_ntz")
    moved = F.when(later, F.timestamp_add("DAY", F.lit(3), "delivered_at")).otherwise(F.col("delivered_at"))
    changed = Tables.of(spark, trips=t.trips, sales_orders=t.sales_orders, stops=t.stops.withColumn("delivered_at", moved))
    key = ["trip_id", "store_id", "item"]
    before = {tuple(r[k] for k in key): r["predicted_min"] for r in found.collect()}
    again = arrival.delivery_eta_model(spark, changed, model_dir=str(tmp_path / "other")).collect()
    late = {k for k in (tuple(r[k] for k in key) for r in again) if k in before}
    assert len(late) > 100
    assert all(r["predicted_min"] == pytest.approx(before[tuple(r[k] for k in key)]) for r in again if tuple(r[k] for k in key) in late)

    scored = arrival.predict_arrivals(arrival.deliveries(t).where("departed_at >= '2025-07-01'"), PipelineModel.load(folder))
    assert {tuple(r[k] for k in key): r["predicted_min"] for r in scored.collect()} == before


def test_nothing_to_learn_from_leaves_the_waiting_time(spark):
    empty = Tables.of(spark, **{name: make_table(spark, name, []) for name in SCHEMAS})
    assert arrival.delivery_eta_model(spark, empty).collect() == []


def test_headlines_equal_the_reports_of_one_store(spark, sf001):
    t = as_tables(spark, sf001)
    every = {r["store_id"]: r for r in store_headlines(spark, t).collect()}
    assert len(every) == 13
    for store in (1, 7):
        row = store_headlines(spark, t, stores=[store]).collect()
        assert row == [every[store]]
        e = expenses.expense_insights(spark, t, stores=[store]).first()
        c = costs.cost_per_delivery_overall(spark, t, stores=[store]).first()
        d = delivery.delivery_kpis(spark, t, stores=[store]).where("audience = 'ALL'").first()
        assert tuple(row[0])[1:] == (
            e.total, e.median_store_month, e.top_day, e.top_center, c.trips, c.total_cost, c.median_cost_per_delivery,
            d.total_stops, d.median_daily_stops, d.busiest_courier, d.quietest_courier,
        )
