"""The order forecast beats last year's count and never looks at days it may not know."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotlens.plans.demand import forecast_errors, order_forecast
from depotlens.rules import Period
from depotlens.sources import Tables, as_tables
from tests.conftest import make_table


def test_forecast_beats_the_count_of_a_year_ago(spark, sf001, tmp_path):
    forecast = order_forecast(spark, sf001, model_dir=str(tmp_path / "m")).cache()
    errors = forecast_errors(spark, sf001, forecast).first()
    assert errors["days"] == forecast.select("store_id").distinct().count() * 365
    assert errors["model_error"] <= 0.85 * errors["repeat_error"], errors
    assert forecast.where("predicted_orders is null or predicted_orders < 0 or isnan(predicted_orders)").isEmpty()


def test_later_orders_leave_a_forecast_as_it_was(spark, sf001, tmp_path):
    day = dt.date(2025, 3, 10)
    known = F.col("created_at") < F.lit(day - dt.timedelta(days=7)).cast("timestamp_ntz")
    orders = as_tables(spark, sf001).sales_orders

    def predicted(rows, name: str) -> dict:
        found = order_forecast(spark, Tables.of(spark, sales_orders=rows), model_dir=str(tmp_path / name)).where(F.col("date") == day)
        return {r["store_id"]: r["predicted_orders"] for r in found.collect()}

    assert predicted(orders.where(known), "cut") == pytest.approx(predicted(orders, "all"))


def test_a_store_without_history_gets_a_forecast(spark, tmp_path):
    at = dt.datetime(2024, 12, 30, 9)
    orders = make_table(spark, "sales_orders", [{"order_id": i, "store_id": 1, "created_at": at} for i in range(3)])
    found = order_forecast(spark, Tables.of(spark, sales_orders=orders), Period("2025-01-01", "2025-01-20"), str(tmp_path / "m")).collect()
    by_day = {r["date"].day: r["predicted_orders"] for r in found}
    assert len(by_day) == 19 and by_day[1] == by_day[6] == 0 and by_day[7] == 3.0 and all(r["actual_orders"] == 0 for r in found)
