"""File readers for landed telematics data, on made-up files written for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from depotlens.rules import Period
from depotlens.sources.feeds import read_data_pages, read_json_array, read_tracker_reports

VEHICLE = StructType(
    [
        StructField("id", StringType()),
        StructField("plate", StringType()),
        StructField("groups", ArrayType(StringType())),
    ]
)
IDLE = StructType([StructField("plate", StringType()), StructField("idle_seconds", DoubleType())])


def test_data_pages_and_arrays(spark, tmp_path):
    # Made-up vehicle listing pages and idle report for the test.
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "p1.json").write_text(json.dumps({"data": [{"id": "a", "plate": "ABC1234", "groups": ["1 - X"]}]}))
    (tmp_path / "pages" / "p2.json").write_text(json.dumps({"data": [{"id": "b", "plate": "XYZ9K88"}, {"id": "c"}]}))
    (tmp_path / "idle.json").write_text(json.dumps([{"plate": "ABC1234", "idle_seconds": 360}, {"plate": "XYZ9K88"}]))
    vehicles = sorted(tuple(r) for r in read_data_pages(spark, str(tmp_path / "pages"), VEHICLE).collect())
    assert vehicles == [("a", "ABC1234", ["1 - X"]), ("b", "XYZ9K88", None), ("c", None, None)]
    idle = {r.plate: r.idle_seconds for r in read_json_array(spark, str(tmp_path / "idle.json"), IDLE).collect()}
    assert idle == {"ABC1234": 360.0, "XYZ9K88": None}


def test_tracker_reports_drop_bad_days_and_no_spending_rows(spark, tmp_path):
    # Made-up monthly cost reports for the test.
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "2024-07.csv").write_text("day,plate,status\n2024-07-03,ABC1234,ok\nnot a day,ABC1234,ok\n2024-07-05,XYZ9K88,NO SPENDING\n")
    (tmp_path / "r" / "2024-08.csv").write_text("day,plate,status\n2024-08-01,ABC1234,ok\n2026-02-01,ABC1234,ok\n")
    rows = read_tracker_reports(spark, str(tmp_path / "r"), Period("2024-01-01", "2026-01-01"), skip_marker="NO SPENDING").collect()
    assert sorted((r.day, r.plate) for r in rows) == [(dt.date(2024, 7, 3), "ABC1234"), (dt.date(2024, 8, 1), "ABC1234")]
    with pytest.raises(ValueError):
        read_tracker_reports(spark, str(tmp_path / "r"), Period(), required=["cost"])
