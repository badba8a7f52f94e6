"""Hand-computed cases for the order statistics, grids, calendar and mention join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from depotlens.functions import calendar_week, iso_week, iso_year, week_of_month, week_of_year, normalized_text
from depotlens.operators.matching import mention_join
from depotlens.operators.stats import (
    interpolated_quartiles,
    iqr_fence,
    median_from_counts,
    positional_values,
    tile_quartiles,
    value_counts,
)


def _values(spark, groups: dict[str, list]):
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "g string, v bigint")


def test_tile_quartiles_follow_ntile_with_nulls_first(spark):
    df = _values(spark, {"a": [5, 10, 20, 60], "b": [None, 7, 3], "c": [1, 2], "d": [None, None, None, 4, 9]})
    got = {r.g: (r.q1, r.q3) for r in tile_quartiles(value_counts(df, ["g"], "v"), ["g"], "v").collect()}
    assert got["a"] == (5, 20)
    # NULL, 3, 7: tiles of one value each; tile 1 holds only NULL
    assert got["b"] == (None, 7)
    # two values leave tile 3 empty
    assert got["c"][1] is None
    # NULL NULL | NULL | 4 | 9 -> tile 1 = two NULLs, tile 3 = 4
    assert got["d"] == (None, 4)


def test_positional_median_counts_nulls_first(spark):
    df = _values(spark, {"a": [None, None, 5, 10, 20], "b": [None, None], "c": [1, 2, 3, 4]})
    mids = positional_values(
        value_counts(df, ["g"], "v"),
        ["g"],
        "v",
        {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.ceil((n + 1) / 2)},
    ).collect()
    got = {r.g: (r.n, r.lo, r.hi) for r in mids}
    assert got["a"] == (5, 5, 5)
    assert got["b"] == (2, None, None)
    assert got["c"] == (4, 2, 3)


def test_median_from_counts_matches_exact_median(spark):
    df = _values(spark, {"a": [7, 1, 3, None, 3, 10], "b": [4]})
    got = {r.g: r.median for r in median_from_counts(value_counts(df, ["g"], "v"), ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 4.0}


def test_interpolated_fence_drops_the_far_value(spark):
    df = _values(spark, {"a": [1, 2, 4, 8, 9, 100]})
    q = iqr_fence(interpolated_quartiles(df, ["g"], "v")).collect()[0]
    assert (q.q1, q.q3) == (2.5, 8.75)
    assert q.lo <= 1 and q.hi < 100


def test_week_numberings_match_the_calendar_examples(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(
        week_of_month("d").alias("wom"),
        iso_year("d").alias("iy"),
        iso_week("d").alias("iw"),
        week_of_year("d").alias("woy"),
        calendar_week("d").alias("cw"),
    ).collect()
    assert tuple(rows[0]) == (1, 2022, 52, 0, 1)
    assert tuple(rows[1]) == (5, 2025, 1, 53, 6)


def test_mention_join_ignores_case_spacing_and_punctuation(spark):
    # Made-up notes and plates for the test.
    docs = spark.createDataFrame(
        [(1, "troca de oleo abc-1234 e abc 1234"), (2, "placa x-y-z9 q8w7"), (3, None), (4, "ab")],
        "doc bigint, notes string",
    ).select("doc", normalized_text("notes").alias("t"))
    plates = spark.createDataFrame([("ABC1234", "CARRO"), ("XYZ9Q8W7", "MOTO"), ("AB", "MOTO"), ("", "X")], "p string, kind string")
    got = sorted((r.doc, r.p) for r in mention_join(docs, "t", plates, "p").collect())
    # doc 1 names ABC1234 twice (one row) and also contains 'AB'; doc 4 is exactly 'AB'
    assert got == [(1, "AB"), (1, "ABC1234"), (2, "XYZ9Q8W7"), (4, "AB")]


def test_mention_join_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    alphabet = "AB12"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(40)]
    terms = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5))) for _ in range(25)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc bigint, t string")
    tdf = spark.createDataFrame([(t,) for t in terms], "p string")
    got = sorted((r.doc, r.p) for r in mention_join(docs, "t", tdf, "p").collect())
    expected = sorted((i, p) for i, t in enumerate(texts) for p in terms if p in t)
    assert got == expected


def test_global_median_equals_python_median(spark):
    import random
    import statistics

    from depotlens.operators.stats import exact_median_global

    rnd = random.Random(5)
    cases = [
        [1.0, 2.0, 4.0, 8.0, 9.0, 100.0],
        [5.0],
        [0.0, 0.0, -1.0, 2.0],
        [-8.0, -4.0, -2.0, -1.0, 0.5, 0.25],
        [round(rnd.uniform(-1000, 100000), 2) for _ in range(3000)],
        [float(2 ** rnd.randint(-5, 30)) * rnd.choice([1, -1]) for _ in range(501)],
    ]
    for vals in cases:
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
        got = exact_median_global(df, "x").first()["median"]
        assert abs(got - statistics.median(vals)) < 1e-9, vals[:5]
    empty = spark.createDataFrame([], "x double")
    assert exact_median_global(empty, "x").first()["median"] is None
