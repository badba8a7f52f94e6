"""Ad-hoc SQL over the conformed tables, with bound parameters.

Each table becomes a temporary view under its own name, so a user can run
any Spark SQL (``:start``-style named parameters, bound by Spark, never
pasted into the text) against the same typed tables the reports read.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from depotlens.sources.tables import SCHEMAS, Tables, as_tables


def register_views(spark: SparkSession, source: str | Tables, names: list[str] | None = None) -> Tables:
    """Register the (lazily read) tables as temporary views; returns the :class:`Tables`."""
    t = as_tables(spark, source)
    for name in names or list(SCHEMAS):
        t.get(name).createOrReplaceTempView(name)
    return t


def run_sql(spark: SparkSession, source: str | Tables, sql: str, tables: list[str] | None = None, **params: Any) -> DataFrame:
    """Run ``sql`` over the tables with named parameters, e.g. ``run_sql(spark, root, q, start="2024-01-01")``."""
    register_views(spark, source, tables)
    return spark.sql(sql, args=params or None)
