"""Catalogue coverage: how many resale products carry an external catalogue
code, per sales class, for all products and for those in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import is_present
from depotlens.operators.reshape import one_row
from depotlens.sources import Tables, as_tables

RESALE_PURPOSE = 1


def _coverage(products: DataFrame) -> DataFrame:
    cls = F.when(F.col("abc_class").isNull() | (F.col("abc_class") == ""), F.lit("Z")).otherwise(F.col("abc_class"))
    rows = products.select(cls.alias("class"), is_present("catalog_code").alias("has_code"))
    classes = rows.groupBy("class").agg(
        F.count(F.when(~F.col("has_code"), 1)).cast("bigint").alias("without_code"),
        F.count(F.when(F.col("has_code"), 1)).cast("bigint").alias("with_code"),
    )
    # A global aggregate has its row even where there are no products.
    totals = classes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("without_code", "with_code")])
    total = F.col("without_code") + F.col("with_code")
    return classes.unionByName(totals.withColumn("class", F.lit("TOTAL"))).select(
        "class",
        "without_code",
        "with_code",
        total.cast("bigint").alias("total"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("with_code") / total, 2)).alias("coverage_pct"),
    )


def _resale(t: Tables) -> DataFrame:
    return t.products.where(F.col("purpose_id") == RESALE_PURPOSE)


def catalog_coverage(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Catalogue-code coverage per sales class of resale products, with a TOTAL row."""
    return _coverage(_resale(as_tables(spark, source)))


def catalog_coverage_in_stock(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Catalogue-code coverage per sales class of resale products with chain-wide stock available."""
    return _coverage(_resale(as_tables(spark, source)).where(F.col("available") > 0))


def catalog_coverage_insights(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row comparing overall and in-stock coverage, with the best and worst in-stock class."""
    t = as_tables(spark, source)
    everything = catalog_coverage(spark, t)
    stock = catalog_coverage_in_stock(spark, t)
    all_total = everything.where(F.col("class") == "TOTAL").select(
        F.col("total").alias("total_all"), F.col("coverage_pct").alias("coverage_all_pct")
    )
    stock_total = stock.where(F.col("class") == "TOTAL").select(
        F.col("total").alias("total_in_stock"), F.col("coverage_pct").alias("coverage_in_stock_pct")
    )
    classes = stock.where(F.col("class") != "TOTAL").agg(
        F.min_by("class", F.struct(-F.col("coverage_pct"), F.col("class"))).alias("best_class"),
        F.min_by("class", F.struct(F.col("coverage_pct"), F.col("class"))).alias("worst_class"),
        F.coalesce(F.sum(F.when(F.col("class") == "Z", F.col("total"))), F.lit(0)).cast("bigint").alias("z_in_stock"),
    )
    row = one_row(
        [all_total, stock_total, classes],
        ["total_all", "coverage_all_pct", "total_in_stock", "coverage_in_stock_pct", "best_class", "worst_class", "z_in_stock"],
    )
    return row.select(
        F.coalesce("total_all", F.lit(0)).cast("bigint").alias("total_all"),
        F.coalesce("coverage_all_pct", F.lit(0.0)).alias("coverage_all_pct"),
        F.coalesce("total_in_stock", F.lit(0)).cast("bigint").alias("total_in_stock"),
        F.coalesce("coverage_in_stock_pct", F.lit(0.0)).alias("coverage_in_stock_pct"),
        F.round(
            F.coalesce("coverage_in_stock_pct", F.lit(0.0)) - F.coalesce("coverage_all_pct", F.lit(0.0)), 2
        ).alias("gap_pct"),
        "best_class",
        "worst_class",
        F.coalesce("z_in_stock", F.lit(0)).cast("bigint").alias("z_in_stock"),
    )
