"""Merchandise purchases versus transfers received, per store and operation.

Invoices are first grouped by store, operation text and month number (years
merge), then operation names are relabelled; several raw spellings can
collapse into one label, and the monthly view averages those groups while
the totals sum them, as the source reports did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions import contains_ci
from depotlens.functions.columns import money_sum
from depotlens.operators.reshape import share_of
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables


def merchandise_groups(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Kept (store, raw operation, month number) groups with their relabelled operation."""
    groups = (
        t.purchase_invoices.where(period.contains(F.col("created_at")))
        .groupBy("store_id", "operation", F.month("created_at").cast("bigint").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("value"))
    )
    label = (
        F.when(contains_ci("operation", rules.purchase_operation), F.lit(rules.purchase_label))
        .when(contains_ci("operation", rules.transfer_operation), F.lit(rules.transfer_label))
        .otherwise(F.col("operation"))
    )
    keep = contains_ci("label", rules.merchandise_keyword)
    for word in rules.purchase_excluded_keywords:
        keep = keep & ~contains_ci("label", word)
    keep = keep & (F.col("store_id") != rules.distribution_centre_store)
    return groups.withColumn("label", label).where(keep)


def purchase_operations_monthly(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Monthly merchandise purchase and transfer value per store and operation, with shares of the grand total."""
    groups = merchandise_groups(as_tables(spark, source), period, rules)
    monthly = groups.groupBy("store_id", F.col("label").alias("operation"), "month_number").agg(
        F.avg(F.col("value").cast("double")).alias("value")
    )
    totals = monthly.groupBy("store_id", "operation").agg(F.sum("value").alias("op_total"))
    # The grand total runs over one row per (store, label), a table of a few dozen rows.
    totals = totals.withColumn(
        "op_total_pct", F.round(100.0 * F.col("op_total") / F.sum("op_total").over(Window.partitionBy()), 2)
    )
    return monthly.join(totals, ["store_id", "operation"], "inner").select(
        "store_id", "operation", "month_number", "value", "op_total", "op_total_pct"
    )


def purchase_transfer_share_by_store(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per store and operation label: invoices, value and share of the store's merchandise total."""
    groups = merchandise_groups(as_tables(spark, source), period, rules)
    per = groups.groupBy("store_id", F.col("label").alias("operation")).agg(
        F.sum("invoices").cast("bigint").alias("invoices"), money_sum("value").alias("total")
    )
    store_total = F.sum("total").over(Window.partitionBy("store_id"))
    return per.withColumn(
        "pct_of_store",
        F.when(store_total == 0, F.lit(None).cast("double")).otherwise(
            F.round(100.0 * F.col("total").cast("double") / store_total.cast("double"), 2)
        ),
    )


def purchase_transfer_share_by_operation(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per operation label across the chain: invoices, value and share of all merchandise value."""
    groups = merchandise_groups(as_tables(spark, source), period, rules)
    per = groups.groupBy(F.col("label").alias("operation")).agg(
        F.sum("invoices").cast("bigint").alias("invoices"), money_sum("value").alias("total")
    )
    return per.withColumn("pct_of_all", share_of([], "total"))
