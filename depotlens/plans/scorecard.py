"""One row per store and month combining the headline figures of the sales,
delivery and cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import month_start
from depotlens.plans.costs import cost_per_delivery, fuel_cost
from depotlens.plans.delivery import delivery_sla_monthly
from depotlens.plans.sales import sales_mode_mix_monthly
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

MEASURES = ["orders", "casada_pct", "delivered", "pct_within_40", "total_cost", "cost_per_delivery", "fuel_cost"]


def store_month_scorecard(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Orders, tied-sale share, service level, cost per delivery and fuel cost per store and month.

    The inputs are stacked and folded with one aggregate keyed by (store,
    month) instead of a chain of outer joins; a measure whose input has no row
    for the key stays NULL.
    """
    t = as_tables(spark, source)
    keys = ["store_id", "month"]
    orders = (
        t.sales_orders.where(period.contains(F.col("created_at")))
        .groupBy("store_id", month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )
    casada = sales_mode_mix_monthly(spark, t, period, rules).where(F.col("mode") == rules.mode_tied).select(
        *keys, F.col("pct").alias("casada_pct")
    )
    sla = delivery_sla_monthly(spark, t, period, rules).select(*keys, "delivered", "pct_within_40")
    cost = cost_per_delivery(spark, t, period, rules).select(*keys, "total_cost", "cost_per_delivery")
    fuel = fuel_cost(spark, t, period, rules).select(*keys, F.col("cost").alias("fuel_cost"))
    stacked = orders
    for part in (casada, sla, cost, fuel):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in MEASURES])
