"""Store expense reports outside the vehicle cost centres: deduplicated
detail with filters, summaries at several grains, and a one-row headline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import month_start
from depotlens.functions.columns import money_sum
from depotlens.operators.reshape import one_row
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

DETAIL_COLUMNS = [
    "expense_id",
    "store_id",
    "expense_date",
    "cost_center",
    "description",
    "payee",
    "amount",
    "due_at",
    "paid_at",
    "notes",
]


def _search(pattern: str) -> Column:
    """Case-insensitive regex over description, payee, notes and the amount's decimal text; NULL never matches."""
    rx = "(?iu)" + pattern
    hit = F.lit(False)
    for c in (F.col("description"), F.col("payee"), F.col("notes"), F.col("amount").cast("string")):
        hit = hit | F.coalesce(c.rlike(rx), F.lit(False))
    return hit


def distinct_expenses(
    t: Tables, period: Period, rules: Rules, stores: Sequence[int] | None, columns: Sequence[str]
) -> DataFrame:
    """One expense per (store, date, amount), the lowest id, with these three and ``columns``; nothing else is read."""
    rows = t.expenses.where(
        period.contains_date(F.col("expense_date"))
        & F.col("cost_center").isNotNull()
        & ~F.col("cost_center").isin(list(rules.vehicle_cost_centers))
    )
    if stores:
        rows = rows.where(F.col("store_id").isin(list(stores)))
    # A mergeable min_by, so even a group holding a large share of all rows is reduced map-side.
    return (
        rows.groupBy("store_id", "expense_date", "amount")
        .agg(F.min_by(F.struct(*columns), F.col("expense_id")).alias("_k"))
        .select("store_id", "expense_date", "amount", "_k.*")
    )


def expense_detail(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
    cost_centers: Sequence[str] | None = None,
    search: str | None = None,
) -> DataFrame:
    """Store expenses outside the vehicle cost centres, one kept per (store, date, amount).

    The lowest expense id survives; distinct expenses sharing store, date and
    amount merge, which is the intended behaviour of this report.
    """
    others = [c for c in DETAIL_COLUMNS if c not in ("store_id", "expense_date", "amount")]
    kept = distinct_expenses(as_tables(spark, source), period, rules, stores, others)
    if cost_centers:
        kept = kept.where(F.col("cost_center").isin(list(cost_centers)))
    if search:
        kept = kept.where(_search(search))
    return kept.select(*DETAIL_COLUMNS)


GRAIN_COLUMNS = ["store_id", "day", "month", "cost_center", "expense_id"]
SUMMARY_GRAINS: dict[str, list[str]] = {
    "store": ["store_id"],
    "day": ["day"],
    "month": ["month"],
    "center": ["cost_center"],
    "store_day_center": ["store_id", "day", "cost_center"],
    "store_month": ["store_id", "month"],
    "store_day": ["store_id", "day"],
}


def _gid(cols: list[str]) -> int:
    """Spark's grouping id: one bit per grouping column, set when the column is aggregated away."""
    n = len(GRAIN_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(GRAIN_COLUMNS) if c not in cols)


def expense_summary(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Expense totals, means and counts at the store, day, month, centre and combined grains, for some stores or all.

    All grains but one come from a single grouping-sets aggregate (one
    shuffle); the per-expense grain, the only one with a median, is its own
    aggregate so no other grain pays for exact percentiles.
    """
    kept = distinct_expenses(as_tables(spark, source), period, rules, stores, ["expense_id", "cost_center"])
    detail = kept.select(
        "store_id",
        F.col("expense_date").alias("day"),
        month_start("expense_date").alias("month"),
        "cost_center",
        "expense_id",
        "amount",
    )
    measures = [
        money_sum("amount").alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ]
    sets = detail.groupingSets([cols for cols in SUMMARY_GRAINS.values()], *GRAIN_COLUMNS).agg(
        *measures, F.grouping_id(*GRAIN_COLUMNS).alias("_gid")
    )
    grain = F.lit(None).cast("string")
    for name, cols in SUMMARY_GRAINS.items():
        grain = F.when(F.col("_gid") == _gid(cols), F.lit(name)).otherwise(grain)
    many = sets.select(
        grain.alias("grain"),
        *GRAIN_COLUMNS,
        "total",
        "mean_amount",
        "rows",
        F.lit(None).cast("double").alias("median_amount"),
    )
    per_expense = detail.groupBy("store_id", "month", "expense_id").agg(
        *measures, F.median(F.col("amount").cast("double")).alias("median_amount")
    )
    per_expense = per_expense.select(
        F.lit("store_month_expense").alias("grain"),
        "store_id",
        F.lit(None).cast("date").alias("day"),
        "month",
        F.lit(None).cast("string").alias("cost_center"),
        "expense_id",
        "total",
        "mean_amount",
        "rows",
        "median_amount",
    )
    return many.unionByName(per_expense)


def expense_insights(
    spark: SparkSession,
    source: str | Tables,
    period: Period = DEFAULT_PERIOD,
    rules: Rules = DEFAULT_RULES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """One-row headline: totals, medians of store-month and store totals, costliest store, day and centre; of some stores or all."""
    detail = distinct_expenses(as_tables(spark, source), period, rules, stores, ["cost_center"])
    head = detail.agg(
        money_sum("amount").alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("store_id").cast("bigint").alias("stores"),
    )

    def totals(*keys: Column | str) -> DataFrame:
        return detail.groupBy(*keys).agg(F.sum("amount").alias("t"))

    med_sm = totals("store_id", month_start("expense_date")).agg(
        F.median(F.col("t").cast("double")).alias("median_store_month")
    )
    store_totals = totals("store_id")
    med_s = store_totals.agg(F.median(F.col("t").cast("double")).alias("median_store"))

    def top(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.agg(F.min_by(F.col(key), F.struct(-F.col("t"), F.col(key))).alias(name))

    parts = [
        head,
        med_sm,
        med_s,
        top(store_totals, "store_id", "top_store"),
        top(totals("expense_date"), "expense_date", "top_day"),
        top(totals("cost_center"), "cost_center", "top_center"),
    ]
    return one_row(parts, [
        "total",
        "mean_amount",
        "rows",
        "stores",
        "median_store_month",
        "median_store",
        "top_store",
        "top_day",
        "top_center",
    ])


def payables_aging(spark: SparkSession, source: str | Tables, as_of: str = "2026-01-01") -> DataFrame:
    """Open payables per store by how long they are overdue on a date, over all cost centres."""
    t = as_tables(spark, source)
    day = F.lit(as_of).cast("date")
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") >= F.lit(as_of).cast("timestamp_ntz"))
    days = F.date_diff(day, F.to_date("due_at"))
    bucket = F.when(days <= 0, "NOT_DUE").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("OVER_90")
    return (
        t.expenses.where((F.col("expense_date") < day) & unpaid)
        .groupBy("store_id", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("payables"),
            F.sum("amount").cast("decimal(18,2)").alias("amount"),
            F.min(F.to_date("due_at")).alias("oldest_due"),
        )
    )
