"""Grids, shares, ranks and year-over-year change over aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_axis(df: DataFrame, name: str, values: Sequence[int] | Column) -> DataFrame:
    """Repeat every row once per axis value (a generator, not a join)."""
    arr = values if isinstance(values, Column) else F.array(*[F.lit(v).cast("bigint") for v in values])
    return df.withColumn(name, F.explode(arr))


def share_of(total_over: Sequence[str], measure: str, digits: int = 2) -> Column:
    """100 * measure / sum(measure) over ``total_over``, rounded half away from zero; 0 on a zero total."""
    tot = F.sum(measure).over(Window.partitionBy(*total_over))
    return F.when(tot == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.col(measure) / tot, digits))


def change_pct(current: Column, previous: Column, digits: int = 2) -> Column:
    """100 * (current - previous) / previous rounded half away from zero; NULL if previous is NULL or 0."""
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
        F.round(F.lit(100.0) * (current - previous).cast("double") / previous.cast("double"), digits)
    )


def top_and_bottom(
    df: DataFrame,
    partition: Sequence[str],
    measure: str,
    tie_keys: Sequence[str],
    k: int,
    top_label: Column,
    bottom_label: Column,
) -> DataFrame:
    """The k largest and k smallest rows per partition, with ``ranking`` and ``position``.

    Ties go to the smaller ``tie_keys``; a row in both lists comes out once per
    list. Each list has its own filter on the position, so Spark keeps only k
    rows per partition and task before it brings a partition together.
    """

    def first_k(order: Column, label: Column) -> DataFrame:
        ties = [F.col(c).asc_nulls_first() for c in tie_keys]
        place = F.row_number().over(Window.partitionBy(*partition).orderBy(order, *ties))
        kept = df.withColumn("position", place).where(F.col("position") <= k)
        return kept.select(*df.columns, label.alias("ranking"), "position")

    return first_k(F.col(measure).desc(), top_label).unionByName(first_k(F.col(measure).asc(), bottom_label))


def one_row(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Combine one-row frames that each carry some of ``columns`` into a single row.

    The frames are stacked and folded with one global aggregate, so no join
    is needed; a column missing from every frame, or NULL in all, is NULL.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def month_spine(spark_source: DataFrame, start: str, end: str) -> DataFrame:
    """One row per month touching [start, end): ``month`` (first day), ``month_start`` and
    ``month_end`` clipped to the period (``month_end`` exclusive)."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    months = spark_source.sparkSession.range(1).select(
        F.explode(F.sequence(F.trunc(lo, "MM"), F.trunc(F.date_sub(hi, 1), "MM"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.select(
        "month",
        F.greatest(F.col("month"), lo).alias("month_start"),
        F.least(F.add_months(F.col("month"), 1), hi).alias("month_end"),
    )


def pivot_wide(
    df: DataFrame, index: Sequence[str], column: str, values: Sequence, measure: Column, fill: float | int | None = 0
) -> DataFrame:
    """Cross-tab with an explicit column list (no extra pass to discover values); gaps filled."""
    wide = df.groupBy(*index).pivot(column, list(values)).agg(measure)
    return wide.fillna(fill, [str(v) for v in values]) if fill is not None else wide


def edge_periods(df: DataFrame, month_col: str, n: int = 6, last: bool = True) -> DataFrame:
    """Rows of the first or last ``n`` distinct months present in ``df``.

    The distinct months are few (one per month of history), so ranking them
    in a single window is cheap; the rows are then kept by a semi-join.
    """
    order = F.col(month_col).desc() if last else F.col(month_col).asc()
    months = df.select(month_col).distinct()
    chosen = months.withColumn("_r", F.row_number().over(Window.orderBy(order))).where(F.col("_r") <= n).drop("_r")
    return df.join(chosen, month_col, "left_semi")


def apply_rate(df: DataFrame, month_col: str, rates: DataFrame, rate_name: str = "rate") -> DataFrame:
    """Attach the rate in force in each row's month: ``valid_from <= month < valid_to``.

    ``rates`` holds ``valid_from``, ``valid_to`` (NULL = open) and ``rate``;
    a rate table is a short list of price changes, so it is broadcast for
    the range join.
    """
    r = F.broadcast(rates.withColumnRenamed("rate", rate_name))
    cond = (df[month_col] >= r["valid_from"]) & (r["valid_to"].isNull() | (df[month_col] < r["valid_to"]))
    return df.join(r, cond, "left").drop("valid_from", "valid_to")


def rates_frame(spark_source: DataFrame, changes: Sequence[tuple[str, str]], rate_type: str = "decimal(18,2)") -> DataFrame:
    """A rate table from ``(valid_from, rate)`` changes in date order; each is valid until the next."""
    rows = []
    for i, (start, rate) in enumerate(changes):
        end = changes[i + 1][0] if i + 1 < len(changes) else None
        rows.append(
            F.struct(
                F.lit(start).cast("date").alias("valid_from"),
                F.lit(end).cast("date").alias("valid_to"),
                F.lit(rate).cast(rate_type).alias("rate"),
            )
        )
    return spark_source.sparkSession.range(1).select(F.inline(F.array(*rows)))
