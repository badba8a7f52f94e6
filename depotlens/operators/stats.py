"""Exact order statistics that stay distributed under skew.

Each statistic first aggregates raw rows to ``(group, value, count)``; Spark
does that with a map-side partial aggregate, so a hot group costs one hash
entry per distinct value, not one sort of all its rows. The positional
logic then runs on the much smaller count table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group and value (NULL a value of its own) with ``cnt``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def positional_values(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    nulls_first: bool = True,
) -> DataFrame:
    """Values at 1-based positions of each group's sorted values.

    ``counts`` comes from :func:`value_counts`. Each entry of ``positions``
    maps an output name to a function of the group size ``n`` giving a
    position. The group is sorted ascending with NULLs first (or last); a
    position outside 1..n, or one that lands on a NULL, yields NULL. Returns
    one row per group with ``n`` and the named values.
    """
    order = F.col(value).asc_nulls_first() if nulls_first else F.col(value).asc_nulls_last()
    w_all = Window.partitionBy(*keys)
    w_cum = w_all.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.withColumn("n", F.sum("cnt").over(w_all))
        .withColumn("hi_pos", F.sum("cnt").over(w_cum))
        .withColumn("lo_pos", F.col("hi_pos") - F.col("cnt") + 1)
    )
    aggs = [F.first("n").alias("n")]
    for name, pos_of in positions.items():
        p = pos_of(F.col("n"))
        aggs.append(F.max(F.when((F.col("lo_pos") <= p) & (p <= F.col("hi_pos")), F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def median_from_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median (mean of the two middle values) of non-NULL values per group."""
    non_null = counts.where(F.col(value).isNotNull())
    mids = positional_values(
        non_null,
        keys,
        value,
        {
            "_lo": lambda n: F.floor((n + 1) / 2),
            "_hi": lambda n: F.ceil((n + 1) / 2),
        },
    )
    return mids.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median"))


def tile_quartiles(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """First and third quartile as the largest value of tiles 1 and 3 of four.

    Values are sorted ascending with NULLs first and dealt into four tiles
    whose sizes differ by at most one, larger tiles first (the usual NTILE
    rule). A quartile is NULL when its tile is empty or all NULL.
    """

    def tile_end(tile: int) -> Callable[[Column], Column]:
        def end(n: Column) -> Column:
            base = F.floor(n / 4)
            rem = n - base * 4
            return F.when(n < tile, F.lit(None)).otherwise(base * tile + F.least(rem, F.lit(tile)))

        return end

    return positional_values(counts, keys, value, {"q1": tile_end(1), "q3": tile_end(3)})


def interpolated_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Linearly interpolated q1 and q3 (position p*(n-1)) of non-NULL values per group."""
    return df.groupBy(*keys).agg(F.percentile(F.col(value), [0.25, 0.75]).alias("_q")).select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    )


def iqr_fence(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Add ``lo`` and ``hi`` = [q1 - k*iqr, q3 + k*iqr] to a quartile table."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("lo", F.col("q1") - k * iqr).withColumn("hi", F.col("q3") + k * iqr)


SUB_BUCKETS = 1024


def _order_buckets(v: Column) -> list[Column]:
    """Order-preserving bucket keys of a double: sign, signed binade, signed mantissa slice.

    Buckets do not overlap and sort like their values; each spans 1/1024 of
    a power-of-two range, so a bucket of money amounts holds few distinct values.
    """
    x = F.abs(v)
    s = F.signum(v).cast("int")
    e0 = F.floor(F.log2(x))
    scaled0 = x / F.pow(F.lit(2.0), e0)
    # log2 may be off by one at exact powers of two; the scaled value tells.
    e = F.when(scaled0 >= 2, e0 + 1).when(scaled0 < 1, e0 - 1).otherwise(e0)
    m = F.least(F.greatest(F.floor((x / F.pow(F.lit(2.0), e) - 1) * SUB_BUCKETS), F.lit(0)), F.lit(SUB_BUCKETS - 1))
    nonzero = x > 0
    return [
        s.alias("_k1"),
        (s * F.when(nonzero, e).otherwise(F.lit(0))).cast("bigint").alias("_k2"),
        (s * F.when(nonzero, m).otherwise(F.lit(0))).cast("bigint").alias("_k3"),
    ]


def exact_median_global(df: DataFrame, value: str) -> DataFrame:
    """Exact median (mean of the two middle values) of a numeric column over the whole frame.

    Two passes, no single-task merge of all distinct values: counts per
    order-preserving bucket are combined across the cluster, the bucket
    table (bounded by the value range, not the row count) locates the middle
    positions, and only the one or two buckets holding them are ranked
    value by value. Returns one row with ``median`` (NULL without values).
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    keyed = vals.select("_v", *_order_buckets(F.col("_v")))
    keys = ["_k1", "_k2", "_k3"]
    buckets = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    # The bucket table has one row per occupied bucket: a few thousand for real data.
    ordered = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        buckets.withColumn("_cum", F.sum("_c").over(ordered))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy()))
        .withColumn("_lo", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_hi", F.ceil((F.col("_n") + 1) / 2))
        .withColumn("_before", F.col("_cum") - F.col("_c"))
    )
    hit = (F.col("_before") < F.col("_lo")) & (F.col("_lo") <= F.col("_cum"))
    hit = hit | ((F.col("_before") < F.col("_hi")) & (F.col("_hi") <= F.col("_cum")))
    chosen = located.where(hit).select(*keys, "_before", "_lo", "_hi")
    # At most two buckets hold the middle positions, a proven bound for the broadcast.
    inside = keyed.join(F.broadcast(chosen), keys, "inner").groupBy(*keys, "_before", "_lo", "_hi", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_pos", F.col("_before") + F.sum("_c").over(within)).withColumn(
        "_first", F.col("_pos") - F.col("_c") + 1
    )

    def at(pos: str) -> Column:
        return F.max(F.when((F.col("_first") <= F.col(pos)) & (F.col(pos) <= F.col("_pos")), F.col("_v")))

    return ranked.agg(((at("_lo") + at("_hi")) / 2).alias("median"))


def running_total_before(df: DataFrame, value: str, tie: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all rows ahead of each, by falling value, then rising ``tie``.

    The value range is cut into order-preserving buckets. Their sums, a few thousand rows at most, give what
    lies ahead of each bucket; only the rows within a bucket are sorted. NULL values are not allowed.
    """
    keys = ["_k1", "_k2", "_k3"]
    placed = df.select("*", *_order_buckets(F.col(value).cast("double")))
    sums = placed.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    above = Window.orderBy(*[F.desc(k) for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    ahead = sums.select(*keys, F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys).orderBy(F.desc(value), tie).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(ahead, keys)
    return found.withColumn("before", F.col("_ahead") + F.col("_inside")).drop(*keys, "_ahead", "_inside")
