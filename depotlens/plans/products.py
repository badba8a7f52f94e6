"""What products sell together, and their classes by revenue and by steadiness of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions import is_blank, month_start
from depotlens.operators.stats import running_total_before
from depotlens.rules import DEFAULT_PERIOD, DEFAULT_RULES, Period, Rules
from depotlens.sources import Tables, as_tables

ORDER = ["order_id", "store_id"]
# Shares of all revenue at which classes A and B end, and the variation at which X and Y end.
ABC_LIMITS_PCT = (80, 95)
XYZ_LIMITS = (0.5, 1.0)


def sold_lines(t: Tables, period: Period, rules: Rules) -> DataFrame:
    """Lines of the closed sales orders created in the period, with the order's ``created_at``."""
    orders = t.sales_orders.where(
        period.contains(F.col("created_at")) & (F.col("status") == rules.closed_status) & F.col("operation_id").isin(*rules.sale_operations)
    )
    return t.sales_order_items.join(orders.select(*ORDER, "created_at"), ORDER)


def bought_together(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES, min_baskets: int = 5
) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` orders, with their lift.

    A pair cannot be in more orders than either product, so rarer products are dropped before pairs are
    built. Pairs are built within one order each and counted map-side: a product that is in a tenth of all
    orders adds to many counts, but never gathers its orders in one task.
    """
    t = as_tables(spark, source)
    lines = sold_lines(t, period, rules).where(F.col("quantity") > 0).select(*ORDER, "product_id")
    baskets = lines.join(t.products.select("product_id"), "product_id", "left_semi").distinct()
    total = baskets.select(*ORDER).distinct().agg(F.count(F.lit(1)).alias("n"))
    common = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)

    kept = baskets.join(common, "product_id").groupBy(*ORDER).agg(F.array_sort(F.collect_list(F.struct("product_id", "n"))).alias("items"))
    first = kept.where(F.size("items") > 1).select("items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    counted = pairs.groupBy(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), F.col("a.n").alias("baskets_a"), F.col("b.n").alias("baskets_b")
    ).agg(F.count(F.lit(1)).alias("baskets"))
    lift = F.col("baskets").cast("double") * total.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.where(F.col("baskets") >= min_baskets).select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def product_abc_xyz(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Revenue class (A, B, C) and demand class (X, Y, Z) of every product, beside the class keyed by hand.

    Revenue is ranked over all products, but no task sorts them all: see ``running_total_before``.
    """
    t = as_tables(spark, source)
    value = F.col("quantity") * F.coalesce("unit_price", F.lit(0))
    monthly = sold_lines(t, period, rules).groupBy("product_id", month_start("created_at").alias("month")).agg(
        F.sum(value).alias("revenue"), F.sum("quantity").cast("decimal(18,2)").alias("sold")
    )
    sales = monthly.groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("sold").cast("double").alias("sold"), F.sum(F.col("sold") * F.col("sold")).cast("double").alias("squares")
    )
    products = t.products.select("product_id", "abc_class").join(sales, "product_id", "left")
    products = products.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)"))

    earning = running_total_before(products.where("revenue > 0").select("product_id", "revenue"), "revenue", "product_id")
    total = products.where("revenue > 0").agg(F.sum("revenue").alias("total"))
    reached = 100 * F.col("before") / total.scalar()
    ranked = earning.select("product_id", F.when(reached < ABC_LIMITS_PCT[0], "A").when(reached < ABC_LIMITS_PCT[1], "B").otherwise("C").alias("abc"))

    # standard deviation over mean of n months is sqrt(n * sum of squares - square of sum) / sum
    months = len(period.months())
    spread = F.sqrt(F.greatest(months * F.col("squares") - F.col("sold") * F.col("sold"), F.lit(0.0)))
    variation = F.when(F.col("sold") > 0, spread / F.col("sold"))
    rows = products.join(ranked, "product_id", "left").withColumn("variation", variation)
    return rows.select(
        "product_id",
        "revenue",
        F.coalesce("abc", F.lit("C")).alias("abc"),
        "variation",
        F.when(F.col("variation") <= XYZ_LIMITS[0], "X").when(F.col("variation") <= XYZ_LIMITS[1], "Y").otherwise("Z").alias("xyz"),
        F.when(is_blank("abc_class"), "SEM_CURVA").otherwise(F.trim("abc_class")).alias("keyed_class"),
    )


def stocking_candidates(
    spark: SparkSession, source: str | Tables, period: Period = DEFAULT_PERIOD, rules: Rules = DEFAULT_RULES, min_months: int = 3
) -> DataFrame:
    """Products that a store bought in for single orders in at least ``min_months`` months, beside its orders served from the shelf."""
    t = as_tables(spark, source)
    orders = t.sales_orders.where(period.contains(F.col("created_at")) & (F.col("status") == rules.closed_status))
    lines = t.purchase_order_lines.select("order_id", F.col("order_store_id").alias("store_id"), "product_id", "quantity")
    # one row per order and product first, so that a product on very many lines is reduced before it is shuffled
    bought = lines.groupBy(*ORDER, "product_id").agg(F.sum("quantity").alias("quantity")).join(orders.select(*ORDER, "created_at"), ORDER)
    monthly = bought.groupBy("store_id", "product_id", month_start("created_at").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("quantity")
    )
    often = monthly.groupBy("store_id", "product_id").agg(
        F.sum("orders").alias("tied_orders"), F.count(F.lit(1)).alias("tied_months"), F.sum("quantity").cast("decimal(18,2)").alias("tied_quantity")
    )
    often = often.where(F.col("tied_months") >= min_months).join(t.products.select("product_id", "available"), "product_id")

    from_stock = [o for o in rules.sale_operations if o != rules.future_sale_operation]
    untied = orders.where(F.col("operation_id").isin(from_stock)).select(*ORDER).join(lines.select(*ORDER), ORDER, "left_anti")
    sold = t.sales_order_items.select(*ORDER, "product_id").join(often.select("store_id", "product_id"), ["store_id", "product_id"], "left_semi")
    shelf = sold.join(untied, ORDER, "left_semi").distinct().groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("shelf_orders"))
    return often.join(shelf, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "tied_orders", "tied_months", "tied_quantity", F.coalesce("shelf_orders", F.lit(0)).cast("bigint").alias("shelf_orders"), "available"
    )
