"""Properties the reports promise, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_store_filtered_runs_union_to_the_all_store_run(spark, sf001):
    from depotlens.plans.costs import allocated_cost_detail
    from depotlens.plans.expenses import expense_detail

    every = allocated_cost_detail(spark, sf001).where(F.col("store_id").isNotNull())
    parts = None
    for s in range(1, 14):
        one = allocated_cost_detail(spark, sf001, stores=[s])
        parts = one if parts is None else parts.unionByName(one)
    assert every.exceptAll(parts).count() == 0 and parts.exceptAll(every).count() == 0
    whole = expense_detail(spark, sf001)
    split = expense_detail(spark, sf001, stores=[1, 2, 3]).unionByName(expense_detail(spark, sf001, stores=list(range(4, 14))))
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
