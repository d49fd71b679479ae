"""Products bought together and the chance of another purchase, on rows made up for these tests and on a sample."""

from __future__ import annotations

import datetime as dt

import pytest

from goldleaf import jobs
from goldleaf.plans import purchases
from goldleaf.sources.store import TableStore

D = dt.date
SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int"


def test_products_bought_together(spark):
    lines = [("1", "A"), ("1", "b "), ("1", "A"), ("2", "a"), ("2", "B"), ("2", "C"), ("3", "C"), ("4", "old"), (None, "A"), ("5", None)]
    sales = spark.createDataFrame([(o, p, 1, None, 1) for o, p in lines], SALES)
    products = spark.createDataFrame(
        [("A", None), ("B", None), ("B", None), ("C", None), ("old", D(2020, 1, 1))], "prd_key string, prd_end_dt date")
    got = {tuple(r) for r in purchases.product_affinity(sales, products).collect()}
    assert got == {("A", "B", 2, 2, 2, 1.0, 1.0, 1.5), ("A", "C", 1, 2, 2, 0.5, 0.5, 0.75), ("B", "C", 1, 2, 2, 0.5, 0.5, 0.75)}


def test_chance_without_history_is_one_half(spark):
    sales = spark.createDataFrame([("1", "A", 7, D(2024, 6, 1), 5), ("2", "A", 7, D(2024, 8, 1), None), ("3", "A", 9, D(2024, 8, 1), 5),
                                   ("4", "A", 7, None, 5), ("5", "A", None, D(2024, 1, 1), 5)], SALES)
    customers = spark.createDataFrame([(7,), (8,), (9,)], "cst_id bigint")
    assert [tuple(r) for r in purchases.purchase_propensity(sales, customers).collect()] == [(7, True, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_buyers_rank_above_others(spark, data_root, scale, scratch):
    TableStore(spark, scratch).write("t", spark.range(3))  # a table write leaves an observation in the session
    rows = jobs.purchase_propensity(spark, f"{data_root}/{scale}").toPandas()
    assert rows.customer_id.is_unique and rows.purchase_probability.between(0, 1).all()
    rank = rows.purchase_probability.rank()
    buyers, others = int(rows.bought.sum()), int((~rows.bought).sum())
    auc = (rank[rows.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * others)
    assert auc >= 0.7
    assert abs(rows.purchase_probability.mean() - rows.bought.mean()) < 0.05


def test_sales_are_summed_up_before_the_customer_join(spark):
    sales = spark.createDataFrame([("a", 1, dt.date(2024, 8, 1), 5)], "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales long")
    customers = spark.createDataFrame([(1,)], "cst_id long")
    plan = purchases.purchase_propensity(sales, customers)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [sls_cust_id")
