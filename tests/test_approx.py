"""Approximate analytics stay within their stated error against exact answers computed here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import analytics as A
from goldleaf.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Star(spark, f"{data_root}/sf0.01")


def test_monthly_customers_within_five_percent(star):
    fact = star.fact_sales
    exact = {r[0]: r[1] for r in A.sales_over_time(fact).select("sales_month", "total_customers").collect()}
    approx = {r[0]: r[1] for r in A.approx_monthly_customers(fact).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_error(star):
    fact = star.fact_sales
    out = A.approx_amount_quantiles(fact, star.dim_products).collect()
    prod = star.dim_products.df.select(F.col("product_key").alias("pk"), "category")
    amounts = fact.join(prod, fact.product_key == prod.pk, "left").filter(F.col("sales_amount").isNotNull())
    by_cat: dict = {}
    for r in amounts.select("category", "sales_amount").collect():
        by_cat.setdefault(r.category, []).append(r.sales_amount)
    assert {r.category for r in out} == set(by_cat)
    for r in out:
        values = by_cat[r.category]
        n = len(values)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in values
            assert sum(v <= q for v in values) >= (p - 0.01) * n
            assert sum(v < q for v in values) <= (p + 0.01) * n


def test_top_products_cover_the_heavy_hitters(star):
    sales = star.silver("silver_sales")
    rows = sales.select(F.upper(F.rtrim("sls_prd_key")).alias("k")).collect()
    n = len(rows)
    counts: dict = {}
    for r in rows:
        counts[r.k] = counts.get(r.k, 0) + 1
    out = {r.product_number: r.est_lines for r in A.approx_top_products(sales).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in out
        if c < 0.005 * n:
            assert key not in out
    for key, est in out.items():
        assert abs(est - counts[key]) <= 0.005 * n
