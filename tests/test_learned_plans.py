"""Groups, forecasts and recommendations learned from sales: their quality on the sample tables, checked in pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans.customer_groups import MEASURES, buying_habits, customer_groups
from goldleaf.plans.demand import demand_forecast
from goldleaf.plans.recommendations import recommend_products
from goldleaf.plans.star import Star

CUTOFF, END = dt.date(2024, 7, 1), dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Star(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def sales(star) -> pd.DataFrame:
    df = star.silver("silver_sales").select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity").toPandas()
    df["product"] = df.sls_prd_key.str.rstrip(" ").str.upper()
    return df


def test_customer_groups_are_compact_and_repeatable(star, sales):
    silver = star.silver("silver_sales"), star.silver("silver_customers")
    got = customer_groups(*silver).toPandas().sort_values("customer_id", ignore_index=True)
    pd.testing.assert_frame_equal(got, customer_groups(*silver).toPandas().sort_values("customer_id", ignore_index=True))
    own = sales[sales.sls_cust_id.isin(silver[1].select("cst_id").toPandas().cst_id)].groupby("sls_cust_id")
    assert got.customer_id.tolist() == sorted(own.groups)
    assert got.orders.tolist() == own.sls_ord_num.nunique().tolist() and got.spending.tolist() == own.sls_sales.sum().tolist()
    points = np.log1p(got[list(MEASURES)].astype(float).clip(lower=0))
    points = ((points - points.mean()) / points.std()).fillna(0).to_numpy()
    groups = got.customer_group.to_numpy()
    assert sorted(set(groups)) == [1, 2, 3, 4]
    assert got.groupby("customer_group").spending.mean().is_monotonic_decreasing
    means = np.array([points[groups == g].mean(axis=0) for g in (1, 2, 3, 4)])
    distance = ((points[:, None] - means) ** 2).sum(axis=2)
    assert np.mean(distance.argmin(axis=1) + 1 != groups) <= 0.01
    assert distance[np.arange(len(points)), groups - 1].sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_demand_forecast_beats_last_year_and_knows_no_later_sale(star, sales):
    silver = star.silver("silver_sales")
    got = demand_forecast(silver).toPandas()
    dated = sales.dropna(subset=["product", "sls_order_dt"])
    early = set(dated[dated.sls_order_dt < CUTOFF]["product"])
    assert set(zip(got.product_number, got.sales_month)) == {(p, dt.date(2024, m, 1)) for p in early for m in range(7, 13)}
    assert len(got) == 6 * len(early) and got.expected_quantity.min() >= 0
    sold = dated.groupby(["product", dated.sls_order_dt.map(lambda d: d.replace(day=1))]).sls_quantity.sum().to_dict()
    assert all(a == sold.get((p, m), 0) for p, m, a in zip(got.product_number, got.sales_month, got.actual_quantity))
    naive = [sold.get((p, m.replace(year=2023)), 0) for p, m in zip(got.product_number, got.sales_month)]
    assert (got.actual_quantity - got.expected_quantity).abs().sum() <= 0.9 * (got.actual_quantity - naive).abs().sum()
    assert abs(got.expected_quantity.sum() / got.actual_quantity.sum() - 1) <= 0.15
    without = demand_forecast(silver.filter(F.col("sls_order_dt") < F.lit(CUTOFF))).toPandas()
    both = got.merge(without, on=["product_number", "sales_month"])
    assert len(both) == len(got) and np.allclose(both.expected_quantity_x, both.expected_quantity_y)


def test_recommendations_are_new_to_the_customer_and_often_bought(star, sales):
    products = star.silver("silver_products")
    got = recommend_products(star.silver("silver_sales"), star.silver("silver_customers"), products).toPandas()
    dated = sales.dropna(subset=["product", "sls_order_dt", "sls_cust_id"])
    known = set(star.silver("silver_customers").select("cst_id").toPandas().cst_id)
    early, late = dated[dated.sls_order_dt < CUTOFF], dated[(dated.sls_order_dt >= CUTOFF) & (dated.sls_order_dt < END)]
    before = early[early.sls_cust_id.isin(known)].groupby("sls_cust_id")["product"].agg(set).to_dict()
    later = late.groupby("sls_cust_id")["product"].agg(set).to_dict()
    current = {p.rstrip(" ").upper() for p in products.filter("prd_end_dt is null").toPandas().prd_key.dropna()}
    buyers = early.groupby("product").sls_cust_id.nunique()
    popular = sorted(current & set(buyers.index), key=lambda p: (-buyers[p], p))
    baseline = 0
    lists = {c: rows for c, rows in got.sort_values("recommendation_rank").groupby("customer_id")}
    assert set(lists) == {c for c, bought in before.items() if set(popular) - bought}
    for customer, rows in lists.items():
        new = [p for p in popular if p not in before[customer]]
        assert rows.recommendation_rank.tolist() == list(range(1, min(10, len(new)) + 1))
        assert set(rows.product_number) <= set(new) and rows.product_number.is_unique
        assert rows.bought_later.tolist() == [p in later.get(customer, ()) for p in rows.product_number]
        baseline += len(set(new[:10]) & later.get(customer, set()))
    assert got.bought_later.sum() >= 0.8 * baseline > 0


@pytest.mark.parametrize("job", ["customer_groups", "demand_forecast", "recommend_products"])
def test_odd_rows_and_empty_tables(spark, data_root, job):
    source = f"{data_root}/odd"
    keys = {"customer_groups": ["customer_id"], "demand_forecast": ["product_number", "sales_month"],
            "recommend_products": ["customer_id", "recommendation_rank"]}[job]
    got = getattr(jobs, job)(spark, source).toPandas()
    assert len(got) and not got.duplicated(keys).any() and got.drop(columns="recency_days", errors="ignore").notna().all(axis=None)
    empty = {name: Star(spark, source).silver(f"silver_{name}").limit(0) for name in ("sales", "customers", "products")}
    call = {"customer_groups": lambda: customer_groups(empty["sales"], empty["customers"]),
            "demand_forecast": lambda: demand_forecast(empty["sales"]),
            "recommend_products": lambda: recommend_products(empty["sales"], empty["customers"], empty["products"])}[job]
    assert call().count() == 0


def test_candidates_are_not_dealt_out_by_place(star):
    """All customers share the first places, so a few tasks would get all candidates."""
    got = recommend_products(star.silver("silver_sales"), star.silver("silver_customers"), star.silver("silver_products"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(place" not in plan and "hashpartitioning(category" not in plan


def test_sales_are_summed_up_before_the_customer_join(spark):
    sales = spark.createDataFrame([("a", 1, dt.date(2024, 8, 1), 5)], "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales long")
    customers = spark.createDataFrame([(1,)], "cst_id long")
    plan = buying_habits(sales, customers, dt.date(2025, 1, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [sls_cust_id")
