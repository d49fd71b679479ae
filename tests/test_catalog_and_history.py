"""Lasting gold views, the growing product history and customers per period, on sample tables and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans import active_customers as AC, warehouse as W
from goldleaf.plans.product_history import update_product_history
from goldleaf.schemas import BRONZE_TABLES, GOLD_DESCRIPTIONS
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import read_table

D = dt.date


def test_other_sessions_find_the_views_and_see_new_loads(spark, data_root, scratch):
    bronze = {t: read_table(spark, f"{data_root}/odd", t) for t in BRONZE_TABLES}
    store = TableStore(spark, scratch)
    W.load_silver(spark, bronze, store, publish=False)
    told = W.publish_catalog(spark, store).collect()
    assert [(r.view_name, r.column_name) for r in told] == [(v, c) for v, (_, cs) in GOLD_DESCRIPTIONS.items() for c in cs]
    assert all(r.description.strip() for r in told)
    other = spark.newSession()
    for view, df in {"dim_customers": jobs.dim_customers, "fact_sales": jobs.fact_sales}.items():
        want = df(spark, f"{data_root}/odd")
        got = other.table(f"gold.{view}")
        assert got.dtypes == want.dtypes and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    rows = other.table("gold.fact_sales").count()
    assert {r.row_count for r in told if r.view_name == "fact_sales"} == {rows}
    half = bronze["crm_sales_details"].filter("sls_quantity = 1")
    W.load_silver(spark, {**bronze, "crm_sales_details": half}, store)
    assert 0 < other.table("gold.fact_sales").count() < rows
    spark.sql("DROP DATABASE gold CASCADE")


def test_history_in_deliveries_equals_one_rebuild(spark, data_root, scratch):
    source = f"{data_root}/odd"
    products, categories = read_table(spark, source, "crm_prd_info"), read_table(spark, source, "erp_px_cat_g1v2")
    store = TableStore(spark, scratch)
    part = F.pmod(F.coalesce("prd_id", F.lit(0)), F.lit(3))
    keys = {}
    for n in range(3):
        history = update_product_history(spark, products.filter(part == n), categories, store)
        rows = history.collect()
        assert sorted(r.version_key for r in rows) == list(range(1, len(rows) + 1))
        now = {r.version_key: (r.product_id, r.product_number, r.valid_from) for r in rows}
        assert keys.items() <= now.items()
        keys = now
    want = jobs.dim_products_history(spark, source)
    got = history.drop("version_key")
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    before = store.current("product_history")
    update_product_history(spark, products.filter(part == 1), categories, store)
    assert store.current("product_history") == before


def test_customers_per_period(spark):
    sales = [(D(2024, 1, 5), 1, 10), (D(2024, 1, 6), 1, 10), (D(2024, 2, 1), 2, 10), (D(2024, 2, 1), 1, None), (D(2024, 2, 1), 1, 9),
             (D(2025, 1, 31), 3, 10), (None, 4, 10), (D(2024, 3, 1), None, 10), (D(2024, 1, 9), 7, 11)]
    fact = spark.createDataFrame(sales, "sales_date date, customer_key long, product_key long")
    products = spark.createDataFrame([(10, "A"), (11, "B")], "product_key long, category string")
    got = {tuple(r) for r in AC.customers_per_period(AC.monthly_customers(fact, products)).collect()}
    q1, year = D(2024, 3, 1), D(2024, 12, 1)
    jan, feb, later = D(2024, 1, 1), D(2024, 2, 1), D(2025, 1, 1)
    assert got == {
        ("month", jan, "A", 1), ("month", feb, "A", 1), ("month", feb, None, 1), ("month", jan, "B", 1), ("month", later, "A", 1),
        ("quarter", q1, "A", 2), ("quarter", q1, None, 1), ("quarter", q1, "B", 1), ("quarter", D(2025, 3, 1), "A", 1),
        ("year", year, "A", 2), ("year", year, None, 1), ("year", year, "B", 1), ("year", D(2025, 12, 1), "A", 1),
        ("last_12_months", jan, "A", 1), ("last_12_months", jan, "B", 1), ("last_12_months", feb, "A", 2), ("last_12_months", feb, "B", 1),
        ("last_12_months", feb, None, 1), ("last_12_months", later, "A", 2), ("last_12_months", later, None, 1)}


def test_summaries_follow_the_stored_sales(spark, data_root, scratch):
    source = f"{data_root}/odd"
    store = TableStore(spark, scratch)
    W.snapshot_gold(spark, jobs.Star(spark, source), store)
    first = AC.update_summaries(spark, store)
    star = W.snapshot_star(spark, store)
    exact = star.fact_sales.filter("sales_date is not null").agg(F.count_distinct("customer_key")).first()[0]
    assert first.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] == pytest.approx(exact, rel=0.05)
    files = store.parts(AC.SUMMARIES, store.current("gold_fact_sales")["path"])
    W.incremental_fact_sales(spark, read_table(spark, source, "later_feed_lines"), store)
    after = AC.update_summaries(spark, store)
    assert store.parts(AC.SUMMARIES, store.current("gold_fact_sales")["path"]) == files
    assert after.select(F.max("month")).first()[0] == D(2025, 1, 1) > first.select(F.max("month")).first()[0]
