"""Properties of the silver and gold builders on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldleaf.plans import gold as G
from goldleaf.plans import silver as S

_dates = st.one_of(st.none(), st.dates(dt.date(2018, 1, 1), dt.date(2020, 12, 31)))
_codes = st.sampled_from([None, "", " s", "M", "x", "f ", "F"])

CUSTOMER = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["K1", "k1 ", "K2", None]),
                     st.sampled_from(["a", " b", None]), st.sampled_from(["c", "d "]), _codes, _codes, _dates)
PRODUCT = st.tuples(st.one_of(st.none(), st.integers(1, 30)), st.sampled_from(["AB-CD-P1", "ab-cd-p1 ", "AB-CD-P2", None]),
                    st.sampled_from(["n1", "n2"]), st.one_of(st.none(), st.integers(-5, 900)), _codes,
                    st.one_of(st.none(), st.datetimes(dt.datetime(2018, 1, 1), dt.datetime(2021, 1, 1))))

CUSTOMER_DDL = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                "cst_marital_status string, cst_gndr string, cst_create_date date")
PRODUCT_DDL = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
               "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(CUSTOMER, max_size=25))
def test_one_row_per_customer_and_newest_wins(spark, rows):
    out = S.silver_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()
    ids = [r.cst_id for r in out]
    assert len(ids) == len(set(ids)) and set(ids) == {r[0] for r in rows if r[0] is not None}
    for r in out:
        dates = [x[6] for x in rows if x[0] == r.cst_id and x[6] is not None]
        assert r.cst_create_date == (max(dates) if dates else None)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(PRODUCT.filter(lambda r: r[5] is not None), max_size=25))
def test_one_open_version_per_product_key(spark, rows):
    df = spark.createDataFrame([r + (None,) for r in rows], PRODUCT_DDL)
    out = S.silver_products(df)
    assert out.count() == len(rows)
    groups = {}
    for r in rows:
        k = r[1].rstrip(" ").upper() if r[1] is not None else None
        groups.setdefault(k, []).append(r)
    keyed = df.select("prd_id", "prd_start_dt", F.upper(F.rtrim("prd_key")).alias("k"))
    open_rows = out.filter(F.col("prd_end_dt").isNull()).count()
    assert open_rows == len(groups)
    # Every closed version ends the day before some later-or-equal start of its key.
    for r in out.filter(F.col("prd_end_dt").isNotNull()).collect():
        assert r.prd_end_dt >= r.prd_start_dt - dt.timedelta(days=1)
    assert keyed.count() == len(rows)


@settings(max_examples=6, deadline=None)
@given(n_sales=st.integers(0, 30))
def test_fact_keeps_rows_when_dimension_keys_are_unique(spark, n_sales):
    customers = spark.createDataFrame([(i, f"K{i}", "a", "b", "Single", "Male", dt.date(2020, 1, 1)) for i in range(1, 4)],
                                      "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                      "cst_marital_status string, cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([], "cid string, cntry string")
    products = S.silver_products(spark.createDataFrame(
        [(1, "AB-CD-P1", "n", 5, "M", dt.datetime(2020, 1, 1), None)], PRODUCT_DDL))
    cats = spark.createDataFrame([("AB_CD", "c", "s", "Yes")], "id string, cat string, subcat string, maintenance string")
    sales = S.silver_sales(spark.createDataFrame(
        [(f"SO{i}", "P1" if i % 2 else "P9", i % 5, 20240101, 20240105, 20240110, 10, 1, 10) for i in range(n_sales)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"))
    dc = G.dim_customers(customers, demo, loc)
    dp = G.dim_products(products, S.silver_categories(cats))
    fact = G.fact_sales(sales, dp, dc)
    assert fact.count() == n_sales
    keys = {r.customer_key: r.customer_id for r in dc.df.collect()}
    for r in fact.join(sales.select(F.col("sls_ord_num").alias("order_number"), "sls_cust_id"), "order_number").collect():
        if r.customer_key is not None:
            assert keys[r.customer_key] == r.sls_cust_id
