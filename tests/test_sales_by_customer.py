"""Sales by what is known of their customers, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from goldleaf.plans import analytics
from goldleaf.plans.gold import Dimension, fact_sales

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
         "sls_sales int, sls_quantity int, sls_price int")
CUSTOMERS = "customer_key long, customer_id int, country string, birthdate date, gender string"


def _tables(spark, size=None):
    lines = [("1", 7, 2023, 5), ("1", 7, 2023, 6), ("2", 7, 2024, 1), ("2", 8, 2024, 2), (None, 8, 2024, 4), ("3", 9, 2024, 8), ("4", None, 2024, 3)]
    sales = spark.createDataFrame([(o, "P", c, dt.date(y, 1, 1), None, None, n, 1, n) for o, c, y, n in lines], SALES)
    customers = spark.createDataFrame([(1, 7, "France", dt.date(1990, 1, 1), "Male"), (2, 8, "France", None, "Male")], CUSTOMERS)
    products = spark.createDataFrame([(1, "P")], "product_key long, product_number string")
    return sales, Dimension(products, 1, size), Dimension(customers, 2, size)


def test_countries_come_with_the_sales(spark):
    sales, products, customers = _tables(spark, size=1 << 40)
    fact = fact_sales(sales, products, customers, ["country", "customer_id"], task_rows=2)
    rows = {tuple(r) for r in analytics.sales_by_country_year(fact, None).collect()}  # no dimension: customers aren't looked up again
    assert rows == {("France", 2023, 11, 1, 1), ("France", 2024, 7, 1, 2), (None, 2024, 11, 2, 0)}


def test_age_and_gender_come_with_the_sales(spark):
    sales, products, customers = _tables(spark, size=1 << 40)
    fact = fact_sales(sales, products, customers, ["customer_id", "birthdate", "gender"], task_rows=2)
    rows = {tuple(r) for r in analytics.sales_by_demographic(fact, None, dt.date(2025, 1, 1)).collect()}
    assert rows == {("30-39", "Male", 12, 1, 2), ("n/a", "Male", 6, 1, 1)}


def test_shares_sum_up_products_before_looking_up_their_categories(spark):
    fact = spark.createDataFrame([(1, 10), (1, 20), (2, 30), (None, 40)], "product_key long, sales_amount int")
    products = Dimension(spark.createDataFrame([(1, "Tents"), (2, "Tents")], "product_key long, category string"), 2)
    shares = analytics.part_to_whole(fact, products)
    assert {tuple(r) for r in shares.collect()} == {("Tents", 60, 60.0), (None, 40, 40.0)}
    plan = shares._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [product_key")
