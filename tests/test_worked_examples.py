"""Results worked out by hand on a few rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from goldleaf.operators import checks
from goldleaf.plans import analytics as A
from goldleaf.plans import feeds, warehouse
from goldleaf.plans.gold import Dimension, fact_sales
from goldleaf.plans.star import Star
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import read_table

D = dt.date


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "order_number string, product_key bigint, customer_key bigint, sales_date date, sales_amount int, quantity int, price int")


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_cohorts_skip_unknown_customers_and_dates(spark):
    fact = _fact(spark, [
        ("A", 1, 1, D(2024, 1, 5), 10, 1, 10), ("B", 1, 1, D(2024, 1, 9), 10, 1, 10), ("C", 1, 1, D(2025, 2, 1), 10, 1, 10),
        ("D", 1, 2, D(2024, 1, 31), 10, 1, 10), ("E", 1, 3, D(2024, 2, 1), 10, 1, 10),
        ("F", 1, None, D(2024, 1, 1), 10, 1, 10), ("G", 1, 2, None, 10, 1, 10)])
    assert _set(A.customer_cohorts(fact)) == {
        (D(2024, 1, 1), 0, 2, 2), (D(2024, 1, 1), 13, 1, 2), (D(2024, 2, 1), 0, 1, 1)}


def test_previous_year_is_the_calendar_year_before(spark):
    fact = _fact(spark, [("A", 1, 1, D(2020, 1, 1), 10, 1, 10), ("B", 1, 1, D(2021, 1, 1), 40, 1, 40),
                         ("C", 1, 1, D(2023, 1, 1), 40, 1, 40), ("D", None, 1, D(2021, 1, 1), 99, 1, 99)])
    products = Dimension(spark.createDataFrame([(1, "P", "Bike")], "product_key bigint, product_number string, product_name string"), 1)
    got = {r.order_year: (r.current_sales, r.avg_sales, r.avg_change, r.py_sales, r.py_change)
           for r in A.yoy_performance(fact, products).collect()}
    assert got == {2020: (10, 30.0, "Below Avg", None, None), 2021: (40, 30.0, "Above Avg", 10, "Increase"),
                   2023: (40, 30.0, "Above Avg", None, None)}


def test_frequent_products_by_share_of_all_lines(spark):
    sales = spark.createDataFrame([("A",)] * 6 + [("B",)] * 3 + [(None,)], "sls_prd_key string")
    assert _set(A.approx_top_products(sales, min_share=0.3)) == {("A", 6), ("B", 3)}


def test_checks_return_the_planted_defects(spark):
    rows = spark.createDataFrame(
        [(1, 10, 2, 5), (1, 11, 2, 5), (2, None, 1, 5), (None, 0, 1, 0), (3, 11, 2, 5)], "id int, a int, q int, p int")
    assert _set(checks.check_primary_key(rows, "id")) == {(1, 2), (None, 1)}
    assert _set(checks.check_unique(rows, F.col("id"))) == {(1, 2)}
    assert _set(checks.check_measures(rows, "a", "q", "p")) == {(11, 2, 5), (None, 1, 5), (0, 1, 0)}
    assert _set(checks.check_non_negative(rows, "a").select("id")) == {(2,)}


def test_customer_history_ranges(spark, scratch):
    def delivery(name, day, lines):
        return [(name, dt.datetime(2025, 1, day), i + 1, text) for i, text in enumerate(["header", *lines])]

    feed = spark.createDataFrame(
        delivery("cust_info_1.csv", 1, ["7,K7, Ann ,Lee,S,F,2024-01-01", "7,K7,Ann,Ray,M,F,2024-03-01", ",K0,No,Id,S,M,2024-01-01",
                                        "x,K1,Bad,Id,S,M,2024-01-01"])
        + delivery("cust_info_1.csv", 5, ["9,K9,Again,Sent,S,M,2024-01-01"])
        + delivery("cust_info_2.csv", 2, ["7,K7,Ann,May,M,F,2024-03-01", "7,K7,Ann,Old,M,F,"]),
        "file_name string, received_at timestamp_ntz, line_no bigint, line string")
    store = TableStore(spark, scratch)
    got = {(r.cst_lastname, r.valid_from, r.valid_to, r.is_current) for r in warehouse.customer_history(spark, feed, store).collect()}
    assert got == {("Old", None, None, False), ("Lee", D(2024, 1, 1), D(2024, 2, 29), False),
                   ("Ray", D(2024, 3, 1), D(2024, 2, 29), False), ("May", D(2024, 3, 1), None, True)}
    assert [(r.line_no, r.reason) for r in store.read("customer_history_rejects").collect()] == [(5, "bad_type")]


def test_stored_reports_share_the_snapshot_keys(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    warehouse.snapshot_gold(spark, Star(spark, f"{data_root}/odd"), store)
    first = _set(warehouse.stored_gold_reports(spark, store))
    later = TableStore(spark, scratch)
    products = later.read("gold_dim_products").select("product_key", "product_number")
    report = later.read("report_report_products").select("product_key", "product_number")
    assert len(first) == 8 and report.count() and report.exceptAll(products).count() == 0
    assert _set(warehouse.stored_gold_reports(spark, later)) == first


def test_fact_grows_by_later_files_once(spark, data_root, scratch):
    path = f"{data_root}/odd"
    later = read_table(spark, path, "later_feed_lines")
    star = Star(spark, path)
    new = feeds.sales_stream_rows(later)
    sales = star.silver("silver_sales")
    want = fact_sales(sales.select(*[c for c in new.columns if c in sales.columns]).unionByName(new.drop("file_name", "line_no")),
                      star.dim_products, star.dim_customers)
    store = TableStore(spark, scratch)
    warehouse.snapshot_gold(spark, star, store)
    names = sorted(r.file_name for r in later.select("file_name").distinct().collect())
    warehouse.incremental_fact_sales(spark, later.filter(F.col("file_name").isin(names[:len(names) // 2])), store)
    warehouse.incremental_fact_sales(spark, later, store)
    got = warehouse.incremental_fact_sales(spark, later, TableStore(spark, scratch))
    assert new.count() > 0 and got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and got.columns == want.columns


def test_late_lines_against_files_of_the_same_and_earlier_days(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    arrivals = spark.createDataFrame([("a", at(1, 8)), ("b", at(1, 9)), ("c", at(1, 9)), ("d", at(3, 7))], "file_name string, received_at timestamp_ntz")
    rows = spark.createDataFrame([("a", D(2024, 4, 20)), ("b", D(2024, 4, 18)), ("b", D(2024, 4, 25)), ("c", D(2024, 4, 24)),
                                  ("d", D(2024, 4, 24)), ("d", D(2024, 4, 1)), ("d", None)], "file_name string, sls_order_dt date")
    got = {r.file_name: (r.lines, r.late_lines, r.max_lateness_days) for r in feeds.late_line_profile(rows, arrivals).collect()}
    assert got == {"a": (1, 0, None), "b": (2, 1, 2), "c": (1, 0, None), "d": (3, 2, 24)}
