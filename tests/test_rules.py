"""Edge cases of the cleansing rules, the deduplication and the validity ranges, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf.functions import cleanse as C
from goldleaf.plans import silver as S
from goldleaf.schemas import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS


def _one(spark, expr, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_decode_codes(spark):
    got = _one(spark, C.decode_code("v", MARITAL_STATUS), [" s", "M ", "X", "", None], "v string")
    assert got == ["Single", "Married", "n/a", "n/a", "n/a"]
    assert _one(spark, C.decode_code("v", ERP_GENDER), [" male ", "FEMALE", "f"], "v string") == ["Male", "Female", "Female"]
    assert _one(spark, C.decode_code("v", CRM_GENDER), ["male", "F"], "v string") == ["n/a", "Female"]


def test_standardize_country(spark):
    got = _one(spark, C.standardize_value("v", COUNTRY_ALIASES),
               ["USA", "us", " DE ", "", " ", None, " Peru ", "Côte  d'Ivoire"], "v string")
    assert got == ["United States", "United States", "Germany", "n/a", "n/a", "n/a", "Peru", "Côte  d'Ivoire"]


def test_split_product_key(spark):
    df = spark.createDataFrame([("AB-CD-EF-123",), ("AB",), (None,)], "k string")
    rows = df.select(C.category_of_key("k"), C.product_of_key("k")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "EF-123"), ("AB", ""), (None, None)]


@pytest.mark.parametrize("value, expected", [
    (20240229, dt.date(2024, 2, 29)), (20230229, None), (20230230, None), (19991301, None), (0, None),
    (1234, None), (-1234567, None), (123456789, None), (None, None), (20230431, None), (20000229, dt.date(2000, 2, 29)),
])
def test_int_dates(spark, value, expected):
    assert _one(spark, C.int_to_date("v"), [value], "v int") == [expected]


# (sales in, quantity, price in) -> (sales out, price out): the repairs read the raw row.
MEASURES = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)), ((20, 2, None), (20, 10)), ((20, 2, -10), (20, 10)), ((25, 2, None), (25, 12)),
    ((30, 2, -10), (20, 15)), ((20, 2, 0), (0, 10)), ((None, 2, -10), (20, None)), ((None, 2, None), (None, None)),
    ((-25, 2, None), (None, -12)), ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)), ((20, None, 10), (20, 10)),
]


def test_measure_repair_truth_table(spark):
    df = spark.createDataFrame([m[0] for m in MEASURES], "s int, q int, p int")
    got = [tuple(r) for r in df.select(C.repaired_amount("s", "q", "p"), C.derived_price("s", "q", "p")).collect()]
    assert got == [m[1] for m in MEASURES]


def test_strip_prefix_and_separators(spark):
    assert _one(spark, C.strip_prefix("v", "NAS"), ["NASCU01", "nasCU02", "CUNAS01", None], "v string") == [
        "CU01", "CU02", "CUNAS01", None]
    assert _one(spark, C.remove_separators("v"), ["CU-0-1"], "v string") == ["CU01"]


def test_future_birthdates(spark):
    as_of = dt.date(2025, 1, 1)
    got = _one(spark, C.null_after("v", as_of), [as_of, dt.date(2025, 1, 2), dt.date(1890, 1, 1)], "v date")
    assert got == [as_of, None, dt.date(1890, 1, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_month_gap_and_age(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(1990, 1, 2))], "a date, b date, c date")
    row = df.select(C.month_gap("b", "a"), C.completed_years("c", dt.date(2025, 1, 1)),
                    C.age_group(C.completed_years("c", dt.date(2025, 1, 1)))).first()
    assert tuple(row) == (1, 34, "30-39")


def test_latest_customer_row(spark):
    rows = [
        (1, "K1", "old", "x", "S", "M", dt.date(2020, 1, 1)),
        (1, "K1", "new", "x", "S", "M", dt.date(2021, 1, 1)),
        (1, "K1", "none", "x", "S", "M", None),
        (None, "K9", "dropped", "x", "S", "M", dt.date(2021, 1, 1)),
        (2, "K2", "b", "y", "M", "F", dt.date(2021, 1, 1)),
        (2, "K2", "a", "y", "M", "F", dt.date(2021, 1, 1)),
        (3, "K3", " pad ", " last ", " s", "f ", None),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r.cst_id: r for r in S.silver_customers(df).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].cst_firstname == "new"
    assert out[2].cst_firstname == "a"
    assert (out[3].cst_firstname, out[3].cst_lastname, out[3].cst_marital_status, out[3].cst_gndr) == (
        "pad", "last", "Single", "Female")


def test_product_validity_rebuilt(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-P1", "p", 10, "M", ts(2020, 7, 1), ts(2019, 1, 1)),
        (2, "ab-cd-p1 ", "p", None, "r", ts(2021, 7, 1), None),
        (3, "AB-CD-P2", "q", 5, None, ts(2020, 7, 1), None),
        (4, "AB-CD-P2", "q", 5, None, ts(2020, 7, 1), None),
    ]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                     "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = {r.prd_id: r for r in S.silver_products(df).collect()}
    assert out[1].prd_end_dt == dt.date(2021, 6, 30)
    assert out[2].prd_end_dt is None and out[2].prd_cost == 0 and out[2].prd_line == "Road"
    assert out[1].cat_id == "AB_CD" and out[1].prd_key == "P1"
    # Two versions with the same start: the first ends before it begins, the last stays open.
    assert sorted([out[3].prd_end_dt, out[4].prd_end_dt], key=lambda d: d is None) == [dt.date(2020, 6, 30), None]
