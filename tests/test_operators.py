"""The reusable DataFrame operators on rows built here: cleansing, conforming, joins, CSV files.

Names and keys below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.operators import cleanse as O
from goldleaf.operators.conform import conform
from goldleaf.operators.joins import enrich_lookup, integrate_sources, resolve_keys
from goldleaf.operators import checks, joins
from goldleaf.schemas import COUNTRY_ALIASES, MARITAL_STATUS


def test_cleansing_operators(spark):
    df = spark.createDataFrame([(1, " a ", " s", "AB-CD-X1", None, "us", "NASK1", "K-1", dt.date(2030, 1, 1)),
                                (None, "b", "M", "AB", 5, "Peru ", "K2", "K2", dt.date(2000, 1, 1))],
                               "id int, name string, ms string, pk string, cost int, c string, cid string, lid string, bd date")
    out = O.drop_null_keys(df, ["id"])
    out = O.trim_text(out, ["name"])
    out = O.decode_codes(out, "ms", MARITAL_STATUS)
    out = O.split_key(out, "pk")
    out = O.fill_missing(out, {"cost": 0})
    out = O.standardize_values(out, "c", COUNTRY_ALIASES)
    out = O.strip_prefix(out, "cid", "NAS")
    out = O.remove_separators(out, "lid")
    out = O.null_future_dates(out, "bd", dt.date(2025, 1, 1))
    r = out.first()
    assert (r.name, r.ms, r.cat_id, r.pk, r.cost, r.c, r.cid, r.lid, r.bd) == (
        "a", "Single", "AB_CD", "X1", 0, "United States", "K1", "K1", None)


def test_repair_measures_reads_raw_row(spark):
    df = spark.createDataFrame([(30, 2, -10), (-25, 2, None)], "s int, q int, p int")
    assert [tuple(r) for r in O.repair_measures(df, "s", "q", "p").collect()] == [(20, 2, 15), (None, 2, -12)]


def test_conform_sets_rows_aside(spark):
    df = spark.createDataFrame([("1", "ok"), ("x", "ok"), ("2", "y" * 51), (None, None)], "id string, t string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType())])
    good, bad = conform(df, schema)
    assert sorted((tuple(r) for r in good.collect()), key=str) == sorted([(1, "ok"), (None, None)], key=str)
    assert sorted(r.reason for r in bad.collect()) == ["bad_type", "too_long"]


def test_joins(spark):
    master = spark.createDataFrame([("K1",), ("k2 ",), ("K3",)], "key string")
    a = spark.createDataFrame([("K1", "x"), ("K2", "y"), ("K2", "z")], "ak string, av string")
    b = spark.createDataFrame([("K3", 1)], "bk string, bv int")
    out = integrate_sources(master, "key", [(a, "ak"), (b, "bk")])
    assert out.count() == 4 and out.columns == ["key", "av", "bv"]
    lookup = enrich_lookup(master, b, "key", "bk")
    assert lookup.filter(F.col("bv") == 1).count() == 1
    dim = spark.createDataFrame([(10, "k1"), (20, "K2")], "sk bigint, nk string")
    fact = spark.createDataFrame([("K1 ",), ("K9",)], "p string")
    resolved = resolve_keys(fact, [(dim, "nk", "sk", "p", 2)])
    assert sorted((r.p, r.sk) for r in resolved.collect()) == [("K1 ", 10), ("K9", None)]


def test_hot_keys_of_a_large_dimension_are_not_exchanged(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    fact = spark.range(400).select("id", F.when(F.col("id") % 4 == 0, F.lit(7)).when(F.col("id") % 4 == 1, None).otherwise(F.col("id")).alias("k"))
    dim = spark.createDataFrame([*((i, f"n{i}") for i in range(300)), (7, "again")], "key long, name string")
    want = fact.join(dim, F.col("k") == F.col("key"), "left")
    got = joins.left_join_dimension(fact, dim, F.col("k"), "key", size=1 << 40)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and "IN (7)" in plan.replace("= 7", "IN (7)")


def test_equal_rows_are_dealt_to_small_tasks_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(checks, "COMPARED_ROWS", 2)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, None)], "k int, v string")
    found = checks.duplicate_rows(rows, "t")
    assert [tuple(r) for r in found.collect()] == [("t", 2, 3)]
    assert "RepartitionByExpression [k" in found._jdf.queryExecution().optimizedPlan().toString()


def test_joined_rows_are_dealt_to_tasks_of_a_given_size(spark):
    fact = spark.range(100).select((F.col("id") % 30).alias("k"))
    dim = spark.range(20).select(F.col("id").alias("key"), (F.col("id") * 2).alias("v"))
    got = joins.left_join_dimension(fact, dim, F.col("k"), "key", size=1 << 40, task_rows=10)
    assert sorted(map(str, got.collect())) == sorted(map(str, fact.join(dim, F.col("k") == F.col("key"), "left").collect()))
    assert "RepartitionByExpression [k" in got._jdf.queryExecution().optimizedPlan().toString()
