"""Load jobs: reloads change nothing, a stopped refresh resumes to the same result, views follow
new loads, and a snapshot is consistent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import quality as Q, warehouse as W
from goldleaf.plans.star import Star
from goldleaf.schemas import BRONZE_TABLES, SILVER_SOURCES
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _bronze(spark, path):
    return {t: read_table(spark, path, t) for t in BRONZE_TABLES}


def test_silver_reload_changes_nothing(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    store = TableStore(spark, scratch)
    first = W.load_silver(spark, _bronze(spark, path), store, publish=False)
    before = {t: _rows(store.read(t)) for t in SILVER_SOURCES}
    second = W.load_silver(spark, _bronze(spark, path), store, publish=False)
    assert _rows(first) == _rows(second)
    assert {t: _rows(store.read(t)) for t in SILVER_SOURCES} == before


def test_stopped_refresh_resumes(spark, data_root, scratch, monkeypatch):
    feed = read_table(spark, f"{data_root}/sf0.001", "feed_lines")
    whole = TableStore(spark, f"{scratch}/whole")
    expected = _rows(W.warehouse_refresh(spark, feed, whole, run_id="r"))
    expected_fact = _rows(spark.table("fact_sales"))

    resumed = TableStore(spark, f"{scratch}/resumed")
    real = W.write_audited
    calls = {"n": 0}

    def failing(store, audit, layer, table, df, run_id, partition_by=None, pending=None):
        if layer == "silver" and table == "silver_sales" and calls["n"] == 0:
            calls["n"] += 1
            df = df.select(*[(F.lit(1) / F.lit(0)).cast("int").alias(c) if c == "sls_sales" else F.col(c)
                             for c in df.columns])
        return real(store, audit, layer, table, df, run_id, partition_by, pending)

    monkeypatch.setattr(W, "write_audited", failing)
    with pytest.raises(W.LoadFailed):
        W.warehouse_refresh(spark, feed, resumed, run_id="r")
    assert resumed.current("silver_sales") is None
    monkeypatch.setattr(W, "write_audited", real)
    bronze_version = resumed.current("crm_sales_details")["version"]
    got = _rows(W.warehouse_refresh(spark, feed, resumed, run_id="r"))
    assert resumed.current("crm_sales_details")["version"] == bronze_version
    assert got == expected
    assert _rows(spark.table("fact_sales")) == expected_fact
    audit = resumed.read_appended(W.AUDIT_TABLE, W.AUDIT_SCHEMA)
    assert audit.filter((F.col("table_name") == "silver_sales") & (F.col("status") == "failed")).count() == 1


def test_views_follow_new_silver(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    W.load_silver(spark, _bronze(spark, f"{data_root}/sf0.001"), store)
    small = spark.table("fact_sales").count()
    W.load_silver(spark, _bronze(spark, f"{data_root}/sf0.01"), store)
    assert spark.table("fact_sales").count() > small


def test_snapshot_is_consistent(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    star = Star(spark, f"{data_root}/sf0.001")
    parts = W.snapshot_gold(spark, star, store)
    fact = store.read("gold_fact_sales")
    assert parts.agg(F.sum("row_count")).first()[0] == fact.count() == star.fact_sales.count()
    dims = store.read("gold_dim_products").select("product_key")
    dangling = fact.filter(F.col("product_key").isNotNull()).join(dims, "product_key", "left_anti")
    assert dangling.count() == 0
    assert parts.filter(F.col("sales_year").isNull()).count() <= 1


def test_bronze_load_laws(spark, data_root, scratch):
    from goldleaf.plans import feeds as FJ

    feed = read_table(spark, f"{data_root}/odd", "feed_lines")
    store = TableStore(spark, scratch)
    files = W.load_bronze(spark, feed, store, run_id="b")
    loaded = {r.bronze_table: 0 for r in files.collect()}
    for r in files.collect():
        loaded[r.bronze_table] += r.rows_loaded
    for table, rows in loaded.items():
        assert store.read(table).count() == rows
    sales = FJ.read_sales_feed(feed).drop("file_name", "line_no")
    assert _rows(sales) == _rows(store.read("crm_sales_details"))
    again = W.load_bronze(spark, feed, TableStore(spark, f"{scratch}/again"), run_id="c")
    assert _rows(again) == _rows(files)


def test_audit_and_quality_history_append(spark, data_root, scratch):
    from goldleaf.plans import quality as Q

    path = f"{data_root}/sf0.001"
    store = TableStore(spark, scratch)
    feed = read_table(spark, path, "feed_lines")
    first = W.load_audit(spark, feed, _bronze(spark, path), store, run_id="a1")
    W.load_audit(spark, feed, _bronze(spark, path), store, run_id="a2")
    rows = first.collect()
    assert len(rows) == 12 and {r.layer for r in rows} == {"bronze", "silver"}
    assert all(r.status == "success" and r.error is None and r.seconds >= 0 for r in rows)
    assert store.read_appended(W.AUDIT_TABLE, W.AUDIT_SCHEMA).count() == 24
    report = Q.quality_report(Star(spark, path), store, run_id="q1").collect()
    Q.quality_report(Star(spark, path), store, run_id="q2")
    assert len(report) == 12 and all(r.passed == (r.violations == 0) for r in report)
    assert store.read_appended("quality_history", "run_id string").count() == 24


def test_reports_over_the_stored_snapshot(spark, data_root, scratch):
    from goldleaf.plans import analytics as A

    store = TableStore(spark, scratch)
    star = Star(spark, f"{data_root}/sf0.001")
    W.snapshot_gold(spark, star, store)
    stored = W.snapshot_star(spark, store)
    assert _rows(A.report_products(stored.fact_sales, stored.dim_products)) == _rows(
        A.report_products(star.fact_sales, star.dim_products))
    assert _rows(A.sales_over_time(stored.fact_sales)) == _rows(A.sales_over_time(star.fact_sales))


# Made-up deliveries for the tests below.
def _feed(spark, lines, name="cust_info_1.csv"):
    import datetime as dt

    rows = [(name, dt.datetime(2025, 1, 1), i + 1, text) for i, text in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no bigint, line string")


def test_refresh_returns_its_own_data_after_other_loads(spark, data_root, scratch):
    import datetime as dt

    a = read_table(spark, f"{data_root}/sf0.001", "feed_lines")
    b = a.filter(~F.col("file_name").startswith("sales_details")).unionByName(
        a.filter(F.col("file_name").startswith("sales_details") & (F.col("line_no") <= 5)))
    store = TableStore(spark, scratch)
    first = _rows(W.warehouse_refresh(spark, a, store))
    assert _rows(W.warehouse_refresh(spark, b, store)) != first
    assert _rows(W.warehouse_refresh(spark, a, store)) == first
    W.load_silver(spark, _bronze(spark, f"{data_root}/sf0.01"), store)
    assert _rows(W.warehouse_refresh(spark, a, store)) == first
    stamp = dt.datetime(2031, 5, 6)
    W.warehouse_refresh(spark, a, store, loaded_at=stamp)
    stamps = [c for c, kind in store.read("silver_sales").dtypes if kind.startswith("timestamp")]
    assert store.read("silver_sales").select(*stamps).distinct().collect() == [(stamp,) * len(stamps)]


def test_header_only_file_and_stray_carriage_return(spark, scratch):
    store = TableStore(spark, scratch)
    feed = _feed(spark, []).unionByName(_feed(spark, ["SO1,P,7,20240301,20240305,20240310,10,1,10\r\r"], "sales_details_1.csv"))
    got = {r.file_name: (r.data_lines, r.rows_rejected, r.rows_loaded, r.status) for r in W.load_bronze(spark, feed, store).collect()}
    assert got == {"cust_info_1.csv": (0, 0, 0, "loaded"), "sales_details_1.csv": (1, 1, 0, "loaded")}


def test_other_sessions_read_the_views(spark, data_root, scratch):
    W.load_silver(spark, _bronze(spark, f"{data_root}/sf0.001"), TableStore(spark, scratch))
    assert spark.newSession().table("global_temp.fact_sales").count() == spark.table("fact_sales").count()


def test_report_reads_each_table_once_for_row_rules(spark, data_root):
    star = Star(spark, f"{data_root}/odd")
    plan = Q.row_rule_violations(star)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") + plan.count("Relation[") == 5
    for name, layer in Q.REPORT_LAYERS.items():
        assert callable(getattr(Q, name)), layer
