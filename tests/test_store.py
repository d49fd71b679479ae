"""Versioned tables: a failed write keeps the previous version; a resumed run writes nothing twice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import warehouse as W
from goldleaf.sources.store import TableStore


def test_failed_write_keeps_previous(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    broken = spark.range(5).select((F.lit(1) / F.lit(0)).cast("int").alias("id"))
    audit = W.Audit(store, "r1")
    assert W.write_audited(store, audit, "silver", "t", broken, "r1") is None
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    assert audit.rows[0][3] == "failed" and audit.rows[0][6]


def test_resumed_run_skips_committed_tables(spark, scratch):
    store = TableStore(spark, scratch)
    audit = W.Audit(store, "run")
    assert W.write_audited(store, audit, "bronze", "a", spark.range(4), "run") == 4
    first = store.current("a")["version"]
    assert W.write_audited(store, audit, "bronze", "a", spark.range(9), "run") == 4
    assert store.current("a")["version"] == first
    assert W.write_audited(store, audit, "bronze", "a", spark.range(9), "other") == 9


def test_read_missing_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, scratch).read("nothing")


def test_stores_committing_at_once_lose_nothing(spark, scratch):
    def commit_and_log(n: int) -> None:
        store = TableStore(spark, scratch)
        for k in range(4):
            store.write(f"t{n}", spark.range(k + 1))
            store.append("history", spark.range(n * 10 + k, n * 10 + k + 1))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_and_log, range(6)))
    store = TableStore(spark, scratch)
    assert [store.read(f"t{n}").count() for n in range(6)] == [4] * 6
    assert len(store.read_appended("_commits", "table_name string").collect()) == 24
    assert sorted(r.id for r in store.read_appended("history", "id long").collect()) == [n * 10 + k for n in range(6) for k in range(4)]


def test_refresh_shows_commits_of_other_stores(spark, scratch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    assert not first.exists("t")
    second.write("t", spark.range(2))
    assert not first.exists("t")
    first.refresh()
    assert first.read("t").count() == 2
