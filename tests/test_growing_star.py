"""The star schema after later files equals one built from all files at once, however they arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.plans import feeds as FJ, growing_star as G, warehouse as W
from goldleaf.plans.gold import DIM_CUSTOMER_COLUMNS, Dimension, fact_sales, keep_customer_keys
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["odd"])
def test_later_files_at_once_or_in_turn_equal_a_rebuild(spark, data_root, scratch, scale):
    source = f"{data_root}/{scale}"
    later = read_table(spark, source, "later_feed_lines")
    results = []
    sales = F.lower("file_name").startswith("sales")
    for name, deliveries in {"once": [later], "turns": [later.where(sales), later.where(~sales), later]}.items():
        store, star = TableStore(spark, f"{scratch}/{name}"), jobs.Star(spark, source)
        W.snapshot_gold(spark, star, store)
        before = store.read("gold_fact_sales").drop("sales_year")
        old_customers = store.read("gold_dim_customers")
        for lines in deliveries:
            G.update_star(spark, lines, star, store)
        fact = G.current_fact(spark, store)
        results.append(sorted(map(str, G.monthly_overview(fact).collect())))
    assert results[0] == results[1]

    silver = star.silver("silver_sales").drop("dwh_create_date")
    every = silver.unionByName(FJ.sales_stream_rows(later).select(*silver.columns))
    customers = store.read("gold_dim_customers")
    want = fact_sales(every, W.snapshot_star(spark, store).dim_products, Dimension(customers, customers.count()))
    assert _same(fact.drop("changed"), want)

    def months(rows, dim):
        ids = rows.join(dim.select("customer_key", "customer_id"), "customer_key", "left").drop("customer_key")
        hashed = ids.select(F.trunc("sales_date", "month").alias("m"), F.xxhash64(*ids.columns).cast("decimal(38,0)").alias("h"))
        return {r.m: (r.n, r.h) for r in hashed.groupBy("m").agg(F.count("*").alias("n"), F.sum("h").alias("h")).collect()}

    first, last = months(before, old_customers), months(want, customers)
    told = {r.sales_month: r.changed for r in G.monthly_overview(fact).collect()}
    assert told == {m: first.get(m) != last[m] for m in last}
    assert any(told.values()) and not all(told.values())


def test_customer_rows_are_built_once_to_be_keyed(spark):
    names = [F.lit(None).cast("string").alias(c) for c in DIM_CUSTOMER_COLUMNS[2:]]
    rows = spark.range(3).select(F.col("id").alias("customer_id"), *names)
    keys = spark.createDataFrame([(1, 1, 5)], "customer_id long, copy int, customer_key long")
    dimension, _ = keep_customer_keys(rows, keys)
    assert {(r.customer_id, r.customer_key) for r in dimension.collect()} == {(1, 5), (0, 6), (2, 7)}
    assert "Range (" not in dimension._jdf.queryExecution().optimizedPlan().toString()
