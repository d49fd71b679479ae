"""Keep the stored star schema up to date from later customer and sales files, month by month.

A sale can arrive before its customer.  So when the customers change, the sales of those who are new must find them; all others
stay as they are.  The months with such sales or with new lines are written anew, and the snapshot's other months are not touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans import feeds as FJ
from goldleaf.plans.gold import Dimension, fact_sales
from goldleaf.plans.star import Star
from goldleaf.plans.warehouse import run_concurrently, snapshot_star, unseen_files, write_customer_update
from goldleaf.schemas import MAX_REJECTS
from goldleaf.sources import feeds as FD
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import shared_dir

#: Months written since the snapshot, the sales lines added since, the lines rejected, and the files these came from.
MONTHS, LINES, REJECTS, FILES = "gold_months", "gold_month_lines", "gold_month_rejects", "gold_month_files"


def _month(date: str) -> Column:
    """The first day of a date's month as text; sales without a date are a month of their own."""
    return F.coalesce(F.trunc(date, "month").cast("string"), F.lit("none"))


def update_star(spark: SparkSession, feed_lines: DataFrame, star: Star, store: TableStore, max_rejects: int = MAX_REJECTS) -> None:
    """Bring the last gold snapshot up to date from the files of ``feed_lines`` that it hasn't seen.

    ``star`` holds the tables that the snapshot was built from.  Customers keep their keys.  The new dimension, months, lines and
    rejects are committed together, so a failure changes nothing, and files given again or one by one make no difference.
    """
    snapshot = store.current("gold_fact_sales")["version"]
    stored = snapshot_star(spark, store)
    new = unseen_files(feed_lines, FJ.SALES_TABLE, store, FILES)
    entries = write_customer_update(spark, feed_lines, star, store, max_rejects)
    if not entries and new.isEmpty():
        return
    customers = stored.dim_customers
    for table, _, path, rows in entries:
        if table == "gold_dim_customers":
            customers = Dimension(spark.read.parquet(path), rows)

    silver = star.silver("silver_sales").drop("dwh_create_date")
    added = store.write_uncommitted(LINES, FJ.sales_stream_rows(new, max_rejects).select(*silver.columns))
    fresh = spark.read.schema(silver.schema).parquet(added[1])
    lines = reduce(DataFrame.unionByName, [silver, fresh, *(spark.read.schema(silver.schema).parquet(p) for p in store.parts(LINES, snapshot))])

    keys = [d.df.select("customer_id", "customer_key") for d in (stored.dim_customers, customers)]
    changed = keys[0].exceptAll(keys[1]).union(keys[1].exceptAll(keys[0])).select(F.col("customer_id").alias("sls_cust_id")).distinct()
    month = _month("sls_order_dt").alias("month")
    # Stored, as every pass over the lines of these months would look for them again.
    shared_dir(spark)
    touched = fresh.select(month).union(lines.join(changed, "sls_cust_id", "left_semi").select(month)).distinct().checkpoint()
    rows = fact_sales(lines.join(touched, _month("sls_order_dt") == F.col("month"), "left_semi"), stored.dim_products, customers)
    store.commit_group([*entries, (LINES, *added), *run_concurrently([
        lambda: (MONTHS, *store.write_uncommitted(MONTHS, rows.withColumn("month", _month("sales_date")), partition_by=["month"])),
        lambda: (REJECTS, *store.write_uncommitted(REJECTS, FD.rejected_lines(FD.parse_lines(FD.select_deliveries(new, "first"))))),
        lambda: (FILES, *store.write_uncommitted(FILES, new.select("file_name").distinct())),
    ])], snapshot)


def current_fact(spark: SparkSession, store: TableStore) -> DataFrame:
    """The sales fact as of the last update, with ``changed``: whether a row's month was written after the snapshot."""
    fact = snapshot_star(spark, store).fact_sales
    paths = store.parts(MONTHS, store.current("gold_fact_sales")["version"])
    if not paths:
        return fact.withColumn("changed", F.lit(False))
    versions = [spark.read.schema(f"{_ddl(fact)}, month string").parquet(path).withColumn("at", F.lit(at)) for at, path in enumerate(paths)]
    months = reduce(DataFrame.unionByName, versions)
    last = months.groupBy("month").agg(F.max("at").alias("at"))
    kept = fact.join(last, _month("sales_date") == F.col("month"), "left_anti").withColumn("changed", F.lit(False))
    return kept.unionByName(months.join(last, ["month", "at"], "left_semi").drop("month", "at").withColumn("changed", F.lit(True)))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def monthly_overview(fact: DataFrame) -> DataFrame:
    """Per calendar month of :func:`current_fact`: rows, sales, rows with a customer, and whether it changed since the snapshot."""
    return fact.groupBy(F.trunc("sales_date", "month").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count("customer_key").alias("rows_with_customer"), F.bool_or("changed").alias("changed"))


def incremental_warehouse(spark: SparkSession, feed_lines: DataFrame, star: Star, store: TableStore) -> DataFrame:
    """Update the stored star schema from later files; its months afterwards."""
    update_star(spark, feed_lines, star, store)
    return monthly_overview(current_fact(spark, store))
