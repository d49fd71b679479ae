"""Distinct customers over any run of months, from small summaries instead of the sales.

Distinct counts don't add up: a customer of two months counts once in their quarter.  So each month and category keeps a sketch
of its customers; sketches merge, and the merged one estimates the customers of a quarter, a year or any other run of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans.warehouse import snapshot_star
from goldleaf.sources.store import TableStore

SUMMARIES = "customer_summaries"
#: Each sketch has 2 to this power of registers, for a standard error of 0.8 percent; few customers are counted exactly.
SKETCH_BITS = 14


def monthly_customers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """A sketch of the customers of each calendar month and category; sales without a date or customer are left out."""
    known = fact.filter(F.col("sales_date").isNotNull() & F.col("customer_key").isNotNull())
    return known.join(products.select("product_key", "category"), "product_key", "left").groupBy(
        F.trunc("sales_date", "month").alias("month"), "category").agg(
        F.hll_sketch_agg("customer_key", F.lit(SKETCH_BITS)).alias("customers"))


def update_summaries(spark: SparkSession, store: TableStore) -> DataFrame:
    """Summarise those parts of the stored fact that have no summary yet; returns all summaries.

    The fact grows by parts (see :func:`goldleaf.plans.warehouse.incremental_fact_sales`).  Each part's summaries name it in the
    commit log, so no sale is read twice, and new sales only add summaries to their own months.
    """
    star, snapshot = snapshot_star(spark, store), store.current("gold_fact_sales")
    parts = {snapshot["path"]: star.fact_sales}
    for path in store.parts("gold_fact_added", snapshot["version"]):
        parts[path] = spark.read.schema(star.fact_sales.schema).parquet(path)
    for path, fact in parts.items():
        if not store.parts(SUMMARIES, path):
            store.write(SUMMARIES, monthly_customers(fact, star.dim_products.df).coalesce(1), run_id=path)
    stored = [summary for path in parts for summary in store.parts(SUMMARIES, path)]
    return spark.read.schema("month date, category string, customers binary").parquet(*stored)


def customers_per_period(summaries: DataFrame) -> DataFrame:
    """The estimated customers of each category per month, quarter, year, and twelve months that end with a month with sales."""
    def period(name: str, last_month: Column) -> Column:
        return F.struct(F.lit(name).alias("period_type"), last_month.cast("date").alias("last_month"))

    month = F.col("month")
    calendar = F.array(period("month", month), period("quarter", F.add_months(F.trunc(month, "quarter"), 2)),
                       period("year", F.add_months(F.trunc(month, "year"), 11)))
    rolling = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: period("last_12_months", F.add_months(month, k)))
    each = summaries.select(F.explode(F.concat(calendar, rolling)).alias("p"), "category", "customers").select("p.*", "category", "customers")
    months = summaries.select(F.lit("last_12_months").alias("period_type"), month.alias("last_month")).distinct()
    ended = each.filter(F.col("period_type") != "last_12_months").unionByName(
        each.join(months, ["period_type", "last_month"], "left_semi"))
    return ended.groupBy("period_type", "last_month", "category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))


def active_customers(spark: SparkSession, store: TableStore) -> DataFrame:
    """Bring the summaries of the stored sales up to date and answer all periods from them."""
    return customers_per_period(update_summaries(spark, store))
