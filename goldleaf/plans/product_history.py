"""A stored history of product versions that later deliveries are fitted into.

A version ends the day before the next one of its product starts, so a version that arrives late changes the validity of a
stored one.  Only the products of a delivery are looked at again; all stored rows keep their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import norm_key
from goldleaf.operators.surrogate import dense_keys
from goldleaf.plans.gold import dim_products_history
from goldleaf.plans.silver import product_end_dates, silver_categories, silver_products
from goldleaf.plans.warehouse import input_fingerprint, run_concurrently
from goldleaf.sources.store import TableStore

#: The versions as delivered, and the history made from them; ``row_no`` leads from one to the other.
VERSIONS = "product_versions"
HISTORY = "product_history"


def update_product_history(spark: SparkSession, delivered: DataFrame, categories: DataFrame, store: TableStore,
                           restart: bool = False) -> DataFrame:
    """Fit the product versions of ``delivered`` into the stored history, or start it anew with them; returns the whole history.

    ``delivered`` and ``categories`` are raw tables.  The rows are those of :func:`goldleaf.plans.gold.dim_products_history` over
    all deliveries, with a ``version_key``: those of the first delivery have the keys 1 to M, those of the next one follow.  The new
    history replaces the earlier one once it is complete, and a delivery that was applied before changes nothing.
    """
    delivery = input_fingerprint(delivered)
    stored = None if restart or not store.exists(VERSIONS) else store.read(VERSIONS)
    if stored is not None and not stored.filter(F.col("delivery") == delivery).isEmpty():
        return store.read(HISTORY).drop("row_no")
    rows = _numbered(delivered, "row_no", stored).withColumn("delivery", F.lit(delivery))
    versions, affected = rows, rows
    if stored is not None:
        versions = stored.unionByName(rows)
        products = rows.select(norm_key("prd_key").alias("_product")).distinct()
        affected = rows.unionByName(stored.join(products, norm_key("prd_key").eqNullSafe(F.col("_product")), "left_semi"))
    ends = affected.select("row_no", product_end_dates(affected).alias("_end"), F.lit(True).alias("_affected"))

    added = dim_products_history(silver_products(rows, keep=["row_no"]), silver_categories(categories), keep=["row_no"])
    earlier = None if stored is None else store.read(HISTORY)
    history = _numbered(added, "version_key", earlier)
    if earlier is not None:
        history = earlier.unionByName(history)
    valid_to = F.when(F.col("_affected"), F.col("_end")).otherwise(F.col("valid_to"))
    history = (history.join(ends, "row_no", "left").withColumn("valid_to", valid_to)
               .withColumn("is_current", F.col("valid_to").isNull()).drop("_end", "_affected"))
    store.commit_group(run_concurrently([
        lambda: (VERSIONS, *store.write_uncommitted(VERSIONS, versions)),
        lambda: (HISTORY, *store.write_uncommitted(HISTORY, history.select("version_key", *added.columns))),
    ]), delivery)
    return store.read(HISTORY).drop("row_no")


def _numbered(rows: DataFrame, key: str, earlier: DataFrame | None) -> DataFrame:
    """Number ``rows`` from 1, or from the last number of ``earlier`` on."""
    last = 0 if earlier is None else earlier.agg(F.max(key)).first()[0] or 0
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in rows.columns], key).withColumn(key, F.col(key) + last)
