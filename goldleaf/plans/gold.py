"""Gold layer: the star schema (two dimensions and one fact) plus the version history.

Dimensions get dense surrogate keys from :mod:`goldleaf.operators.surrogate`, which
checkpoints them, so a dimension is computed once per job and every join sees the
same keys.  The fact is a left join of cleaned sales to two-column projections of
the dimensions; a projection is broadcast only when the dimension's measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import norm_key, prefer_source
from goldleaf.operators.joins import left_join_dimension, left_join_normalized
from goldleaf.operators.surrogate import dense_keys_with_count, dense_keys_with_size
from goldleaf.sources.tables import shared_dir

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "sales_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price"]


@dataclass
class Dimension:
    """A dimension DataFrame with its exact row count and, if measured, its size in bytes."""

    df: DataFrame
    rows: int
    size: int | None = None


def customers_integrated(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the customer key."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = left_join_normalized(customers, demo, "cst_key", "_demo_cid")
    joined = left_join_normalized(joined, loc, "cst_key", "_loc_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Dimension:
    """Customer dimension, keyed 1..N in ascending customer id."""
    rows = customers_integrated(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS[1:]]
    df, n, size = dense_keys_with_size(rows, order, "customer_key")
    return Dimension(df.select(*DIM_CUSTOMER_COLUMNS), n, size)


def customer_key_list(dimension: DataFrame) -> DataFrame:
    """The keys of a customer dimension by customer id and ``copy``, the number of the id's row in key order."""
    copy = F.row_number().over(Window.partitionBy("customer_id").orderBy("customer_key"))
    return dimension.select("customer_id", copy.alias("copy"), "customer_key")


def keep_customer_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key customer rows with the ``keys`` that their ids have had; also return all keys ever given.

    ``rows`` come from :func:`customers_integrated` and ``keys`` from :func:`customer_key_list`.  New ids, and rows that an id
    has beyond its earlier number, get the next keys without gaps.  Keys out of use stay in the list, so none is given twice.
    """
    columns = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS[2:]]
    # Stored, as the rows are read twice and take several joins to build.
    shared_dir(rows.sparkSession)
    numbered = rows.withColumn("copy", F.row_number().over(Window.partitionBy("customer_id").orderBy(*columns))).checkpoint()
    fresh = numbered.select("customer_id", "copy").join(keys, ["customer_id", "copy"], "left_anti")
    last = keys.agg(F.max("customer_key")).first()[0] or 0
    added, _ = dense_keys_with_count(fresh, [F.col("customer_id").asc(), F.col("copy").asc()], "customer_key")
    every = keys.unionByName(added.withColumn("customer_key", F.col("customer_key") + last))
    return numbered.join(every, ["customer_id", "copy"]).select(*DIM_CUSTOMER_COLUMNS), every


def products_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions left-joined to the category lookup on the category code."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    return left_join_normalized(products, cats, "cat_id", "_cat_id")


def dim_products(products: DataFrame, categories: DataFrame) -> Dimension:
    """Product dimension over current versions, keyed by start date then product number."""
    current = products.filter(F.col("prd_end_dt").isNull())
    rows = products_with_categories(current, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    lead = ["start_date", "product_number"]
    rest = [c for c in DIM_PRODUCT_COLUMNS[1:] if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + rest]
    df, n, size = dense_keys_with_size(rows, order, "product_key")
    return Dimension(df.select(*DIM_PRODUCT_COLUMNS), n, size)


def fact_sales(sales: DataFrame, products: Dimension, customers: Dimension, keep: Sequence[str] = (),
               task_rows: int | None = None) -> DataFrame:
    """Sales at order-line grain with natural keys swapped for surrogate keys.

    The current product version is matched whatever the sale date.  An unmatched
    line keeps a null key; a natural key held by several dimension rows multiplies
    the line.  ``keep`` names customer columns to add; for ``task_rows`` see
    :func:`goldleaf.operators.joins.left_join_dimension`.
    """
    prod = products.df.select("product_key", norm_key("product_number").alias("_pn"))
    cust = customers.df.select("customer_key", F.col("customer_id").alias("_cid"), *keep)
    joined = left_join_dimension(sales, prod, norm_key("sls_prd_key"), "_pn", products.size)
    joined = left_join_dimension(joined, cust, F.col("sls_cust_id"), "_cid", customers.size, sales, task_rows)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("sales_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


def dim_products_history(products: DataFrame, categories: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every product version, current or not, with its validity range and category (type-2); ``keep`` passes columns on."""
    return products_with_categories(products, categories).select(
        *keep,
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )


def fact_sales_as_of_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the product version in force on its order date.

    An equi-join on the normalised product number narrows candidates to that
    product's few versions; the date range is a join condition on top, so a sale
    with a null date or no version in force appears once with null version columns.
    """
    versions = history.select(norm_key("product_number").alias("_pn"), "product_id", "category", "cost",
                              "valid_from", F.col("valid_to").alias("_vt"))
    cond = ((norm_key("sls_prd_key") == F.col("_pn"))
            & (F.col("valid_from") <= F.col("sls_order_dt"))
            & (F.col("_vt").isNull() | (F.col("_vt") >= F.col("sls_order_dt"))))
    joined = sales.join(versions, cond, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number_sold"),
        F.col("sls_order_dt").alias("sales_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "product_id", "category", "cost", "valid_from",
    )


def flat_sales(sales: DataFrame, customers: Dimension, products: Dimension) -> DataFrame:
    """One wide row per fact with all customer and product attributes, without surrogate keys.

    Each dimension is joined once, on its natural key, so lines match as in :func:`fact_sales`.
    """
    cust = customers.df.select("customer_id", "customer_number", "first_name", "last_name", "country",
                               "marital_status", "gender", "birthdate")
    prod = products.df.select(norm_key("product_number").alias("_pn"), "product_number", "product_name", "category",
                              "subcategory", "product_line", "cost")
    joined = left_join_dimension(sales, prod, norm_key("sls_prd_key"), "_pn", products.size)
    joined = left_join_dimension(joined, cust, F.col("sls_cust_id"), "customer_id", customers.size, sales)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("sales_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender",
        "birthdate", "product_number", "product_name", "category", "subcategory", "product_line", "cost",
    )


def order_number_keys(sales: DataFrame) -> DataFrame:
    """Dense keys 1..N for the distinct non-null order numbers, in code-point order.

    Duplicates are removed first (combined map-side, so a much-repeated order
    number costs one row per task), then the distinct numbers are range-partitioned
    and numbered by :func:`goldleaf.operators.surrogate.dense_keys_with_count`.
    """
    numbers = sales.select(F.col("sls_ord_num").alias("order_number")).filter(
        F.col("order_number").isNotNull()).distinct()
    df, _ = dense_keys_with_count(numbers, [F.col("order_number").asc()], "order_key")
    return df.select("order_number", "order_key")
