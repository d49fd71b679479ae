"""Silver layer: the six cleaned tables built from bronze.

Each builder is one DataFrame transformation.  ``silver_customers`` shuffles once
(top-1 per id, combined map-side); ``silver_products`` shuffles once on its
product key for the validity window; the other four are map-only projections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions import cleanse as C
from goldleaf.operators.dedup import latest_per_key
from goldleaf.operators.scd import next_start_minus_day
from goldleaf.schemas import (AS_OF, COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, LOADED_AT,
                              MARITAL_STATUS, PRODUCT_LINE)


def _stamp(loaded_at: _dt.datetime) -> F.Column:
    return F.lit(loaded_at).cast(T.TimestampType()).alias("dwh_create_date")


def with_audit(df: DataFrame, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Add the ``dwh_create_date`` load stamp to every row."""
    return df.select("*", _stamp(loaded_at))


def silver_customers(crm_cust_info: DataFrame, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """One clean row per customer id.

    Rows without an id are dropped; per id the newest ``cst_create_date`` wins (a
    null date loses), remaining ties go to the smallest raw (key, first name, last
    name, marital status, gender).  Names are trimmed and codes decoded.
    """
    raw = crm_cust_info.filter(F.col("cst_id").isNotNull())
    order = [F.col("cst_create_date").desc_nulls_last(),
             *[F.col(c).asc_nulls_first() for c in ("cst_key", "cst_firstname", "cst_lastname",
                                                    "cst_marital_status", "cst_gndr")]]
    latest = latest_per_key(raw, ["cst_id"], order)
    return latest.select(
        "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_code("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode_code("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        _stamp(loaded_at),
    )


def product_end_dates(crm_prd_info: DataFrame) -> F.Column:
    """The rebuilt end date of each raw product version (see :func:`silver_products`)."""
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(),
             F.col("prd_nm").asc_nulls_first(), F.col("prd_cost").asc_nulls_first(),
             F.col("prd_line").asc_nulls_first(), F.col("prd_end_dt").asc_nulls_first()]
    return next_start_minus_day([C.norm_key("prd_key")], order, F.col("prd_start_dt"))


def silver_products(crm_prd_info: DataFrame, loaded_at: _dt.datetime = LOADED_AT, keep: Sequence[str] = ()) -> DataFrame:
    """Every product version with its key split, line decoded, cost filled and end rebuilt.

    The sent end date is discarded: within one raw key (ignoring case and trailing
    spaces), ordered by start then id, a version ends the day before the next one
    starts and the last one stays open.  The window reads the raw key, before it is
    split.  Columns named in ``keep`` are passed on.
    """
    return crm_prd_info.select(
        *keep,
        "prd_id",
        C.category_of_key("prd_key").alias("cat_id"),
        C.product_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode_code("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        product_end_dates(crm_prd_info).alias("prd_end_dt"),
        _stamp(loaded_at),
    )


def silver_sales(crm_sales_details: DataFrame, loaded_at: _dt.datetime = LOADED_AT,
                 with_stamp: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines with real dates and repaired amounts and prices; no row is dropped.

    Both repairs read the raw row, so they share one ``select``.  Columns named in ``keep`` are passed on.
    """
    cols = [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]
    passthrough = [c for c in crm_sales_details.columns if c in ("file_name", "line_no", "received_at")]
    if with_stamp:
        cols.append(_stamp(loaded_at))
    return crm_sales_details.select(*passthrough, *keep, *cols)


def silver_demographics(erp_cust_az12: DataFrame, as_of: _dt.date = AS_OF,
                        loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """ERP demographics with ids aligned to CRM keys, future birthdates nulled and gender standardised."""
    return erp_cust_az12.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", as_of).alias("bdate"),
        C.decode_code("gen", ERP_GENDER).alias("gen"),
        _stamp(loaded_at),
    )


def silver_locations(erp_loc_a101: DataFrame, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """ERP locations with hyphens removed from ids and country names standardised."""
    return erp_loc_a101.select(
        C.remove_separators("cid", "-").alias("cid"),
        C.standardize_value("cntry", COUNTRY_ALIASES).alias("cntry"),
        _stamp(loaded_at),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """The category lookup copied unchanged, with a load stamp."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", _stamp(loaded_at))


SILVER_BUILDERS = {
    "silver_customers": ("crm_cust_info", lambda df, as_of, loaded_at: silver_customers(df, loaded_at)),
    "silver_products": ("crm_prd_info", lambda df, as_of, loaded_at: silver_products(df, loaded_at)),
    "silver_sales": ("crm_sales_details", lambda df, as_of, loaded_at: silver_sales(df, loaded_at)),
    "silver_demographics": ("erp_cust_az12", lambda df, as_of, loaded_at: silver_demographics(df, as_of, loaded_at)),
    "silver_locations": ("erp_loc_a101", lambda df, as_of, loaded_at: silver_locations(df, loaded_at)),
    "silver_categories": ("erp_px_cat_g1v2", lambda df, as_of, loaded_at: silver_categories(df, loaded_at)),
}
