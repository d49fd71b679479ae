"""Every job that has a SQL statement of its result agrees with it, on the sample tables.

The SQL runs in DuckDB over the same Parquet files, so the check is independent
of Spark.  The ``odd`` sample carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from goldleaf import jobs
from goldleaf.plans import analytics_sql, feeds_sql, gold_sql, quality_sql, silver_sql
from tests.helpers import assert_same_rows, duck

SCALES = os.environ.get("TEST_SCALES", "odd").split(",")

STATEMENTS = {
    **{n: getattr(silver_sql, f"{n.upper()}_SQL") for n in (
        "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
        "silver_categories")},
    **{n: getattr(gold_sql, f"{n.upper()}_SQL") for n in (
        "dim_customers", "dim_products", "fact_sales", "flat_sales", "dim_products_history",
        "fact_sales_as_of_version")},
    **{n: getattr(analytics_sql, f"{n.upper()}_SQL") for n in (
        "sales_over_time", "sales_over_time_year", "cumulative_sales", "yoy_performance", "part_to_whole",
        "segment_products", "segment_customers", "report_customers", "report_products",
        "top_products_per_category", "sales_by_country_year", "revenue_rollup", "order_totals",
        "customer_cohorts", "category_share_by_year", "sales_by_demographic", "stored_gold_reports",
        "product_affinity")},
    **{n: getattr(quality_sql, f"{n.upper()}_SQL") for n in (
        "check_primary_key_customers", "check_primary_key_products", "check_unique_dims", "check_trimmed",
        "check_non_negative_cost", "check_sales_date_order", "check_product_date_order", "check_int_dates",
        "check_measures", "check_birthdates", "check_validity", "profile_domain", "profile_gender_mapping",
        "profile_country_mapping", "check_orphans", "check_duplicate_rows", "check_unmatched_erp",
        "check_missing_category", "reconcile_sales_totals", "profile_nulls", "customer_gender_conflicts",
        "conform_rejects", "quality_report")},
    **{n: getattr(feeds_sql, f"{n.upper()}_SQL") for n in (
        "read_feed_rejects", "feed_reject_summary", "load_bronze", "read_sales_feed", "check_redeliveries",
        "sales_feed_stream", "monthly_sales_stream", "late_line_profile", "upsert_customers",
        "order_number_keys", "load_silver", "publish_gold", "warehouse_refresh", "snapshot_gold", "customer_history")},
}


@pytest.fixture(scope="module", params=SCALES)
def sample(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sample, name):
    path, con = sample
    assert_same_rows(getattr(jobs, name)(spark, path), STATEMENTS[name], con)
