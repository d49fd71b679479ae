"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler calls.  Each reads the raw tables it needs
from ``source_dir`` (``<name>.parquet``), builds the layers it depends on and
returns the job's result as a DataFrame.  Jobs that write tables write them under
the warehouse folder (see :func:`goldleaf.sources.tables.warehouse_root`).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from goldleaf.plans import analytics as A
from goldleaf.plans import gold as G
from goldleaf.plans import feeds as FJ
from goldleaf.plans import purchases as P
from goldleaf.plans import quality as Q
from goldleaf.plans import warehouse as W
from goldleaf.plans.active_customers import active_customers as customers_by_period
from goldleaf.plans.customer_groups import customer_groups as groups_of_customers
from goldleaf.plans.demand import demand_forecast as forecast_demand
from goldleaf.plans.growing_star import incremental_warehouse as update_warehouse
from goldleaf.plans.recommendations import recommend_products as best_products
from goldleaf.schemas import BRONZE_TABLES
from goldleaf.sources import feeds as FD
from goldleaf.sources.tables import read_table, table_glob
from goldleaf.streaming.common import feed_line_stream
from goldleaf.streaming.customers import CustomerUpsertStream
from goldleaf.streaming.sales import SalesFeedStream
from goldleaf.plans.star import Star
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import warehouse_root


# --- silver ---------------------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_products")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_sales")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_demographics")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_locations")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).silver("silver_categories")


# --- gold -----------------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).dim_customers.df


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).dim_products.df


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).fact_sales


def flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return G.flat_sales(s.silver("silver_sales"), *s.dimensions())


def dim_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star(spark, source_dir).dim_products_history()


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    history = s.dim_products_history()
    return G.fact_sales_as_of_version(s.silver("silver_sales"), history)


# --- analytics ------------------------------------------------------------------------

def sales_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_over_time(Star(spark, source_dir).sales_to_count())


def sales_over_time_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_over_time(Star(spark, source_dir).sales_to_count(), grain="year")


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cumulative_sales(Star(spark, source_dir).fact_sales)


def yoy_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.yoy_performance(s.fact_sales, s.dim_products)


def part_to_whole(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.part_to_whole(s.fact_sales, s.dim_products)


def segment_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.segment_products(Star(spark, source_dir).dim_products)


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.segment_customers(Star(spark, source_dir).fact_sales)


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.report_customers(s.sales_to_count(), s.dim_customers)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.report_products(s.sales_to_count(), s.dim_products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.top_products_per_category(s.fact_sales, s.dim_products)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.sales_by_country_year(s.sales_to_count("country", "customer_id"), s.dim_customers)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.revenue_rollup(s.fact_sales, s.dim_products)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_totals(Star(spark, source_dir).sales_to_count())


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_cohorts(Star(spark, source_dir).fact_sales)


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.category_share_by_year(s.fact_sales, s.dim_products)


def sales_by_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.sales_by_demographic(s.sales_to_count("customer_id", "birthdate", "gender"), s.dim_customers)


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_monthly_customers(Star(spark, source_dir).fact_sales)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Star(spark, source_dir)
    return A.approx_amount_quantiles(s.fact_sales, s.dim_products)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_top_products(Star(spark, source_dir).silver("silver_sales"))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that orders contain together, and how much more often than chance."""
    s = Star(spark, source_dir)
    return P.product_affinity(s.silver("silver_sales"), s.silver("silver_products"))


def customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in four groups by how recently, how often and for how much they buy."""
    star = Star(spark, source_dir)
    return groups_of_customers(star.silver("silver_sales"), star.silver("silver_customers"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product expected in the next six months, to plan stock."""
    return forecast_demand(Star(spark, source_dir).silver("silver_sales"))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that it hasn't bought yet, for personal offers."""
    star = Star(spark, source_dir)
    return best_products(*(star.silver(f"silver_{name}") for name in ("sales", "customers", "products")))


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of buying again within half a year."""
    s = Star(spark, source_dir)
    return P.purchase_propensity(s.silver("silver_sales"), s.silver("silver_customers"))


# --- data quality ---------------------------------------------------------------------

def check_primary_key_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_primary_key_customers(Star(spark, source_dir))


def check_primary_key_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_primary_key_products(Star(spark, source_dir))


def check_unique_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique_dims(Star(spark, source_dir))


def check_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_trimmed(Star(spark, source_dir))


def check_non_negative_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_non_negative_cost(Star(spark, source_dir))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_sales_date_order(Star(spark, source_dir))


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_product_date_order(Star(spark, source_dir))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_int_dates(Star(spark, source_dir))


def check_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_measures(Star(spark, source_dir))


def check_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_birthdates(Star(spark, source_dir))


def check_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_validity(Star(spark, source_dir))


def profile_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_domain(Star(spark, source_dir))


def profile_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_gender_mapping(Star(spark, source_dir))


def profile_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_country_mapping(Star(spark, source_dir))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_orphans(Star(spark, source_dir))


def check_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_duplicate_rows(Star(spark, source_dir))


def check_unmatched_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unmatched_erp(Star(spark, source_dir))


def check_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_missing_category(Star(spark, source_dir))


def reconcile_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.reconcile_sales_totals(Star(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_nulls(Star(spark, source_dir))


def customer_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.customer_gender_conflicts(Star(spark, source_dir))


def conform_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.conform_rejects(Star(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all checks, append the summary to the warehouse's quality history, return this run's rows."""
    store = TableStore(spark, warehouse_root(spark))
    return Q.quality_report(Star(spark, source_dir), store, run_id=uuid.uuid4().hex)


def order_number_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.order_number_keys(read_table(spark, source_dir, "crm_sales_details"))


# --- delivered files ------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feed_lines")


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def _bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in BRONZE_TABLES}


def read_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return FJ.read_feed_rejects(_feed(spark, source_dir))


def feed_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return FJ.feed_reject_summary(_feed(spark, source_dir))


def read_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return FJ.read_sales_feed(_feed(spark, source_dir))


def check_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return FJ.check_redeliveries(_feed(spark, source_dir))


def late_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = _feed(spark, source_dir)
    arrivals = FD.delivery_times(feed, "first")
    return FJ.late_line_profile(FJ.sales_stream_rows(feed), arrivals)


# --- loads ----------------------------------------------------------------------------

def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.load_bronze(spark, _feed(spark, source_dir), _store(spark))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.load_silver(spark, _bronze(spark, source_dir), _store(spark))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark)
    W.load_silver(spark, _bronze(spark, source_dir), store, publish=False)
    return W.publish_gold(spark, store)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.load_audit(spark, _feed(spark, source_dir), _bronze(spark, source_dir), _store(spark))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.warehouse_refresh(spark, _feed(spark, source_dir), _store(spark))


def snapshot_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.snapshot_gold(spark, Star(spark, source_dir), _store(spark))


def stored_gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a gold snapshot and the analyses over it; each report's rows and sales."""
    store = _store(spark)
    W.snapshot_gold(spark, Star(spark, source_dir), store)
    return W.stored_gold_reports(spark, store)


def incremental_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a gold snapshot and extend its fact by the sales files delivered later."""
    store = _store(spark)
    W.snapshot_gold(spark, Star(spark, source_dir), store)
    return W.incremental_fact_sales(spark, read_table(spark, source_dir, "later_feed_lines"), store)


def incremental_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a gold snapshot and bring its customers up to date from the customer files delivered later."""
    store = _store(spark)
    star = Star(spark, source_dir)
    W.snapshot_gold(spark, star, store)
    return W.incremental_dim_customers(spark, read_table(spark, source_dir, "later_feed_lines"), star, store)


def incremental_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a gold snapshot and bring it up to date from the customer and sales files delivered later; its months."""
    store = _store(spark)
    star = Star(spark, source_dir)
    W.snapshot_gold(spark, star, store)
    return update_warehouse(spark, read_table(spark, source_dir, "later_feed_lines"), star, store)


def gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver and publish the star schema over it under lasting names; what the catalog says of every column."""
    store = _store(spark)
    W.load_silver(spark, _bronze(spark, source_dir), store, publish=False)
    return W.publish_catalog(spark, store)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per category and period, estimated from monthly summaries of the stored sales."""
    store = _store(spark)
    W.snapshot_gold(spark, Star(spark, source_dir), store)
    return customers_by_period(spark, store)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the history of every customer record that the delivered files hold."""
    return W.customer_history(spark, _feed(spark, source_dir), _store(spark))


# --- streams --------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a stream over one source keeps its checkpoint and output, so that the next call goes on from there."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/streams/{name}/{source}"


def _run_sales_stream(spark: SparkSession, source_dir: str) -> SalesFeedStream:
    run = _stream_dir(spark, source_dir, "sales_feed_stream")
    stream = SalesFeedStream(spark, f"{run}/out")
    stream.run(feed_line_stream(spark, table_glob(source_dir, "feed_lines")), f"{run}/checkpoint")
    return stream


def sales_feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the delivered sales files as a stream; the cleaned rows, each accepted line once."""
    return _run_sales_stream(spark, source_dir).rows()


def monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales totals kept up to date by the sales stream."""
    return _run_sales_stream(spark, source_dir).monthly()


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered customer files into a stored customer table; the final table."""
    run = _stream_dir(spark, source_dir, "customer_buckets")
    stream = CustomerUpsertStream(spark, f"{run}/out")
    stream.run(feed_line_stream(spark, table_glob(source_dir, "feed_lines")), f"{run}/checkpoint")
    return stream.table()
