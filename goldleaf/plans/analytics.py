"""Sales analytics over the gold star schema.

All aggregations are hash aggregations with a map-side partial step, so a hot key
(a best-selling product, a large customer) is combined before the shuffle.  Windows
run only over already-aggregated rows (months, years, products per category).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import age_group, completed_years, month_gap, norm_key
from goldleaf.operators.joins import maybe_broadcast
from goldleaf.plans.gold import Dimension
from goldleaf.schemas import AS_OF


def _with_products(fact: DataFrame, products: Dimension, *cols: str) -> DataFrame:
    prod = products.df.select(F.col("product_key").alias("_pk"), *cols)
    return fact.join(maybe_broadcast(prod, products.size), F.col("product_key") == F.col("_pk"), "left").drop("_pk")


def _with_customers(fact: DataFrame, customers: Dimension, *cols: str) -> DataFrame:
    """Add customer columns, unless the fact has them already."""
    if set(cols) <= set(fact.columns):
        return fact
    cust = customers.df.select(F.col("customer_key").alias("_ck"), *cols)
    return fact.join(maybe_broadcast(cust, customers.size), F.col("customer_key") == F.col("_ck"), "left").drop("_ck")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("sales_date").isNotNull())


def sales_over_time(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Sales, distinct customers and quantity per calendar month (or year, ``grain='year'``)."""
    dated = _dated(fact)
    if grain == "year":
        period = F.year("sales_date").alias("sales_year")
    else:
        period = F.trunc("sales_date", "month").alias("sales_month")
    return dated.groupBy(period).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def cumulative_sales(fact: DataFrame, periods: int | None = None) -> DataFrame:
    """Monthly sales with a running total and a moving average of the monthly mean price.

    The window runs over one row per month, after aggregation.  ``periods`` limits
    the moving average to the last ``periods`` months; by default it covers all
    months so far.
    """
    monthly = _dated(fact).groupBy(F.trunc("sales_date", "month").alias("sales_month")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.avg("price").alias("avg_price"),
    )
    running = Window.orderBy("sales_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moving = running if periods is None else Window.orderBy("sales_month").rowsBetween(-(periods - 1), 0)
    return monthly.select(
        "sales_month", "total_sales",
        F.sum("total_sales").over(running).cast("long").alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(moving).alias("moving_avg_price"),
    )


def yoy_performance(fact: DataFrame, products: Dimension, keys: Sequence[str] = ()) -> DataFrame:
    """Yearly sales per product against the product's average year and its previous calendar year.

    ``keys`` may name ``product_key`` to keep it in front.
    """
    f = fact.filter(F.col("sales_date").isNotNull() & F.col("product_key").isNotNull())
    yearly = f.groupBy("product_key", F.year("sales_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("long").alias("current_sales"))
    yearly = _with_products(yearly, products, "product_number", "product_name")
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.lag("current_sales").over(by_year)
    py_sales = F.when(prev_year == F.col("order_year") - 1, prev_sales)
    out = yearly.select(
        *keys, "product_number", "product_name", "order_year", "current_sales",
        F.avg("current_sales").over(per_product).alias("avg_sales"),
        py_sales.alias("py_sales"),
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        *keys, "product_number", "product_name", "order_year", "current_sales", "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").when(diff_avg == 0, "Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").when(diff_py == 0, "No Change").alias("py_change"),
    )


def _share(total: F.Column, whole: F.Column) -> F.Column:
    return F.when(whole != 0, F.lit(100.0) * total / whole)


def part_to_whole(fact: DataFrame, products: Dimension, by: str = "category") -> DataFrame:
    """Each category's revenue and percentage of all revenue; facts without a product count under null."""
    # Summed up by product first, so that no single sales are exchanged to look up their products.
    sums = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("sales"))
    per = _with_products(sums, products, by).groupBy(by).agg(F.sum("sales").cast("long").alias("total_sales"))
    whole = F.sum("total_sales").over(Window.partitionBy())
    return per.select(by, "total_sales", _share(F.col("total_sales"), whole).alias("percentage_of_total"))


def segment_products(products: Dimension, bounds: tuple[int, int, int] = (250, 500, 750)) -> DataFrame:
    """Current products per cost range; lower bounds are inclusive, a null cost has a null range."""
    a, b, c = bounds
    cost = F.col("cost")
    rng = (F.when(cost < a, f"Below {a}").when(cost < b, f"{a}-{b - 1}")
           .when(cost < c, f"{b}-{c - 1}").when(cost >= c, f"{c} and above"))
    return products.df.groupBy(rng.alias("cost_range")).agg(F.count(F.lit(1)).alias("total_products"))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer key: first and last sale, lifespan in months, spending and order counts."""
    f = fact.filter(F.col("sales_date").isNotNull() & F.col("customer_key").isNotNull())
    agg = f.groupBy("customer_key").agg(
        F.min("sales_date").alias("first_order_date"),
        F.max("sales_date").alias("last_order_date"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("product_key").alias("total_products"),
    )
    return agg.withColumn("lifespan", month_gap("last_order_date", "first_order_date").cast("int"))


def _segment(min_months: int, vip_spend: int) -> F.Column:
    return (F.when(F.col("lifespan") < min_months, "New")
            .when(F.col("total_sales") > vip_spend, "VIP").otherwise("Regular"))


def segment_customers(fact: DataFrame, min_months: int = 60, vip_spend: int = 300000) -> DataFrame:
    """Customers per segment: New below ``min_months`` of lifespan, else VIP above ``vip_spend``, else Regular."""
    f = fact.filter(F.col("sales_date").isNotNull() & F.col("customer_key").isNotNull())
    per = f.groupBy("customer_key").agg(
        F.min("sales_date").alias("first_order_date"),
        F.max("sales_date").alias("last_order_date"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
    ).withColumn("lifespan", month_gap("last_order_date", "first_order_date"))
    return per.groupBy(_segment(min_months, vip_spend).alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("total_customers"))


def report_customers(fact: DataFrame, customers: Dimension, as_of: _dt.date = AS_OF,
                     min_months: int = 60, vip_spend: int = 300000, keys: Sequence[str] = ()) -> DataFrame:
    """One row per customer key with sales: totals, recency, order value, monthly spend, age group, segment.

    ``keys`` may name ``customer_key`` to keep it in front.
    """
    per = customer_totals(fact)
    per = _with_customers(per, customers, "customer_number", "first_name", "last_name", "birthdate")
    age = completed_years("birthdate", as_of)
    return per.select(
        *keys, "customer_number",
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        "last_order_date", "total_orders", "total_sales", "total_quantity", "total_products", "lifespan",
    ).select(
        *keys, "customer_number",
        "customer_name",
        "age",
        age_group("age").alias("age_group"),
        _segment(min_months, vip_spend).alias("customer_segment"),
        "last_order_date",
        month_gap(F.lit(as_of), "last_order_date").cast("int").alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products", "lifespan",
        F.when(F.col("total_orders") != 0, F.col("total_sales") / F.col("total_orders")).alias("avg_order_value"),
        (F.col("total_sales") / F.greatest(F.col("lifespan"), F.lit(1))).alias("avg_monthly_spend"),
    )


def report_products(fact: DataFrame, products: Dimension, as_of: _dt.date = AS_OF,
                    tiers: tuple[int, int] = (100000, 300000), keys: Sequence[str] = ()) -> DataFrame:
    """One row per product key with sales: totals, tier, recency, selling price and monthly revenue.

    ``keys`` may name ``product_key`` to keep it in front.
    """
    lo, hi = tiers
    f = fact.filter(F.col("sales_date").isNotNull() & F.col("product_key").isNotNull())
    per = f.groupBy("product_key").agg(
        F.min("sales_date").alias("first_sale_date"),
        F.max("sales_date").alias("last_sale_date"),
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    per = _with_products(per, products, "product_number", "product_name", "category", "subcategory", "cost")
    lifespan = month_gap("last_sale_date", "first_sale_date").cast("int")
    total = F.col("total_sales")
    return per.select(
        *keys, "product_number", "product_name", "category", "subcategory", "cost", "last_sale_date",
        month_gap(F.lit(as_of), "last_sale_date").cast("int").alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_customers",
        lifespan.alias("lifespan"),
        F.when(total < lo, "Low").when(total > hi, "High").otherwise("Mid").alias("tier"),
        F.when(F.col("total_quantity") != 0, total / F.col("total_quantity")).alias("avg_selling_price"),
        (total / F.greatest(lifespan, F.lit(1))).alias("avg_monthly_revenue"),
    )


def top_products_per_category(fact: DataFrame, products: Dimension, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category, ties kept (rank, not row number)."""
    per = fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"))
    per = _with_products(per, products, "category", "product_number", "product_name")
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = per.select("category", "product_number", "product_name", "total_sales",
                        F.rank().over(w).cast("int").alias("sales_rank"))
    return ranked.filter(F.col("sales_rank") <= k)


def sales_by_country_year(fact: DataFrame, customers: Dimension) -> DataFrame:
    """Revenue, orders and customers per customer country and calendar year."""
    f = _with_customers(_dated(fact), customers, "country", "customer_id")
    return f.groupBy("country", F.year("sales_date").alias("sales_year")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )


def revenue_rollup(fact: DataFrame, products: Dimension) -> DataFrame:
    """Revenue and quantity rolled up from subcategory to category to the grand total."""
    f = _with_products(fact.select("product_key", "sales_amount", "quantity"), products, "category", "subcategory")
    agg = f.rollup("category", "subcategory").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    return agg.select(level.alias("level"), "category", "subcategory", "total_sales", "total_quantity")


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order number: lines, quantity, revenue, earliest order date and customers."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.min("sales_date").alias("order_date"),
        F.count_distinct("customer_key").alias("customers"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Monthly retention: active customers per first-purchase cohort and month offset."""
    f = fact.filter(F.col("sales_date").isNotNull() & F.col("customer_key").isNotNull())
    # A customer's set of months is bounded by the calendar, however many lines they have.
    months = f.groupBy("customer_key").agg(F.collect_set(F.trunc("sales_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("m"))
    per = active.groupBy("cohort_month", month_gap("m", "cohort_month").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per.select("cohort_month", "month_offset", "active_customers", size.alias("cohort_size"))


def category_share_by_year(fact: DataFrame, products: Dimension) -> DataFrame:
    """Each category's share of its calendar year's revenue."""
    f = _with_products(_dated(fact).select("product_key", "sales_date", "sales_amount"), products, "category")
    per = f.groupBy(F.year("sales_date").alias("sales_year"), "category").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"))
    year_total = F.sum("total_sales").over(Window.partitionBy("sales_year"))
    return per.select("sales_year", "category", "total_sales", _share(F.col("total_sales"), year_total).alias("share_of_year"))


def sales_by_demographic(fact: DataFrame, customers: Dimension, as_of: _dt.date = AS_OF) -> DataFrame:
    """Revenue, customers and orders per customer age group and gender."""
    f = _with_customers(fact.filter(F.col("customer_key").isNotNull()), customers, "customer_id", "birthdate", "gender")
    return f.groupBy(age_group(completed_years("birthdate", as_of)).alias("age_group"), "gender").agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def approx_monthly_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    return _dated(fact).groupBy(F.trunc("sales_date", "month").alias("sales_month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))


def approx_amount_quantiles(fact: DataFrame, products: Dimension, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile line amounts per category from mergeable quantile sketches.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``1 / accuracy`` of the category's row count.
    """
    f = _with_products(fact.select("product_key", "sales_amount"), products, "category")
    f = f.filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    agg = f.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers held by at least ``min_share`` of the lines, with their line counts.

    Counting is a map-side-combined aggregation whose output is bounded by the
    number of distinct products, so the counts are exact (zero error, within any
    stated bound) and only the threshold compares with the grand total.
    """
    counted = sales.groupBy(norm_key("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("est_lines"))
    total = sales.agg(F.count(F.lit(1))).scalar()
    return counted.filter(F.col("est_lines") >= F.lit(min_share) * total)
