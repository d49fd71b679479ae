"""Products that a customer hasn't bought yet but is likely to."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import norm_key
from goldleaf.operators.joins import maybe_broadcast

#: How many purchases of all customers weigh as much as a customer's own choice of categories.
PRIOR = 100
#: About how much memory a ranked product takes.
PRODUCT_BYTES = 100
#: About how many candidates and purchases one task ranks at most.
TASK_ROWS = 1_000_000


def recommend_products(sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: _dt.date = _dt.date(2024, 7, 1),
                       end: _dt.date = _dt.date(2025, 1, 1), count: int = 10) -> DataFrame:
    """The ``count`` best products for each customer, and whether it bought them from ``cutoff`` on and before ``end``.

    The arguments are the silver tables.  A product's score is its number of buyers, raised for customers who have bought
    from its category before, the more so the larger their part in it; ties go to the smaller product number.

    Only a few candidates per customer can win: the products with the most buyers, overall and in each category it bought
    from, down to the rank where ``count`` of them are new to it.  So the work grows with the purchases, not with
    customers times products.
    """
    day = F.col("sls_order_dt")
    known = customers.select(F.col("cst_id").alias("customer_id")).distinct()
    bought = (sales.filter(day.isNotNull() & F.col("sls_prd_key").isNotNull() & (day < F.lit(end)))
              .groupBy(F.col("sls_cust_id").alias("customer_id"), norm_key("sls_prd_key").alias("product_number"))
              .agg(F.bool_or(day < F.lit(cutoff)).alias("before"), F.bool_or(day >= F.lit(cutoff)).alias("later")).checkpoint())
    current = (products.filter("prd_end_dt is null and prd_key is not null")
               .groupBy(norm_key("prd_key").alias("product_number")).agg(F.min(F.coalesce("cat_id", F.lit(""))).alias("category")))
    buyers = bought.filter("before").groupBy("product_number").agg(F.count("customer_id").alias("buyers"))
    by_buyers = [F.desc("buyers"), "product_number"]
    ranked = current.join(buyers, "product_number").withColumns({
        "place": F.row_number().over(Window.orderBy(*by_buyers)),
        "place_in_category": F.row_number().over(Window.partitionBy("category").orderBy(*by_buyers)),
        "category_buyers": F.sum("buyers").over(Window.partitionBy("category"))}).checkpoint()
    total = ranked.agg(F.sum("buyers")).first()[0] or 1

    own = bought.join(known, "customer_id", "left_semi")
    most, purchases, buying = (n or 0 for n in own.filter("before").groupBy("customer_id").agg(F.count("*").alias("n")).agg(
        F.max("n"), F.sum("n"), F.count("n")).first())
    # No candidate is beyond this place.  All customers share the first places, so the few products there are sent to them.
    top = ranked.filter(F.col("place_in_category") <= most + count)
    top = maybe_broadcast(top, top.count() * PRODUCT_BYTES)

    placed = own.join(ranked.select("product_number", "category", "place"), "product_number", "left")
    chosen = placed.filter("before and place is not null").groupBy("customer_id", "category").agg(F.count("*").alias("chosen"))
    everyone = placed.filter("before").groupBy("customer_id").agg(F.count("place").alias("chosen"))

    def places():
        return F.explode(F.sequence(F.lit(1), (F.col("chosen") + count).cast("int")))

    in_category = chosen.withColumn("place_in_category", places()).join(
        top.select("category", "place_in_category", "place"), ["category", "place_in_category"])
    no, unknown = F.lit(False), F.lit(None).cast("long")
    rows = (everyone.select("customer_id", places().alias("place"), unknown.alias("chosen"), (~no).alias("candidate"), no.alias("before"), no.alias("later"))
            .union(in_category.select("customer_id", "place", "chosen", ~no, no, no))
            .union(placed.filter("place is not null").select("customer_id", "place", unknown, no, "before", "later")))
    # Dealt out once by customer, candidates meet the customer's purchases and are ranked in the same task.
    tasks = 1 + (buying * count + purchases * (count + 3)) // TASK_ROWS
    candidates = rows.repartition(tasks, "customer_id").groupBy("customer_id", "place").agg(
        F.max("chosen").alias("chosen"), *(F.bool_or(c).alias(c) for c in ("candidate", "before", "later")))
    taste = F.coalesce(F.col("chosen") / F.col("category_buyers"), F.lit(0.0)) + PRIOR / total
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_number")
    return (candidates.filter("candidate and not before").join(top, "place").withColumn("score", F.col("buyers") * taste)
            .withColumn("recommendation_rank", F.row_number().over(best)).filter(F.col("recommendation_rank") <= count)
            .select("customer_id", "recommendation_rank", "product_number", F.col("later").alias("bought_later")))
