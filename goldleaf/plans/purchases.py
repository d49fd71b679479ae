"""What customers buy together, and who is likely to buy again."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import norm_key

#: What the propensity model knows of a customer; all are logarithms, as orders and spending are very skewed.
FEATURES = ("order_days", "days_since_last", "days_since_first", "spending")


def product_affinity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of current products that orders contain together, with confidence and lift.

    ``sales`` and ``products`` are the silver tables.  Product numbers match ignoring case and trailing spaces;
    repeated lines of an order count once, lines without an order number or a product not at all.

    An order's distinct products are gathered first, so repeated lines are combined before the shuffle; the
    pairs are then made order by order and summed up.
    """
    known = products.filter(F.col("prd_end_dt").isNull()).select("prd_key", norm_key("prd_key").alias("_pn")).distinct()
    lines = (sales.filter(F.col("sls_ord_num").isNotNull())
             .select(F.col("sls_ord_num").alias("order_number"), norm_key("sls_prd_key").alias("_pn")).join(known, "_pn"))
    orders = lines.groupBy("order_number").agg(F.sort_array(F.collect_set("prd_key")).alias("products"))
    first = orders.select("products", F.posexplode("products").alias("at", "product_a"))
    after = F.slice("products", F.col("at") + 2, F.size("products"))
    together = (first.select("product_a", F.explode(after).alias("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count_distinct("order_number")).scalar()
    a, b = F.col("orders_a"), F.col("orders_b")
    return (together.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") / a).alias("confidence_a_b"),
                    (F.col("orders_together") / b).alias("confidence_b_a"),
                    (F.col("orders_together").cast("double") * total / (a.cast("double") * b)).alias("lift")))


def purchase_history(sales: DataFrame, cutoff: _dt.date, end: _dt.date) -> DataFrame:
    """Each customer's :data:`FEATURES` before ``cutoff``, and whether it ``bought`` from then on and before ``end``.

    Customers without a dated sale before ``cutoff`` are left out.
    """
    day = F.col("sls_order_dt")
    early = day < F.lit(cutoff)
    per = sales.filter(day < F.lit(end)).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct(F.when(early, day)).alias("days"), F.min(F.when(early, day)).alias("first"),
        F.max(F.when(early, day)).alias("last"), F.sum(F.when(early, F.col("sls_sales"))).alias("total"),
        F.bool_or(~early).alias("bought"))
    return per.filter(F.col("first").isNotNull()).select(
        "customer_id", "bought", F.log1p("days").alias("order_days"),
        F.log1p(F.datediff(F.lit(cutoff), "last")).alias("days_since_last"),
        F.log1p(F.datediff(F.lit(cutoff), "first")).alias("days_since_first"),
        F.log1p(F.greatest(F.coalesce("total", F.lit(0)), F.lit(0))).alias("spending"))


def purchase_propensity(sales: DataFrame, customers: DataFrame, cutoff: _dt.date = _dt.date(2024, 7, 1),
                        end: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """The chance that a customer buys from ``cutoff`` on and before ``end``, and whether it did.

    A logistic regression learns from the period of the same length before ``cutoff`` what histories lead to another
    purchase, and is applied to the histories up to ``cutoff``; no later sale has a part in it.  Without any
    earlier history to learn from, every chance is one half.
    """
    # Sales are summed up before their customers are looked up, so that no task has to sort single sales for the join.
    known = customers.select(F.col("cst_id").alias("customer_id"))
    now = purchase_history(sales, cutoff, end).join(known, "customer_id", "left_semi")
    past = (purchase_history(sales, cutoff - (end - cutoff), cutoff).join(known, "customer_id", "left_semi")
            .withColumn("label", F.col("bought").cast("double")))
    if past.isEmpty():
        return now.select("customer_id", "bought", F.lit(0.5).alias("purchase_probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(past))
    # As a plain column the chance depends on no model object, which would hold the session that fitted it.
    odds = sum((F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", "bought", (1 / (1 + F.exp(-odds))).alias("purchase_probability"))
