"""Groups of customers with similar buying habits, found in the data."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What customers are compared by.
MEASURES = ("recency_days", "orders", "spending")
#: How many partitions the clustering works on; a fixed number keeps its random start the same from run to run.
PARTITIONS = 64


def buying_habits(sales: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per customer with a sale: days from its last dated sale to ``as_of``, distinct orders, and spending."""
    # Sales are summed up before their customers are looked up, so that no task has to sort single sales for the join.
    # Spark would move a semi join back below the sums.
    habits = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("spending"))
    return habits.join(customers.select(F.col("cst_id").alias("customer_id")).distinct(), "customer_id")


def customer_groups(sales: DataFrame, customers: DataFrame, as_of: _dt.date = _dt.date(2025, 1, 1), groups: int = 4) -> DataFrame:
    """Put customers into ``groups`` groups by how recently, how often and for how much they buy.

    ``sales`` and ``customers`` are the silver tables.  K-means works on the logarithms of the three measures, each brought to
    mean 0 and deviation 1, so that none outweighs the others; a customer without any dated sale counts as average in
    recency.  Groups are numbered by falling mean spending; there are fewer if fewer customers differ.
    """
    habits = buying_habits(sales, customers, as_of).checkpoint()
    logs = {m: F.log1p(F.greatest(F.col(m), F.lit(0))) for m in MEASURES}
    stats = habits.agg(F.count("*").alias("n"), *(F.avg(v).alias(f"mean_{m}") for m, v in logs.items()),
                       *(F.stddev_pop(v).alias(f"dev_{m}") for m, v in logs.items())).first()
    if not stats["n"]:
        return habits.withColumn("customer_group", F.lit(1))
    # ``greatest`` skips nulls, so a missing recency is set apart here.
    scaled = {m: F.when(F.col(m).isNull(), 0.0).otherwise((v - F.lit(stats[f"mean_{m}"])) / F.lit(stats[f"dev_{m}"] or 1.0))
              for m, v in logs.items()}
    points = habits.select("customer_id", *(v.alias(m) for m, v in scaled.items()))
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        points.repartition(PARTITIONS, "customer_id").sortWithinPartitions("customer_id"))
    centers = KMeans(k=groups, seed=1, maxIter=100, tol=1e-5).fit(vectors).clusterCenters()
    # The nearest center as a plain column, which depends on no model object.
    distances = [F.struct(sum(((scaled[m] - float(x)) ** 2 for m, x in zip(MEASURES, center)), F.lit(0.0)).alias("distance"),
                          F.lit(i).alias("cluster")) for i, center in enumerate(centers)]
    nearest = F.array_min(F.array(*distances))["cluster"]
    placed = habits.withColumn("cluster", nearest)
    spending = placed.groupBy("cluster").agg(F.avg("spending").alias("mean")).collect()
    order = [r["cluster"] for r in sorted(spending, key=lambda r: (-r["mean"], r["cluster"]))]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("cluster")).cast("int")
    return placed.select("customer_id", *MEASURES, number.alias("customer_group"))
