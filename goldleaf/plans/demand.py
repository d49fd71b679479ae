"""A forecast of how many units of each product will sell in the coming months."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.cleanse import norm_key

#: The forecast weighs a product's monthly means over its last so many months, and the same month a year earlier.
WINDOWS = (3, 6, 12, 24)
FEATURES = (*(f"mean_{n}" for n in WINDOWS), "year_before")


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_quantities(sales: DataFrame) -> DataFrame:
    """Units sold per product number and month, counted from year 0; rows without a product or date are left out."""
    known = sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull())
    return known.groupBy(norm_key("sls_prd_key").alias("product_number"), _month_number(F.col("sls_order_dt")).alias("month")).agg(
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("long").alias("quantity"))


def demand_examples(monthly: DataFrame, start: int, months: int) -> DataFrame:
    """One row per product sold before month ``start`` and each of the ``months`` from then on: :data:`FEATURES` and ``actual``.

    The features come from months before ``start`` alone.  A product younger than a window is averaged over its own months.
    """
    month, quantity = F.col("month"), F.col("quantity")

    def sold(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, quantity)), F.lit(0))

    ahead = F.array(*(F.struct(F.lit(start + i).alias("month"), sold(month == start + i).alias("actual"),
                               sold((month == start + i - 12) & (month < start)).cast("double").alias("year_before"))
                      for i in range(months)))
    products = monthly.groupBy("product_number").agg(
        F.min("month").alias("first"), ahead.alias("ahead"),
        *(sold((month >= start - n) & (month < start)).alias(f"sold_{n}") for n in WINDOWS)).filter(F.col("first") < start)
    means = [(F.col(f"sold_{n}") / F.least(F.lit(n), F.lit(start) - F.col("first"))).alias(f"mean_{n}") for n in WINDOWS]
    return products.select("product_number", *means, F.explode("ahead").alias("at")).select("product_number", "at.*", *FEATURES[:-1])


def demand_forecast(sales: DataFrame, cutoff: _dt.date = _dt.date(2024, 7, 1), months: int = 6) -> DataFrame:
    """Expected units per product in each of the ``months`` from ``cutoff`` (the first day of a month) on, beside the actual ones.

    ``sales`` is the silver table.  A regression learns from the same months a year earlier how to weigh :data:`FEATURES`;
    products count by one over their usual quantity, so the best sellers don't decide alone.  Without such
    history the mean of the last twelve months is the forecast.  No sale from ``cutoff`` on has a part in it.
    """
    start = cutoff.year * 12 + cutoff.month - 1
    monthly = monthly_quantities(sales).checkpoint()
    past = demand_examples(monthly, start - 12, months).filter("mean_12 > 0")
    weights = {"mean_12": 1.0}
    if not past.isEmpty():
        weighted = past.withColumn("label", F.col("actual").cast("double")).withColumn("weight", 1 / (1 + F.col("mean_12")))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted)
        model = LinearRegression(fitIntercept=False, regParam=0.001, weightCol="weight").fit(vectors)
        weights = dict(zip(FEATURES, map(float, model.coefficients)))
    expected = F.greatest(sum((F.col(name) * w for name, w in weights.items()), F.lit(0.0)), F.lit(0.0))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return demand_examples(monthly, start, months).select(
        "product_number", first_day.alias("sales_month"), F.col("actual").alias("actual_quantity"), expected.alias("expected_quantity"))
