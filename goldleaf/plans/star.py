"""One job's view of the warehouse: bronze tables, their silver forms and the gold star.

Each layer is built lazily and at most once per :class:`Star`, so a job that needs
the fact and both dimensions computes each dimension (and its keys) once.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from goldleaf.plans import gold, silver
from goldleaf.schemas import AS_OF, LOADED_AT
from goldleaf.sources.tables import read_table

#: Sales rows per task where distinct values are counted.
COUNTED_ROWS = 250_000


class Star:
    """Bronze, silver and gold DataFrames over the raw tables of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.date = AS_OF,
                 loaded_at: _dt.datetime = LOADED_AT, bronze: dict[str, DataFrame] | None = None,
                 silver_tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.loaded_at = loaded_at
        self._bronze = dict(bronze or {})
        self._silver = dict(silver_tables or {})

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = read_table(self.spark, self.source_dir, name)
        return self._bronze[name]

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            source, build = silver.SILVER_BUILDERS[name]
            self._silver[name] = build(self.bronze(source), self.as_of, self.loaded_at)
        return self._silver[name]

    @cached_property
    def dim_customers(self) -> gold.Dimension:
        return gold.dim_customers(self.silver("silver_customers"), self.silver("silver_demographics"),
                                  self.silver("silver_locations"))

    @cached_property
    def dim_products(self) -> gold.Dimension:
        return gold.dim_products(self.silver("silver_products"), self.silver("silver_categories"))

    def dimensions(self) -> tuple[gold.Dimension, gold.Dimension]:
        """Both dimensions, built concurrently: their key-assignment jobs are independent."""
        if "dim_customers" not in self.__dict__ or "dim_products" not in self.__dict__:
            for name in ("silver_customers", "silver_demographics", "silver_locations", "silver_products",
                         "silver_categories"):
                self.silver(name)
            with ThreadPoolExecutor(max_workers=2) as pool:
                customers = pool.submit(lambda: self.dim_customers)
                products = pool.submit(lambda: self.dim_products)
                customers.result(), products.result()
        return self.dim_customers, self.dim_products

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers, products = self.dimensions()
        return gold.fact_sales(self.silver("silver_sales"), products, customers)

    def sales_to_count(self, *customer_columns: str) -> DataFrame:
        """The sales fact for counting distinct values, with these columns of its customers.

        A task keeps all distinct values of its rows in memory, so large facts come in many small tasks.
        """
        customers, products = self.dimensions()
        return gold.fact_sales(self.silver("silver_sales"), products, customers, customer_columns, COUNTED_ROWS)

    def dim_products_history(self) -> DataFrame:
        return gold.dim_products_history(self.silver("silver_products"), self.silver("silver_categories"))
