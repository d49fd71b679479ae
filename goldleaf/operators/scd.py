"""Type-2 validity ranges rebuilt from version start dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start_minus_day(partition: Sequence[Column], order: Sequence[Column], start: Column) -> Column:
    """The day before the next version's start within ``partition``; null for the last version.

    Versions per business key are few, so the window's partition stays small even
    for a large catalogue.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.date_sub(F.to_date(F.lead(start).over(w)), 1)


def derive_validity(df: DataFrame, key: Column, start: str, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: each version ends the day before the next one starts, the last stays open."""
    return df.withColumn(out, next_start_minus_day([key], order, F.col(start)))
