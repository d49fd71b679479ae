"""Top-1-per-key deduplication.

``row_number() == 1`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per
key, so a key that holds a large share of the rows is reduced map-side and does
not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (sort expressions, e.g. ``desc_nulls_last``).

    All remaining columns follow as final ascending tie-breakers, so the choice is
    deterministic.
    """
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
