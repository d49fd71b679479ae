"""Left equi-joins of the warehouse: source integration, lookups and key resolution.

Every join keeps the left rows (a null or unmatched key gives nulls) and lets
duplicates on the right multiply rows, as a left outer join does.  A side is
broadcast only when its measured size is within Spark's own limit; otherwise the join is left
to Catalyst and adaptive execution (sort-merge join with skew splitting, or a
broadcast chosen from measured runtime size).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.cleanse import norm_key


def broadcast_limit(spark: SparkSession) -> int:
    """The size in bytes up to which the session lets Spark broadcast a table (negative: never)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)\s*([kmgt]?)b?", value).groups()
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]


def maybe_broadcast(df: DataFrame, size: int | None) -> DataFrame:
    """``F.broadcast(df)`` when its measured ``size`` in bytes is within the session's limit.

    Spark can't know the size of checkpointed rows itself.  Above the limit, or without a
    measured size, the choice is left to Catalyst and adaptive execution.
    """
    if size is None or size > broadcast_limit(df.sparkSession):
        return df
    return F.broadcast(df)


#: A key with more rows than this is hot: a task would take long for them alone.
HOT_ROWS = 1_000_000


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, size: int | None,
                        counted: DataFrame | None = None, task_rows: int | None = None) -> DataFrame:
    """Left join of a fact to the few rows that a dimension has per key, however large both are and however skewed the fact.

    A dimension within the session's broadcast limit by its measured ``size`` is broadcast.  Beyond it both sides are exchanged by
    key, but not the rows of hot keys and those without a key: there is at most one hot key per :data:`HOT_ROWS` rows of the fact, so
    their part of the dimension is small, and the rows stay in the tasks they are in.

    ``counted`` has the fact's keys too but is cheaper to read, such as the fact before an earlier join; hot keys are looked for there.
    With ``task_rows``, exchanged rows are dealt to tasks of about that many, for work that follows in the same tasks.
    """
    if size is None or size <= broadcast_limit(fact.sparkSession):
        return fact.join(maybe_broadcast(dim, size), fact_key == F.col(dim_key), "left")
    counts = (fact if counted is None else counted).groupBy(fact_key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    rows, hot = counts.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > HOT_ROWS, F.col("key")))).first()
    stays = fact_key.isNull() | fact_key.isin(hot)
    exchanged = fact.filter(~stays)
    if task_rows:
        exchanged = exchanged.repartition(1 + (rows or 0) // task_rows, fact_key)
    exchanged = exchanged.join(dim, fact_key == F.col(dim_key), "left")
    return exchanged.unionByName(fact.filter(stays).join(F.broadcast(dim.filter(F.col(dim_key).isin(hot))), fact_key == F.col(dim_key), "left"))


def left_join_on(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                 right_size: int | None = None) -> DataFrame:
    """Left join where ``left_key`` equals the right column ``right_key``; ``right_key`` is dropped."""
    joined = left.join(maybe_broadcast(right, right_size), left_key == right[right_key], "left")
    return joined.drop(right[right_key])


def left_join_normalized(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                         right_size: int | None = None) -> DataFrame:
    """Left join matching text keys ignoring case and trailing spaces; the right key column is dropped."""
    r = right.withColumn("_jk", norm_key(right_col))
    return left_join_on(left, r, norm_key(F.col(left_col)), "_jk", right_size).drop(r[right_col])


def integrate_sources(master: DataFrame, key: str, sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Add attributes from several systems to a master entity; unmatched master rows are kept.

    Each source is ``(df, source_key)``; keys match ignoring case and trailing
    spaces, and the source key column is dropped from the result.
    """
    out = master
    for df, source_key in sources:
        out = left_join_normalized(out, df, key, source_key)
    return out


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str) -> DataFrame:
    """Add the columns of a lookup table; the lookup is broadcast when its files are small."""
    return left_join_normalized(df, lookup, on, lookup_key)


def resolve_keys(fact: DataFrame, dims: list[tuple[DataFrame, str, str, str, int | None]]) -> DataFrame:
    """Swap natural keys for surrogate keys; an unmatched fact row keeps a null key.

    Each dimension is ``(dim, natural_key, surrogate_key, fact_column, size)``: only
    the two key columns of the dimension are joined, text keys match ignoring case
    and trailing spaces, and ``size`` in bytes (if measured) lets a small dimension be broadcast.
    """
    out = fact
    for dim, natural, surrogate, fact_col, size in dims:
        text = isinstance(dim.schema[natural].dataType, T.StringType)
        right_key = norm_key(natural) if text else F.col(natural)
        proj = dim.select(surrogate, right_key.alias("_nk"))
        left_key = norm_key(fact_col) if text else F.col(fact_col)
        out = out.join(maybe_broadcast(proj, size), left_key == F.col("_nk"), "left").drop("_nk")
    return out
