"""Generic data-quality operators: each returns the offending rows (empty means pass) or a profile.

Checks over several columns of one table run one filtered projection per column;
with columnar Parquet each branch reads only its own column, so the columns are
read once in total and every rule stays in compiled code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus the null key if any row lacks one, with row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col(key).isNull())


def check_unique(df: DataFrame, key: Column, out: str = "natural_key") -> DataFrame:
    """Key values held by more than one row (a single null passes), with ``duplicate_count``."""
    counts = df.groupBy(key.alias(out)).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return counts.filter(F.col("duplicate_count") > 1)


def offending_values(df: DataFrame, cols: Sequence[str], offends: Callable[[Column], Column],
                     value_type: T.DataType = T.StringType(), keep: Sequence[Column] = ()) -> DataFrame:
    """One row per (row, column) whose value offends: ``keep`` columns, ``column_name`` and ``value``.

    One filtered projection per column, unioned.  Parquet reads only the columns a
    branch uses, so together the branches read each checked column once, and each
    rule is compiled into its own simple stage.
    """
    out = None
    for c in cols:
        value = F.col(c).cast(value_type)
        part = df.filter(F.coalesce(offends(value), F.lit(False))).select(
            *keep, F.lit(c).alias("column_name"), value.alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def check_trimmed(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Text values that still carry spaces at either end; nulls never offend."""
    found = offending_values(df, cols, lambda v: v != F.trim(v))
    return found.select(F.lit(table).alias("table_name"), "column_name", "value")


def profile_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (null is one value) with their row counts."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(col).alias("column_name"), "value", "row_count")


def profile_mapping(df: DataFrame, col: str, rule: Column, raw_name: str) -> DataFrame:
    """Each distinct raw value with its standardised form and frequency."""
    return df.groupBy(F.col(col).alias(raw_name), rule.alias("standardized")).agg(
        F.count(F.lit(1)).alias("row_count"))


def profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and blank text values for every column of one table, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(F.col(f.name)) == F.lit("")).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                 F.col(f"b_{f.name}").cast("long").alias("blank_count"))
        for f in df.schema.fields]))
    return wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"), rows.alias("_r")).select(
        "table_name", "_r.column_name", "row_count", "_r.null_count", "_r.blank_count")


#: Rows per task where whole rows are compared.
COMPARED_ROWS = 500_000


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct row values occurring more than once, and the copies beyond the first.

    Most rows differ, and a task keeps all different rows it has met in memory.  So equal rows are brought together first, in tasks
    of about :data:`COMPARED_ROWS` rows.
    """
    dealt = df.repartition(1 + df.count() // COMPARED_ROWS, *df.columns)
    counts = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counts.agg(
        F.count(F.lit(1)).alias("duplicated_values"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_copies"),
    ).select(F.lit(table).alias("table_name"), "duplicated_values", "extra_copies")


def too_long_values(df: DataFrame, table: str, max_len: int) -> DataFrame:
    """Text values longer than ``max_len`` code points, with the row's first column as its id."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_id string, value string, value_length int")
    first = df.columns[0]
    found = offending_values(df, text_cols, lambda v: F.length(v) > max_len,
                             keep=[F.col(first).cast("string").alias("row_id")])
    return found.select(F.lit(table).alias("table_name"), "column_name", "row_id", "value",
                        F.length("value").cast("int").alias("value_length"))


def missing_or_negative(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) < 0)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is missing or negative; zero passes."""
    return df.filter(missing_or_negative(col))


def out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """Whether any ``earlier`` column is after its ``later`` column; equal dates and nulls are not."""
    bad = F.lit(False)
    for earlier, later in pairs:
        bad = bad | F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
    return bad


def check_date_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where any ``earlier`` column is after its ``later`` column; equal dates and nulls pass."""
    return df.filter(out_of_order(pairs))


def out_of_range(col: str, lo, hi) -> Column:
    return (F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi))


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose date lies before ``lo`` or after ``hi``; nulls pass."""
    return df.filter(out_of_range(col, lo, hi))


def inconsistent_measures(amount: str, qty: str, price: str) -> Column:
    """Whether an amount, quantity and price are missing, not positive, or don't agree."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | (a.cast("long") != q.cast("long") * p.cast("long")))


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are missing, not positive, or inconsistent."""
    return df.filter(inconsistent_measures(amount, qty, price)).select(amount, qty, price).distinct()


def count_violations(df: DataFrame, rows: dict[str, Sequence[Column]], values: dict[str, Sequence[Column]] | None = None) -> DataFrame:
    """Violations per check, for any number of checks in one pass over ``df``: ``check_name`` and ``violations``.

    ``rows`` has conditions of which each counts whenever a row meets it.  ``values`` has columns of which each counts its
    distinct values; null is none.  Rows are grouped by those values, so all that offend in nothing fall into one group.
    """
    values = values or {}
    found = {f"value_{check}_{i}": column for check, columns in values.items() for i, column in enumerate(columns)}
    counts = [F.coalesce(F.sum(sum(F.when(c, 1).otherwise(0) for c in conditions)), F.lit(0)).alias(check)
              for check, conditions in rows.items()]
    groups = df.groupBy(*(column.alias(name) for name, column in found.items())).agg(*counts, F.count(F.lit(1)).alias("_rows"))
    totals = groups.agg(*(F.sum(check).alias(check) for check in rows), *(F.count_distinct(name).alias(name) for name in found))
    sums = {check: F.col(check) for check in rows} | {
        check: sum(F.col(f"value_{check}_{i}") for i in range(len(columns))) for check, columns in values.items()}
    pairs = F.array(*(F.struct(F.lit(check).alias("check_name"), n.cast("long").alias("violations")) for check, n in sums.items()))
    return totals.select(F.explode(pairs).alias("c")).select("c.*")


def check_orphans(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows missing any of the given dimension keys; a row missing several appears once."""
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return fact.filter(missing)


def check_validity(df: DataFrame, stored: Column, derived: Column) -> DataFrame:
    """Rows whose stored value differs from the recomputed one (two nulls count as equal)."""
    return df.filter(~stored.eqNullSafe(derived))
