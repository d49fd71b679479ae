"""DataFrame-level cleansing operators, each a ``select`` or ``filter`` over named columns.

They wrap the column rules of :mod:`goldleaf.functions.cleanse` for use on any
table.  Rules that must read the raw row together (the amount and price repairs)
are applied in one ``select`` by :func:`repair_measures`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import cleanse as C
from goldleaf.schemas import NOT_AVAILABLE


def _replace(df: DataFrame, updates: Mapping[str, F.Column]) -> DataFrame:
    """Replace columns in place (same position), all computed from the incoming row."""
    return df.select(*[updates[c].alias(c) if c in updates else F.col(c) for c in df.columns],
                     *[e.alias(c) for c, e in updates.items() if c not in df.columns])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with no business key."""
    return df.dropna(subset=list(keys))


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove spaces from both ends of the given text columns."""
    return _replace(df, {c: C.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> DataFrame:
    """Map a trimmed, upper-cased code to its label; null or unknown codes give ``default``."""
    return _replace(df, {col: C.decode_code(col, mapping, default)})


def standardize_values(df: DataFrame, col: str, aliases: Mapping[str, str], blank: str = NOT_AVAILABLE) -> DataFrame:
    """Replace known aliases by their standard value; unknown values pass through trimmed."""
    return _replace(df, {col: C.standardize_value(col, aliases, blank)})


def split_key(df: DataFrame, col: str, category_col: str = "cat_id", width: int = 5, start: int = 7) -> DataFrame:
    """Split a fixed-width key: its first ``width`` characters (``-`` as ``_``) and the rest from ``start``."""
    return _replace(df, {category_col: C.category_of_key(col, width), col: C.product_of_key(col, start)})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls by per-column defaults; other values are left alone."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def to_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return _replace(df, {c: F.to_date(c) for c in cols})


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn ``yyyyMMdd`` integers into dates; invalid values become null."""
    return _replace(df, {c: C.int_to_date(c) for c in cols})


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair the amount and derive the price in one pass, both from the raw row."""
    return _replace(df, {amount: C.repaired_amount(amount, qty, price), price: C.derived_price(amount, qty, price)})


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (ignoring case)."""
    return _replace(df, {col: C.strip_prefix(col, prefix)})


def remove_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep`` from a key."""
    return _replace(df, {col: C.remove_separators(col, sep)})


def null_future_dates(df: DataFrame, col: str, as_of: _dt.date) -> DataFrame:
    """Null dates strictly after ``as_of``."""
    return _replace(df, {col: C.null_after(col, as_of)})


def prefer_source(df: DataFrame, out: str, sources: Sequence[str], unknown: str = NOT_AVAILABLE) -> DataFrame:
    """Resolve a value from several systems by priority, skipping nulls and ``unknown``."""
    values = [F.when(F.col(s) != F.lit(unknown), F.col(s)) for s in sources]
    return _replace(df, {out: F.coalesce(*values, F.lit(unknown))})


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep only open-ended versions."""
    return df.filter(F.col(end_col).isNull())


def business_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns to business terms, in ``mapping`` order; other columns are dropped."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
