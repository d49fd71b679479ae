"""Comparison helpers: run SQL in DuckDB over the sample tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "feed_lines")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _value(v) -> str:
    if v is None:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<null>"
    if v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return str(int(f)) if f.is_integer() else f"{f:.9g}"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(spark_df, sql: str, con) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got), canonical(want)
    if a != b:
        extra = sorted(set(a) - set(b))[:5]
        missing = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}")
