"""Parsing delivered CSV lines: headers, carriage returns, reject reasons, failing files, redeliveries.

All feed lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from goldleaf.plans import feeds as FJ

T0 = dt.datetime(2025, 1, 1, 5, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no bigint, line string")


def _file(name, lines, at=T0):
    return [(name, at, i + 1, text) for i, text in enumerate(lines)]


def test_redeliveries(spark):
    a = _file("sales_details_7.csv", ["h", "x"])
    same = _file("sales_details_7.csv", ["h", "x"], at=T0 + dt.timedelta(hours=1))
    b = _file("sales_details_8.csv", ["h", "y"])
    changed = _file("sales_details_8.csv", ["h", "z"], at=T0 + dt.timedelta(hours=2))
    once = _file("sales_details_9.csv", ["h"])
    out = {r.file_name: r for r in FJ.check_redeliveries(_lines(spark, a + same + b + changed + once)).collect()}
    assert set(out) == {"sales_details_7.csv", "sales_details_8.csv"}
    assert out["sales_details_7.csv"].identical is True and out["sales_details_7.csv"].deliveries == 2
    assert out["sales_details_8.csv"].identical is False
