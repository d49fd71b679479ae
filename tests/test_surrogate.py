"""Dense surrogate keys: 1..N without gaps, in the requested order, however the input is split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldleaf.operators.surrogate import dense_keys_with_count


@settings(max_examples=12, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60),
       parts=st.integers(1, 7))
def test_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k int, i int").repartition(parts)
    keyed, n = dense_keys_with_count(df, [F.col("k").asc_nulls_first(), F.col("i").asc()], "key", num_partitions=parts)
    rows = keyed.collect()
    assert n == len(values)
    assert sorted(r.key for r in rows) == list(range(1, len(values) + 1))
    expected = sorted(((v is not None, v if v is not None else 0, i) for i, v in enumerate(values)))
    by_key = [(r.k is not None, r.k if r.k is not None else 0, r.i) for r in sorted(rows, key=lambda r: r.key)]
    assert by_key == expected


def test_ties_get_consecutive_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (1,), (2,)], "k int")
    rows = dense_keys_with_count(df, [F.col("k").asc()], "key", num_partitions=3)[0].collect()
    keys = sorted((r.k, r.key) for r in rows)
    assert [k for _, k in keys] == [1, 2, 3, 4, 5]
    assert sorted(k for v, k in keys if v == 1) == [2, 3, 4]
