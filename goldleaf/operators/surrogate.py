"""Dense surrogate keys 1..N in a global order, without a single-partition window.

A window with no partition moves every row to one task.  Instead the rows are
range-partitioned on the sort key and sorted within partitions, and that layout is
checkpointed to the shared checkpoint folder so it cannot change between passes.
Per-partition row counts (one number per partition) are prefix-summed into offsets,
and each row's key is its partition offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.sources.tables import shared_dir

# Position bits of monotonically_increasing_id: the partition index sits above them.
_ROW_BITS = 33


def dense_keys_with_size(df: DataFrame, order: Sequence[Column], out: str,
                         num_partitions: int | None = None) -> tuple[DataFrame, int, int]:
    """Number the rows of ``df`` 1..N by ``order`` into column ``out``; also return N and the rows' size in bytes.

    ``order`` lists sort expressions (ascending sorts put nulls first).  Rows that tie
    on every expression get consecutive keys in an arbitrary order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order).checkpoint(eager=False)

    # The first action computes the layout and counts rows per partition; the checkpoint
    # files are written right after it, and every later read uses them.
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    width = sum(text, F.lit(16 * (len(df.columns) + 1))).cast("long")
    counts = laid_out.groupBy(F.spark_partition_id().alias("_pid")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(width).alias("size")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), total))
        total += int(row["count"])
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")

    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - (pid.cast("long") * F.lit(1 << _ROW_BITS))
    numbered = (laid_out.select("*", pid.alias("_pid"), position.alias("_pos"))
                .join(F.broadcast(offsets_df), "_pid")
                .withColumn(out, F.col("_offset") + F.col("_pos") + F.lit(1))
                .drop("_pid", "_pos", "_offset"))
    return numbered.select(out, *df.columns), total, sum(row["size"] for row in counts)


def dense_keys_with_count(df: DataFrame, order: Sequence[Column], out: str,
                          num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`dense_keys_with_size` without the size."""
    return dense_keys_with_size(df, order, out, num_partitions)[:2]


def dense_keys(df: DataFrame, order: Sequence[Column], out: str, num_partitions: int | None = None) -> DataFrame:
    """:func:`dense_keys_with_count` without the count."""
    return dense_keys_with_count(df, order, out, num_partitions)[0]


def surrogate_keys(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number rows 1..N in a global order into ``out`` (see :func:`dense_keys_with_size`)."""
    return dense_keys(df, order, out)
