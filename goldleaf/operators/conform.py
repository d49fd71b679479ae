"""The table schema as a data contract: cast, then set aside rows that break it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.schemas import MAX_TEXT_LEN


def conform(df: DataFrame, schema: T.StructType, max_len: int = MAX_TEXT_LEN) -> tuple[DataFrame, DataFrame]:
    """Order and cast ``df``'s columns to ``schema``; return (conforming rows, rejected rows).

    A row is rejected with ``reason`` ``bad_type`` when a non-null value does not
    cast to its column's type, or ``too_long`` when a text value has more than
    ``max_len`` characters.  Both outputs come from one projection of the input.
    """
    casts, bad_type, too_long = [], F.lit(False), F.lit(False)
    for f in schema.fields:
        raw = F.col(f.name)
        cast = raw.try_cast(f.dataType)
        casts.append(cast.alias(f.name))
        bad_type = bad_type | (raw.isNotNull() & cast.isNull())
        if isinstance(f.dataType, T.StringType):
            too_long = too_long | F.coalesce(F.length(raw) > max_len, F.lit(False))
    reason = F.when(bad_type, F.lit("bad_type")).when(too_long, F.lit("too_long"))
    checked = df.select(*casts, reason.alias("reason"))
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    rejected = checked.filter(F.col("reason").isNotNull())
    return good, rejected
