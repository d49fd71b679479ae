"""Storing intermediate results where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from goldleaf.sources.tables import new_run_dir, shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and go on from its rows in the cluster's shared checkpoint folder.

    Spark removes the rows once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`cut` for wide rows: write ``df`` as compressed Parquet under the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
