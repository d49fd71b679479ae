"""Reading the warehouse's input tables and locating its shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from goldleaf.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``source_dir``, with its declared schema if it has one."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def table_glob(source_dir: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` of ``source_dir``, file or folder.

    Streaming file sources need a folder or a pattern rather than a single file.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables of ``source_dir`` by name."""
    return {n: read_table(spark, source_dir, n) for n in names}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Only when neither is set, as in a local test session, a
    fresh private folder is created and installed as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="goldleaf-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/goldleaf/{purpose}/{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """The folder of the stored warehouse: tables, audit, histories and the state of streams.

    It is ``spark.goldleaf.warehouse.dir`` if set, else a folder in Spark's own warehouse
    (``spark.sql.warehouse.dir``), so it stays the same from one application to the next.
    """
    own = spark.conf.get("spark.goldleaf.warehouse.dir", None)
    return own or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/goldleaf"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

