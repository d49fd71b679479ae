"""Load jobs: bronze from delivered files, silver from bronze, gold views and snapshots.

Every table write goes through :class:`goldleaf.sources.store.TableStore`, so a
failed write keeps the table's previous version, a reader never sees a half-written
table, and each write is recorded in an append-only audit table.  Passing the same
``run_id`` again resumes a stopped run: tables already committed by that run are
not written twice.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.plans import analytics as A
from goldleaf.plans import silver as S
from goldleaf.plans import feeds as FJ
from goldleaf.plans.gold import Dimension, customer_key_list, customers_integrated, fact_sales, keep_customer_keys
from goldleaf.plans.star import Star
from goldleaf.schemas import AS_OF, BRONZE_SCHEMAS, BRONZE_TABLES, GOLD_DESCRIPTIONS, LOADED_AT, MAX_REJECTS, SILVER_SOURCES
from goldleaf.sources import feeds as FD
from goldleaf.sources.store import TableStore

CATALOG = "gold"
AUDIT_TABLE = "load_audit"
FILES_TABLE = "bronze_files"
REJECTS_TABLE = "bronze_rejects"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def new_run_id() -> str:
    return uuid.uuid4().hex


def input_fingerprint(df: DataFrame) -> str:
    """A content hash of a table (row count and an order-independent sum of row hashes)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).collect()[0]
    return f"{row['n']}-{row['h']}"


class Audit:
    """Collects audit rows of one run and appends them to the store's audit table."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.rows: list[tuple] = []
        self.failed: list[str] = []

    def record(self, layer: str, table: str, status: str, rows: int | None, seconds: float, error: str | None) -> None:
        self.rows.append((self.run_id, layer, table, status, rows, max(float(seconds), 0.0), error,
                          _dt.datetime.now(_dt.timezone.utc)))
        if status == "failed":
            self.failed.append(f"{layer}.{table}")

    def flush(self) -> None:
        if self.rows:
            spark = self.store.spark
            self.store.append(AUDIT_TABLE, spark.createDataFrame(self.rows, AUDIT_SCHEMA))
            self.rows = []

    def result(self) -> DataFrame:
        """This run's audit rows, as stored."""
        return self.store.read_appended(AUDIT_TABLE, AUDIT_SCHEMA).filter(F.col("run_id") == self.run_id).select(
            "layer", "table_name", "status", "row_count", "seconds", "error")


def write_audited(store: TableStore, audit: Audit, layer: str, table: str, df: DataFrame,
                  run_id: str, partition_by: list[str] | None = None, pending: list | None = None) -> int | None:
    """Write one table version; record success or failure.  Returns the rows written, or None.

    With ``pending`` the written version is not committed yet but added to that list,
    for the caller to commit together with the other tables of its step.
    """
    done = store.committed_in_run(table, run_id)
    if done is not None:
        return int(done["row_count"])
    start = time.monotonic()
    try:
        if pending is None:
            rows = store.write(table, df, run_id=run_id, partition_by=partition_by)["rows"]
        else:
            version, path, rows = store.write_uncommitted(table, df, partition_by=partition_by)
            pending.append((table, version, path, rows))
    except Exception as exc:
        audit.record(layer, table, "failed", None, time.monotonic() - start, f"{type(exc).__name__}: {exc}")
        return None
    audit.record(layer, table, "success", rows, time.monotonic() - start, None)
    return rows


def load_bronze(spark: SparkSession, feed_lines: DataFrame, store: TableStore, run_id: str | None = None,
                max_rejects: int = MAX_REJECTS, audit: Audit | None = None) -> DataFrame:
    """Load the latest delivery of every file into its bronze table by position.

    Bad lines go to the rejects table with their reason; a file with more than
    ``max_rejects`` rejected lines fails and loads nothing.  Returns one row per file.
    The parsed lines are checkpointed once and then split into the six tables,
    the rejects and the per-file status, written concurrently and committed
    together in one append to the commit log.
    """
    run_id = run_id or new_run_id()
    own_audit = audit is None
    audit = audit or Audit(store, run_id)
    latest = FD.select_deliveries(feed_lines, "latest")
    parsed = FD.parse_lines(latest).checkpoint(eager=True)
    status = FD.delivery_status(parsed, max_rejects, latest)
    loaded = status.filter(F.col("status") == "loaded").select("file_name", "received_at")
    accepted = parsed.filter(F.col("reason").isNull()).join(loaded, ["file_name", "received_at"], "left_semi")
    pending: list = []
    writes = [lambda t=t: write_audited(store, audit, "bronze", t, FD.bind(accepted, t), run_id, pending=pending)
              for t in BRONZE_TABLES]
    writes.append(lambda: store_write_once(store, REJECTS_TABLE, FD.rejected_lines(parsed), run_id, pending))
    writes.append(lambda: store_write_once(store, FILES_TABLE, status, run_id, pending))
    run_concurrently(writes)
    if pending:
        store.commit_group(pending, run_id)
    if own_audit:
        audit.flush()
    return store.read(FILES_TABLE).select("file_name", "bronze_table", "received_at", "data_lines", "rows_rejected",
                                          "rows_loaded", "status")


def bulk_load(spark: SparkSession, path: str, table: str, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Replace the bronze ``table`` by the rows of one CSV file, bound by position; returns the stored rows.

    The first line is a header.  Rejected lines, however many, go to ``<table>_rejects`` with their number and reason, and both
    tables are committed together.
    """
    lines = FD.bulk_lines(spark, path, table)
    rows = FD.bind(lines.filter(F.col("fields").isNotNull() & F.col("reason").isNull()), table)
    rejects = f"{table}_rejects"
    store.commit_group(run_concurrently([
        lambda: (table, *store.write_uncommitted(table, rows)),
        lambda: (rejects, *store.write_uncommitted(rejects, FD.bulk_rejects(lines))),
    ]), run_id or new_run_id())
    return store.read(table)


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent table writes as concurrent Spark jobs; results in task order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def store_write_once(store: TableStore, table: str, df: DataFrame, run_id: str, pending: list) -> None:
    """Write a version of a table not audited per write, unless this run already committed one."""
    if store.committed_in_run(table, run_id) is None:
        pending.append((table, *store.write_uncommitted(table, df)))


def load_silver(spark: SparkSession, bronze: dict[str, DataFrame], store: TableStore, run_id: str | None = None,
                as_of: _dt.date = AS_OF, loaded_at: _dt.datetime = LOADED_AT, audit: Audit | None = None,
                publish: bool = True) -> DataFrame:
    """Rebuild the six silver tables from bronze DataFrames, stamping each row with ``loaded_at``.

    A failed table keeps its previous version and is reported with a null row
    count.  After the load the gold views are re-registered over the stored silver, also
    if some tables failed (``publish=False`` skips that).
    """
    run_id = run_id or new_run_id()
    own_audit = audit is None
    audit = audit or Audit(store, run_id)
    pending: list = []
    writes = [lambda n=n, src=src, b=b: write_audited(store, audit, "silver", n, b(bronze[src], as_of, loaded_at),
                                                      run_id, pending=pending)
              for n, (src, b) in S.SILVER_BUILDERS.items()]
    counts = list(zip(S.SILVER_BUILDERS, run_concurrently(writes)))
    if pending:
        store.commit_group(pending, run_id)
    if own_audit:
        audit.flush()
    if publish and all(store.exists(name) for name in SILVER_SOURCES):
        register_gold(spark, store, as_of, loaded_at)
        if catalog_published(spark):
            publish_catalog(spark, store, as_of, loaded_at)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_star(spark: SparkSession, store: TableStore, as_of: _dt.date = AS_OF,
                loaded_at: _dt.datetime = LOADED_AT) -> Star:
    """A :class:`Star` over the latest committed silver tables of ``store``."""
    silver_tables = {name: store.read(name) for name in SILVER_SOURCES}
    return Star(spark, store.root, as_of, loaded_at, silver_tables=silver_tables)


def register_gold(spark: SparkSession, store: TableStore, as_of: _dt.date = AS_OF,
                  loaded_at: _dt.datetime = LOADED_AT) -> Star:
    """Register ``dim_customers``, ``dim_products`` and ``fact_sales`` as views over the latest silver.

    Other sessions of the application read them as ``global_temp.<name>``.
    """
    star = stored_star(spark, store, as_of, loaded_at)
    customers, products = star.dimensions()
    views = {"dim_customers": customers.df, "dim_products": products.df, "fact_sales": star.fact_sales}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceGlobalTempView(name)
    return star


def publish_gold(spark: SparkSession, store: TableStore, as_of: _dt.date = AS_OF,
                 loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Register the gold views and return each one's name and row count.

    Every silver load registers them again, so the views follow it.
    """
    star = register_gold(spark, store, as_of, loaded_at)
    fact_rows = spark.table("fact_sales").count()
    rows = [("dim_customers", star.dim_customers.rows), ("dim_products", star.dim_products.rows),
            ("fact_sales", fact_rows)]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def publish_catalog(spark: SparkSession, store: TableStore, as_of: _dt.date = AS_OF,
                    loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Publish the star schema over the latest silver as described views in the database ``gold``; see :func:`describe_catalog`.

    The views read a stored snapshot by its files, so any application that opens the same catalog can query them by name without
    this library.  Every later silver load publishes again, and all three views then show the new snapshot.
    """
    star = stored_star(spark, store, as_of, loaded_at)
    snapshot_gold(spark, star, store)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG} COMMENT 'Sales by customer and product'")
    for view, (about, columns) in GOLD_DESCRIPTIONS.items():
        described = ", ".join(f"`{name}` COMMENT '{text}'" for name, text in columns.items())
        path = store.current(f"gold_{view}")["path"]
        spark.sql(f"CREATE OR REPLACE VIEW {CATALOG}.{view} ({described}) COMMENT '{about}' "
                  f"AS SELECT {', '.join(f'`{name}`' for name in columns)} FROM parquet.`{path}`")
    return describe_catalog(spark)


def catalog_published(spark: SparkSession) -> bool:
    return all(spark.catalog.tableExists(f"{CATALOG}.{view}") for view in GOLD_DESCRIPTIONS)


def describe_catalog(spark: SparkSession) -> DataFrame:
    """Every column of the published views as the catalog has it: position, type, description, rows, and rows that are not null."""
    out = None
    for view in GOLD_DESCRIPTIONS:
        df = spark.table(f"{CATALOG}.{view}")
        filled = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*(F.count(F.col(name)) for name in df.columns)).alias("filled"))
        columns = F.array(*(F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"),
                                     F.lit(f.metadata.get("comment")).alias("about")) for f in df.schema.fields))
        part = filled.select("row_count", "filled", F.posexplode(columns).alias("at", "c")).select(
            F.lit(view).alias("view_name"), (F.col("at") + 1).alias("column_position"), F.col("c.name").alias("column_name"),
            F.col("c.type").alias("data_type"), F.col("c.about").alias("description"), "row_count",
            F.get("filled", F.col("at")).alias("filled_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def load_audit(spark: SparkSession, feed_lines: DataFrame, bronze: dict[str, DataFrame], store: TableStore,
               run_id: str | None = None) -> DataFrame:
    """One bronze load over ``feed_lines`` and one silver load over ``bronze``; this run's audit rows."""
    run_id = run_id or new_run_id()
    audit = Audit(store, run_id)
    load_bronze(spark, feed_lines, store, run_id, audit=audit)
    load_silver(spark, bronze, store, run_id, audit=audit)
    audit.flush()
    return audit.result()


def warehouse_refresh(spark: SparkSession, feed_lines: DataFrame, store: TableStore, run_id: str | None = None,
                      as_of: _dt.date = AS_OF, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Delivered files to gold: bronze load, silver load on that bronze, gold views.

    The run id defaults to a fingerprint of the delivered lines and the parameters, so a rerun
    with the same ones resumes a stopped run.  Tables that still hold this run's data are
    not written again; any that another load has replaced since are.
    """
    run_id = run_id or f"{input_fingerprint(feed_lines)}-{as_of.isoformat()}-{loaded_at.isoformat()}"
    audit = Audit(store, run_id)
    load_bronze(spark, feed_lines, store, run_id, audit=audit)
    _stop_on_failure(audit)
    bronze = {t: store.read(t) for t in BRONZE_TABLES}
    load_silver(spark, bronze, store, run_id, as_of, loaded_at, audit=audit, publish=False)
    _stop_on_failure(audit)
    audit.flush()
    return publish_gold(spark, store, as_of, loaded_at)


class LoadFailed(RuntimeError):
    """A table write failed; its previous version is kept and a rerun with the same run id resumes."""


def _stop_on_failure(audit: Audit) -> None:
    if audit.failed:
        audit.flush()
        raise LoadFailed(f"run {audit.run_id}: failed writes {', '.join(audit.failed)}")


def snapshot_gold(spark: SparkSession, star: Star, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Store the star schema as one snapshot; the fact is partitioned by sales year.

    The three tables are written first and committed together in one log append,
    so readers switch to the new snapshot all at once and a failure keeps the
    previous one.  Returns per partition: year, rows and sales total.
    """
    run_id = run_id or new_run_id()
    fact = star.fact_sales.withColumn("sales_year", F.year("sales_date"))
    customers, products = star.dimensions()
    written = run_concurrently([
        lambda: ("gold_dim_customers", *store.write_uncommitted("gold_dim_customers", customers.df)),
        lambda: ("gold_dim_products", *store.write_uncommitted("gold_dim_products", products.df)),
        lambda: ("gold_fact_sales", *store.write_uncommitted("gold_fact_sales", fact, partition_by=["sales_year"])),
    ])
    store.commit_group([(t, v, p, n) for t, v, p, n in written], run_id)
    stored = store.read("gold_fact_sales")
    return stored.groupBy(F.col("sales_year").cast("int").alias("sales_year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("long").alias("total_sales"))


def snapshot_star(spark: SparkSession, store: TableStore) -> Star:
    """A :class:`Star` whose dimensions and fact are the latest stored gold snapshot.

    Reports run on it read the stored tables instead of rebuilding the star, and
    all of them see the same surrogate keys.  Spark knows the stored tables' sizes and
    broadcasts small ones by itself.
    """
    star = Star(spark, store.root)
    customers, products = store.current("gold_dim_customers"), store.current("gold_dim_products")
    if customers is None or products is None:
        raise FileNotFoundError(f"no gold snapshot under {store.root}")
    star.__dict__["dim_customers"] = Dimension(spark.read.parquet(customers["path"]), int(customers["row_count"]))
    star.__dict__["dim_products"] = Dimension(spark.read.parquet(products["path"]), int(products["row_count"]))
    star.__dict__["fact_sales"] = store.read("gold_fact_sales").drop("sales_year")
    return star


def stored_gold_reports(spark: SparkSession, store: TableStore, run_id: str | None = None,
                        as_of: _dt.date = AS_OF) -> DataFrame:
    """Run the analyses over the stored gold snapshot and store them as tables ``report_<name>``.

    All reports read the same snapshot; those on single products or customers carry its surrogate
    key.  They are committed together once all are written, so a failure keeps the earlier ones.
    Returns one row per report: its name, rows, and sales total (null if it has no sales).
    """
    star = snapshot_star(spark, store)
    fact, customers, products = star.fact_sales, star.dim_customers, star.dim_products
    reports = {
        "sales_over_time": (A.sales_over_time(fact), "total_sales"),
        "cumulative_sales": (A.cumulative_sales(fact), "total_sales"),
        "yoy_performance": (A.yoy_performance(fact, products, keys=["product_key"]), "current_sales"),
        "part_to_whole": (A.part_to_whole(fact, products), "total_sales"),
        "segment_products": (A.segment_products(products), None),
        "segment_customers": (A.segment_customers(fact), None),
        "report_customers": (A.report_customers(fact, customers, as_of, keys=["customer_key"]), "total_sales"),
        "report_products": (A.report_products(fact, products, as_of, keys=["product_key"]), "total_sales"),
    }

    def write(name: str, df: DataFrame, total: str | None) -> tuple[tuple, tuple]:
        version, path, rows = store.write_uncommitted(f"report_{name}", df)
        sales = spark.read.schema(df.schema).parquet(path).agg(F.sum(total)).first()[0] if total else None
        return (f"report_{name}", version, path, rows), (name, rows, sales)

    written = run_concurrently([lambda n=n, df=df, total=total: write(n, df, total) for n, (df, total) in reports.items()])
    store.commit_group([entry for entry, _ in written], run_id or new_run_id())
    return spark.createDataFrame([row for _, row in written], "report_name string, row_count bigint, total_sales bigint")


def customer_history(spark: SparkSession, feed_lines: DataFrame, store: TableStore, run_id: str | None = None,
                     max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Store every accepted customer record of the delivered files as a type-2 history, and the rejected lines.

    See :func:`goldleaf.plans.feeds.customer_records` for the rows.
    """
    parsed = FJ.parsed_customer_lines(feed_lines)
    written = run_concurrently([
        lambda: ("customer_history", *store.write_uncommitted("customer_history", FJ.customer_records(parsed, max_rejects))),
        lambda: ("customer_history_rejects", *store.write_uncommitted("customer_history_rejects", FD.rejected_lines(parsed))),
    ])
    store.commit_group(written, run_id or new_run_id())
    return store.read("customer_history")


def incremental_fact_sales(spark: SparkSession, feed_lines: DataFrame, store: TableStore,
                           max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Extend the stored sales fact by the sales files of ``feed_lines``; returns the whole fact.

    New lines get their keys from the stored dimensions and are stored as a part beside the
    snapshot's fact, together with the rejected lines and the names of the files seen.  A file counts
    once, however often it is delivered or this is run; a part appears only once it is complete.
    """
    star = snapshot_star(spark, store)
    snapshot = store.current("gold_fact_sales")["version"]
    new = unseen_files(feed_lines, FJ.SALES_TABLE, store, "gold_fact_files")
    rejects = FD.rejected_lines(FD.parse_lines(FD.select_deliveries(new, "first")))
    added = fact_sales(FJ.sales_stream_rows(new, max_rejects), star.dim_products, star.dim_customers)
    if not new.isEmpty():
        store.commit_group(run_concurrently([
            lambda: ("gold_fact_added", *store.write_uncommitted("gold_fact_added", added)),
            lambda: ("gold_fact_rejects", *store.write_uncommitted("gold_fact_rejects", rejects)),
            lambda: ("gold_fact_files", *store.write_uncommitted("gold_fact_files", new.select("file_name").distinct())),
        ]), snapshot)
    parts = store.parts("gold_fact_added", snapshot)
    return star.fact_sales.unionByName(spark.read.schema(added.schema).parquet(*parts)) if parts else star.fact_sales


def incremental_dim_customers(spark: SparkSession, feed_lines: DataFrame, star: Star, store: TableStore,
                              max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Bring the stored customer dimension up to date from the customer files of ``feed_lines``; returns all of it.

    ``star`` holds the tables that the stored snapshot was built from.  Customers keep the surrogate keys that stored facts
    use (see :func:`goldleaf.plans.gold.keep_customer_keys`).  The new dimension replaces the earlier one together with the
    accepted records, the rejected lines and the names of the files seen, so a failure changes nothing and a file counts once.
    """
    written = write_customer_update(spark, feed_lines, star, store, max_rejects)
    if written:
        store.commit_group(written, store.current("gold_fact_sales")["version"])
    return store.read("gold_dim_customers")


def unseen_files(feed_lines: DataFrame, table: str, store: TableStore, seen_table: str) -> DataFrame:
    """The lines of ``table``'s files that ``seen_table`` doesn't name since the last gold snapshot."""
    new = feed_lines.filter(FD.feed_of(F.col("file_name")) == table)
    seen = store.parts(seen_table, store.current("gold_fact_sales")["version"])
    return new.join(store.spark.read.parquet(*seen), "file_name", "left_anti") if seen else new


def write_customer_update(spark: SparkSession, feed_lines: DataFrame, star: Star, store: TableStore,
                          max_rejects: int = MAX_REJECTS) -> list[tuple[str, str, str, int]]:
    """Write what :func:`incremental_dim_customers` stores, for the caller to commit; nothing if no file is new."""
    snapshot = store.current("gold_fact_sales")["version"]
    new = unseen_files(feed_lines, FJ.CUSTOMER_TABLE, store, "gold_customer_files")
    if new.isEmpty():
        return []
    parsed = FJ.parsed_customer_lines(new)
    accepted = FD.bind(FD.accepted_lines(parsed, max_rejects), FJ.CUSTOMER_TABLE)
    records = store.write_uncommitted("gold_customer_records", accepted)
    earlier = store.parts("gold_customer_records", snapshot)
    added = spark.read.schema(BRONZE_SCHEMAS[FJ.CUSTOMER_TABLE]).parquet(records[1], *earlier)
    updated = Star(spark, star.source_dir, star.as_of, star.loaded_at, bronze={
        FJ.CUSTOMER_TABLE: star.bronze(FJ.CUSTOMER_TABLE).unionByName(added),
        **{table: star.bronze(table) for table in ("erp_cust_az12", "erp_loc_a101")}})
    keys = (store.read("gold_customer_keys") if earlier else customer_key_list(store.read("gold_dim_customers")))
    dimension, keys = keep_customer_keys(
        customers_integrated(*[updated.silver(f"silver_{name}") for name in ("customers", "demographics", "locations")]), keys)
    written = run_concurrently([
        lambda: ("gold_dim_customers", *store.write_uncommitted("gold_dim_customers", dimension)),
        lambda: ("gold_customer_keys", *store.write_uncommitted("gold_customer_keys", keys)),
        lambda: ("gold_customer_rejects", *store.write_uncommitted("gold_customer_rejects", FD.rejected_lines(parsed))),
        lambda: ("gold_customer_files", *store.write_uncommitted("gold_customer_files", new.select("file_name").distinct())),
    ])
    return [("gold_customer_records", *records), *written]
