"""Jobs over delivered feed files: rejects, redeliveries, late lines and the sales feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions import cleanse as C
from goldleaf.plans.silver import silver_sales
from goldleaf.schemas import CRM_GENDER, MARITAL_STATUS, MAX_REJECTS
from goldleaf.sources import feeds as FD

SALES_TABLE = "crm_sales_details"
CUSTOMER_TABLE = "crm_cust_info"


def read_feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Every line of the latest deliveries that cannot be bound to its feed, with the reason."""
    return FD.rejected_lines(FD.parse_lines(FD.select_deliveries(feed_lines, "latest")))


def feed_reject_summary(feed_lines: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Rejected lines per file and reason, flagging files whose rejects make the load fail."""
    rejects = read_feed_rejects(feed_lines)
    per = rejects.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected_lines"))
    file_total = F.sum("rejected_lines").over(Window.partitionBy("file_name"))
    return per.select("file_name", "reason", "rejected_lines", (file_total > max_rejects).alias("file_failed"))


def read_sales_feed(feed_lines: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Accepted lines of the loaded sales files (latest delivery), typed, with their file and line."""
    parsed = FD.parse_lines(FD.select_deliveries(feed_lines, "latest").filter(FD.feed_of(F.col("file_name")) == SALES_TABLE))
    return FD.bind(FD.accepted_lines(parsed, max_rejects), SALES_TABLE, keep=("file_name", "line_no"))


def check_redeliveries(feed_lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every re-delivery repeats the first exactly.

    The text of files delivered once is never compared.  For the others, exact set comparison: each delivery's (line_no, line) pairs are semi-joined to
    the first delivery's, and a delivery is identical when it has as many lines as
    the first and all of them are found there.
    """
    deliveries = feed_lines.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    repeated = deliveries.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    deliveries = deliveries.join(repeated, "file_name", "left_semi")
    feed_lines = feed_lines.join(repeated, "file_name", "left_semi")
    firsts = deliveries.groupBy("file_name").agg(F.min("received_at").alias("first_received"))
    first_lines = feed_lines.join(firsts, (feed_lines.file_name == firsts.file_name)
                                  & (feed_lines.received_at == firsts.first_received), "left_semi").select(
        "file_name", "line_no", "line")
    matched = feed_lines.join(first_lines, ["file_name", "line_no", "line"], "left_semi").groupBy(
        "file_name", "received_at").agg(F.count(F.lit(1)).alias("matched"))
    per = (deliveries.join(matched, ["file_name", "received_at"], "left")
           .join(firsts, "file_name")
           .withColumn("first_lines", F.first(F.when(F.col("received_at") == F.col("first_received"), F.col("lines")),
                                              ignorenulls=True).over(Window.partitionBy("file_name"))))
    same = (F.col("lines") == F.col("first_lines")) & (F.coalesce(F.col("matched"), F.lit(0)) == F.col("lines"))
    return per.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.bool_and(same).alias("identical"),
    )


def sales_stream_rows(feed_lines: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Accepted sales lines of each file's first delivery, cleaned by the silver sales rules.

    This is what incremental ingestion of the files in arrival order produces,
    computed in one batch.
    """
    firsts = FD.select_deliveries(feed_lines, "first").filter(FD.feed_of(F.col("file_name")) == SALES_TABLE)
    parsed = FD.parse_lines(firsts)
    typed = FD.bind(FD.accepted_lines(parsed, max_rejects), SALES_TABLE, keep=("file_name", "line_no", "received_at"))
    return _clean_with_arrival(typed)


def _clean_with_arrival(typed: DataFrame) -> DataFrame:
    cleaned = silver_sales(typed, with_stamp=False)
    return cleaned.select("file_name", "line_no", *[c for c in cleaned.columns
                                                   if c not in ("file_name", "line_no", "received_at")])


def parsed_customer_lines(feed_lines: DataFrame) -> DataFrame:
    """The parsed lines of each customer file's first delivery."""
    return FD.parse_lines(FD.select_deliveries(feed_lines, "first").filter(FD.feed_of(F.col("file_name")) == CUSTOMER_TABLE))


def customer_records(parsed: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Every accepted customer record with the days on which it was in force.

    A customer's records follow each other by creation date (undated ones first), then by delivery
    and line.  Each ends the day before the next begins; the last is current and has no
    end.  Of several records of one date only the last is ever in force; an undated one never is.
    """
    rows = FD.bind(FD.accepted_lines(parsed, max_rejects), CUSTOMER_TABLE, keep=("file_name", "line_no", "received_at"))
    order = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first(), "received_at", "line_no", "file_name")
    following = F.lead("line_no").over(order)
    return rows.filter(F.col("cst_id").isNotNull()).select(
        "file_name", "line_no", "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_code("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode_code("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"),
        F.when(F.col("cst_create_date").isNotNull(), F.date_sub(F.lead("cst_create_date").over(order), 1)).alias("valid_to"),
        following.isNull().alias("is_current"))


def late_line_profile(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per sales file: lines whose order date precedes the latest date of earlier-received files.

    ``rows`` are cleaned stream rows (``file_name``, ``sls_order_dt``); ``arrivals``
    gives each file's ``received_at``.  The running high-water mark covers files received strictly
    earlier: those of the same day by a window within the day, the others by one over a single row per day.
    """
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.max("sls_order_dt").alias("_max_dt"))
    per_file = per_file.join(arrivals, "file_name")
    # Microseconds since the epoch, read off the wall-clock timestamp without any time zone.
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("received_at").cast("timestamp_ntz"))
    # A file without a time counts as received before all others.
    per_file = per_file.withColumn("_day", F.coalesce(F.to_date("received_at"), F.lit(_dt.date(1900, 1, 1))))
    same_day = Window.partitionBy("_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_file.groupBy("_day").agg(F.max("_max_dt").alias("_day_max")).select(
        "_day", F.max("_day_max").over(days_before).alias("_before"))
    marks = per_file.join(days, "_day").withColumn("high_water", F.greatest("_before", F.max("_max_dt").over(same_day)))
    late = rows.join(marks.select("file_name", "high_water"), "file_name").filter(
        F.col("sls_order_dt") < F.col("high_water"))
    late_per = late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.datediff("high_water", "sls_order_dt")).cast("int").alias("max_lateness_days"))
    return marks.join(late_per, "file_name", "left").select(
        "file_name", "received_at", "lines", F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        "max_lateness_days")
