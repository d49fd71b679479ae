"""The delivered-file jobs written as SQL over ``feed_lines``, generated from the bronze schemas.

Lists are 1-based in SQL.  Each feed's reject rule is one CASE over its fields,
in the order field count, type, length.
"""

from pyspark.sql import types as T

from goldleaf.plans.gold_sql import GOLD_CTES
from goldleaf.plans.silver_sql import SILVER_CTES, silver_sales_cte
from goldleaf.schemas import BRONZE_SCHEMAS, FEED_PREFIXES, MAX_REJECTS, MAX_TEXT_LEN

_SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER"}


def _feed_case() -> str:
    whens = " ".join(f"WHEN lower(file_name) LIKE '{p}%' THEN '{t}'" for p, t in FEED_PREFIXES.items())
    return f"CASE {whens} END"


def _ts_text(t: str) -> str:
    return f"CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE {t} END"


def _valid(dtype: T.DataType, t: str) -> str:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {_SQL_TYPES[type(dtype)]}) IS NOT NULL)"
    if isinstance(dtype, T.DateType):
        return f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL)"
    return (f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"AND try_strptime({_ts_text(t)}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def _reason(table: str) -> str:
    fields = BRONZE_SCHEMAS[table].fields
    bad, long = [], []
    for i, f in enumerate(fields, start=1):
        raw = f"fields[{i}]"
        if isinstance(f.dataType, T.StringType):
            long.append(f"length({raw}) > {MAX_TEXT_LEN}")
        else:
            t = f"trim({raw}, ' ')"
            bad.append(f"({t} <> '' AND NOT {_valid(f.dataType, t)})")
    return (f"CASE WHEN len(fields) <> {len(fields)} THEN 'field_count' "
            f"WHEN {' OR '.join(bad) or 'false'} THEN 'bad_type' "
            f"WHEN {' OR '.join(long) or 'false'} THEN 'too_long' END")


def _bind(table: str) -> str:
    cols = []
    for i, f in enumerate(BRONZE_SCHEMAS[table].fields, start=1):
        raw = f"fields[{i}]"
        t = f"trim({raw}, ' ')"
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {raw} <> '' THEN {raw} END AS {f.name}")
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            cols.append(f"CASE WHEN {t} <> '' THEN TRY_CAST({t} AS {_SQL_TYPES[type(f.dataType)]}) END AS {f.name}")
        elif isinstance(f.dataType, T.DateType):
            cols.append(f"CASE WHEN {t} <> '' THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END AS {f.name}")
        else:
            cols.append(f"CASE WHEN {t} <> '' THEN try_strptime({_ts_text(t)}, '%Y-%m-%d %H:%M:%S') END AS {f.name}")
    return ", ".join(cols)


def parsed_ctes(which: str = "max") -> str:
    """CTEs ``deliveries`` (one delivery per file: ``max`` latest, ``min`` first), ``parsed``,
    ``status`` and ``accepted``."""
    reason = "CASE bronze_table " + " ".join(f"WHEN '{t}' THEN ({_reason(t)})" for t in BRONZE_SCHEMAS) + " END"
    return f"""deliveries AS (
  SELECT f.* FROM feed_lines f
  JOIN (SELECT file_name, {which}(received_at) AS r FROM feed_lines GROUP BY file_name) d
    ON f.file_name = d.file_name AND f.received_at = d.r),
split AS (
  SELECT file_name, received_at, line_no, line, {_feed_case()} AS bronze_table,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM deliveries),
parsed AS (
  SELECT *, {reason} AS reason FROM (
    SELECT *, string_split(body, ',') AS fields FROM split
    WHERE line_no <> 1 AND body <> '' AND bronze_table IS NOT NULL)),
status AS (
  SELECT s.file_name, s.bronze_table, s.received_at, count(p.line_no) AS data_lines,
         count(p.reason) AS rows_rejected
  FROM (SELECT DISTINCT file_name, bronze_table, received_at FROM split WHERE bronze_table IS NOT NULL) s
  LEFT JOIN parsed p ON p.file_name = s.file_name AND p.received_at = s.received_at GROUP BY 1, 2, 3),
accepted AS (
  SELECT p.* FROM parsed p JOIN status s ON p.file_name = s.file_name AND p.received_at = s.received_at
  WHERE p.reason IS NULL AND s.rows_rejected <= {MAX_REJECTS})"""


def bound_cte(table: str, name: str | None = None, keep: str = "") -> str:
    """A CTE of the accepted lines of ``table`` bound to its schema (after :func:`parsed_ctes`)."""
    return f"""{name or table} AS (
  SELECT {keep}{_bind(table)} FROM accepted WHERE bronze_table = '{table}')"""


READ_FEED_REJECTS_SQL = f"""WITH {parsed_ctes()}
SELECT file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"""

FEED_REJECT_SUMMARY_SQL = f"""WITH {parsed_ctes()},
per AS (SELECT file_name, reason, count(*) AS rejected_lines FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2)
SELECT file_name, reason, rejected_lines, sum(rejected_lines) OVER (PARTITION BY file_name) > {MAX_REJECTS} AS file_failed
FROM per"""

LOAD_BRONZE_SQL = f"""WITH {parsed_ctes()}
SELECT file_name, bronze_table, received_at, data_lines, rows_rejected,
       CASE WHEN rows_rejected > {MAX_REJECTS} THEN 0 ELSE data_lines - rows_rejected END AS rows_loaded,
       CASE WHEN rows_rejected > {MAX_REJECTS} THEN 'failed' ELSE 'loaded' END AS status
FROM status"""

READ_SALES_FEED_SQL = f"""WITH {parsed_ctes()}, {bound_cte('crm_sales_details', keep='file_name, line_no, ')}
SELECT * FROM crm_sales_details"""

CHECK_REDELIVERIES_SQL = """WITH d AS (SELECT file_name, received_at, count(*) AS lines FROM feed_lines GROUP BY 1, 2),
firsts AS (SELECT file_name, min(received_at) AS first_received FROM feed_lines GROUP BY 1),
first_lines AS (SELECT f.file_name, f.line_no, f.line FROM feed_lines f JOIN firsts x
                ON f.file_name = x.file_name AND f.received_at = x.first_received),
matched AS (SELECT f.file_name, f.received_at, count(*) AS matched FROM feed_lines f
            WHERE EXISTS (SELECT 1 FROM first_lines l WHERE l.file_name = f.file_name AND l.line_no = f.line_no
                          AND l.line = f.line) GROUP BY 1, 2),
per AS (SELECT d.*, coalesce(m.matched, 0) AS matched,
               (SELECT d2.lines FROM d d2 JOIN firsts x2 ON d2.file_name = x2.file_name AND d2.received_at = x2.first_received
                WHERE d2.file_name = d.file_name) AS first_lines
        FROM d LEFT JOIN matched m ON d.file_name = m.file_name AND d.received_at = m.received_at)
SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       bool_and(lines = first_lines AND matched = lines) AS identical
FROM per GROUP BY file_name HAVING count(*) > 1"""

_STREAM_ROWS = f"""{parsed_ctes('min')},
{bound_cte('crm_sales_details', 'bound_sales', keep='file_name, line_no, received_at, ')},
{silver_sales_cte('bound_sales', extra='file_name, line_no, received_at, ')}"""

SALES_FEED_STREAM_SQL = f"""WITH {_STREAM_ROWS}
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price FROM silver_sales"""

MONTHLY_SALES_STREAM_SQL = f"""WITH {_STREAM_ROWS}
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS sales_month, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

LATE_LINE_PROFILE_SQL = f"""WITH {_STREAM_ROWS},
per AS (SELECT file_name, any_value(received_at) AS received_at, count(*) AS lines, max(sls_order_dt) AS max_dt
        FROM silver_sales GROUP BY file_name),
marks AS (SELECT p.*, (SELECT max(q.max_dt) FROM per q WHERE q.received_at < p.received_at) AS high_water FROM per p),
late AS (SELECT s.file_name, count(*) AS late_lines, CAST(max(m.high_water - s.sls_order_dt) AS INTEGER) AS max_lateness_days
         FROM silver_sales s JOIN marks m ON s.file_name = m.file_name
         WHERE s.sls_order_dt < m.high_water GROUP BY s.file_name)
SELECT m.file_name, m.received_at, m.lines, coalesce(l.late_lines, 0) AS late_lines, l.max_lateness_days
FROM marks m LEFT JOIN late l ON m.file_name = l.file_name"""

UPSERT_CUSTOMERS_SQL = f"""WITH {parsed_ctes('min')},
{bound_cte('crm_cust_info', 'arrived', keep='received_at, line_no, ')},
chosen AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
                               received_at DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
  FROM arrived WHERE cst_id IS NOT NULL) WHERE rn = 1)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM chosen"""

ORDER_NUMBER_KEYS_SQL = """SELECT order_number, row_number() OVER (ORDER BY order_number) AS order_key
FROM (SELECT DISTINCT sls_ord_num AS order_number FROM crm_sales_details WHERE sls_ord_num IS NOT NULL)"""

LOAD_SILVER_SQL = f"""WITH {SILVER_CTES}
SELECT 'silver_customers' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver_demographics', count(*) FROM silver_demographics
UNION ALL SELECT 'silver_locations', count(*) FROM silver_locations
UNION ALL SELECT 'silver_categories', count(*) FROM silver_categories"""

_VIEW_COUNTS = """SELECT 'dim_customers' AS view_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

PUBLISH_GOLD_SQL = f"WITH {GOLD_CTES}\n{_VIEW_COUNTS}"

WAREHOUSE_REFRESH_SQL = (f"WITH {parsed_ctes()},\n" + ",\n".join(bound_cte(t) for t in BRONZE_SCHEMAS)
                         + f",\n{GOLD_CTES}\n{_VIEW_COUNTS}")

SNAPSHOT_GOLD_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(year(sales_date) AS INTEGER) AS sales_year, count(*) AS row_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales GROUP BY 1"""

CUSTOMER_HISTORY_SQL = f"""WITH {parsed_ctes('min')},
{bound_cte('crm_cust_info', 'arrived', keep='file_name, received_at, line_no, ')}
SELECT file_name, line_no, cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       CAST(cst_create_date AS DATE) AS valid_from,
       CASE WHEN cst_create_date IS NOT NULL THEN CAST(lead(cst_create_date) OVER w AS DATE) - 1 END AS valid_to,
       lead(line_no) OVER w IS NULL AS is_current
FROM arrived WHERE cst_id IS NOT NULL
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST, received_at, line_no, file_name)"""
