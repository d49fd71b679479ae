"""The data-quality checks of :mod:`goldleaf.plans.quality` written as SQL over the raw tables."""

from goldleaf.plans.gold_sql import GOLD_CTES
from goldleaf.plans.silver_sql import SILVER_CTES

CHECK_PRIMARY_KEY_CUSTOMERS_SQL = """SELECT cst_id, count(*) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"""

CHECK_PRIMARY_KEY_PRODUCTS_SQL = """SELECT prd_id, count(*) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""

CHECK_UNIQUE_DIMS_SQL = f"""WITH {GOLD_CTES}
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS duplicate_count
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', upper(rtrim(product_number, ' ')), count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1"""

CHECK_TRIMMED_SQL = f"""WITH {SILVER_CTES},
v AS (
  SELECT 'silver_customers' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM silver_customers
  UNION ALL SELECT 'silver_customers', 'cst_lastname', cst_lastname FROM silver_customers
  UNION ALL SELECT 'silver_products', 'prd_nm', prd_nm FROM silver_products
  UNION ALL SELECT 'silver_categories', 'cat', cat FROM silver_categories
  UNION ALL SELECT 'silver_categories', 'subcat', subcat FROM silver_categories
  UNION ALL SELECT 'silver_categories', 'maintenance', maintenance FROM silver_categories)
SELECT * FROM v WHERE value <> trim(value, ' ')"""

CHECK_NON_NEGATIVE_COST_SQL = """SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"""

CHECK_SALES_DATE_ORDER_SQL = f"""WITH {SILVER_CTES}
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""

CHECK_PRODUCT_DATE_ORDER_SQL = f"""WITH {SILVER_CTES}
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt"""

CHECK_INT_DATES_SQL = """WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details)
SELECT column_name, nullif(value, 0) AS bad_value, count(*) AS occurrences FROM v
WHERE value IS NOT NULL AND (value <= 0 OR length(CAST(value AS VARCHAR)) <> 8 OR value < 19000101 OR value > 20500101
      OR try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL)
GROUP BY 1, 2"""

CHECK_MEASURES_SQL = f"""WITH {SILVER_CTES}
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price"""

CHECK_BIRTHDATES_SQL = f"""WITH {SILVER_CTES}
SELECT cid, bdate FROM silver_demographics WHERE bdate < DATE '1900-01-01' OR bdate > DATE '2025-01-01'"""

CHECK_VALIDITY_SQL = """WITH r AS (
  SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(prd_end_dt AS DATE) AS sent_end,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                       prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS derived_end
  FROM crm_prd_info)
SELECT * FROM r WHERE sent_end IS DISTINCT FROM derived_end"""

PROFILE_DOMAIN_SQL = f"""WITH {SILVER_CTES}
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS row_count FROM silver_customers GROUP BY 2
UNION ALL SELECT 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 2
UNION ALL SELECT 'gen', gen, count(*) FROM silver_demographics GROUP BY 2
UNION ALL SELECT 'cntry', cntry, count(*) FROM silver_locations GROUP BY 2
UNION ALL SELECT 'maintenance', maintenance, count(*) FROM silver_categories GROUP BY 2"""

PROFILE_GENDER_MAPPING_SQL = """SELECT gen AS raw_gen,
       CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
            WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' ELSE 'n/a' END AS standardized,
       count(*) AS row_count
FROM erp_cust_az12 GROUP BY 1, 2"""

PROFILE_COUNTRY_MAPPING_SQL = """SELECT cntry AS raw_cntry,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS standardized,
       count(*) AS row_count
FROM erp_loc_a101 GROUP BY 1, 2"""

CHECK_ORPHANS_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL"""


def _dups(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, count(*) AS duplicated_values, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t} HAVING count(*) > 1)"""


_BRONZE_COLUMNS = {
    "crm_cust_info": "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date",
    "crm_prd_info": "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt",
    "crm_sales_details": ("sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, "
                          "sls_quantity, sls_price"),
    "erp_cust_az12": "cid, bdate, gen",
    "erp_loc_a101": "cid, cntry",
    "erp_px_cat_g1v2": "id, cat, subcat, maintenance",
}
_TEXT_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

CHECK_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    _dups(t).replace(f"ALL_COLUMNS_{t}", cols) for t, cols in _BRONZE_COLUMNS.items())

CHECK_UNMATCHED_ERP_SQL = f"""WITH {SILVER_CTES}
SELECT 'demographics' AS source, d.cid FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
UNION ALL
SELECT 'locations', l.cid FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))"""

CHECK_MISSING_CATEGORY_SQL = f"""WITH {SILVER_CTES}
SELECT p.prd_id, p.prd_key, p.cat_id FROM silver_products p
WHERE p.prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))"""

RECONCILE_SALES_TOTALS_SQL = f"""WITH {GOLD_CTES},
s AS (SELECT count(*) AS silver_rows, CAST(sum(sls_sales) AS BIGINT) AS silver_total FROM silver_sales),
f AS (SELECT count(*) AS fact_rows, CAST(sum(sales_amount) AS BIGINT) AS fact_total FROM fact_sales)
SELECT silver_rows, fact_rows, silver_total, fact_total, fact_rows - silver_rows AS extra_rows,
       fact_total - silver_total AS extra_total FROM s, f"""


def _nulls(t: str, cols: str) -> str:
    parts = []
    for c in [x.strip() for x in cols.split(",")]:
        blank = (f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in _TEXT_COLUMNS[t] else "CAST(0 AS BIGINT)")
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


PROFILE_NULLS_SQL = "\nUNION ALL\n".join(_nulls(t, cols) for t, cols in _BRONZE_COLUMNS.items())

CUSTOMER_GENDER_CONFLICTS_SQL = f"""WITH {SILVER_CTES}
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr IN ('Male', 'Female') AND d.gen IN ('Male', 'Female') AND c.cst_gndr <> d.gen"""


def _long(t: str, c: str) -> str:
    first = _BRONZE_COLUMNS[t].split(",")[0].strip()
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({first} AS VARCHAR) AS row_id, {c} AS value, "
            f"CAST(length({c}) AS INTEGER) AS value_length FROM {t} WHERE length({c}) > 50")


CONFORM_REJECTS_SQL = "\nUNION ALL\n".join(_long(t, c) for t, cols in _TEXT_COLUMNS.items() for c in cols)

_REPORT_PARTS = [
    ("check_primary_key_customers", "bronze", CHECK_PRIMARY_KEY_CUSTOMERS_SQL),
    ("check_primary_key_products", "bronze", CHECK_PRIMARY_KEY_PRODUCTS_SQL),
    ("check_non_negative_cost", "bronze", CHECK_NON_NEGATIVE_COST_SQL),
    ("check_int_dates", "bronze", CHECK_INT_DATES_SQL),
    ("check_validity", "bronze", CHECK_VALIDITY_SQL),
    ("check_trimmed", "silver", CHECK_TRIMMED_SQL),
    ("check_sales_date_order", "silver", CHECK_SALES_DATE_ORDER_SQL),
    ("check_product_date_order", "silver", CHECK_PRODUCT_DATE_ORDER_SQL),
    ("check_measures", "silver", CHECK_MEASURES_SQL),
    ("check_birthdates", "silver", CHECK_BIRTHDATES_SQL),
    ("check_unique_dims", "gold", CHECK_UNIQUE_DIMS_SQL),
    ("check_orphans", "gold", CHECK_ORPHANS_SQL),
]

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS check_name, '{layer}' AS layer, count(*) AS violations, count(*) = 0 AS passed FROM ({sql})"
    for n, layer, sql in _REPORT_PARTS)
