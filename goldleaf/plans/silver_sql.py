"""The silver tables written as SQL common table expressions.

They restate the rules of :mod:`goldleaf.plans.silver` in plain SQL over the raw
tables, so that an independent SQL engine can check the DataFrame jobs.  Text is
compared byte-wise and nulls are ordered explicitly.
"""

LOADED_AT_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_SQL = "DATE '2025-01-01'"


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CUSTOMERS_CTE = f"""silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         {LOADED_AT_SQL} AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
             cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL
  ) WHERE rn = 1
)"""

SILVER_PRODUCTS_CTE = f"""silver_products AS (
  SELECT prd_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         substr(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                       prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
         {LOADED_AT_SQL} AS dwh_create_date
  FROM crm_prd_info
)"""


def silver_sales_cte(source: str = "crm_sales_details", extra: str = "") -> str:
    """The silver sales rules over ``source``; ``extra`` lists leading pass-through columns."""
    return f"""silver_sales AS (
  SELECT {extra}sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   WHEN sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                        AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) AS INTEGER)
              ELSE sls_price END AS sls_price,
         {LOADED_AT_SQL} AS dwh_create_date
  FROM {source}
)"""


SILVER_SALES_CTE = silver_sales_cte()

SILVER_DEMOGRAPHICS_CTE = f"""silver_demographics AS (
  SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
              WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' ELSE 'n/a' END AS gen,
         {LOADED_AT_SQL} AS dwh_create_date
  FROM erp_cust_az12
)"""

SILVER_LOCATIONS_CTE = f"""silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         {LOADED_AT_SQL} AS dwh_create_date
  FROM erp_loc_a101
)"""

SILVER_CATEGORIES_CTE = f"""silver_categories AS (
  SELECT id, cat, subcat, maintenance, {LOADED_AT_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
)"""

SILVER_CTES = ",\n".join([SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_DEMOGRAPHICS_CTE,
                          SILVER_LOCATIONS_CTE, SILVER_CATEGORIES_CTE])

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CUSTOMERS_CTE} SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_CTE} SELECT * FROM silver_products"
SILVER_SALES_SQL = f"WITH {SILVER_SALES_CTE} SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = f"WITH {SILVER_DEMOGRAPHICS_CTE} SELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = f"WITH {SILVER_LOCATIONS_CTE} SELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = f"WITH {SILVER_CATEGORIES_CTE} SELECT * FROM silver_categories"
