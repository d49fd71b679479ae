"""The gold star schema written as SQL common table expressions over the silver ones."""

from goldleaf.plans.silver_sql import SILVER_CTES

DIM_CUSTOMERS_CTE = """dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr END, d.gen, 'n/a') AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
  )
)"""

PRODUCTS_WITH_CATEGORIES = """silver_products p
    LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))"""

DIM_PRODUCTS_CTE = f"""dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
           category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
           cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM {PRODUCTS_WITH_CATEGORIES}
    WHERE p.prd_end_dt IS NULL
  )
)"""

FACT_SALES_CTE = """fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS sales_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)"""

DIM_PRODUCTS_HISTORY_CTE = f"""dim_products_history AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to,
         p.prd_end_dt IS NULL AS is_current
  FROM {PRODUCTS_WITH_CATEGORIES}
)"""

GOLD_CTES = ",\n".join([SILVER_CTES, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FACT_SALES_CTE, DIM_PRODUCTS_HISTORY_CTE])

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"
DIM_PRODUCTS_HISTORY_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products_history"

FACT_SALES_AS_OF_VERSION_SQL = f"""WITH {GOLD_CTES}
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number_sold, s.sls_order_dt AS sales_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
       h.product_id, h.category, h.cost, h.valid_from
FROM silver_sales s
LEFT JOIN dim_products_history h
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(h.product_number, ' '))
 AND h.valid_from <= s.sls_order_dt AND (h.valid_to IS NULL OR h.valid_to >= s.sls_order_dt)"""

FLAT_SALES_SQL = f"""WITH {GOLD_CTES}
SELECT f.order_number, f.sales_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity, f.price,
       c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status, c.gender,
       c.birthdate, p.product_number, p.product_name, p.category, p.subcategory, p.product_line, p.cost
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key"""
