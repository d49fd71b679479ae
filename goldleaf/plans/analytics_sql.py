"""The analytics of :mod:`goldleaf.plans.analytics` written as SQL over the gold CTEs.

Approximate analytics have no exact SQL statement of their result and are left out.
"""

from goldleaf.plans.gold_sql import GOLD_CTES

_MONTH_GAP = "(12 * (year({a}) - year({b})) + (month({a}) - month({b})))"


def month_gap_sql(a: str, b: str) -> str:
    return _MONTH_GAP.format(a=a, b=b)


SALES_OVER_TIME_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', sales_date) AS DATE) AS sales_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE sales_date IS NOT NULL GROUP BY 1"""

SALES_OVER_TIME_YEAR_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(year(sales_date) AS INTEGER) AS sales_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE sales_date IS NOT NULL GROUP BY 1"""

CUMULATIVE_SALES_SQL = f"""WITH {GOLD_CTES},
monthly AS (
  SELECT CAST(date_trunc('month', sales_date) AS DATE) AS sales_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
  FROM fact_sales WHERE sales_date IS NOT NULL GROUP BY 1)
SELECT sales_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales,
       avg_price,
       avg(avg_price) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM monthly"""

YOY_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
yearly AS (
  SELECT f.product_key, CAST(year(f.sales_date) AS INTEGER) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f WHERE f.sales_date IS NOT NULL AND f.product_key IS NOT NULL GROUP BY 1, 2),
scored AS (
  SELECT p.product_number, p.product_name, y.order_year, y.current_sales,
         avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
         prev.current_sales AS py_sales
  FROM yearly y
  LEFT JOIN dim_products p ON y.product_key = p.product_key
  LEFT JOIN yearly prev ON prev.product_key = y.product_key AND prev.order_year = y.order_year - 1)
SELECT product_number, product_name, order_year, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            WHEN current_sales - avg_sales = 0 THEN 'Avg' END AS avg_change,
       py_sales,
       current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease'
            WHEN current_sales - py_sales = 0 THEN 'No Change' END AS py_change
FROM scored"""

PART_TO_WHOLE_SQL = f"""WITH {GOLD_CTES},
per AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0 THEN 100.0 * total_sales / sum(total_sales) OVER () END AS percentage_of_total
FROM per"""

SEGMENT_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT CASE WHEN cost < 250 THEN 'Below 250' WHEN cost < 500 THEN '250-499' WHEN cost < 750 THEN '500-749'
            WHEN cost >= 750 THEN '750 and above' END AS cost_range,
       count(*) AS total_products
FROM dim_products GROUP BY 1"""

_CUSTOMER_TOTALS = f"""customer_totals AS (
  SELECT customer_key, min(sales_date) AS first_order_date, max(sales_date) AS last_order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT order_number) AS total_orders, count(DISTINCT product_key) AS total_products,
         CAST({month_gap_sql('max(sales_date)', 'min(sales_date)')} AS INTEGER) AS lifespan
  FROM fact_sales WHERE sales_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key)"""

_SEGMENT = "CASE WHEN lifespan < 60 THEN 'New' WHEN total_sales > 300000 THEN 'VIP' ELSE 'Regular' END"

SEGMENT_CUSTOMERS_SQL = f"""WITH {GOLD_CTES}, {_CUSTOMER_TOTALS}
SELECT {_SEGMENT} AS customer_segment, count(*) AS total_customers FROM customer_totals GROUP BY 1"""

_AGE = """CAST(CASE WHEN birthdate IS NULL THEN NULL ELSE
    (2025 - year(birthdate)) - CASE WHEN (1 < month(birthdate)) OR (1 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END END AS INTEGER)"""


def _age_group(age: str) -> str:
    return (f"CASE WHEN {age} IS NULL THEN 'n/a' ELSE CAST(CAST(floor({age} / 10.0) * 10 AS BIGINT) AS VARCHAR) || '-' || "
            f"CAST(CAST(floor({age} / 10.0) * 10 + 9 AS BIGINT) AS VARCHAR) END")


REPORT_CUSTOMERS_SQL = f"""WITH {GOLD_CTES}, {_CUSTOMER_TOTALS},
joined AS (
  SELECT t.*, c.customer_number, c.first_name, c.last_name, {_AGE} AS age
  FROM customer_totals t LEFT JOIN dim_customers c ON t.customer_key = c.customer_key)
SELECT customer_number, first_name || ' ' || last_name AS customer_name, age, {_age_group('age')} AS age_group,
       {_SEGMENT} AS customer_segment, last_order_date,
       CAST({month_gap_sql("DATE '2025-01-01'", 'last_order_date')} AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       CASE WHEN total_orders <> 0 THEN total_sales / total_orders END AS avg_order_value,
       total_sales / greatest(lifespan, 1) AS avg_monthly_spend
FROM joined"""

REPORT_PRODUCTS_SQL = f"""WITH {GOLD_CTES},
per AS (
  SELECT product_key, min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
         count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers
  FROM fact_sales WHERE sales_date IS NOT NULL AND product_key IS NOT NULL GROUP BY product_key),
joined AS (
  SELECT per.*, p.product_number, p.product_name, p.category, p.subcategory, p.cost,
         CAST({month_gap_sql('last_sale_date', 'first_sale_date')} AS INTEGER) AS lifespan
  FROM per LEFT JOIN dim_products p ON per.product_key = p.product_key)
SELECT product_number, product_name, category, subcategory, cost, last_sale_date,
       CAST({month_gap_sql("DATE '2025-01-01'", 'last_sale_date')} AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_customers, lifespan,
       CASE WHEN total_sales < 100000 THEN 'Low' WHEN total_sales > 300000 THEN 'High' ELSE 'Mid' END AS tier,
       CASE WHEN total_quantity <> 0 THEN total_sales / total_quantity END AS avg_selling_price,
       total_sales / greatest(lifespan, 1) AS avg_monthly_revenue
FROM joined"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {GOLD_CTES},
per AS (
  SELECT p.category, p.product_number, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY f.product_key, p.category, p.product_number, p.product_name),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM per)
SELECT category, product_number, product_name, total_sales, sales_rank FROM ranked WHERE sales_rank <= 5"""

SALES_BY_COUNTRY_YEAR_SQL = f"""WITH {GOLD_CTES}
SELECT c.country, CAST(year(f.sales_date) AS INTEGER) AS sales_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.order_number) AS total_orders, count(DISTINCT c.customer_id) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.sales_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_ROLLUP_SQL = f"""WITH {GOLD_CTES},
j AS (SELECT p.category, p.subcategory, f.sales_amount, f.quantity
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT 'subcategory' AS level, category, subcategory, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity FROM j GROUP BY category, subcategory
UNION ALL
SELECT 'category', category, NULL, CAST(sum(sales_amount) AS BIGINT), CAST(sum(quantity) AS BIGINT) FROM j GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(sales_amount) AS BIGINT), CAST(sum(quantity) AS BIGINT) FROM j"""

ORDER_TOTALS_SQL = f"""WITH {GOLD_CTES}
SELECT order_number, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(sales_date) AS order_date,
       count(DISTINCT customer_key) AS customers
FROM fact_sales GROUP BY order_number"""

CUSTOMER_COHORTS_SQL = f"""WITH {GOLD_CTES},
months AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', sales_date) AS DATE) AS m
           FROM fact_sales WHERE sales_date IS NOT NULL AND customer_key IS NOT NULL),
firsts AS (SELECT customer_key, min(m) AS cohort_month FROM months GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, CAST({month_gap_sql('m.m', 'f.cohort_month')} AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM months m JOIN firsts f ON m.customer_key = f.customer_key JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2"""

CATEGORY_SHARE_BY_YEAR_SQL = f"""WITH {GOLD_CTES},
per AS (SELECT CAST(year(f.sales_date) AS INTEGER) AS sales_year, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
        WHERE f.sales_date IS NOT NULL GROUP BY 1, 2)
SELECT sales_year, category, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY sales_year) <> 0
            THEN 100.0 * total_sales / sum(total_sales) OVER (PARTITION BY sales_year) END AS share_of_year
FROM per"""

SALES_BY_DEMOGRAPHIC_SQL = f"""WITH {GOLD_CTES},
j AS (SELECT f.*, c.customer_id, c.gender, {_AGE.replace('birthdate', 'c.birthdate')} AS age
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      WHERE f.customer_key IS NOT NULL)
SELECT {_age_group('age')} AS age_group, gender, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_number) AS total_orders
FROM j GROUP BY 1, 2"""


def _report_summary(name: str, statement: str, total: str) -> str:
    return f"SELECT '{name}' AS report_name, count(*) AS row_count, CAST({total} AS BIGINT) AS total_sales FROM ({statement})"


STORED_GOLD_REPORTS_SQL = "\nUNION ALL\n".join([
    _report_summary("sales_over_time", SALES_OVER_TIME_SQL, "sum(total_sales)"),
    _report_summary("cumulative_sales", CUMULATIVE_SALES_SQL, "sum(total_sales)"),
    _report_summary("yoy_performance", YOY_PERFORMANCE_SQL, "sum(current_sales)"),
    _report_summary("part_to_whole", PART_TO_WHOLE_SQL, "sum(total_sales)"),
    _report_summary("segment_products", SEGMENT_PRODUCTS_SQL, "NULL"),
    _report_summary("segment_customers", SEGMENT_CUSTOMERS_SQL, "NULL"),
    _report_summary("report_customers", REPORT_CUSTOMERS_SQL, "sum(total_sales)"),
    _report_summary("report_products", REPORT_PRODUCTS_SQL, "sum(total_sales)"),
])

PRODUCT_AFFINITY_SQL = f"""WITH {GOLD_CTES},
contents AS (
  SELECT DISTINCT s.sls_ord_num AS order_number, p.prd_key AS product
  FROM silver_sales s JOIN silver_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
  WHERE s.sls_ord_num IS NOT NULL AND p.prd_end_dt IS NULL
),
single AS (SELECT product, count(*) AS n FROM contents GROUP BY 1),
together AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n
  FROM contents a JOIN contents b ON a.order_number = b.order_number AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, t.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       t.n / a.n AS confidence_a_b, t.n / b.n AS confidence_b_a,
       CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM contents) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM together t JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b"""
