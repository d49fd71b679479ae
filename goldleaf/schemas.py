"""Table contracts, code mappings and default parameters of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Default reference date for rules that read the clock (future birthdates, ages, recency).
AS_OF = _dt.date(2025, 1, 1)
# Default load stamp written to every silver row.
LOADED_AT = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Longest text value the schema allows.
MAX_TEXT_LEN = 50
# A delivered file with more rejected lines than this loads nothing.
MAX_REJECTS = 10

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

# Delivered CSV files, one row per line.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Declared schemas of the raw input tables, so reads need not infer them from file footers.
INPUT_SCHEMAS: dict[str, T.StructType] = {**BRONZE_SCHEMAS, "feed_lines": FEED_LINES_SCHEMA}

# File-name prefixes (compared lower-case) that route a delivered file to its bronze table.
FEED_PREFIXES: dict[str, str] = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

# Silver table name -> bronze table it is built from.
SILVER_SOURCES: dict[str, str] = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}

# What the gold views and their columns hold, in column order; the catalog shows these texts.
GOLD_DESCRIPTIONS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_customers": ("One row per customer", {
        "customer_key": "Number of the customer in this warehouse; sales refer to it",
        "customer_id": "Number of the customer in the CRM",
        "customer_number": "Customer code that the CRM and the ERP share",
        "first_name": "First name",
        "last_name": "Last name",
        "country": "Country of residence, from the ERP",
        "marital_status": "Married, Single or n/a",
        "gender": "Male, Female or n/a; the CRM counts before the ERP",
        "birthdate": "Date of birth, from the ERP",
        "create_date": "Day the customer was entered in the CRM",
    }),
    "dim_products": ("One row per product now on sale", {
        "product_key": "Number of the product in this warehouse; sales refer to it",
        "product_id": "Number of the product version in the CRM",
        "product_number": "Product code",
        "product_name": "Product name",
        "category_id": "Code of the category and subcategory",
        "category": "Category, from the ERP",
        "subcategory": "Subcategory, from the ERP",
        "maintenance": "Whether the product needs maintenance",
        "cost": "Cost of one unit",
        "product_line": "Product line",
        "start_date": "First day of the current version",
    }),
    "fact_sales": ("One row per order line", {
        "order_number": "Number of the order",
        "product_key": "The product in dim_products; null if unknown",
        "customer_key": "The customer in dim_customers; null if unknown",
        "sales_date": "Day of the order",
        "shipping_date": "Day the order was shipped",
        "due_date": "Day the order was due",
        "sales_amount": "Amount of the line",
        "quantity": "Units sold",
        "price": "Price of one unit",
    }),
}

# Code mappings: trimmed, upper-cased code -> label.  Anything else becomes "n/a".
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country aliases: trimmed, upper-cased value -> standard name.  Unknown values pass through trimmed.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

NOT_AVAILABLE = "n/a"
