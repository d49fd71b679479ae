"""Data-quality checks and profiles over bronze, silver and gold.

Each check returns the offending rows, so an empty result means the check passed.
``quality_report`` runs them all as one job and appends the summary to a stored
history.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions import cleanse as C
from goldleaf.operators import checks as K
from goldleaf.plans.silver import product_end_dates, silver_products, silver_sales
from goldleaf.plans.star import Star
from goldleaf.schemas import BRONZE_TABLES, COUNTRY_ALIASES, ERP_GENDER, MAX_TEXT_LEN
from goldleaf.sources.store import TableStore

INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_primary_key_customers(star: Star) -> DataFrame:
    """CRM customer ids that are null or repeated in the raw customer feed."""
    return K.check_primary_key(star.bronze("crm_cust_info"), "cst_id")


def check_primary_key_products(star: Star) -> DataFrame:
    """Product row ids that are null or repeated in the raw product feed."""
    return K.check_primary_key(star.bronze("crm_prd_info"), "prd_id")


def check_unique_dims(star: Star) -> DataFrame:
    """Natural keys held by more than one gold dimension row (join fan-out)."""
    customers, products = star.dimensions()
    cust = K.check_unique(customers.df, F.col("customer_id").cast("string"))
    prod = K.check_unique(products.df, C.norm_key("product_number"))
    return (cust.select(F.lit("dim_customers").alias("dimension"), "natural_key", "duplicate_count")
            .unionByName(prod.select(F.lit("dim_products").alias("dimension"), "natural_key", "duplicate_count")))


def check_trimmed(star: Star) -> DataFrame:
    """Cleaned text values that still carry spaces at either end."""
    return (K.check_trimmed(star.silver("silver_customers"), "silver_customers", ["cst_firstname", "cst_lastname"])
            .unionByName(K.check_trimmed(star.silver("silver_products"), "silver_products", ["prd_nm"]))
            .unionByName(K.check_trimmed(star.silver("silver_categories"), "silver_categories",
                                         ["cat", "subcat", "maintenance"])))


def check_non_negative_cost(star: Star) -> DataFrame:
    """Raw product versions whose cost is missing or negative; zero passes."""
    return K.check_non_negative(star.bronze("crm_prd_info"), "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_sales_date_order(star: Star) -> DataFrame:
    """Cleaned order lines whose order date is after the ship or due date."""
    s = star.silver("silver_sales")
    return K.check_date_order(s, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_product_date_order(star: Star) -> DataFrame:
    """Cleaned product versions whose rebuilt end date precedes their start."""
    p = star.silver("silver_products")
    return K.check_date_order(p, [("prd_start_dt", "prd_end_dt")]).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def int_date_is_bad(v: F.Column, date: F.Column | None = None, lo: int = 19000101, hi: int = 20500101) -> F.Column:
    """An integer date out of range, so also one of at most 0 or not of 8 digits, or not a calendar ``date``."""
    return v.isNotNull() & ((v < lo) | (v > hi) | (C.int_to_date(v) if date is None else date).isNull())


def check_int_dates(star: Star) -> DataFrame:
    """Invalid integer dates of the raw sales feed per column and value (0 shown as null)."""
    s = star.bronze("crm_sales_details")
    found = K.offending_values(s, INT_DATE_COLUMNS, int_date_is_bad, T.IntegerType())
    return found.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("bad_value")).agg(
        F.count(F.lit(1)).alias("occurrences"))


def check_measures(star: Star) -> DataFrame:
    """Distinct (amount, quantity, price) triples still invalid or inconsistent after cleaning."""
    return K.check_measures(star.silver("silver_sales"), "sls_sales", "sls_quantity", "sls_price")


def check_birthdates(star: Star, as_of: _dt.date | None = None) -> DataFrame:
    """Cleaned birthdates before 1900-01-01 or after the reference date."""
    ref = as_of or star.as_of
    d = star.silver("silver_demographics")
    return K.check_date_range(d, "bdate", _dt.date(1900, 1, 1), ref).select("cid", "bdate")


def check_validity(star: Star) -> DataFrame:
    """Raw product versions whose sent end date differs from the rebuilt one."""
    p = star.bronze("crm_prd_info")
    rows = p.select("prd_id", "prd_key", F.to_date("prd_start_dt").alias("prd_start_dt"),
                    F.to_date("prd_end_dt").alias("sent_end"), product_end_dates(p).alias("derived_end"))
    return K.check_validity(rows, F.col("sent_end"), F.col("derived_end"))


def profile_domain(star: Star) -> DataFrame:
    """Distinct values of the cleaned code and label columns with their row counts."""
    return (K.profile_values(star.silver("silver_customers"), "cst_marital_status")
            .unionByName(K.profile_values(star.silver("silver_products"), "prd_line"))
            .unionByName(K.profile_values(star.silver("silver_demographics"), "gen"))
            .unionByName(K.profile_values(star.silver("silver_locations"), "cntry"))
            .unionByName(K.profile_values(star.silver("silver_categories"), "maintenance")))


def profile_gender_mapping(star: Star) -> DataFrame:
    """Each raw ERP gender value with its standardised form and frequency."""
    return K.profile_mapping(star.bronze("erp_cust_az12"), "gen", C.decode_code("gen", ERP_GENDER), "raw_gen")


def profile_country_mapping(star: Star) -> DataFrame:
    """Each raw ERP country value with its standardised form and frequency."""
    return K.profile_mapping(star.bronze("erp_loc_a101"), "cntry", C.standardize_value("cntry", COUNTRY_ALIASES),
                             "raw_cntry")


def check_orphans(star: Star) -> DataFrame:
    """Facts that reference no known product or no known customer (once even if both)."""
    return K.check_orphans(star.fact_sales, ["product_key", "customer_key"])


def check_duplicate_rows(star: Star) -> DataFrame:
    """Fully repeated rows per raw table."""
    out = None
    for t in BRONZE_TABLES:
        d = K.duplicate_rows(star.bronze(t), t)
        out = d if out is None else out.unionByName(d)
    return out


def check_unmatched_erp(star: Star) -> DataFrame:
    """ERP demographic and location rows whose cleaned id matches no CRM customer key."""
    keys = star.silver("silver_customers").select(C.norm_key("cst_key").alias("_k"))
    out = None
    for source, table in (("demographics", "silver_demographics"), ("locations", "silver_locations")):
        erp = star.silver(table).select("cid")
        unmatched = erp.join(keys, C.norm_key("cid") == F.col("_k"), "left_anti")
        part = unmatched.select(F.lit(source).alias("source"), "cid")
        out = part if out is None else out.unionByName(part)
    return out


def check_missing_category(star: Star) -> DataFrame:
    """Current products whose category code has no entry in the category lookup."""
    current = star.silver("silver_products").filter(F.col("prd_end_dt").isNull())
    ids = star.silver("silver_categories").select(C.norm_key("id").alias("_id"))
    return current.join(ids, C.norm_key("cat_id") == F.col("_id"), "left_anti").select(
        "prd_id", "prd_key", "cat_id")


def reconcile_sales_totals(star: Star) -> DataFrame:
    """Row counts and sales totals of cleaned sales against the gold fact."""
    s = star.silver("silver_sales").select(F.lit(True).alias("_silver"), F.col("sls_sales").alias("_amount"))
    f = star.fact_sales.select(F.lit(False).alias("_silver"), F.col("sales_amount").alias("_amount"))
    both = s.unionByName(f).agg(
        F.count_if(F.col("_silver")).alias("silver_rows"),
        F.count_if(~F.col("_silver")).alias("fact_rows"),
        F.sum(F.when(F.col("_silver"), F.col("_amount"))).cast("long").alias("silver_total"),
        F.sum(F.when(~F.col("_silver"), F.col("_amount"))).cast("long").alias("fact_total"))
    return both.select(
        "silver_rows", "fact_rows", "silver_total", "fact_total",
        (F.col("fact_rows") - F.col("silver_rows")).alias("extra_rows"),
        (F.col("fact_total") - F.col("silver_total")).alias("extra_total"))


def profile_nulls(star: Star) -> DataFrame:
    """Rows, nulls and blanks for every column of every raw table."""
    out = None
    for t in BRONZE_TABLES:
        d = K.profile_nulls(star.bronze(t), t)
        out = d if out is None else out.unionByName(d)
    return out


def customer_gender_conflicts(star: Star) -> DataFrame:
    """Customers whose CRM and ERP systems record different known genders."""
    cust = star.silver("silver_customers").select("cst_id", "cst_key", "cst_gndr")
    demo = star.silver("silver_demographics").select(F.col("cid").alias("_cid"), "gen")
    pairs = cust.join(demo, C.norm_key("cst_key") == C.norm_key("_cid"), "inner")
    known = F.col("cst_gndr").isin("Male", "Female") & F.col("gen").isin("Male", "Female")
    return pairs.filter(known & (F.col("cst_gndr") != F.col("gen"))).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))


def conform_rejects(star: Star, max_len: int = MAX_TEXT_LEN) -> DataFrame:
    """Text values of the raw tables that break the length limit, with the row's id."""
    out = None
    for t in BRONZE_TABLES:
        d = K.too_long_values(star.bronze(t), t, max_len)
        out = d if out is None else out.unionByName(d)
    return out


#: Checks that the quality report counts, with the layer each one inspects.
REPORT_LAYERS = {
    "check_primary_key_customers": "bronze",
    "check_primary_key_products": "bronze",
    "check_non_negative_cost": "bronze",
    "check_int_dates": "bronze",
    "check_validity": "bronze",
    "check_trimmed": "silver",
    "check_sales_date_order": "silver",
    "check_product_date_order": "silver",
    "check_measures": "silver",
    "check_birthdates": "silver",
    "check_unique_dims": "gold",
    "check_orphans": "gold",
}


def row_rule_violations(star: Star) -> DataFrame:
    """Violations of all checks that judge single rows; each raw table is read once, and its silver form made on the way."""
    def untrimmed(*columns: str) -> dict[str, list[F.Column]]:
        return {"check_trimmed": [F.col(c) != F.trim(c) for c in columns]}

    raw_dates = {f"raw_{c}": F.col(c) for c in INT_DATE_COLUMNS}
    sales = silver_sales(star.bronze("crm_sales_details").withColumns(raw_dates), with_stamp=False, keep=list(raw_dates))
    measures = ["sls_sales", "sls_quantity", "sls_price"]
    products = star.bronze("crm_prd_info").withColumns({"raw_cost": F.col("prd_cost"), "raw_end": F.to_date("prd_end_dt")})
    parts = [
        K.count_violations(sales, {
            "check_sales_date_order": [K.out_of_order([("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])],
        }, {
            "check_int_dates": [F.when(int_date_is_bad(F.col(raw), F.col(c)), F.struct(F.nullif(F.col(raw), F.lit(0))))
                                for raw, c in zip(raw_dates, INT_DATE_COLUMNS)],
            "check_measures": [F.when(K.inconsistent_measures(*measures), F.struct(*measures))],
        }),
        K.count_violations(silver_products(products, keep=["raw_cost", "raw_end"]), {
            "check_non_negative_cost": [K.missing_or_negative("raw_cost")],
            "check_validity": [~F.col("raw_end").eqNullSafe(F.col("prd_end_dt"))],
            "check_product_date_order": [K.out_of_order([("prd_start_dt", "prd_end_dt")])],
        } | untrimmed("prd_nm")),
        K.count_violations(star.silver("silver_customers"), untrimmed("cst_firstname", "cst_lastname")),
        K.count_violations(star.silver("silver_categories"), untrimmed("cat", "subcat", "maintenance")),
        K.count_violations(star.silver("silver_demographics"), {
            "check_birthdates": [K.out_of_range("bdate", _dt.date(1900, 1, 1), star.as_of)]}),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_summary(star: Star) -> DataFrame:
    """One row per check: name, layer, violation count and pass flag."""
    found = row_rule_violations(star)
    for check in (check_primary_key_customers, check_primary_key_products, check_unique_dims, check_orphans):
        found = found.unionByName(check(star).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check.__name__).alias("check_name"), "violations"))
    layer = F.create_map(*(F.lit(x) for pair in REPORT_LAYERS.items() for x in pair))
    counts = found.groupBy("check_name").agg(F.sum("violations").alias("violations"))
    return counts.select("check_name", layer[F.col("check_name")].alias("layer"), "violations", (F.col("violations") == 0).alias("passed"))


def quality_report(star: Star, store: TableStore, run_id: str) -> DataFrame:
    """Run every check, append the summary to the stored quality history and return this run's rows."""
    summary = quality_summary(star)
    stamped = summary.withColumn("run_id", F.lit(run_id)).withColumn("checked_at", F.current_timestamp())
    store.append("quality_history", stamped)
    history = store.read_appended("quality_history", stamped.schema)
    return history.filter(F.col("run_id") == run_id).select("check_name", "layer", "violations", "passed")
