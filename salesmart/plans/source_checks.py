"""Data quality checks and profiling of the raw feeds, showing what cleansing must handle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import has_eight_digits
from salesmart.functions.measures import LineMeasures
from salesmart.functions.numbers import null_if_zero
from salesmart.functions.text import decode_values, is_padded
from salesmart.operators.checks import (
    Rule,
    find_duplicate_values,
    value_counts,
    find_violations,
)
from salesmart.operators.joins import find_orphan_rows
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.plans import silver as silver_rules
from salesmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

# The column that identifies the source row in check results.
ROW_ID_COLUMNS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    SALES: "sls_ord_num",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}
FREE_TEXT_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname"),
    PRODUCTS: ("prd_nm",),
    SALES: ("sls_ord_num",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}
CODED_COLUMNS = {
    CUSTOMERS: ("cst_gndr", "cst_marital_status"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}

# Bounds of plausible order dates (as yyyyMMdd) and birth dates.
EARLIEST_ORDER, LATEST_ORDER = 19000101, 20500101
MIN_BIRTH_DATE = date(1924, 1, 1)


def primary_key(bronze: Layer) -> DataFrame:
    """Find duplicate or null customer IDs, product IDs and order numbers."""
    return union_all(
        find_duplicate_values(
            bronze(feed), ROW_ID_COLUMNS[feed], "has_duplicates", include_lone_null=True
        )
        for feed in (CUSTOMERS, PRODUCTS, SALES)
    )


def filter_suspect_lines(sales: DataFrame) -> DataFrame:
    """Filter raw sales, in one pass, to the lines that could fail any row-level check."""
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    due_date = F.col("sls_due_dt")
    has_invalid_date = ~order_date.between(EARLIEST_ORDER, LATEST_ORDER) | (
        F.least(ship_date, due_date) <= 0
    )
    precedes_order = F.least(ship_date, due_date) < order_date
    is_suspect = is_padded(F.col("sls_ord_num")) | has_invalid_date | precedes_order
    return sales.filter(is_suspect | LineMeasures().is_faulty())


def untrimmed(bronze: Layer) -> DataFrame:
    """Find text with leading or trailing spaces."""
    return union_all(
        find_violations(
            bronze(feed),
            [_value_rule(feed, column, is_padded(F.col(column))) for column in columns],
        )
        for feed, columns in FREE_TEXT_COLUMNS.items()
    )


def value_domains(bronze: Layer) -> DataFrame:
    """Count the values of each coded column, to see what needs standardizing."""
    return union_all(
        value_counts(bronze(feed), columns) for feed, columns in CODED_COLUMNS.items()
    )


def invalid_measures(bronze: Layer) -> DataFrame:
    """Find null or negative costs, and null or non-positive sales measures."""

    def find_null_or_below(feed: Feed, min_value: int, *columns: str) -> DataFrame:
        rules = [
            _value_rule(feed, name, F.isnull(name) | (F.col(name) < min_value))
            for name in columns
        ]
        return find_violations(bronze(feed), rules)

    invalid_costs = find_null_or_below(PRODUCTS, 0, "prd_cost")
    return invalid_costs.unionByName(
        find_null_or_below(SALES, 1, "sls_quantity", "sls_price", "sls_sales")
    )


def missing_values(bronze: Layer) -> DataFrame:
    """Find product versions with a null start or end date."""
    versions = bronze(PRODUCTS).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )
    return versions.filter(F.isnull("prd_start_dt") | F.isnull("prd_end_dt"))


def date_order(bronze: Layer) -> DataFrame:
    """Find products that end before they start, and lines shipped or due before the order date."""

    def build_rule(name: str, feed: Feed, start_col: str, end_col: str) -> Rule:
        output_columns = {
            "row_ref": _cast_to_string(ROW_ID_COLUMNS[feed]),
            "first_date": _cast_to_string(start_col),
            "second_date": _cast_to_string(end_col),
        }
        return Rule(name, F.col(start_col) > F.col(end_col), output_columns)

    product_rules = [
        build_rule("start_after_end", PRODUCTS, "prd_start_dt", "prd_end_dt")
    ]
    sales_rules = [
        build_rule("order_after_ship", SALES, "sls_order_dt", "sls_ship_dt"),
        build_rule("order_after_due", SALES, "sls_order_dt", "sls_due_dt"),
    ]
    product_violations = find_violations(bronze(PRODUCTS), product_rules)
    return product_violations.unionByName(find_violations(bronze(SALES), sales_rules))


def invalid_int_dates(bronze: Layer) -> DataFrame:
    """Find non-positive integer sales dates, and order dates that are not eight digits long."""

    def build_rule(name: str, is_invalid: Column, raw_value: Column) -> Rule:
        return Rule(
            name,
            is_invalid,
            {"sls_ord_num": F.col("sls_ord_num"), "raw_value": raw_value},
        )

    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    due_date = F.col("sls_due_dt")
    rules = [
        build_rule("order_not_positive", order_date <= 0, order_date),
        build_rule("ship_not_positive", ship_date <= 0, ship_date),
        build_rule("due_not_positive", due_date <= 0, due_date),
        build_rule(
            "order_malformed", ~has_eight_digits(order_date), null_if_zero(order_date)
        ),
    ]
    return find_violations(bronze(SALES), rules)


def out_of_range(bronze: Layer, as_of: date) -> DataFrame:
    """Find lines with an out-of-range order date, and distinct out-of-range birth dates."""
    order_date = F.col("sls_order_dt")
    birth_date = F.col("bdate")
    invalid_orders = (
        bronze(SALES)
        .filter(~order_date.between(EARLIEST_ORDER, LATEST_ORDER))
        .select(
            "sls_ord_num", null_if_zero(order_date).cast("string").alias("raw_value")
        )
    )
    invalid_birth_dates = (
        bronze(DEMOGRAPHICS)
        .filter(~birth_date.between(MIN_BIRTH_DATE, as_of))
        .select(birth_date.cast("string").alias("raw_value"))
        .distinct()
    )
    return union_all(
        [
            prepend_labels(invalid_orders, check_name="sls_order_dt"),
            prepend_labels(invalid_birth_dates, check_name="bdate"),
        ]
    )


def orphans(bronze: Layer, silver: Layer) -> DataFrame:
    """Find sales and ERP rows that reference a product or customer missing from silver."""

    def check_foreign_key(
        name: str, feed: Feed, key: Column, parent: Feed, parent_key: str
    ) -> DataFrame:
        child_df = bronze(feed).select(
            _cast_to_string(ROW_ID_COLUMNS[feed]).alias("row_ref"),
            key.alias("missing_key"),
        )
        orphans_df = find_orphan_rows(
            child_df, "missing_key", silver(parent), parent_key
        )
        return prepend_labels(
            orphans_df.withColumn("missing_key", _cast_to_string("missing_key")),
            check_name=name,
        )

    demographic_key = silver_rules.parse_demographic_id(F.col("cid"))
    location_key = silver_rules.parse_location_id(F.col("cid"))
    return union_all(
        [
            check_foreign_key(
                "sales_product", SALES, F.col("sls_prd_key"), PRODUCTS, "prd_key"
            ),
            check_foreign_key(
                "sales_customer", SALES, F.col("sls_cust_id"), CUSTOMERS, "cst_id"
            ),
            check_foreign_key(
                "demographics_customer",
                DEMOGRAPHICS,
                demographic_key,
                CUSTOMERS,
                "cst_key",
            ),
            check_foreign_key(
                "location_customer", LOCATIONS, location_key, CUSTOMERS, "cst_key"
            ),
        ]
    )


def key_coverage(bronze: Layer, silver: Layer) -> DataFrame:
    """Find product versions with an unknown category or no sales, and unused categories."""

    def find_unmatched(
        name: str, df: DataFrame, key: str, ref_df: DataFrame, ref_key: str
    ) -> DataFrame:
        unmatched_df = find_orphan_rows(df, key, ref_df, ref_key).withColumnRenamed(
            key, "unmatched_key"
        )
        return prepend_labels(unmatched_df, check_name=name)

    products = silver(PRODUCTS)
    categories = bronze(CATEGORIES).select("id")
    product_categories = products.select("prd_id", "cat_id")
    product_keys = products.select("prd_id", "prd_key")
    return union_all(
        [
            find_unmatched(
                "unknown_category", product_categories, "cat_id", categories, "id"
            ),
            find_unmatched(
                "never_sold", product_keys, "prd_key", bronze(SALES), "sls_prd_key"
            ),
            find_unmatched("unused_category", categories, "id", products, "cat_id"),
        ]
    )


def sales_equation(bronze: Layer) -> DataFrame:
    """Find lines whose sales amount does not equal quantity times price."""
    measures = LineMeasures()
    expected = measures.expected_sales()
    output_columns = (
        "sls_ord_num",
        "sls_prd_key",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )
    mismatched_df = bronze(SALES).filter(measures.sales != expected)
    return mismatched_df.select(*output_columns, expected.alias("expected_sales"))


def repair_preview(bronze: Layer) -> DataFrame:
    """Return each invalid line with the amount and unrounded price that cleansing derives."""
    measures = LineMeasures()
    invalid_df = bronze(SALES).filter(measures.is_faulty())
    return invalid_df.select(
        "sls_ord_num",
        "sls_sales",
        "sls_quantity",
        "sls_price",
        measures.repaired_sales().cast("double").alias("new_sls_sales"),
        measures.exact_price().alias("new_sls_price"),
    )


def code_mappings(bronze: Layer) -> DataFrame:
    """Return each raw code with its cleansed label, so that unmapped codes are easy to spot."""
    raw_value = F.col("raw_value")
    labels = {
        "cst_gndr": decode_values(raw_value, silver_rules.CRM_GENDERS),
        "cst_marital_status": decode_values(raw_value, silver_rules.MARITAL_STATUSES),
        "prd_line": decode_values(raw_value, silver_rules.PRODUCT_LINES),
        "gen": decode_values(raw_value, silver_rules.ERP_GENDERS),
        "cntry": silver_rules.standardize_country(raw_value),
    }
    label = F.coalesce(
        *(F.when(F.col("column_name") == name, labels[name]) for name in labels)
    )
    return (
        value_domains(bronze)
        .filter(F.col("column_name").isin(*labels))
        .select("column_name", "raw_value", label.alias("cleansed_value"), "row_count")
    )


def preview_end_date_changes(bronze: Layer) -> DataFrame:
    """Return product versions whose end date changes in cleansing, with the old and new dates."""
    versions = silver_rules.decode_product_line(bronze(PRODUCTS))
    cleansed_df = silver_rules.derive_product_end_dates(
        versions.withColumn("raw_end", F.col("prd_end_dt"))
    )
    return cleansed_df.filter(~F.equal_null("raw_end", "prd_end_dt")).select(
        "prd_id",
        "prd_key",
        "prd_start_dt",
        F.col("raw_end").alias("prd_end_dt"),
        F.col("prd_end_dt").alias("new_prd_end_dt"),
    )


def find_inconsistent_orders(bronze: Layer) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates.

    Reports count such an order once per customer or date. Missing values, which the load writes
    as 0, are not treated as conflicts.
    """

    def has_multiple_values(column: str) -> Column:
        value = null_if_zero(F.col(column))
        return F.coalesce(F.min(value) < F.max(value), F.lit(False))

    return (
        bronze(SALES)
        .filter(F.col("sls_ord_num") != "")
        .groupBy("sls_ord_num")
        .agg(
            F.count("*").alias("line_count"),
            has_multiple_values("sls_cust_id").alias("several_customers"),
            has_multiple_values("sls_order_dt").alias("several_order_dates"),
        )
        .filter(F.col("several_customers") | F.col("several_order_dates"))
    )


def _value_rule(feed: Feed, column: str, is_invalid: Column) -> Rule:
    return Rule(
        column,
        is_invalid,
        {"row_ref": _cast_to_string(ROW_ID_COLUMNS[feed]), "raw_value": F.col(column)},
    )


def _cast_to_string(column: str) -> Column:
    return F.col(column).cast("string")
