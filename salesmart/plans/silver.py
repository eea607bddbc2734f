"""Cleansing rules that transform each bronze table into its silver table.

Only the customer rule drops rows. The others repair values in place and keep duplicates, so that
silver can be reconciled with the source row by row.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import nullify_future_dates, parse_int_date
from salesmart.functions.measures import LineMeasures
from salesmart.functions.numbers import null_if_zero
from salesmart.functions.text import UNKNOWN, decode_values, normalize_key
from salesmart.operators.versions import derive_end_dates, keep_latest
from salesmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINES = {"R": "Road", "S": "Other Sales", "M": "Mountain", "T": "Touring"}
COUNTRIES = {"US": "United States", "USA": "United States", "DE": "Germany"}


def build_silver_layer(bronze: Layer, as_of: date) -> Layer:
    """Build the silver layer from bronze without adding load timestamps or writing it."""
    rules = get_cleansing_rules(as_of)
    return cache(lambda feed: rules[feed](bronze(feed)))


def get_cleansing_rules(as_of: date) -> dict[Feed, Callable[[DataFrame], DataFrame]]:
    """Return the cleansing function for each feed."""
    return {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }


def add_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp to every row."""
    return df.withColumn(LOAD_TIME_COLUMN, F.lit(loaded_at))


def drop_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or 0. The bronze load writes 0 for ids it cannot parse."""
    return df.filter(F.col(key) != 0)


def trim_text(df: DataFrame, *columns: str) -> DataFrame:
    """Strip leading and trailing spaces."""
    return df.withColumns({column: F.trim(column) for column in columns})


def clean_customers(revisions: DataFrame) -> DataFrame:
    """Keep each customer's latest revisions, including ties, then trim names and decode codes."""
    latest = keep_latest(
        drop_invalid_keys(revisions, "cst_id"), "cst_id", "cst_create_date"
    )
    return standardize_customer_revisions(latest)


def standardize_customer_revisions(revisions: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return trim_text(revisions, "cst_firstname", "cst_lastname").withColumns(
        {
            "cst_marital_status": decode_values(
                F.col("cst_marital_status"), MARITAL_STATUSES
            ),
            "cst_gndr": decode_values(F.col("cst_gndr"), CRM_GENDERS),
        }
    )


def clean_products(versions: DataFrame) -> DataFrame:
    """Decode product lines, derive end dates and split the keys. No version is dropped."""
    return split_product_key(derive_product_end_dates(decode_product_line(versions)))


def decode_product_line(versions: DataFrame) -> DataFrame:
    """Map product line codes to labels."""
    return versions.withColumn(
        "prd_line", decode_values(F.col("prd_line"), PRODUCT_LINES)
    )


def derive_product_end_dates(versions: DataFrame) -> DataFrame:
    """Replace the unreliable source end dates with the day before the next version starts."""
    tiebreakers = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
    return derive_end_dates(
        versions, "prd_key", "prd_start_dt", "prd_end_dt", tiebreakers
    )


def split_product_key(versions: DataFrame) -> DataFrame:
    """Split a key like ``SH-DT-QX-42`` into the category id ``SH_DT`` and the number ``QX-42``."""
    key_parts = {
        "cat_id": F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")),
        "prd_key": F.substr("prd_key", F.lit(7)),
    }
    return versions.withColumns(key_parts).select(*PRODUCTS.clean_schema.names)


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse the integer dates and repair the measures. Other columns pass through unchanged.

    Each row is processed independently, so this needs no shuffle and works on streaming DataFrames.
    """
    measures = LineMeasures()
    return lines.withColumns(
        {
            "sls_order_dt": parse_int_date(F.col("sls_order_dt")),
            "sls_ship_dt": parse_int_date(F.col("sls_ship_dt")),
            "sls_due_dt": parse_int_date(F.col("sls_due_dt")),
            "sls_sales": measures.repaired_sales(),
            "sls_quantity": null_if_zero(F.col("sls_quantity")),
            "sls_price": measures.repaired_price(),
        }
    )


def filter_customer_purchases(sales: DataFrame) -> DataFrame:
    """Keep cleansed lines with a customer id and order date, even if the id is not in the CRM."""
    return (
        drop_invalid_keys(sales, "sls_cust_id")
        .dropna(subset="sls_order_dt")
        .select(
            F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_prd_key").alias("product_number"),
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_sales").alias("sales_amount"),
        )
    )


def clean_demographics(people: DataFrame, as_of: date) -> DataFrame:
    """Normalize customer numbers and genders to the CRM format and nullify future birth dates."""
    return people.withColumns(
        {
            "cid": parse_demographic_id(F.col("cid")),
            "bdate": nullify_future_dates(F.col("bdate"), as_of),
            "gen": decode_values(F.col("gen"), ERP_GENDERS),
        }
    )


def clean_locations(locations: DataFrame) -> DataFrame:
    """Normalize customer numbers to the CRM format and map country codes to names."""
    return locations.withColumns(
        {
            "cid": parse_location_id(F.col("cid")),
            "cntry": standardize_country(F.col("cntry")),
        }
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    """Return the manually maintained category lookup table unchanged."""
    return categories


def parse_demographic_id(cid: Column) -> Column:
    """Extract the customer number from a demographic id by removing the optional ``NAS`` prefix."""
    return normalize_key(cid, prefix="NAS")


def parse_location_id(cid: Column) -> Column:
    """Extract the customer number from a location id by removing hyphens."""
    return normalize_key(cid, remove="-")


def standardize_country(country: Column) -> Column:
    """Map known codes to names and trim other values. Only null and empty strings are unknown."""
    fallback = F.when(country != "", F.trim(country)).otherwise(UNKNOWN)
    return decode_values(country, COUNTRIES, default=fallback)
