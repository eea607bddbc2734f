"""Queries that cleanse the extracts and write the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.audit import LoadRun
from salesmart.jobs.load import load_silver
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.plans.silver import add_load_timestamp
from salesmart.queries.inputs import (
    AS_OF,
    LOADED_AT,
    create_scratch_warehouse,
    load_silver_layer,
)
from salesmart.sources import feeds
from salesmart.sources.extracts import read_extracts


def silver_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest revision, with trimmed names and codes mapped to labels."""
    return _load(spark, data_dir, feeds.CUSTOMERS)


def silver_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all product versions with split keys, product line labels and derived end dates."""
    return _load(spark, data_dir, feeds.PRODUCTS)


def silver_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all order lines with parsed dates and repaired prices and amounts."""
    return _load(spark, data_dir, feeds.SALES)


def silver_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write demographics with CRM-format customer numbers and genders and no future birth dates."""
    return _load(spark, data_dir, feeds.DEMOGRAPHICS)


def silver_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer locations with CRM-format customer numbers and full country names."""
    return _load(spark, data_dir, feeds.LOCATIONS)


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category lookup table as is, adding the load timestamp."""
    return _load(spark, data_dir, feeds.CATEGORIES)


def silver_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver layer and count rows read, rows written and distinct keys per table."""
    warehouse = create_scratch_warehouse(spark)
    bronze = read_extracts(spark, data_dir)
    with LoadRun(warehouse) as run:
        load_silver(run, bronze, AS_OF, LOADED_AT)

    def compute_load_metrics(feed: feeds.Feed) -> DataFrame:
        rows_read = bronze(feed).agg(F.count("*")).scalar().alias("rows_read")
        output_counts = warehouse.silver(feed).agg(
            F.count("*").alias("rows_written"),
            F.count_distinct(feed.key).alias("distinct_keys"),
        )
        return prepend_labels(
            output_counts.select(rows_read, "*"), table_name=feed.silver_table
        )

    return union_all(map(compute_load_metrics, feeds.FEEDS))


def _load(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    cleansed_df = load_silver_layer(spark, data_dir)(feed)
    warehouse.create(feed.silver_table, feed.silver_schema)
    warehouse.replace(feed.silver_table, add_load_timestamp(cleansed_df, LOADED_AT))
    return warehouse.silver(feed)
