"""Gold layer: SQL views of the star schema and both BI reports, plus a deduplicated star schema."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.audit import LoadRun
from salesmart.jobs.load import STAR_TABLES, load_star
from salesmart.plans import reports, star, survivorship
from salesmart.plans.inventory import control_totals
from salesmart.queries.inputs import (
    AS_OF,
    create_scratch_warehouse,
    load_silver_layer,
    load_pruned_star_schema,
    materialize_fact,
)
from salesmart.sources.warehouse import publish_view


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension: CRM joined to both ERP feeds, with dense surrogate keys."""
    customers = star.dim_customers(load_silver_layer(spark, data_dir))
    return publish_view(star.CUSTOMER_DIMENSION.table, customers)


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension: current versions with categories and dense surrogate keys."""
    products = star.dim_products(load_silver_layer(spark, data_dir))
    return publish_view(star.PRODUCT_DIMENSION.table, products)


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table: cleansed order lines with dimension surrogate keys."""
    star_schema = load_pruned_star_schema(
        spark, data_dir, "customer_key", "product_key"
    )
    return publish_view(star.FACT_TABLE, star_schema.fact)


def gold_report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish age group, segment, recency, totals and average spend per purchasing customer."""
    star_schema = load_pruned_star_schema(
        spark, data_dir, "product_key", *star.CUSTOMER_DIMENSION.order
    )
    report = reports.customer_report(
        materialize_fact(star_schema, *reports.UNUSED_FACT_COLUMNS), AS_OF
    )
    return publish_view(reports.CUSTOMER_REPORT, report)


def gold_report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish segment, recency, totals and average revenue for each product with sales."""
    star_schema = load_pruned_star_schema(
        spark, data_dir, "customer_key", *star.PRODUCT_DIMENSION.order
    )
    report = reports.product_report(
        materialize_fact(star_schema, *reports.UNUSED_FACT_COLUMNS), AS_OF
    )
    return publish_view(reports.PRODUCT_REPORT, report)


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the star schema, then return control totals for the published tables."""
    with LoadRun(create_scratch_warehouse(spark)) as run:
        load_star(run, load_silver_layer(spark, data_dir))
    published_tables = {name: spark.table(name) for name in STAR_TABLES}
    return control_totals(
        published_tables, "object_name", keys=("customer_key", "product_key")
    )


def deduplicated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer dimension, keeping the most complete row per customer ID."""
    members = star.build_customer_members(load_silver_layer(spark, data_dir))
    return survivorship.build_deduplicated_dimension(members, star.CUSTOMER_DIMENSION)


def deduplicated_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table on deduplicated dimensions to avoid double-counting lines."""
    return survivorship.build_deduplicated_star_schema(
        spark, load_silver_layer(spark, data_dir)
    ).fact
