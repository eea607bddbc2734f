"""Trend, performance and segment analyses."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.reporting import run_analytics
from salesmart.plans import reports, trends
from salesmart.plans.inventory import control_totals
from salesmart.plans.star import build_product_members
from salesmart.queries.inputs import (
    AS_OF,
    create_scratch_warehouse,
    load_silver_layer,
    load_star_schema,
    load_pruned_star_schema,
    materialize_fact,
)
from salesmart.runtime.scratch import temporary_scratch


@temporary_scratch()
def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analyses and publish both BI reports from one star schema; return control totals."""
    warehouse = create_scratch_warehouse(spark)
    star_schema = materialize_fact(
        load_star_schema(spark, data_dir), *reports.UNUSED_FACT_COLUMNS
    )
    report_names = run_analytics(warehouse, star_schema, AS_OF)
    return control_totals(warehouse.read_all(report_names), "report_name")


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct customer count per year."""
    return trends.sales_by_year(
        load_pruned_star_schema(spark, data_dir, "customer_key")
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct customer count by month of year, across all years."""
    return trends.sales_by_month(
        load_pruned_star_schema(spark, data_dir, "customer_key")
    )


def cumulative_sales_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue with a running total and running average."""
    return trends.cumulative_sales_yearly(load_pruned_star_schema(spark, data_dir))


def cumulative_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date total and average."""
    return trends.cumulative_sales_monthly(load_pruned_star_schema(spark, data_dir))


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly revenue with its average and its previous year."""
    return trends.product_yearly_performance(
        load_pruned_star_schema(spark, data_dir, "product_name")
    )


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total revenue."""
    return trends.category_contribution(
        load_pruned_star_schema(spark, data_dir, "category")
    )


def product_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products per cost band."""
    return trends.product_cost_bands(
        build_product_members(load_silver_layer(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchasing customers per segment (VIP, regular or new)."""
    return trends.customer_segments(
        load_pruned_star_schema(spark, data_dir, "customer_key")
    )
