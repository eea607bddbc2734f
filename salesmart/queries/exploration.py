"""Exploratory reports, KPIs and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.reporting import run_exploration
from salesmart.operators.checks import row_counts
from salesmart.plans import exploration
from salesmart.plans.star import (
    build_customer_members,
    dim_customers,
    to_order_lines,
    build_product_members,
)
from salesmart.plans.totals import line_totals
from salesmart.queries.inputs import (
    AS_OF,
    create_scratch_warehouse,
    load_silver_layer,
    load_star_schema,
    load_pruned_star_schema,
)
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.feeds import SALES


@temporary_scratch()
def exploration_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory reports from one star schema and return their row counts."""
    warehouse = create_scratch_warehouse(spark)
    report_names = run_exploration(warehouse, load_star_schema(spark, data_dir), AS_OF)
    return row_counts(warehouse.read_all(report_names), "report_name")


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer countries and product categories."""
    silver = load_silver_layer(spark, data_dir)
    return exploration.dimension_members(
        build_customer_members(silver), build_product_members(silver)
    )


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current products by category, subcategory and product name."""
    return exploration.product_hierarchy(
        build_product_members(load_silver_layer(spark, data_dir))
    )


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order date range from silver, which has the same dates as the fact table."""
    order_lines = to_order_lines(load_silver_layer(spark, data_dir)(SALES))
    return exploration.order_date_range(line_totals(order_lines, F.lit(1)))


def youngest_and_oldest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youngest and oldest customers, including ties."""
    customers = dim_customers(load_silver_layer(spark, data_dir))
    return exploration.youngest_and_oldest_customers(customers, AS_OF)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven business KPIs, one per row."""
    return exploration.kpi_report(
        load_pruned_star_schema(spark, data_dir, "customer_key", "product_key")
    )


def core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold, average price and basic counts in a single row."""
    return exploration.core_measures(
        load_pruned_star_schema(spark, data_dir, "customer_key", "product_key")
    )


def customers_by_country_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country and separately by gender, including those with no orders."""
    return exploration.customers_by_country_and_gender(
        build_customer_members(load_silver_layer(spark, data_dir))
    )


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and average cost per category."""
    return exploration.products_by_category(
        build_product_members(load_silver_layer(spark, data_dir))
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, including categories with no sales."""
    return exploration.revenue_by_category(
        load_pruned_star_schema(spark, data_dir, "category")
    )


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and revenue of each purchasing customer."""
    return exploration.revenue_by_customer(
        load_pruned_star_schema(spark, data_dir, "first_name", "last_name")
    )


def items_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per country and each country's percentage of the total."""
    return exploration.items_share_by_country(
        load_pruned_star_schema(spark, data_dir, "country")
    )


def top_and_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five product names by revenue."""
    return exploration.top_and_bottom_products(
        load_pruned_star_schema(spark, data_dir, "product_name")
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return exploration.top_customers(
        load_pruned_star_schema(spark, data_dir, "first_name", "last_name")
    )


def least_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three purchasing customers with the fewest order lines."""
    return exploration.least_active_customers(
        load_pruned_star_schema(spark, data_dir, "first_name", "last_name")
    )
