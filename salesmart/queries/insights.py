"""Analyses beyond the standard reports: margins, cohorts, estimates and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (
    customer_insights,
    estimates,
    identity,
    product_insights,
    trends,
)
from salesmart.plans.backlog import daily_backlog
from salesmart.plans.dashboard import DASHBOARD_TABLE, dashboard_totals
from salesmart.plans.star import build_customer_members
from salesmart.queries.inputs import (
    LAST_FULL_YEAR,
    create_scratch_warehouse,
    load_silver_layer,
    load_pruned_star_schema,
)
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.extracts import read_extract
from salesmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES


@temporary_scratch()
def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the sales cube by year, country and category."""
    warehouse = create_scratch_warehouse(spark)
    star_schema = load_pruned_star_schema(spark, data_dir, "country", "category")
    warehouse.replace(DASHBOARD_TABLE, dashboard_totals(star_schema))
    return warehouse.publish(DASHBOARD_TABLE)


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly margins per product, using the cost in effect on each order date."""
    silver = load_silver_layer(spark, data_dir)
    return product_insights.margin_at_order_date(silver(SALES), silver(PRODUCTS))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue with their cumulative share (Pareto analysis)."""
    return product_insights.revenue_concentration(
        load_pruned_star_schema(spark, data_dir, "product_name")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first order month."""
    return customer_insights.cohort_retention(load_silver_layer(spark, data_dir)(SALES))


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between customer segments over the last full year."""
    star_schema = load_pruned_star_schema(spark, data_dir, "customer_key")
    return customer_insights.segment_migration(star_schema, LAST_FULL_YEAR)


def shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly shipping lead times and the number of order lines shipped late."""
    return trends.shipping_times(load_silver_layer(spark, data_dir)(SALES))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped order lines, orders and revenue."""
    return daily_backlog(load_silver_layer(spark, data_dir)(SALES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate active customers and orders per period."""
    warehouse = create_scratch_warehouse(spark)
    sales = load_silver_layer(spark, data_dir)(SALES)
    warehouse.replace("monthly_activity", estimates.build_monthly_sketches(sales))
    return estimates.estimate_active_customers(warehouse.read("monthly_activity"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year."""
    return estimates.estimate_order_value_quantiles(
        load_silver_layer(spark, data_dir)(SALES)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by shared customer numbers."""
    return identity.find_identity_groups(read_extract(spark, data_dir, CUSTOMERS))


def customer_fuzzy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match likely duplicate customers whose IDs are not linked by a customer number."""
    customers = build_customer_members(load_silver_layer(spark, data_dir))
    return identity.find_fuzzy_duplicates(
        read_extract(spark, data_dir, CUSTOMERS), customers
    )
