"""Machine learning queries. Predictive models hold out the last full year for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.learning import (
    baskets,
    categories,
    clusters,
    forecast,
    recommendations,
    repeat_purchases,
)
from salesmart.plans.reports import aggregate_sales_history
from salesmart.plans.star import CUSTOMER_DIMENSION, dim_products
from salesmart.queries.inputs import (
    AS_OF,
    LAST_FULL_YEAR,
    load_silver_layer,
    load_pruned_star_schema,
)
from salesmart.sources.feeds import PRODUCTS, SALES


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of subcategories across orders."""
    silver = load_silver_layer(spark, data_dir)
    return baskets.find_frequent_category_sets(silver(SALES), silver(PRODUCTS))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchasing customers into five clusters by recency, order count and spend (RFM)."""
    star_schema = load_pruned_star_schema(spark, data_dir, "customer_key")
    order_lines = star_schema.weighted_lines(apart_from=CUSTOMER_DIMENSION)
    history = aggregate_sales_history(
        order_lines, CUSTOMER_DIMENSION.natural_key, AS_OF
    )
    return clusters.cluster_customers(star_schema.with_key(history, CUSTOMER_DIMENSION))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase score and actual outcome for the last full year."""
    sales = load_silver_layer(spark, data_dir)(SALES)
    return repeat_purchases.score_repeat_purchases(sales, LAST_FULL_YEAR)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly revenue per category for the last full year."""
    return forecast.category_sales_forecast(
        load_pruned_star_schema(spark, data_dir, "category"), LAST_FULL_YEAR
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product, primarily to fill in missing categories."""
    return categories.suggest_categories(
        dim_products(load_silver_layer(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return recommendations.recommend_products(
        load_silver_layer(spark, data_dir)(SALES), LAST_FULL_YEAR
    )
