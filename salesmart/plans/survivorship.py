"""A star schema with dimensions deduplicated by natural key, so no sale is double-counted.

It has the same columns as the standard star schema, so every report runs on it unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import UNKNOWN
from salesmart.plans.star import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    Dimension,
    StarSchema,
    build_customer_members,
    build_fact_sales,
    build_product_members,
    add_surrogate_keys,
)
from salesmart.runtime.concurrency import run_concurrently
from salesmart.sources.feeds import SALES, Layer


def build_deduplicated_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the most complete row per natural key and assign surrogate keys.

    Ties go to the last row in the dimension's sort order, which for products is the one with the
    latest start date. Rows with a null natural key are dropped, as no sale can reference them.
    """
    string_values = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in dimension.order
    )
    completeness = sum(
        (~value.isin("", UNKNOWN)).cast("int") for value in string_values
    )
    deduplicated_df = (
        members.dropna(subset=dimension.natural_key)
        .groupBy(dimension.natural_key)
        .agg(
            F.max(F.struct(completeness.alias("known"), *dimension.order)).alias("best")
        )
        .select(*(f"best.{name}" for name in members.columns))
    )
    return add_surrogate_keys(deduplicated_df, dimension)


def build_deduplicated_star_schema(spark: SparkSession, silver: Layer) -> StarSchema:
    """Build a star schema with deduplicated dimensions and exactly one fact row per order line."""
    customers, products = run_concurrently(
        spark,
        [
            lambda: build_deduplicated_dimension(
                build_customer_members(silver), CUSTOMER_DIMENSION
            ),
            lambda: build_deduplicated_dimension(
                build_product_members(silver), PRODUCT_DIMENSION
            ),
        ],
    )
    return StarSchema(
        customers, products, build_fact_sales(silver(SALES), customers, products)
    )
