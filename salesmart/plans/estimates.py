"""Approximate metrics from mergeable sketches, for when exact ones are not worth a big shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from salesmart.functions.numbers import null_if_zero
from salesmart.functions.text import is_blank
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.sources.feeds import FEEDS, Layer

# 2^14 HyperLogLog registers take 16 KB and have a standard error of 0.8 percent.
SKETCH_BITS = 14
# Bounds a percentile's rank error to 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000


def profile_feeds(bronze: Layer) -> DataFrame:
    """Profile every raw column in one scan per feed: rows, nulls, blanks and distinct values."""

    def profile_column(field: StructField) -> Column:
        value = F.col(field.name)
        blank = (
            is_blank(value) if isinstance(field.dataType, StringType) else F.lit(False)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(value)).alias("null_count"),
            F.count_if(blank).alias("blank_count"),
            F.hll_sketch_estimate(_build_sketch(value)).alias("approx_distinct"),
        )

    return union_all(
        prepend_labels(
            bronze(feed).select(
                F.inline(F.array(*map(profile_column, feed.raw_schema)))
            ),
            table_name=feed.name,
        )
        for feed in FEEDS
    )


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate each order month into a line count and HLL sketches of customers and orders."""
    return (
        sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            _build_sketch(null_if_zero(F.col("sls_cust_id"))).alias("customers"),
            _build_sketch(F.col("sls_ord_num")).alias("orders"),
        )
        .dropna(subset="order_month")
    )


def estimate_active_customers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall.

    Sketches merge without double counting, so only the monthly aggregates need to be read.
    """

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(
            f"approx_{sketch_column}"
        )

    month = F.date_format("order_month", "yyyy-MM")
    year = F.date_format("order_month", "yyyy")
    return (
        monthly_sketches.withColumn(
            "period_label", F.explode(F.array(month, year, F.lit("all")))
        )
        .groupBy("period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_distinct("customers"),
            estimate_distinct("orders"),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of order value per year."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        sales.dropna(subset=["sls_order_dt", "sls_sales"])
        .filter(F.col("sls_ord_num") != "")
        .groupBy("sls_ord_num", F.year("sls_order_dt").alias("order_year"))
        .agg(F.sum("sls_sales").alias("value"))
        .groupBy("order_year")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def _build_sketch(value: Column) -> Column:
    """Build an HLL sketch of non-null values, hashed first to support any type and empty strings."""
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), SKETCH_BITS)
