"""Customer and product reports for BI tools.

Both include only dated sales and group unmatched sales into one row with a null key. Distinct
counts are exact. Spark shuffles on both the key and the counted value, which mitigates key skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import complete_months, complete_years
from salesmart.functions.numbers import (
    WIDE_INTEGER,
    divide_truncated,
    safe_divide,
    divide_rounded,
    rounded_ratio,
)
from salesmart.functions.segments import (
    MID_THRESHOLD,
    age_group,
    customer_segment,
    product_segment,
)
from salesmart.functions.text import full_name
from salesmart.operators.rows import union_all
from salesmart.plans.star import StarSchema
from salesmart.plans.trends import drop_undated_lines

CUSTOMER_REPORT = "gold_report_customers"
PRODUCT_REPORT = "gold_report_products"

# Fact table columns that neither report reads.
UNUSED_FACT_COLUMNS = ("shipping_date", "due_date", "price")

_MILLION = 1_000_000


def customer_report(star: StarSchema, as_of: date) -> DataFrame:
    """Return age group, segment, recency, totals and average spend per customer with orders."""
    totals = _report_totals(
        star.fact, "customer_key", as_of, total_products="product_key"
    )
    sales = F.col("total_sales")
    lifespan = F.col("lifespan")
    return (
        totals.join(star.customers, "customer_key", "left")
        .withColumn("age", complete_years(F.col("birth_date"), F.lit(as_of)))
        .select(
            "customer_key",
            "customer_number",
            full_name().alias("full_name"),
            "age",
            age_group(F.col("age")).alias("age_group"),
            customer_segment(lifespan, sales).alias("customer_segment"),
            "last_order_date",
            "recency",
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_products",
            "lifespan",
            safe_divide(sales, F.col("total_orders"), 0).alias("avg_order_value"),
            safe_divide(sales, lifespan, sales).alias("avg_monthly_spend"),
        )
    )


def product_report(
    star: StarSchema, as_of: date, mid_threshold: int = MID_THRESHOLD
) -> DataFrame:
    """Return segment, recency, totals, mean price and average revenue per product with sales.

    A product whose revenue does not exceed ``mid_threshold`` is a low performer.
    """
    mean_price = _mean_unit_price().alias("avg_selling_price")
    totals = _report_totals(
        star.fact, "product_key", as_of, mean_price, total_customers="customer_key"
    )
    sales = F.col("total_sales")
    lifespan = F.col("lifespan")
    return totals.join(star.products, "product_key", "left").select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.col("last_order_date").alias("last_sale_date"),
        F.col("recency").alias("recency_in_months"),
        product_segment(sales, mid_threshold=mid_threshold).alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "avg_selling_price",
        safe_divide(sales, F.col("total_orders"), 0).alias("avg_order_revenue"),
        safe_divide(sales, lifespan, sales).alias("avg_monthly_revenue"),
    )


def aggregate_sales_history(
    fact: DataFrame, key: str, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate dated sales by customer key or product key, including any ``extra_aggs``."""
    order_count = F.count_distinct("order_number").alias("total_orders")
    return (
        drop_undated_lines(fact)
        .groupBy(key)
        .agg(order_count, *_history_measures(as_of), *extra_aggs)
    )


def _history_measures(as_of: date) -> list[Column]:
    first = F.min("order_date")
    last = F.max("order_date")
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        last.alias("last_order_date"),
        complete_months(first, last).alias("lifespan"),
        complete_months(last, F.lit(as_of)).alias("recency"),
    ]


def _report_totals(
    fact: DataFrame, key: str, as_of: date, *extra_aggs: Column, **distinct_columns: str
) -> DataFrame:
    """Aggregate a stored fact table's sales history, with distinct counts of ``distinct_columns``.

    Each distinct count uses a separate scan of two columns. In a single aggregate, Spark would
    buffer and shuffle all the other measures once for every distinct value.
    """
    lines, distinct_columns = (
        drop_undated_lines(fact),
        {"total_orders": "order_number"} | distinct_columns,
    )
    distinct_markers = [
        lines.select(key, column)
        .dropna(subset=column)
        .distinct()
        .select(key, F.lit(1).alias(name))
        for name, column in distinct_columns.items()
    ]
    counts = [F.count(name).alias(name) for name in distinct_columns]
    grouped = union_all([lines, *distinct_markers]).groupBy(key)
    return grouped.agg(*counts, *_history_measures(as_of), *extra_aggs)


def _mean_unit_price() -> Column:
    """Average amount / quantity, rounding each line to six decimal places and the result to one.

    The integer part and the millionths are summed separately as 64-bit integers. This is exact, and
    the much slower decimal arithmetic runs once per product instead of once per line.
    """
    amount = F.col("sales_amount")
    quantity = F.col("quantity").cast("long")
    integer_part = F.when(quantity != 0, divide_truncated(amount, quantity))
    millionths = divide_rounded(F.try_mod(amount, quantity) * _MILLION, quantity)
    total_millionths = F.sum(integer_part).cast(WIDE_INTEGER) * _MILLION + F.sum(
        millionths
    )
    line_count = F.count(integer_part).cast(WIDE_INTEGER)
    return rounded_ratio(total_millionths, line_count * _MILLION, places=1).cast(
        "decimal(18,1)"
    )
