"""Outlier detection for order lines that pass validation but are atypical for their product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup

_OUTPUT_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)


def find_sales_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Find cleansed lines whose quantity or price is over ``factor`` times off the product median.

    Absolute values are compared, so returns are treated like sales. Low quantities are never
    flagged.
    """
    quantity = F.abs(F.col("sls_quantity").cast("long"))
    price = F.abs("sls_price")
    lines = sales.filter(
        F.isnotnull("sls_prd_key") & (quantity > 0) & (price > 0)
    ).select(*_OUTPUT_COLUMNS)
    measures = lines.select(
        "sls_prd_key", quantity.alias("quantity"), price.alias("price")
    )
    median_price = F.col("median_price")
    flags = {
        "odd_quantity": quantity > factor * F.col("median_quantity"),
        "odd_price": (price > factor * median_price) | (price * factor < median_price),
    }
    flagged = join_lookup(
        lines, _compute_medians(measures, "sls_prd_key"), "sls_prd_key"
    ).withColumns(flags)
    return flagged.filter(F.col("odd_quantity") | F.col("odd_price"))


def _compute_medians(df: DataFrame, key: str) -> DataFrame:
    """Compute the exact median of each non-key column per key, using value counts."""
    measure_columns = df.drop(key).columns
    window = Window.partitionBy(key, "measure")
    running_count = F.sum("count").over(window.orderBy("value"))
    midpoint = F.sum("count").over(window) / 2
    return (
        df.unpivot(key, measure_columns, "measure", "value")
        .groupBy(key, "measure", "value")
        .count()
        .withColumn(
            "is_middle", midpoint.between(running_count - F.col("count"), running_count)
        )
        .filter("is_middle")
        .groupBy(key)
        .pivot("measure", measure_columns)
        .avg("value")
        .toDF(key, *(f"median_{name}" for name in measure_columns))
    )
