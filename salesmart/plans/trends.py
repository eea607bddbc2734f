"""Analyses of sales trends, product performance, revenue share and segmentation."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.dates import complete_months
from salesmart.functions.numbers import format_percent
from salesmart.functions.segments import cost_range, customer_segment, trend_label
from salesmart.operators.rows import grand_total
from salesmart.plans.exploration import revenue_per_product
from salesmart.plans.star import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, StarSchema


def drop_undated_lines(fact: DataFrame) -> DataFrame:
    """Drop lines with a null order date, since they cannot be assigned to a period."""
    return fact.filter(F.col("order_date").isNotNull())


def sales_by_year(star: StarSchema) -> DataFrame:
    """Return revenue and the number of purchasing customers per year."""
    return _sales_by_period(star, "year", F.year("order_date"))


def sales_by_month(star: StarSchema) -> DataFrame:
    """Return revenue and purchasing customers per month across all years, to show seasonality."""
    return _sales_by_period(star, "month", F.month("order_date"))


def cumulative_sales_yearly(star: StarSchema) -> DataFrame:
    """Return yearly revenue with its running total and the running average of yearly averages."""
    # An unpartitioned window is safe here: there is only one row per calendar year.
    return _cumulative_sales(star, "year", Window.orderBy("period"))


def cumulative_sales_monthly(star: StarSchema) -> DataFrame:
    """Return monthly revenue with a running total and running average that reset each year."""
    return _cumulative_sales(
        star, "month", Window.partitionBy(F.year("period")).orderBy("period")
    )


def product_yearly_performance(star: StarSchema) -> DataFrame:
    """Compare each product's yearly revenue with its average and its previous year with sales.

    The two ``comparision`` columns keep their misspelling because existing dashboards expect it.
    """
    yearly_sales = star.totals(
        PRODUCT_DIMENSION, dated=True, period=F.trunc("order_date", "year")
    ).select("product_key", "period", F.col("sales_amount").alias("revenue"))
    product_window = Window.partitionBy("product_key")
    comparison_df = yearly_sales.withColumns(
        {
            "avg_sales": F.avg("revenue").over(product_window),
            "py_sales": F.lag("revenue").over(product_window.orderBy("period")),
        }
    )
    diff_from_avg = F.col("revenue") - F.col("avg_sales")
    diff_from_previous = F.col("revenue") - F.col("py_sales")
    return comparison_df.join(star.products, "product_key", "left").select(
        "product_key",
        F.col("period").cast("string").alias("year_bucket"),
        "product_name",
        F.col("revenue").alias("total_sales_per_product_per_year"),
        "avg_sales",
        diff_from_avg.alias("avg_comparision"),
        trend_label(diff_from_avg, up="Above_average", down="Below_average").alias(
            "average_change"
        ),
        "py_sales",
        diff_from_previous.alias("py_comparision"),
        trend_label(diff_from_previous, up="Increase", down="Decrease").alias(
            "py_change"
        ),
    )


def category_contribution(star: StarSchema) -> DataFrame:
    """Return each category's share of total revenue. Unknown products have a null category."""
    category_sales = (
        revenue_per_product(star)
        .join(star.products, "product_key", "left")
        .groupBy("category")
        .agg(F.sum("total_sales").alias("total_sales_per_category"))
    )
    share = format_percent(F.col("total_sales_per_category"), F.col("everything"))
    return category_sales.withColumn(
        "everything", grand_total(category_sales, "total_sales_per_category")
    ).select(*category_sales.columns, share.alias("category_percentage"))


def product_cost_bands(products: DataFrame) -> DataFrame:
    """Count the current products per cost range."""
    band = cost_range(F.col("cost")).alias("cost_range")
    return products.groupBy(band).agg(F.count("*").alias("number_of_products"))


def customer_segments(star: StarSchema) -> DataFrame:
    """Count VIP, regular and new customers. Unclassified ones yield a null segment with count 0."""
    lifespan = complete_months(F.col("first_order_date"), F.col("last_order_date"))
    return (
        star.totals(CUSTOMER_DIMENSION, dated=True)
        .select(
            customer_segment(lifespan, F.col("sales_amount")).alias("customer_category")
        )
        .groupBy("customer_category")
        .agg(F.count("customer_category").alias("number_of_customers"))
    )


def shipping_times(sales: DataFrame) -> DataFrame:
    """Summarize days to ship and shipments after the due date per order month of cleansed sales.

    A line counts as shipped if its shipping date is on or after its order date.
    """
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    days_to_ship = F.when(ship_date >= order_date, F.datediff(ship_date, order_date))
    return (
        sales.filter(order_date.isNotNull())
        .groupBy(F.trunc(order_date, "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count(days_to_ship).alias("shipped_lines"),
            F.avg(days_to_ship).alias("avg_days_to_ship"),
            F.max(days_to_ship).alias("max_days_to_ship"),
            F.count(F.when(ship_date > F.col("sls_due_dt"), days_to_ship)).alias(
                "shipped_after_due"
            ),
        )
    )


def _sales_by_period(star: StarSchema, unit: str, period: Column) -> DataFrame:
    customer_totals = star.totals(CUSTOMER_DIMENSION, dated=True, period=period)
    return customer_totals.groupBy(F.col("period").alias(f"order_{unit}")).agg(
        F.sum("sales_amount").alias(f"total_sales_per_{unit}"),
        F.count("customer_key").alias(f"customers_per_{unit}"),
    )


def _cumulative_sales(star: StarSchema, unit: str, window: WindowSpec) -> DataFrame:
    total_col = f"total_sales_per_{unit}"
    avg_col = f"avg_sales_per_{unit}"
    return (
        star.totals(dated=True, period=F.trunc("order_date", unit))
        .withColumns(
            {
                total_col: F.col("sales_amount"),
                avg_col: F.try_divide("sales_amount", "amounts"),
            }
        )
        .select(
            F.col("period").cast("string").alias(f"{unit}_bucket"),
            total_col,
            avg_col,
            F.sum(total_col).over(window).alias("running_total_sales"),
            F.avg(avg_col).over(window).alias("moving_average_sales"),
        )
    )
