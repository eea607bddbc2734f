"""Customer behavior over time: cohort retention and segment migration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import complete_months, month_index
from salesmart.functions.segments import customer_segment
from salesmart.functions.text import UNKNOWN
from salesmart.plans.silver import filter_customer_purchases
from salesmart.plans.star import CUSTOMER_DIMENSION, StarSchema


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first order month.

    Lines are first aggregated by customer and month, so the number of months bounds the partition
    size of both windows.
    """
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_customer_purchases(sales)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("spend").alias("total_sales")
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "total_sales",
        )
    )


def segment_migration(star: StarSchema, year: int) -> DataFrame:
    """Count customers by their segment at the start and end of ``year``."""

    def segment_at_year_end(cutoff_year: int) -> Column:
        def up_to_cutoff(column: str) -> Column:
            return F.when(F.col("order_year") <= cutoff_year, F.col(column))

        first = F.min(up_to_cutoff("first_order_date"))
        last = F.max(up_to_cutoff("last_order_date"))
        segment = customer_segment(
            complete_months(first, last), F.sum(up_to_cutoff("sales_amount"))
        )
        return F.when(first.isNull(), "Absent").otherwise(
            F.coalesce(segment, F.lit(UNKNOWN))
        )

    return (
        star.totals(CUSTOMER_DIMENSION, order_year=F.year("order_date"))
        .filter(F.isnotnull("customer_key") & (F.col("order_year") <= year))
        .groupBy("customer_key")
        .agg(
            segment_at_year_end(year - 1).alias("segment_before"),
            segment_at_year_end(year).alias("segment_after"),
        )
        .groupBy("segment_before", "segment_after")
        .agg(F.count("*").alias("number_of_customers"))
    )
