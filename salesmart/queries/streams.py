"""Streaming jobs, each stopped once and then resumed until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.queries.inputs import create_scratch_warehouse, load_pruned_star_schema
from salesmart.runtime.scratch import scratch_path
from salesmart.sources.archive import read_archive, restore_files
from salesmart.sources.extracts import stream_extract
from salesmart.sources.feeds import CUSTOMERS, SALES
from salesmart.streaming import sales
from salesmart.streaming.control import (
    run_available_now,
    run_first_batch,
    state_partitions,
)
from salesmart.streaming.customers import CustomerSegments, LatestCustomers


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first day's sales files into silver, then those that arrive during downtime."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    archive = read_archive(spark, data_dir).filter(F.col("feed") == SALES.name)
    is_first_day = F.col("drop_date") == archive.agg(F.min("drop_date")).scalar()
    for date_filter in (is_first_day, ~is_first_day):
        run_available_now(
            sales.ingest_files(
                restore_files(archive.filter(date_filter), landing_dir), warehouse
            )
        )
    return warehouse.read(sales.LINES_TABLE)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table by joining streaming order lines to two static dimensions."""
    warehouse = create_scratch_warehouse(spark)
    order_lines = stream_extract(spark, data_dir, SALES)
    star_schema = load_pruned_star_schema(
        spark, data_dir, "customer_key", "product_key"
    )
    _stop_and_resume(
        sales.append_fact_sales(
            order_lines, warehouse, star_schema.customers, star_schema.products
        )
    )
    return warehouse.read(sales.FACT_TABLE)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming order lines by month, including arbitrarily late data."""
    warehouse = create_scratch_warehouse(spark)
    order_lines = stream_extract(spark, data_dir, SALES)
    with state_partitions(spark, 4):
        _stop_and_resume(sales.aggregate_monthly_totals(order_lines, warehouse))
    return warehouse.read(sales.MONTHLY_TABLE)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest revision per customer from a stream that may arrive out of order."""
    customers = LatestCustomers(create_scratch_warehouse(spark))
    _stop_and_resume(customers.follow(stream_extract(spark, data_dir, CUSTOMERS)))
    return customers.read()


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's spend, lifespan and segment from streaming order lines."""
    segments = CustomerSegments(create_scratch_warehouse(spark))
    _stop_and_resume(segments.follow(stream_extract(spark, data_dir, SALES)))
    return segments.read()


def _stop_and_resume(writer: DataStreamWriter) -> None:
    run_first_batch(writer)
    run_available_now(writer)
