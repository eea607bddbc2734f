"""Streaming jobs that load order lines into the silver, fact and monthly totals tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.measures import LineMeasures
from salesmart.plans.bronze import parse_lines
from salesmart.plans.silver import clean_sales
from salesmart.plans.star import build_fact_sales
from salesmart.sources.feeds import SALES
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.control import append_to_table, apply_batches

LINES_TABLE = "live_sales_lines"
FACT_TABLE = "live_fact_sales"
MONTHLY_TABLE = "live_monthly_sales"


def ingest_files(landing: LandingZone, warehouse: Warehouse) -> DataStreamWriter:
    """Cleanse incoming sales files and append their lines, each with its source ``file_path``."""
    lines_df = parse_lines(landing.stream_lines(SALES), SALES, "file_path")
    return append_to_table(clean_sales(lines_df), warehouse, LINES_TABLE)


def append_fact_sales(
    raw_df: DataFrame,
    warehouse: Warehouse,
    customers_df: DataFrame,
    products_df: DataFrame,
) -> DataStreamWriter:
    """Cleanse order lines, look up keys in the static dimensions and append to the fact table."""
    return append_to_table(
        build_fact_sales(clean_sales(raw_df), customers_df, products_df),
        warehouse,
        FACT_TABLE,
    )


def aggregate_monthly_totals(
    raw_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Aggregate revenue, quantity and total and invalid line counts by order month.

    The state holds one row per month, so it can be retained indefinitely and written in complete
    output mode. Start the query under ``control.state_partitions`` with a small partition count.
    """
    monthly_df = (
        clean_sales(raw_df.withColumn("faulty", LineMeasures().is_faulty()))
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
            F.count_if("faulty").alias("faulty_lines"),
        )
    )
    warehouse.create(MONTHLY_TABLE, monthly_df.schema)

    def overwrite_totals(totals_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(MONTHLY_TABLE, totals_df)

    return apply_batches(
        monthly_df, warehouse, MONTHLY_TABLE, overwrite_totals
    ).outputMode("complete")
