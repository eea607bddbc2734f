"""Queries that ingest delivered CSV files into typed, uncleansed bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.audit import LoadRun
from salesmart.jobs.load import load_bronze
from salesmart.operators.rows import prepend_labels, create_literal_df, union_all
from salesmart.plans.bronze import WARNINGS_TABLE, find_load_warnings
from salesmart.queries.inputs import (
    load_deliveries,
    restore_landing,
    create_scratch_warehouse,
)
from salesmart.sources import feeds
from salesmart.sources.archive import read_archive
from salesmart.sources.extracts import read_extract


def bronze_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM customer files into their bronze table."""
    return _load(spark, data_dir, feeds.CUSTOMERS)


def bronze_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM product version files into their bronze table."""
    return _load(spark, data_dir, feeds.PRODUCTS)


def bronze_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM order line files into their bronze table; dates stay integers."""
    return _load(spark, data_dir, feeds.SALES)


def bronze_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP birth date and gender files into their bronze table."""
    return _load(spark, data_dir, feeds.DEMOGRAPHICS)


def bronze_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP customer country files into their bronze table."""
    return _load(spark, data_dir, feeds.LOCATIONS)


def bronze_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP category lookup into its bronze table."""
    return _load(spark, data_dir, feeds.CATEGORIES)


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the whole bronze layer and return source file and row counts per table."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_landing(spark, data_dir, *feeds.FEEDS)
    with LoadRun(warehouse) as run:
        load_bronze(run, landing)

    def count_files_and_rows(feed: feeds.Feed) -> DataFrame:
        file_count = landing.files(feed).agg(F.count("*")).scalar().alias("file_count")
        row_count_df = warehouse.bronze(feed).agg(F.count("*").alias("row_count"))
        return prepend_labels(
            row_count_df.select(file_count, "row_count"), table_name=feed.bronze_table
        )

    return union_all(map(count_files_and_rows, feeds.FEEDS))


def bronze_load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store warnings, by file and line, for issues that the permissive load silently ignores."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(WARNINGS_TABLE, find_load_warnings(read_archive(spark, data_dir)))
    return warehouse.read(WARNINGS_TABLE)


def sales_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze sales from the extract, then twice from the files; return stats per load."""
    warehouse = create_scratch_warehouse(spark)
    table = feeds.SALES.bronze_table
    warehouse.create(table, feeds.SALES.raw_schema)
    delivered_df = load_deliveries(spark, data_dir, feeds.SALES)
    snapshots = [read_extract(spark, data_dir, feeds.SALES), delivered_df, delivered_df]

    load_stats = []
    for load_no, snapshot in enumerate(snapshots, start=1):
        warehouse.replace(table, snapshot)
        stats_df = warehouse.read(table).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sls_ord_num").alias("order_numbers"),
            F.sum("sls_sales").alias("total_sales"),
        )
        # Collect the stats row now, since the next load replaces the underlying files.
        load_stats.append({"load_no": load_no, **stats_df.first().asDict()})
    schema = "load_no int, row_count long, order_numbers long, total_sales long"
    return create_literal_df(spark, load_stats, schema)


def _load(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    warehouse.create(feed.bronze_table, feed.raw_schema)
    warehouse.replace(feed.bronze_table, load_deliveries(spark, data_dir, feed))
    return warehouse.bronze(feed)
