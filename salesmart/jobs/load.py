"""Full loads. Each layer is rebuilt from the stored upstream layer, so reruns add no duplicates."""

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from salesmart.jobs.audit import LoadRun
from salesmart.plans.bronze import parse_lines
from salesmart.plans.reports import (
    CUSTOMER_REPORT,
    PRODUCT_REPORT,
    customer_report,
    product_report,
)
from salesmart.plans.silver import build_silver_layer, add_load_timestamp
from salesmart.plans.star import (
    CUSTOMER_DIMENSION,
    FACT_SCHEMA,
    FACT_TABLE,
    PRODUCT_DIMENSION,
    StarSchema,
    dim_customers,
    dim_products,
    build_fact_sales,
)
from salesmart.sources.feeds import FEEDS, SALES, Feed, Layer
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse

BRONZE_TABLES = tuple(feed.bronze_table for feed in FEEDS)
SILVER_TABLES = tuple(feed.silver_table for feed in FEEDS)
STAR_TABLES = (CUSTOMER_DIMENSION.table, PRODUCT_DIMENSION.table, FACT_TABLE)
REPORT_TABLES = (CUSTOMER_REPORT, PRODUCT_REPORT)
GOLD_TABLES = STAR_TABLES + REPORT_TABLES
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES


def run_daily_load(
    landing: LandingZone,
    warehouse: Warehouse,
    as_of: date,
    *,
    loaded_at: datetime | None = None,
    load_id: str | None = None,
    partition_fact: bool = False,
    keep_nulls: bool = False,
) -> None:
    """Run the full pipeline, from landing files to the published star schema and reports.

    Args:
        landing: Landing zone containing the CRM and ERP files.
        warehouse: Destination for the seventeen tables and the audit rows.
        as_of: Reference date for computing age and recency and detecting future birth dates.
        loaded_at: Load timestamp added to silver rows. Defaults to the current time.
        load_id: Pass the id of an interrupted load to resume it instead of starting over.
        partition_fact: Partition the fact table by order date. This adds a shuffle but enables
            partition pruning for date ranges. Worthwhile once a day has enough rows to fill a file.
        keep_nulls: Load empty and unparseable fields as null instead of 0 or an empty string.
    """
    with LoadRun(warehouse, load_id=load_id) as run:
        load_bronze(run, landing, keep_nulls=keep_nulls)
        load_from_bronze(
            run, warehouse.bronze, as_of, loaded_at, partition_fact=partition_fact
        )


def load_from_bronze(
    run: LoadRun,
    bronze: Layer,
    as_of: date,
    loaded_at: datetime | None = None,
    *,
    partition_fact: bool = False,
) -> None:
    """Rebuild everything downstream of bronze: silver, the star schema and both reports."""
    load_silver(run, bronze, as_of, loaded_at)
    load_star(run, run.warehouse.silver, partition_fact=partition_fact)
    load_reports(run, as_of)


def load_bronze(
    run: LoadRun, landing: LandingZone, *, keep_nulls: bool = False
) -> None:
    """Overwrite the six bronze tables with typed but uncleansed rows from the landing files."""

    def build_bronze_table(feed: Feed) -> DataFrame:
        return parse_lines(landing.lines(feed), feed, keep_nulls=keep_nulls)

    for feed in FEEDS:
        run.warehouse.create(feed.bronze_table, feed.raw_schema)
    run.store({feed.bronze_table: partial(build_bronze_table, feed) for feed in FEEDS})


def load_silver(
    run: LoadRun, bronze: Layer, as_of: date, loaded_at: datetime | None = None
) -> None:
    """Overwrite the six silver tables with cleansed bronze rows that share one load timestamp."""
    silver, loaded_at = build_silver_layer(bronze, as_of), loaded_at or datetime.now(
        timezone.utc
    )

    def build_silver_table(feed: Feed) -> DataFrame:
        return add_load_timestamp(silver(feed), loaded_at)

    for feed in FEEDS:
        run.warehouse.create(feed.silver_table, feed.silver_schema)
    run.store({feed.silver_table: partial(build_silver_table, feed) for feed in FEEDS})


def load_star(run: LoadRun, silver: Layer, *, partition_fact: bool = False) -> None:
    """Overwrite and publish both dimensions and the fact table, which uses their stored keys."""
    customers = CUSTOMER_DIMENSION.table
    products = PRODUCT_DIMENSION.table
    read = run.warehouse.read
    run.warehouse.create(
        FACT_TABLE, FACT_SCHEMA, "order_date" if partition_fact else None
    )
    run.store(
        {
            customers: partial(dim_customers, silver),
            products: partial(dim_products, silver),
        }
    )
    run.store(
        {
            FACT_TABLE: lambda: build_fact_sales(
                silver(SALES), read(customers), read(products)
            )
        }
    )
    for table in STAR_TABLES:
        run.warehouse.publish(table)


def load_reports(run: LoadRun, as_of: date) -> None:
    """Rebuild and publish the customer and product reports from the stored star schema."""
    star = read_star(run.warehouse)
    run.store(
        {
            CUSTOMER_REPORT: partial(customer_report, star, as_of),
            PRODUCT_REPORT: partial(product_report, star, as_of),
        }
    )
    for table in REPORT_TABLES:
        run.warehouse.publish(table)


def read_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema written by the latest load."""
    return StarSchema(*map(warehouse.read, STAR_TABLES))
