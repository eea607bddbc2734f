"""Incremental loads: each runs an initial load from the extracts, then merges delivered files."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.incremental.daily import (
    get_load_log,
    merge_deliveries,
    run_incremental_load,
)
from salesmart.incremental.fact import IncrementalFact
from salesmart.incremental.history import CustomerHistory
from salesmart.incremental.keys import CustomerKeys
from salesmart.incremental.restatements import RevenueRestatements
from salesmart.incremental.tables import (
    CustomerRevisions,
    IncrementalTable,
    ProductHistory,
    SalesOrders,
)
from salesmart.jobs.audit import LoadStopped
from salesmart.jobs.load import GOLD_TABLES
from salesmart.plans.inventory import control_totals
from salesmart.queries.inputs import (
    AS_OF,
    load_deliveries,
    restore_landing,
    create_scratch_warehouse,
)
from salesmart.runtime.concurrency import run_concurrently
from salesmart.sources.extracts import read_extract, read_extracts
from salesmart.sources.feeds import FEEDS, SALES
from salesmart.sources.warehouse import Warehouse


def customer_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered customer revisions, ignoring stale ones."""
    return _merge_single_batch(
        spark, data_dir, CustomerRevisions(create_scratch_warehouse(spark))
    )


def product_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered product versions and recompute the end dates of adjacent versions."""
    return _merge_single_batch(
        spark, data_dir, ProductHistory(create_scratch_warehouse(spark))
    )


def sales_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered orders; the latest delivery of an order replaces all its lines."""
    return _merge_single_batch(
        spark, data_dir, SalesOrders(create_scratch_warehouse(spark))
    )


def customer_history_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 customer history, including backdated revisions."""
    return _merge_single_batch(
        spark, data_dir, CustomerHistory(create_scratch_warehouse(spark))
    )


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to existing customers, then to each day's new customers."""
    customer_keys = CustomerKeys(create_scratch_warehouse(spark))
    _merge_daily(spark, data_dir, [customer_keys])
    return customer_keys.read()


def incremental_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table daily, backfilling keys for late-arriving customers and products."""
    fact = IncrementalFact(create_scratch_warehouse(spark))
    _merge_daily(spark, data_dir, fact.key_tables, [fact])
    return fact.read()


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log monthly revenue restatements from each day's late-arriving and corrected orders."""
    restatements = RevenueRestatements(create_scratch_warehouse(spark))
    _merge_daily(spark, data_dir, [restatements])
    return restatements.read()


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feeds daily, simulating a restart and a replay; return control totals per load."""
    landing = restore_landing(spark, data_dir, *FEEDS)
    root = create_scratch_warehouse(spark).root
    drop_dates = [delivery.drop_date for delivery in landing.deliveries(*FEEDS)] or [
        None
    ]
    extracts = read_extracts(spark, data_dir)
    run_load = partial(run_incremental_load, landing, as_of=AS_OF, snapshot=extracts)
    stop_step = (drop_dates[len(drop_dates) // 2], SALES)

    with suppress(LoadStopped):
        run_load(Warehouse(spark, root), should_stop=lambda *step: step == stop_step)
    run_load(Warehouse(spark, root))
    run_load(Warehouse(spark, root), drop_date=drop_dates[0])

    load_log = get_load_log(Warehouse(spark, root)).read()
    gold_totals = control_totals(
        {name: spark.table(name) for name in GOLD_TABLES}, "object_name"
    )
    return load_log.unionByName(
        gold_totals.withColumn("load_no", load_log.agg(F.max("load_no")).scalar())
    )


def _merge_single_batch(
    spark: SparkSession, data_dir: str, target: IncrementalTable
) -> DataFrame:
    _, deliveries = run_concurrently(
        spark,
        [
            lambda: target.load(read_extract(spark, data_dir, target.feed)),
            lambda: load_deliveries(spark, data_dir, target.feed),
        ],
    )
    target.merge(deliveries)
    return target.read()


def _merge_daily(
    spark: SparkSession, data_dir: str, *stages: Sequence[IncrementalTable]
) -> None:
    landing = restore_landing(
        spark, data_dir, *(target.feed for stage in stages for target in stage)
    )
    merge_deliveries(landing, read_extracts(spark, data_dir), *stages)
