"""Incrementally update individual tables or the whole warehouse, one daily delivery at a time."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.incremental.tables import (
    CustomerRevisions,
    ErpRecords,
    IncrementalTable,
    ProductHistory,
    SalesOrders,
)
from salesmart.jobs.audit import LoadRun, LoadStopped
from salesmart.jobs.load import GOLD_TABLES, load_reports, load_star
from salesmart.operators.rows import prepend_labels
from salesmart.plans.bronze import parse_lines
from salesmart.plans.inventory import control_totals
from salesmart.plans.silver import get_cleansing_rules
from salesmart.runtime import storage
from salesmart.runtime.concurrency import run_concurrently
from salesmart.sources.feeds import (
    CATEGORIES,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    Feed,
    Layer,
)
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.landing import Delivery, LandingZone
from salesmart.sources.warehouse import Warehouse

_LOAD_LOG_SCHEMA = "load_no int, object_name string, row_count long, sales_total long"


def read_deliveries(landing: LandingZone, feed: Feed) -> DataFrame:
    """Read a feed's files as bronze rows, each with its ``drop_date`` and ``file_path``."""
    return parse_lines(landing.lines(feed), feed, "drop_date", "file_path")


def merge_deliveries(
    landing: LandingZone,
    snapshot: Layer,
    *stages: Sequence[IncrementalTable],
    drop_date: date | None = None,
) -> None:
    """Merge all pending deliveries, oldest first, or only the delivery for ``drop_date``.

    Missing tables are bootstrapped from ``snapshot``. For each delivery, the ``stages`` run
    sequentially and the tables within a stage are merged concurrently.
    """
    feeds = {target.feed for stage in stages for target in stage}
    rows = {feed: read_deliveries(landing, feed) for feed in feeds}
    deliveries = _list_deliveries(landing, drop_date)
    for stage in stages:
        _bootstrap_tables(stage, snapshot)
    for delivery in deliveries:
        for stage in stages:
            run_concurrently(
                landing.spark,
                [partial(_merge, target, rows, delivery) for target in stage],
            )


def run_incremental_load(
    landing: LandingZone,
    warehouse: Warehouse,
    as_of: date,
    *,
    snapshot: Layer | None = None,
    drop_date: date | None = None,
    should_stop: Callable[[date, Feed], bool] | None = None,
) -> None:
    """Merge pending deliveries into all six silver tables, then rebuild and publish gold.

    A delivery is recorded in the load log once it is merged into every table. Rerunning an
    interrupted load resumes with the remaining tables. Gold is published without a rebuild if it
    was built from the same silver versions and ``as_of``.

    Args:
        landing: Landing zone with the CRM and ERP files, in one directory per day.
        warehouse: Warehouse holding the merged tables, the load log and the gold tables.
        as_of: Reference date for ages, recency and detecting future birth dates.
        snapshot: Bronze rows for the initial load (load 0). Defaults to the stored bronze layer.
        drop_date: If set, process only the files delivered on this date.
        should_stop: Called before each table merges a delivery. Returning True aborts the run.
    """
    targets = get_silver_tables(warehouse, as_of)
    load_log = get_load_log(warehouse)
    rows = {feed: read_deliveries(landing, feed) for feed in FEEDS}

    def read_silver(feed: Feed) -> DataFrame:
        return targets[feed].read().select(*feed.clean_schema.names)

    def record_load(load_id: str) -> None:
        last_no = load_log.read().agg(F.max("load_no")).first()[0]
        totals_df = control_totals(
            {feed.silver_table: read_silver(feed) for feed in FEEDS}, "object_name"
        )
        load_log.upsert(
            prepend_labels(totals_df, load_no=0 if last_no is None else last_no + 1),
            load_id,
        )

    def merge_feed(feed: Feed, delivery: Delivery) -> None:
        if should_stop and should_stop(delivery.drop_date, feed):
            raise LoadStopped(
                f"Stopped before merging {feed.name} of {delivery.drop_date}"
            )
        _merge(targets[feed], rows, delivery)

    deliveries = _list_deliveries(landing, drop_date)
    if not load_log.exists():
        _bootstrap_tables([*targets.values()], snapshot or warehouse.bronze)
        record_load("snapshot")
    for delivery in deliveries:
        if not load_log.has_applied(delivery.load_id):
            run_concurrently(
                warehouse.spark, [partial(merge_feed, feed, delivery) for feed in FEEDS]
            )
            record_load(delivery.load_id)

    _refresh_gold(
        warehouse,
        read_silver,
        as_of,
        [target.table.version() for target in targets.values()],
    )


def get_silver_tables(
    warehouse: Warehouse, as_of: date
) -> dict[Feed, IncrementalTable]:
    """Return the incremental silver table for each feed."""
    rules = get_cleansing_rules(as_of)
    crm_tables = [
        cls(warehouse) for cls in (CustomerRevisions, ProductHistory, SalesOrders)
    ]
    erp_tables = [
        ErpRecords(warehouse, feed, rules[feed])
        for feed in (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    ]
    return {target.feed: target for target in crm_tables + erp_tables}


def get_load_log(warehouse: Warehouse) -> KeyedTable:
    """Return the load log, with each silver table's row count and sales total after every load."""
    return KeyedTable(warehouse, "incremental_loads", _LOAD_LOG_SCHEMA, "load_no")


def _refresh_gold(
    warehouse: Warehouse, silver: Layer, as_of: date, versions: list[str]
) -> None:
    """Publish gold, rebuilding it unless it matches ``as_of`` and these silver ``versions``.

    A marker with the input fingerprint is kept inside each table's directory, so overwriting the
    table also removes its marker.
    """
    fingerprint = hashlib.sha256(
        " ".join([as_of.isoformat(), *versions]).encode()
    ).hexdigest()
    marker_paths = [
        f"{warehouse.path(table)}/_built_from_{fingerprint}" for table in GOLD_TABLES
    ]
    with LoadRun(warehouse) as run:
        if all(storage.exists(warehouse.spark, path) for path in marker_paths):
            for table in GOLD_TABLES:
                warehouse.publish(table)
        else:
            load_star(run, silver)
            load_reports(run, as_of)
            for path in marker_paths:
                storage.make_folder(warehouse.spark, path)


def _list_deliveries(landing: LandingZone, drop_date: date | None) -> list[Delivery]:
    return [d for d in landing.deliveries(*FEEDS) if drop_date in (None, d.drop_date)]


def _bootstrap_tables(targets: Sequence[IncrementalTable], snapshot: Layer) -> None:
    missing_targets = [target for target in targets if not target.table.exists()]
    load_tasks = [
        partial(target.load, snapshot(target.feed)) for target in missing_targets
    ]
    run_concurrently(targets[0].table.warehouse.spark, load_tasks)


def _merge(
    target: IncrementalTable, rows: Mapping[Feed, DataFrame], delivery: Delivery
) -> None:
    delivery_df = rows[target.feed].filter(F.col("drop_date") == delivery.drop_date)
    target.merge(delivery_df, delivery.load_id)
