"""Full warehouse loads: end-to-end runs, restart recovery and audit logging."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import load
from salesmart.jobs.audit import AUDIT_TABLE, PROGRESS_TABLE, LoadRun, LoadStopped
from salesmart.plans.inventory import control_totals
from salesmart.queries.inputs import (
    AS_OF,
    LOADED_AT,
    restore_landing,
    create_scratch_warehouse,
)
from salesmart.sources.extracts import read_extracts
from salesmart.sources.feeds import FEEDS, SALES
from salesmart.sources.warehouse import Warehouse


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files through bronze, silver and gold; return control totals per object."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_landing(spark, data_dir, *FEEDS)
    load.run_daily_load(landing, warehouse, AS_OF, loaded_at=LOADED_AT)

    totals = control_totals(warehouse.read_all(load.ALL_TABLES), "object_name")
    layer = F.substring_index("object_name", "_", 1).alias("layer")
    return totals.select("object_name", layer, "row_count", "sales_total")


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by interrupting a load at the silver sales table and resuming it."""
    bronze = read_extracts(spark, data_dir)
    load_id = AS_OF.isoformat()

    def is_silver_sales(table: str) -> bool:
        return table == SALES.silver_table

    initial_run = LoadRun(
        create_scratch_warehouse(spark),
        load_id=load_id,
        workers=1,
        should_stop=is_silver_sales,
    )
    with suppress(LoadStopped), initial_run:
        load.load_from_bronze(initial_run, bronze, AS_OF, LOADED_AT)

    warehouse = Warehouse(spark, initial_run.warehouse.root)
    with LoadRun(warehouse, load_id=load_id) as resumed_run:
        load.load_from_bronze(resumed_run, bronze, AS_OF, LOADED_AT)

    tables = warehouse.read_all(load.SILVER_TABLES + load.GOLD_TABLES)
    completed_in = F.col("attempt").alias("completed_in")
    return (
        control_totals(tables, "object_name")
        .join(warehouse.read(PROGRESS_TABLE), "object_name", "left")
        .select("object_name", completed_in, "row_count", "sales_total")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver twice and return the audit table of row counts and timings per run and table."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        with LoadRun(warehouse) as run:
            load.load_silver(run, read_extracts(spark, data_dir), AS_OF, LOADED_AT)
    return warehouse.read(AUDIT_TABLE)
