"""Tests for full loads: idempotency, audit logging and resuming after an interruption."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from salesmart.jobs import load
from salesmart.jobs.audit import AUDIT_TABLE, TOTAL, LoadRun, LoadStopped
from salesmart.plans.trends import sales_by_year
from salesmart.queries import loads
from salesmart.queries.inputs import (
    AS_OF,
    LOADED_AT,
    restore_landing,
    load_silver_layer,
)
from salesmart.sources.extracts import read_extracts
from salesmart.sources.feeds import CUSTOMERS, FEEDS, SALES
from salesmart.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, bag, data_files, sql_result


def test_daily_load_is_idempotent(spark, small_sample, warehouse):
    landing = restore_landing(spark, small_sample, *FEEDS)
    results = []
    for _ in range(2):
        load.run_daily_load(landing, warehouse, AS_OF, loaded_at=LOADED_AT)
        results.append({table: bag(warehouse.read(table)) for table in load.ALL_TABLES})

    assert results[0] == results[1]
    assert all(results[1].values())
    for table in load.GOLD_TABLES:
        assert bag(spark.sql(f"SELECT * FROM {table}")) == results[1][table]


def test_partitioned_fact_matches_sql_and_prunes_partitions(
    spark, awkward, warehouse, capsys
):
    with LoadRun(warehouse) as run:
        load.load_star(run, load_silver_layer(spark, awkward), partition_fact=True)

    assert_matches_sql(spark.table("gold_fact_sales"), awkward, "gold_fact_sales")
    reloaded_star = load.read_star(Warehouse(spark, warehouse.root))
    assert_matches_sql(sales_by_year(reloaded_star), awkward, "sales_by_year")
    spark.sql("SELECT * FROM gold_fact_sales WHERE order_date > '2025-01-01'").explain(
        "formatted"
    )
    assert "PartitionFilters: [isnotnull(order_date" in capsys.readouterr().out


def test_restart_skips_completed_tables_and_overwrites_incomplete_ones(
    spark, awkward, warehouse
):
    bronze = read_extracts(spark, awkward)
    first_run = LoadRun(
        warehouse, load_id="monday", workers=1, should_stop=SALES.silver_table.__eq__
    )
    with pytest.raises(LoadStopped), first_run:
        load.load_from_bronze(first_run, bronze, AS_OF, LOADED_AT)
    completed_files = data_files(warehouse, CUSTOMERS.silver_table)
    incomplete_files = data_files(warehouse, SALES.silver_table)
    # Corrupt a data file to simulate an interrupted write.
    min(incomplete_files).write_bytes(b"PAR1")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    with LoadRun(reopened_warehouse, load_id="monday") as second_run:
        load.load_from_bronze(second_run, bronze, AS_OF, LOADED_AT)

    assert data_files(reopened_warehouse, CUSTOMERS.silver_table) == completed_files
    assert data_files(reopened_warehouse, SALES.silver_table).isdisjoint(
        incomplete_files
    )
    for table in load.SILVER_TABLES + load.GOLD_TABLES:
        assert_matches_sql(reopened_warehouse.read(table), awkward, table)


def test_progress_is_scoped_to_load_id(spark, warehouse):
    for load_id, row_count in [
        ("monday", 1),
        ("monday", 2),
        ("tuesday", 3),
        ("tuesday", 4),
    ]:
        with LoadRun(warehouse, load_id=load_id) as run:
            run.store({"t": lambda row_count=row_count: spark.range(row_count)})
        assert warehouse.read("t").count() == {"monday": 1, "tuesday": 3}[load_id]


def test_failed_run_is_audited_without_total_row(spark, warehouse):
    with pytest.raises(ZeroDivisionError), LoadRun(warehouse) as run:
        run.store({"good": lambda: spark.range(3), "bad": lambda: 1 / 0})
    audit_df = warehouse.read(AUDIT_TABLE).select(
        "run_no", "object_name", "rows_written"
    )
    assert bag(audit_df) == {(1, "good", 3): 1}


def test_audit_log_retains_every_run(spark, awkward):
    row_counts = sql_result(awkward, "silver_layer_load").to_pydict()
    expected = dict(
        zip(row_counts["table_name"], row_counts["rows_written"], strict=True)
    )
    expected[TOTAL] = sum(expected.values())
    audit_rows = loads.load_audit(spark, awkward).collect()
    runs = [
        {row.object_name: row for row in audit_rows if row.run_no == run_no}
        for run_no in (1, 2)
    ]

    assert len(audit_rows) == 14
    assert runs[0][TOTAL].ended_at <= runs[1][TOTAL].started_at
    for run in runs:
        assert {name: row.rows_written for name, row in run.items()} == expected
        for row in run.values():
            assert (
                run[TOTAL].started_at
                <= row.started_at
                <= row.ended_at
                <= run[TOTAL].ended_at
            )
            seconds = Decimal(str((row.ended_at - row.started_at).total_seconds()))
            assert row.duration_sec == seconds.quantize(Decimal("0.001"), ROUND_HALF_UP)
