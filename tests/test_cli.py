"""Test the CLI on synthetic landing files laid out as the source systems deliver them."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from salesmart.cli import EXIT_CHECKS_FAILED, main
from salesmart.incremental.tables import SalesOrders
from salesmart.queries.catalog import get_all_queries
from salesmart.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, bag, write_landing_file


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[Path, Path]:
    """Return the paths of a landing directory and the warehouse loaded from it."""
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    crm_dir = landing_dir / "2026-01-08/source_crm"
    erp_dir = landing_dir / "2026-01-08/source_erp"
    write_landing_file(crm_dir, "cust_info.csv", "1,KN1, Ana,Berg ,S,,2024-01-01")
    write_landing_file(crm_dir, "prd_info.csv", "1,AA-BB-P-1,Tent,ten,R ,2024-01-01,")
    write_landing_file(
        crm_dir, "sales_details.csv", "O-1,P-1,1,20240105,20240106,20240120,0,2,25"
    )
    write_landing_file(erp_dir, "CUST_AZ12.csv", "NASKN1,1990-05-01,female")
    write_landing_file(erp_dir, "LOC_A101.csv", "KN-1,DE")
    write_landing_file(erp_dir, "PX_CAT_G1V2.csv", "AA_BB,Shelter,Tents,No")
    main(
        [
            "load",
            f"--landing={landing_dir}",
            f"--warehouse={warehouse_dir}",
            "--as-of=2025-05-01",
        ]
    )
    return landing_dir, warehouse_dir


@pytest.fixture
def run(folders, capsys):
    """Run a command against the loaded warehouse and return its stdout with spaces removed."""

    def run_command(*args: str, status: int = 0) -> str:
        capsys.readouterr()
        assert main([*args, f"--warehouse={folders[1]}"]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_sql_reads_the_loaded_warehouse(run):
    statement = (
        "SELECT full_name, age, gender, country, total_sales "
        "FROM gold_report_customers JOIN gold_dim_customers USING (customer_key)"
    )
    assert "|AnaBerg|35|Female|Germany|50|" in run("sql", statement)


def test_empty_landing_directory_does_not_overwrite_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="has no cust_info"):
        run("load", f"--landing={tmp_path}")
    assert "|O-1|" in run("show", "gold_fact_sales")


def test_unknown_table_or_path_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="has no table top_custmers"):
        run("show", "top_custmers")
    with pytest.raises(SystemExit, match="no landing folder"):
        run("load", "--landing=/no/such/folder")


def test_failed_checks_exit_nonzero_only_in_strict_mode(run):
    assert "|dq_sales_equation|all|1|fail|" in run("check")
    run("check", "--strict", status=EXIT_CHECKS_FAILED)


def test_reports_can_be_shown_after_a_report_run(run):
    assert "|kpi_report|7|" in run("report")
    assert "|Shelter|50|100.0000%|" in run("show", "category_contribution")


def test_gate_and_warnings_commands(run, folders):
    assert "|sales_accepted|1|" in run("gate")
    assert "|crm_prd_info|bad_integer|1|" in run("warnings", f"--landing={folders[0]}")


def test_merge_and_stream_ingest_later_deliveries(spark, run, folders, tmp_path):
    write_landing_file(
        tmp_path, "2026-01-09/sales_details.csv", "O-1,P-1,1,20240105,,,75,3,25"
    )
    write_landing_file(
        tmp_path, "2026-01-10/sales_details.csv", "O-2,P-1,1,20240105,,,25,1,25"
    )

    def collect_amounts(sales_df: DataFrame) -> Counter:
        return bag(sales_df.select("sls_ord_num", "sls_sales"))

    warehouse = Warehouse(spark, str(folders[1]))
    run("update", f"--landing={tmp_path}", "--drop-date=2026-01-10")
    assert collect_amounts(SalesOrders(warehouse).read()) == {
        ("O-1", 50): 1,
        ("O-2", 25): 1,
    }
    run("merge", f"--landing={tmp_path}", "--drop-date=2026-01-09")
    run("stream", f"--landing={tmp_path}")
    run("show", "merged_sales")
    for sales_df in (SalesOrders(warehouse).read(), warehouse.read("live_sales_lines")):
        assert collect_amounts(sales_df) == {("O-1", 75): 1, ("O-2", 25): 1}


def test_query_writes_result_to_parquet(spark, small_sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "product_cost_bands",
                "--data",
                small_sample,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), small_sample, "product_cost_bands"
    )


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    listed_queries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_queries.keys() == get_all_queries().keys()

    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in listed_queries if f"| `{name}` |" not in docs_text] == []
