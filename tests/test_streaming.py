"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import os
import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.queries.inputs import load_star_schema
from salesmart.sources.extracts import read_extract, stream_extract
from salesmart.sources.feeds import CUSTOMERS, SALES, Feed
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import sales
from salesmart.streaming.control import (
    run_available_now,
    run_first_batch,
    state_partitions,
)
from salesmart.streaming.customers import CustomerSegments, LatestCustomers
from tests.support import assert_matches_sql, bag, crash_on_commit, write_landing_file

Job = Callable[[DataFrame], DataStreamWriter]


def simulate_crash_before_commit(warehouse: Warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch's writes."""
    (commits_dir,) = Path(warehouse.root).glob("stream_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_mishaps(
    spark, awkward, warehouse, tmp_path
) -> Callable[[Feed, Job], None]:
    """Stream an extract split randomly into four files, with a restart, a crash and a late file."""

    def run(feed: Feed, job: Job) -> None:
        table = pq.read_table(f"{awkward}/{feed.name}.parquet")
        row_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
        source_dir = tmp_path / f"{feed.name}.parquet"
        source_dir.mkdir()

        def write_part_file(part: int) -> None:
            pq.write_table(
                table.take(row_indices[part::4]), source_dir / f"{part}.parquet"
            )

        def build_writer() -> DataStreamWriter:
            return job(stream_extract(spark, str(tmp_path), feed, files_per_batch=1))

        for part in range(3):
            write_part_file(part)
        run_first_batch(build_writer())
        run_available_now(build_writer())
        simulate_crash_before_commit(warehouse)
        write_part_file(3)
        run_available_now(build_writer())

    return run


def test_fact_stream(spark, awkward, warehouse, run_with_mishaps):
    star = load_star_schema(spark, awkward)
    run_with_mishaps(
        SALES,
        lambda lines: sales.append_fact_sales(
            lines, warehouse, star.customers, star.products
        ),
    )
    assert_matches_sql(warehouse.read(sales.FACT_TABLE), awkward, "gold_fact_sales")


def test_monthly_totals(spark, awkward, warehouse, run_with_mishaps):
    with state_partitions(spark, 2):
        run_with_mishaps(
            SALES, lambda lines: sales.aggregate_monthly_totals(lines, warehouse)
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert len(list(Path(warehouse.root).glob("stream_progress/*/state/0/[0-9]*"))) == 2
    assert_matches_sql(
        warehouse.read(sales.MONTHLY_TABLE), awkward, "stream_monthly_sales"
    )


def test_latest_customers(awkward, warehouse, run_with_mishaps):
    customers = LatestCustomers(warehouse)
    run_with_mishaps(CUSTOMERS, customers.follow)
    assert_matches_sql(customers.read(), awkward, "stream_latest_customers")


def test_customer_segments(awkward, warehouse, run_with_mishaps):
    segments = CustomerSegments(warehouse)
    run_with_mishaps(SALES, segments.follow)
    assert_matches_sql(segments.read(), awkward, "stream_customer_segments")


def test_customer_segments_recover_from_crash_during_commit(spark, awkward, warehouse):
    segments = CustomerSegments(warehouse)
    lines = read_extract(spark, awkward, SALES)
    in_first_batch = F.hash("*") % 2 == 0
    segments.apply(lines.filter(in_first_batch), 0)
    with crash_on_commit(segments.table.name):
        segments.apply(lines.filter(~in_first_batch), 1)
    segments.apply(lines.filter(~in_first_batch), 1)
    assert_matches_sql(segments.read(), awkward, "stream_customer_segments")


def test_landing_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing = LandingZone(spark, str(landing_dir))
    write_landing_file(
        landing_dir, "monday/sales_details.csv", *["O-1,P,1,20240105,,,5,2,"] * 2
    )
    run_available_now(sales.ingest_files(landing, warehouse))
    simulate_crash_before_commit(warehouse)
    write_landing_file(landing_dir, "late/sales_details_7.csv", "O-2,P,1,0,,,,3,4")
    os.utime(landing_dir / "late/sales_details_7.csv", (1e9, 1e9))
    for _ in range(2):
        run_available_now(sales.ingest_files(landing, warehouse))

    lines = warehouse.read(sales.LINES_TABLE).select(
        "file_path", "sls_sales", "sls_price"
    )
    expected = {
        ("monday/sales_details.csv", 5, 3): 2,
        ("late/sales_details_7.csv", 12, 4): 1,
    }
    assert bag(lines) == Counter(expected)
