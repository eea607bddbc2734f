"""Test that merges produce the same table when deliveries are reordered, replayed or interrupted."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.incremental.daily import read_deliveries, merge_deliveries
from salesmart.incremental.history import CustomerHistory
from salesmart.incremental.keys import CustomerKeys
from salesmart.incremental.restatements import RevenueRestatements
from salesmart.incremental.tables import CustomerRevisions, ProductHistory, SalesOrders
from salesmart.queries.inputs import load_deliveries, restore_landing
from salesmart.sources.extracts import read_extract, read_extracts
from salesmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    bag,
    crash_on_commit,
    data_files,
    write_landing_file,
    make_df,
)


def filter_by_drop_date(deliveries_df: DataFrame, day: int) -> DataFrame:
    return deliveries_df.filter(F.col("drop_date") == date(2026, 1, day))


def test_customer_revision_merge_is_idempotent(spark, awkward, warehouse):
    customers = CustomerRevisions(warehouse)
    deliveries_df = load_deliveries(spark, awkward, CUSTOMERS)
    customers.load(read_extract(spark, awkward, CUSTOMERS))
    customers.merge(deliveries_df)
    assert {row.outcome for row in customers.read().collect()} == {
        "kept",
        "inserted",
        "updated",
    }
    first_merge_rows = bag(customers.read().drop("outcome"))
    customers.merge(deliveries_df)
    assert bag(customers.read().drop("outcome")) == first_merge_rows


def test_product_version_merge_is_idempotent(spark, awkward, warehouse):
    history = ProductHistory(warehouse)
    history.load(read_extract(spark, awkward, PRODUCTS))
    for _ in range(2):
        history.merge(load_deliveries(spark, awkward, PRODUCTS))
    assert_matches_sql(history.read(), awkward, "product_version_merge")


def test_product_key_change_reopens_previous_version(spark, warehouse):
    def make_versions_df(*rows: tuple[int, str, int]) -> DataFrame:
        records = [
            (product_id, key, "", 1, "R", date(year, 1, 1), None)
            for product_id, key, year in rows
        ]
        return make_df(spark, records, PRODUCTS.raw_schema)

    history = ProductHistory(warehouse)
    history.load(
        make_versions_df(
            (1, "AA-BB-X", 2020), (2, "AA-BB-X", 2022), (3, "AA-BB-Y", 2023)
        )
    )
    history.merge(
        make_versions_df((2, "AA-BB-Y", 2022)).withColumn(
            "drop_date", F.lit(date(2026, 1, 8))
        )
    )
    assert bag(history.read().select("prd_id", "prd_key", "prd_end_dt")) == Counter(
        [(1, "X", None), (2, "Y", date(2022, 12, 31)), (3, "Y", None)]
    )


def test_sales_upsert_handles_out_of_order_and_replayed_deliveries(
    spark, awkward, warehouse
):
    deliveries_df = load_deliveries(spark, awkward, SALES)
    orders = SalesOrders(warehouse)
    orders.load(read_extract(spark, awkward, SALES))
    for day in (9, 11, 8, 9, 11):
        SalesOrders(Warehouse(spark, warehouse.root)).merge(
            filter_by_drop_date(deliveries_df, day)
        )

    assert_matches_sql(orders.read(), awkward, "sales_order_upsert")
    missing_key_rows = bag(
        deliveries_df.filter("sls_ord_num = ''").select("sls_prd_key", "drop_date")
    )
    quarantined_df = orders.set_aside.read()
    assert (
        missing_key_rows
        and bag(quarantined_df.select("sls_prd_key", "drop_date")) == missing_key_rows
    )


def test_surrogate_keys_are_stable_across_daily_loads(spark, small_sample, warehouse):
    keys = CustomerKeys(warehouse)
    deliveries_df = load_deliveries(spark, small_sample, CUSTOMERS)
    keys.load(read_extract(spark, small_sample, CUSTOMERS))
    for day in (8, 9, 9, 10, 11, 8, 12, 13, 14):
        assigned_keys = bag(keys.read())
        keys.merge(filter_by_drop_date(deliveries_df, day))
        assert assigned_keys <= bag(keys.read())
    assert_matches_sql(keys.read(), small_sample, "stable_customer_keys")


def test_daily_sales_merge_does_not_rewrite_existing_files(
    spark, small_sample, warehouse
):
    orders = SalesOrders(warehouse)
    daily_df = filter_by_drop_date(load_deliveries(spark, small_sample, SALES), 9)
    orders.load(read_extract(spark, small_sample, SALES))
    files_before = data_files(warehouse, orders.name)
    orders.merge(daily_df)
    files_after = data_files(warehouse, orders.name)
    assert files_before < files_after
    assert (
        0
        < spark.read.parquet(*map(str, files_after - files_before)).count()
        <= daily_df.count()
    )


@pytest.mark.parametrize(
    ("kind", "name", "line", "column"),
    [
        (ProductHistory, "prd_info.csv", "1,AA-BB-X,Tent,{},R,2024-01-01,", "prd_cost"),
        (CustomerRevisions, "cust_info.csv", "1,{},Ann,Lee,S,F,2024-01-01", "cst_key"),
        (
            CustomerHistory,
            "cust_info.csv",
            "1,{},Ann,Lee,S,F,2024-01-01",
            "customer_number",
        ),
    ],
)
def test_replayed_delivery_preserves_later_correction(
    spark, warehouse, tmp_path, kind, name, line, column
):
    write_landing_file(tmp_path / "landing", f"2026-01-08/{name}", line.format(30))
    write_landing_file(tmp_path / "landing", f"2026-01-09/{name}", line.format(20))
    target = kind(warehouse)
    deliveries_df = read_deliveries(
        LandingZone(spark, f"{tmp_path}/landing"), kind.feed
    )
    for day in (8, 9, 8):
        target.merge(filter_by_drop_date(deliveries_df, day))
    assert [int(row[column]) for row in target.read().collect()] == [20]


def test_rejects_delivery_without_drop_date(spark, empty, warehouse, tmp_path):
    write_landing_file(
        tmp_path / "landing", "by hand/sales_details.csv", "O-1,P,1,20240105,,,99,1,99"
    )
    landing = LandingZone(spark, f"{tmp_path}/landing")
    orders = SalesOrders(warehouse)
    with pytest.raises(ValueError, match="without a drop date"):
        orders.merge(read_deliveries(landing, SALES))
    with pytest.raises(ValueError, match="by hand/sales_details.csv"):
        merge_deliveries(landing, read_extracts(spark, empty), [orders])


def test_late_arriving_file_preserves_quarantined_rows(
    spark, empty, warehouse, tmp_path
):
    landing = LandingZone(spark, f"{tmp_path}/landing")
    orders = SalesOrders(warehouse)
    write_landing_file(tmp_path / "landing", "2026-01-08/sales_details_1.csv", ",early")
    merge_deliveries(landing, read_extracts(spark, empty), [orders])
    write_landing_file(tmp_path / "landing", "2026-01-08/sales_details_2.csv", ",late")
    orders.merge(read_deliveries(landing, SALES).filter("sls_prd_key = 'late'"))
    assert bag(orders.set_aside.read().select("sls_prd_key")) == {
        ("early",): 1,
        ("late",): 1,
    }

    write_landing_file(
        tmp_path / "landing", "2026-01-08/sales_details_3.csv", "O-1,latest"
    )
    merge_deliveries(landing, read_extracts(spark, empty), [orders])
    assert (orders.set_aside.read().count(), orders.read().count()) == (2, 1)


def test_retry_after_partial_commit_does_not_double_count(spark, awkward, warehouse):
    landing = restore_landing(spark, awkward, SALES)
    read_snapshot = read_extracts(spark, awkward)
    restatements = RevenueRestatements(warehouse)
    restatements.load(read_snapshot(SALES))
    for table in (restatements.months, restatements.table):
        with crash_on_commit(table.name):
            merge_deliveries(landing, read_snapshot, [restatements])
    for _ in range(2):
        merge_deliveries(landing, read_snapshot, [restatements])
    assert_matches_sql(restatements.read(), awkward, "sales_restatements")
