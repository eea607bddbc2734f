"""Tests for the tables written by the data quality, sales quarantine and reporting jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import quality, quarantine, reporting
from salesmart.plans.star import StarSchema
from salesmart.plans.survivorship import build_deduplicated_star_schema
from salesmart.queries.inputs import (
    AS_OF,
    load_silver_layer,
    load_star_schema,
    materialize_fact,
)
from salesmart.sources.extracts import read_extracts
from salesmart.sources.feeds import SALES
from tests.support import assert_matches_sql, bag, write_inputs


@pytest.fixture(scope="module")
def flawless(spark, tmp_path_factory) -> str:
    """Write a valid synthetic dataset with one customer and one two-line order."""
    day = date(2024, 1, 1)
    order_line = ("O-1", "P-1", 1, 20240105, 20240106, 20240120, 50, 2, 25)
    tables = {
        "crm_cust_info": [(1, "KN1", "Ana", "Berg", "S", "F", day)],
        "crm_prd_info": [(1, "AA-BB-P-1", "Tent", 10, "R", day, date(2024, 12, 31))],
        "crm_sales_details": [order_line, order_line],
        "erp_cust_az12": [("NASKN1", date(1990, 5, 1), "F")],
        "erp_loc_a101": [("KN-1", "DE")],
        "erp_px_cat_g1v2": [("AA_BB", "Shelter", "Tents", "No")],
    }
    return write_inputs(tmp_path_factory.mktemp("flawless"), tables)


def collect_non_passing_checks(results_df) -> set[tuple]:
    return set(
        bag(
            results_df.filter("status <> 'pass'").select(
                "check_name", "findings", "status"
            )
        )
    )


def test_valid_feeds_pass_all_checks(spark, flawless, warehouse):
    bronze = read_extracts(spark, flawless)
    silver = load_silver_layer(spark, flawless)
    source_results = quality.run_source_checks(warehouse, bronze, silver, AS_OF)
    gold_results = quality.run_star_checks(
        warehouse, load_star_schema(spark, flawless), silver
    )

    assert (source_results.count(), gold_results.count()) == (32, 8)
    assert collect_non_passing_checks(source_results) == {("sls_ord_num", 1, "info")}
    assert collect_non_passing_checks(gold_results) == {
        ("duplicate_order_number", 1, "info")
    }


def test_star_checks_detect_missing_and_duplicate_keys(spark, flawless, warehouse):
    star = load_star_schema(spark, flawless)
    invalid_star = StarSchema(
        fact=star.fact,
        customers=star.customers.withColumn("customer_key", F.col("customer_key") + 1),
        products=star.products.union(star.products),
    )
    assert collect_non_passing_checks(
        quality.run_star_checks(
            warehouse, invalid_star, load_silver_layer(spark, flawless)
        )
    ) == {
        ("missing_customer", 2, "fail"),
        ("duplicate_product_key", 1, "fail"),
        ("duplicate_product_number", 1, "fail"),
        ("duplicate_order_number", 1, "info"),
    }


def test_quality_suites_write_findings(spark, awkward, warehouse):
    silver = load_silver_layer(spark, awkward)
    quality.run_source_checks(warehouse, read_extracts(spark, awkward), silver, AS_OF)
    quality.run_star_checks(warehouse, load_star_schema(spark, awkward), silver)

    profiles = [
        "dq_value_domains",
        "dq_repair_preview",
        "dq_source_conflicts",
        "sample_rows",
    ]
    star_checks = ["dq_null_fact_keys", "dq_missing_dimensions", "dq_duplicate_keys"]
    for table in [
        *quality.SOURCE_CHECKS,
        *profiles,
        *star_checks,
        "current_product_versions",
    ]:
        assert_matches_sql(warehouse.read(table), awkward, table)


def test_sales_gate_rerun_neither_drops_nor_duplicates_rows(spark, awkward, warehouse):
    silver = load_silver_layer(spark, awkward)
    for _ in range(2):
        quarantine.gate_sales(warehouse, silver)
    accepted = bag(warehouse.read(quarantine.ACCEPTED_TABLE))
    rejected = bag(warehouse.read(quarantine.QUARANTINE_TABLE).drop("reasons"))

    assert accepted and accepted.keys().isdisjoint(rejected)
    assert accepted + rejected == bag(silver(SALES))


@pytest.mark.parametrize("run", [reporting.run_exploration, reporting.run_analytics])
def test_report_run_overwrites_previous_output(
    spark, flawless, awkward, warehouse, run
):
    run(warehouse, load_star_schema(spark, flawless), AS_OF)
    for name in run(
        warehouse, materialize_fact(load_star_schema(spark, awkward)), AS_OF
    ):
        assert_matches_sql(
            reporting.sort_for_display(name, warehouse.read(name)), awkward, name
        )


def test_deduplicated_star_schema_avoids_join_fanout(spark, awkward):
    silver = load_silver_layer(spark, awkward)
    amounts = bag(silver(SALES).select("sls_ord_num", "sls_sales"))
    deduplicated_fact = build_deduplicated_star_schema(spark, silver).fact
    assert bag(deduplicated_fact.select("order_number", "sales_amount")) == amounts
    assert load_star_schema(spark, awkward).fact.count() > amounts.total()


def test_category_shares_are_sorted_numerically(spark):
    shares = spark.sql(
        "FROM VALUES ('a', 19, '9.5000%'), ('b', NULL, NULL), ('c', 120, '60.0000%') "
        "AS shares (category, total_sales_per_category, category_percentage)"
    )
    sorted_df = reporting.sort_for_display("category_contribution", shares)
    assert [row.category for row in sorted_df.collect()] == ["c", "a", "b"]
