"""Scalability tests: balanced partitions under data skew, and efficient query plans."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import joins, ordering, versions
from salesmart.plans import exploration, reports, silver, source_checks, trends
from salesmart.plans.star import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    StarSchema,
    build_star_schema,
    build_fact_sales,
    find_duplicate_natural_keys,
)
from salesmart.queries.catalog import get_all_queries
from salesmart.queries.inputs import (
    AS_OF,
    load_silver_layer,
    load_star_schema,
    load_pruned_star_schema,
    materialize_fact,
)
from salesmart.sources.extracts import read_extract, read_extracts
from salesmart.sources.feeds import SALES
from tests.support import assert_matches_sql, bag

ROW_COUNT = 120_000


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Lower the size thresholds so that small tables are planned like large ones."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def hot(spark, nothing_is_small) -> DataFrame:
    """Return a skewed DataFrame: a third of the rows have key 0, and all have the same date."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 0, F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=24).select(
        key.alias("key"),
        F.lit(date(2024, 1, 1)).alias("day"),
        F.xxhash64("id").alias("payload"),
    )


@pytest.fixture(scope="module")
def star(spark, small_sample) -> StarSchema:
    return materialize_fact(load_star_schema(spark, small_sample))


def assert_balanced(df: DataFrame) -> None:
    """Assert that no task in the final stage outputs more than 10% of the rows."""
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    row_counts = [
        row[1] for row in by_partition.agg(F.count("*"), F.max("payload")).collect()
    ]
    assert sum(row_counts) >= ROW_COUNT / 3
    assert max(row_counts) <= sum(row_counts) / 10


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_join_on_aggregated_table_splits_hot_key(hot, how):
    assert_balanced(
        joins.join_lookup(hot, hot.groupBy("key").count(), "key", how=how).dropna()
    )


def test_orphan_detection_splits_hot_key(hot):
    assert_balanced(joins.find_orphan_rows(hot, "key", hot.filter("key > 0"), "key"))


def test_lookup_uses_skew_join_before_aggregation_on_join_key(hot, capsys):
    totals = (
        joins.join_lookup(hot, hot.groupBy("key").count(), "key").groupBy("key").max()
    )
    totals.collect()
    assert "skew=true" in get_query_plan(totals, capsys)


def test_chained_left_joins_split_hot_left_key(spark, hot):
    keys = spark.range(ROW_COUNT).withColumnRenamed("id", "key")
    joined_df = joins.skew_safe_left_join(hot, keys.withColumn("a", F.lit(1)), "key")
    assert_balanced(
        joins.skew_safe_left_join(joined_df, keys.withColumn("b", F.lit(2)), "key")
    )


def test_left_join_splits_hot_right_key(spark, hot):
    assert_balanced(
        joins.skew_safe_left_join(spark.range(ROW_COUNT).toDF("key"), hot, "key")
    )


def test_keep_latest_distributes_tied_rows_of_hot_key(hot):
    assert_balanced(versions.keep_latest(hot, "key", "day"))


def test_derive_end_dates_distributes_versions_of_hot_key(hot):
    end_dated_df = versions.derive_end_dates(hot, "key", "day", "end", ["payload"])
    assert_balanced(end_dated_df.withColumn("payload", F.col("end")))


def test_row_numbering_distributes_duplicate_rows(spark, hot):
    numbered_df = ordering.add_row_numbers(hot.select("key"), ["key"], "number")
    assert numbered_df.agg(F.count_distinct("number"), F.max("number")).first() == (
        ROW_COUNT,
        ROW_COUNT,
    )
    rows_per_file = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] <= ROW_COUNT / 10


@pytest.mark.parametrize(
    "name",
    [
        "gold_dim_customers",
        "gold_dim_products",
        "gold_fact_sales",
        "gold_report_customers",
        "dq_missing_dimensions",
        "cumulative_sales_yearly",
        "sales_order_upsert",
        "stream_fact_sales",
    ],
)
def test_salted_and_shuffled_plans_match_sql(
    spark, awkward, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    assert_matches_sql(get_all_queries()[name](spark, awkward), awkward, name)


def test_fact_build_does_not_force_broadcast(
    spark, small_sample, star, nothing_is_small, capsys
):
    fact = build_fact_sales(
        load_silver_layer(spark, small_sample)(SALES), star.customers, star.products
    )
    assert "Broadcast" not in get_query_plan(fact, capsys)


def test_weighted_totals_match_materialized_fact(spark, small_sample, star):
    pruned_star = build_star_schema(
        spark, load_silver_layer(spark, small_sample), ["product_key"]
    )
    assert bag(pruned_star.totals(PRODUCT_DIMENSION)) == bag(
        star.totals(PRODUCT_DIMENSION)
    )


def test_heavily_duplicated_key_aggregates_to_single_weight(spark):
    customers = spark.range(1_000_010).select(
        F.greatest("id", F.lit(999_999)).alias("customer_id")
    )
    assert find_duplicate_natural_keys(customers, CUSTOMER_DIMENSION).collect() == [
        (999_999, 1_000_000)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "kpi_report",
        "revenue_by_category",
        "revenue_by_customer",
        "items_share_by_country",
        "top_and_bottom_products",
        "least_active_customers",
        "sales_by_month",
        "product_yearly_performance",
        "category_contribution",
        "customer_segments",
        "customer_segment_migration",
        "category_sales_forecast",
    ],
)
def test_reports_aggregate_sales_before_joining_dimensions(
    spark, small_sample, configure, capsys, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(get_all_queries()[name](spark, small_sample), capsys)
    plan_above_scan = plan[: re.search(r"FileScan parquet \[sls_", plan).start()]
    first_aggregate = plan_above_scan.rpartition("HashAggregate(keys=[")[2]
    assert first_aggregate.startswith(("customer_id", "product_number"))
    assert not re.search("(customer|product)_key", first_aggregate)
    assert not ("customer_key" in plan and "product_key" in plan)


def test_dashboard_joins_each_dimension_once(spark, small_sample, capsys):
    attributes = ("country", "category")
    enriched_df = load_pruned_star_schema(spark, small_sample, *attributes).fact_with(
        *attributes
    )
    assert get_query_plan(enriched_df, capsys).count("Join") == 2


def test_clean_sales_does_not_shuffle(spark, small_sample, capsys):
    plan = get_query_plan(
        silver.clean_sales(read_extract(spark, small_sample, SALES)), capsys
    )
    assert "Exchange" not in plan


def test_row_checks_use_predicate_pushdown(spark, small_sample, capsys):
    violations = source_checks.invalid_int_dates(read_extracts(spark, small_sample))
    plan = get_query_plan(violations, capsys, "formatted")
    assert plan.count("ReadSchema") == 1
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(sls_due_dt,0\)", plan)
    assert not re.search(r"ReadSchema: .*sls_price", plan)


def test_reports_prune_unused_fact_columns(star, capsys):
    plan = get_query_plan(trends.cumulative_sales_monthly(star), capsys, "formatted")
    assert "ReadSchema: struct<order_date:date,sales_amount:bigint>" in plan
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


@pytest.mark.parametrize("report", [reports.customer_report, reports.product_report])
def test_bi_reports_avoid_python_udfs_single_partitions_and_cross_joins(
    star, capsys, report
):
    plan = get_query_plan(report(star, AS_OF), capsys)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "ranking", [exploration.top_customers, exploration.top_and_bottom_products]
)
def test_rankings_avoid_global_sort(star, capsys, ranking):
    plan = get_query_plan(ranking(star), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
