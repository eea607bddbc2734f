"""Tests that jobs avoid unnecessary shuffles and sorts without changing their results."""

import random
import re
from collections import Counter
from datetime import date
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.ml import Estimator
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.incremental.daily import run_incremental_load
from salesmart.incremental.fact import IncrementalFact
from salesmart.incremental.restatements import RevenueRestatements
from salesmart.incremental.tables import SalesOrders
from salesmart.jobs.load import GOLD_TABLES
from salesmart.jobs.reporting import run_analytics
from salesmart.learning import baskets, clusters, recommendations
from salesmart.operators import joins, sifting
from salesmart.plans import dashboard, identity, reports
from salesmart.plans.star import (
    FACT_TABLE,
    StarSchema,
    build_customer_members,
    build_fact_sales,
)
from salesmart.queries.inputs import AS_OF, restore_landing, load_silver_layer
from salesmart.runtime import scratch
from salesmart.sources.extracts import read_extracts
from salesmart.sources.feeds import FEEDS, SALES
from salesmart.sources.keyed_table import KeyedTable
from tests.support import bag, data_files, make_df

LINE_COUNT = 20_000


@pytest.fixture
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def plan(capsys):
    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def shuffled(plan):
    """Return a function that executes a DataFrame and counts its shuffled rows."""

    def count_shuffled_rows(df: DataFrame) -> float:
        df.collect()
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan(df, "formatted")
        )
        return sum(map(float, row_counts))

    return count_shuffled_rows


@pytest.fixture
def steps(shuffled, monkeypatch) -> list[float]:
    """Record the shuffled row count of each materialized intermediate result."""
    row_counts, original_store = [], scratch._store

    def store_spy(df: DataFrame, path: str) -> DataFrame:
        row_counts.append(shuffled(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return row_counts


def redeliver_ten_orders(spark, target: SalesOrders, steps: list[float]) -> None:
    """Run a full load, then merge ten of its orders again. ``steps`` records only the merge."""
    lines = [(f"O{n}", "P", n + 1, *[20250101] * 3, 5, 1, 5) for n in range(LINE_COUNT)]
    target.load(make_df(spark, lines, SALES.raw_schema))
    steps.clear()
    file_metadata = {
        "drop_date": F.lit(date(2026, 1, 2)),
        "file_path": F.lit("sales.csv"),
    }
    target.merge(
        make_df(spark, lines[:10], SALES.raw_schema).withColumns(file_metadata), "first"
    )


@pytest.mark.parametrize(
    "words, most_passed", [(1, LINE_COUNT), (LINE_COUNT, LINE_COUNT / 8)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, no_broadcast, monkeypatch, words, most_passed
):
    monkeypatch.setattr(sifting, "MOST_FILTER_WORDS", words)
    df = spark.range(LINE_COUNT).selectExpr("id", "nullif(id, 0) AS key")
    lookup_df = df.filter("id % 10 = 0")
    candidates, rejected = map(bag, sifting.split_by_bloom_filter(df, lookup_df, "key"))
    assert candidates + rejected == bag(df)
    assert bag(lookup_df) <= candidates
    assert candidates.total() <= most_passed


def test_keyed_table_read_does_not_shuffle_unchanged_rows(
    spark, warehouse, no_broadcast, shuffled
):
    table = KeyedTable(warehouse, "numbers", "key long, value long", "key")
    table.replace(
        spark.range(LINE_COUNT).selectExpr("nullif(id, 0) AS key", "0 AS value")
    )
    table.upsert(make_df(spark, [(None, 1), (1, 1), (2, 1)], table.schema))
    table.upsert(
        make_df(spark, [(1, 2)] * 2, table.schema),
        cleared=spark.range(2, 4).toDF("key"),
    )
    changed_rows = Counter([(None, 1), (1, 2), (1, 2)])

    full_df = table.read()
    subset_df = table.rows_of(
        make_df(spark, [(None,), (1,), (1,), (2,), (4,)], "key int")
    )
    assert bag(full_df) == changed_rows + Counter(
        (key, 0) for key in range(4, LINE_COUNT)
    )
    assert bag(subset_df) == changed_rows + Counter([(4, 0)])
    assert 0 < shuffled(full_df) < LINE_COUNT / 10
    assert 0 < shuffled(subset_df) < LINE_COUNT / 10


def test_merge_does_not_shuffle_existing_fact_rows(
    spark, warehouse, no_broadcast, steps
):
    fact = IncrementalFact(warehouse)
    customers, products = (key_table.table for key_table in fact.key_tables)
    customers.replace(
        make_df(spark, [(n, n, None) for n in range(LINE_COUNT)], customers.schema)
    )
    products.replace(make_df(spark, [("P", 1, None)], products.schema))
    redeliver_ten_orders(spark, fact, steps)
    assert 0 < sum(steps) < LINE_COUNT / 10


@pytest.mark.parametrize("most_bits", [0, 1024])
def test_deduplicated_baskets_give_exact_itemset_counts(spark, monkeypatch, most_bits):
    monkeypatch.setattr(baskets, "MOST_CATEGORIES_AS_BITS", most_bits)
    rng = random.Random(1)
    categories = [f"C{n:02}" for n in range(70)]
    orders = [tuple(sorted(rng.sample(categories[61:67], 3))) for _ in range(200)]
    lines = [
        (f"O{n}", category)
        for n, basket in enumerate(orders)
        for category in basket * 2
    ]
    sales = make_df(spark, lines, "sls_ord_num string, sls_prd_key string")
    products = [(category, category, None) for category in categories]
    versions = make_df(
        spark, products, "prd_key string, cat_id string, prd_end_dt date"
    )

    distinct_baskets = baskets.build_category_baskets(sales, versions).collect()
    assert {tuple(items): count for items, count in distinct_baskets} == Counter(orders)
    counts = Counter(
        ",".join(s) for ids in orders for n in (1, 2, 3) for s in combinations(ids, n)
    )
    actual = baskets.find_frequent_category_sets(sales, versions)[
        "category_ids", "order_count"
    ]
    assert bag(actual) == Counter(
        (ids, count) for ids, count in counts.items() if count >= 10
    )


def test_gold_is_rebuilt_only_when_stale(spark, small_sample, empty, warehouse):
    landing = restore_landing(spark, empty, *FEEDS)
    snapshot = read_extracts(spark, small_sample)

    def load_and_list_files(as_of: date) -> set:
        run_incremental_load(landing, warehouse, as_of, snapshot=snapshot)
        return {file for table in GOLD_TABLES for file in data_files(warehouse, table)}

    files = load_and_list_files(AS_OF)
    fact_rows = bag(spark.table(FACT_TABLE))
    spark.catalog.dropTempView(FACT_TABLE)
    assert load_and_list_files(AS_OF) == files
    assert bag(spark.table(FACT_TABLE)) == fact_rows

    warehouse.replace(FACT_TABLE, make_df(spark, [], spark.table(FACT_TABLE).schema))
    files = load_and_list_files(AS_OF)
    assert bag(spark.table(FACT_TABLE)) == fact_rows
    assert load_and_list_files(date(2027, 1, 1)).isdisjoint(files)


def test_string_key_join_avoids_sort_when_memory_allows(
    spark, no_broadcast, monkeypatch, plan
):
    keys = scratch.materialize(spark.range(100).selectExpr("string(id) AS key"), "keys")
    lines = spark.range(LINE_COUNT).selectExpr("string(id % 200) AS key")
    assert "Sort" not in plan(joins.skew_safe_left_join(lines, keys, "key"))
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_PARTITION", 1)
    assert "SortMergeJoin" in plan(joins.skew_safe_left_join(lines, keys, "key"))


@pytest.fixture
def model(spark) -> StarSchema:
    """Build a star schema of ten-line orders whose years and categories vary by customer."""
    string_cols = ("customer_number", "first_name", "last_name", "country")
    customers = spark.range(1000).selectExpr(
        "id AS customer_key",
        "date'1980-01-01' AS birth_date",
        *(f"'x' AS {c}" for c in string_cols),
    )
    string_cols = ("product_name", "category", "subcategory")
    products = spark.range(20).selectExpr(
        "id AS product_key", "id AS cost", *(f"string(id) AS {c}" for c in string_cols)
    )
    fact = spark.range(LINE_COUNT).selectExpr(
        "string(id div 10) AS order_number",
        "id div 20 AS customer_key",
        "pmod(xxhash64(id), 20) AS product_key",
        "make_date(2015 + pmod(hash(id), 10), 1, 1) AS order_date",
        "id AS sales_amount",
        "int(id % 3) AS quantity",
    )
    return StarSchema(customers, products, fact)


def extract_per_order_aggregates(plan: str) -> set[str]:
    return set(re.findall(r"keys=\[[^]]*order_number[^]]*\], functions=\[(.*)\]", plan))


def test_customer_report_has_no_per_order_aggregates(model, plan):
    assert extract_per_order_aggregates(
        plan(reports.customer_report(model, AS_OF))
    ) == {""}


def test_restatement_shuffles_only_corrected_orders(
    spark, warehouse, no_broadcast, steps
):
    restatements = RevenueRestatements(warehouse)
    redeliver_ten_orders(spark, restatements, steps)
    assert 0 < sum(steps) < LINE_COUNT / 10
    assert restatements.read()["lines_added", "lines_removed"].collect() == [(10, 10)]


def test_product_report_has_no_per_order_aggregates(model, plan):
    assert extract_per_order_aggregates(plan(reports.product_report(model, AS_OF))) == {
        ""
    }


@pytest.mark.parametrize("report", [reports.customer_report, reports.product_report])
def test_report_joins_only_its_dimension(model, no_broadcast, plan, report):
    assert plan(report(model, AS_OF)).count("Join") == 1


def test_recommendations_are_independent_of_broadcast_size(
    spark, small_sample, monkeypatch, plan
):
    sales = load_silver_layer(spark, small_sample)(SALES)
    baseline = recommendations.recommend_products(sales, 2025, groups=4, passes=1)
    assert set(re.findall(r"hashpartitioning\((\w+)", plan(baseline))) <= {"taste"}
    monkeypatch.setattr(recommendations, "TOP_PLACES", 3)
    monkeypatch.setattr(recommendations, "MOST_POPULAR_PRODUCTS", 50)
    assert bag(
        recommendations.recommend_products(sales, 2025, groups=4, passes=1)
    ) == bag(baseline)


def test_dashboard_subtotals_are_not_shuffled_per_customer(model, shuffled):
    totals = dashboard.dashboard_totals(model)
    assert 0 < shuffled(totals) < LINE_COUNT
    grand_total = totals.filter("NOT (by_year OR by_country OR by_category)")
    assert grand_total["total_orders", "total_customers"].collect() == [
        (LINE_COUNT // 10, LINE_COUNT // 20)
    ]


def test_name_signatures_are_shuffled_only_for_skewed_birth_dates(
    spark, steps, shuffled
):
    # Synthetic customers: 20% share one birth date, and two have duplicate registrations.
    rng, customers = random.Random(5), []
    for i in range(2000):
        birth_date = date(1970, 1, 1) if i < 400 else date.fromordinal(720_000 + i)
        customers.append(
            (i, birth_date, "".join(rng.sample(ascii_lowercase, 20)), "x", 1)
        )
    customers += [(-i, *customers[i][1:]) for i in (1, 1999)]
    schema = "customer_id long, birth_date date, first_name string, last_name string, country long"
    candidates = identity._find_match_candidates(make_df(spark, customers, schema))
    assert {row.customer_id for row in candidates.collect()} == {1, -1, 1999, -1999}
    assert 0 < sum(steps) + shuffled(candidates) < 10 * len(customers)


def test_customer_erp_joins_use_shuffled_hash_join(
    spark, small_sample, no_broadcast, plan
):
    members_plan = plan(build_customer_members(load_silver_layer(spark, small_sample)))
    assert members_plan.count("ShuffledHashJoin [cst_key") == 2


def test_order_merge_and_read_do_not_shuffle_unchanged_orders(
    spark, warehouse, no_broadcast, steps, shuffled
):
    orders = SalesOrders(warehouse)
    redeliver_ten_orders(spark, orders, steps)
    assert 0 < sum(steps) + shuffled(orders.read()) < LINE_COUNT / 10
    assert orders.read().count() == LINE_COUNT


def test_restatement_does_not_shuffle_lines_of_new_orders(
    spark, warehouse, no_broadcast, steps
):
    lines = [
        (f"O{n // 100}", "P", n + 1, *[20250101] * 3, 5, 1, 5)
        for n in range(LINE_COUNT)
    ]
    restatements = RevenueRestatements(warehouse)
    restatements.load(make_df(spark, lines[:10], SALES.raw_schema))
    file_metadata = {
        "drop_date": F.lit(date(2026, 1, 2)),
        "file_path": F.lit("sales.csv"),
    }
    restatements.merge(
        make_df(spark, lines, SALES.raw_schema).withColumns(file_metadata), "first"
    )

    assert 0 < sum(steps) < LINE_COUNT / 10
    log = restatements.read()[
        "lines_added", "lines_removed", "new_order_sales", "correction_sales"
    ]
    assert log.collect() == [(LINE_COUNT, 10, 5 * (LINE_COUNT - 100), 5 * 90)]


@pytest.mark.parametrize("threshold, is_shuffled", [(6000, False), (100, True)])
def test_sales_are_not_shuffled_when_packed_keys_fit_broadcast_threshold(
    spark, configure, shuffled, threshold, is_shuffled
):
    # Natural keys 1 to 9 are duplicated, 0 maps to null, and keys >= 2000 have no dimension match.
    members = spark.range(2010).selectExpr(
        "xxhash64(id) AS key", "nullif(id % 2000, 0) AS id"
    )
    customers = members.selectExpr("key AS customer_key", "id AS customer_id")
    products = members.selectExpr("key AS product_key", "'É' || id AS product_number")
    dimensions = [scratch.materialize(df, "members") for df in (customers, products)]
    sales = spark.range(LINE_COUNT).selectExpr(
        "string(id) AS sls_ord_num",
        "'É' || nullif(id % 2100, 0) AS sls_prd_key",
        "nullif(id % 2101, 0) AS sls_cust_id",
        *(f"date'2025-01-01' AS sls_{name}_dt" for name in ("order", "ship", "due")),
        *(f"1 AS sls_{name}" for name in ("sales", "quantity", "price")),
    )
    expected = bag(build_fact_sales(sales, *dimensions))

    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    fact = build_fact_sales(sales, *dimensions)
    assert (shuffled(fact) >= LINE_COUNT) == is_shuffled
    assert bag(fact) == expected


def test_analytics_materializes_only_required_aggregates(model, warehouse, monkeypatch):
    stored_columns = []
    original_store = scratch._store

    def store_spy(df: DataFrame, path: str) -> DataFrame:
        stored_columns.append(df.columns)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    run_analytics(warehouse, model, AS_OF)
    assert sorted(stored_columns) == [
        [
            "customer_key",
            "order_date",
            "sales_amount",
            "first_order_date",
            "last_order_date",
        ],
        ["product_key", "order_date", "sales_amount", "amounts"],
    ]


def test_keyed_table_read_does_not_shuffle_latest_upsert(
    spark, warehouse, no_broadcast, shuffled
):
    table = KeyedTable(warehouse, "numbers", "key long, value long", "key")
    table.replace(make_df(spark, [(-1, 0), (None, 0), (1, 0)], table.schema))
    table.upsert(make_df(spark, [(-2, 1), (-3, 1), (2, 1)], table.schema))
    latest_df = spark.range(LINE_COUNT).selectExpr(
        "nullif(id div 100, 0) AS key", "id AS value"
    )
    table.upsert(latest_df, cleared=make_df(spark, [(-3,)], "key long"))

    assert bag(table.read()) == bag(latest_df) + Counter([(-1, 0), (-2, 1)])
    assert 0 < shuffled(table.read()) < LINE_COUNT / 10


def test_clustering_avoids_extra_passes_for_scaling_and_solver_selection(
    spark, monkeypatch
):
    measures = [
        F.pmod(F.hash("id", F.lit(name)), 90).alias(name) for name in clusters.MEASURES
    ]
    report = spark.range(0, 500, 1, 1).select(
        F.col("id").alias("customer_key"), *measures
    )
    log_df = report.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, clusters.MEASURES)))
    )
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    scaled_df = scaler.fit(log_df).transform(log_df)
    expected = (
        KMeans(k=5, seed=0, maxIter=40, tol=0.01).fit(scaled_df).transform(scaled_df)
    )
    fitted_estimators = []
    original_fit = Estimator.fit

    def fit_spy(estimator: Estimator, df: DataFrame):
        fitted_estimators.append(estimator)
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    actual = clusters.cluster_customers(report)
    assert bag(actual["customer_key", "cluster_id"]) == bag(
        expected["customer_key", "prediction"]
    )
    assert [*map(type, fitted_estimators)] == [KMeans]
    assert fitted_estimators[0].getSolver() != "auto"
