"""Tests for the ML models: exact results, holdout accuracy and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.learning import baskets, categories, clusters, forecast
from salesmart.learning.recommendations import recommend_products
from salesmart.learning.repeat_purchases import score_repeat_purchases
from salesmart.plans.star import StarSchema, dim_products
from salesmart.queries import learning
from salesmart.queries.inputs import load_silver_layer, load_pruned_star_schema
from salesmart.sources.feeds import PRODUCTS, SALES
from tests.support import bag, make_df, sql_rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def products_by_customer(data_dir: str, year_filter: str) -> dict[int, set[str]]:
    rows = sql_rows(
        data_dir,
        "silver_crm_sales_details",
        "SELECT sls_cust_id, list(sls_prd_key) FROM result WHERE sls_cust_id <> 0 "
        f"AND sls_prd_key IS NOT NULL AND year(sls_order_dt) {year_filter} GROUP BY ALL",
    )
    return {customer: set(products) for customer, products in rows}


def recommendation_lists(spark, data_dir: str) -> dict[int, list[str]]:
    recs = defaultdict(list)
    rows = learning.product_recommendations(spark, data_dir).collect()
    for customer, rank_no, product in sorted(rows):
        recs[customer].append(product)
        assert rank_no == len(recs[customer])
    return recs


def reference_frequent_itemsets(data_dir: str, min_orders: int) -> Counter:
    rows = sql_rows(
        data_dir,
        "current_product_versions",
        "SELECT list(DISTINCT cat_id) FROM crm_sales_details JOIN result ON prd_key = sls_prd_key "
        "WHERE sls_ord_num <> '' GROUP BY sls_ord_num",
    )
    orders_by_itemset = defaultdict(set)
    for order_id, (basket,) in enumerate(rows):
        for item in basket:
            orders_by_itemset[(item,)].add(order_id)

    itemsets = Counter()
    while orders_by_itemset:
        frequent = {
            items: orders
            for items, orders in orders_by_itemset.items()
            if len(orders) >= min_orders and len(orders) * 500 >= len(rows)
        }
        for items, orders in frequent.items():
            itemsets[
                ",".join(items), len(items), len(orders), len(orders) / len(rows)
            ] = 1
        orders_by_itemset = {
            (*left, right[-1]): frequent[left] & frequent[right]
            for left, right in combinations(sorted(frequent), 2)
            if left[:-1] == right[:-1]
        }
    return itemsets


def test_frequent_itemsets_match_reference(spark, any_data):
    itemsets_df = learning.frequent_category_sets(spark, any_data)
    assert bag(itemsets_df) == reference_frequent_itemsets(any_data, min_orders=10)


@pytest.mark.parametrize("min_orders", [1, 10_000])
def test_frequent_itemsets_at_extreme_support_thresholds(spark, awkward, min_orders):
    silver = load_silver_layer(spark, awkward)
    itemsets_df = baskets.find_frequent_category_sets(
        silver(SALES), silver(PRODUCTS), min_orders=min_orders
    )
    assert bag(itemsets_df) == reference_frequent_itemsets(awkward, min_orders)


def test_every_known_buyer_is_assigned_a_cluster(spark, any_data):
    result = learning.customer_behaviour_clusters(spark, any_data)
    expected = sql_rows(
        any_data,
        "gold_report_customers",
        "SELECT customer_key, recency, total_orders, total_sales FROM result "
        "WHERE customer_key IS NOT NULL",
    )
    assert bag(result.drop("cluster_id")) == Counter(expected)
    assert {row.cluster_id for row in result.collect()} <= set(range(5))


def test_clusters_have_low_inertia(spark, sample):
    result = learning.customer_behaviour_clusters(spark, sample).toPandas()
    log_values = np.log1p(
        result[list(clusters.MEASURES)].fillna(0).clip(lower=0).to_numpy(float)
    )
    features = (log_values - log_values.mean(0)) / log_values.std(0)
    labels = result.cluster_id.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.stack([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.36 * (features**2).sum()


def test_identical_customers_share_a_cluster(spark):
    schema = "customer_key long, recency int, total_orders long, total_sales long"
    report = make_df(spark, [(1, 0, 1, None), (2, -3, 1, -10), (3, 0, 1, 0)], schema)
    assert bag(clusters.cluster_customers(report).select("cluster_id")) == {(0,): 3}


def test_every_prior_buyer_is_scored(spark, any_data):
    result = learning.repeat_purchase_scores(spark, any_data)
    expected = sql_rows(
        any_data,
        "silver_crm_sales_details",
        "SELECT sls_cust_id, max(sls_order_dt) FILTER (year(sls_order_dt) < 2025) AS latest, "
        "bool_or(year(sls_order_dt) = 2025) FROM result WHERE sls_cust_id <> 0 "
        "GROUP BY ALL HAVING latest IS NOT NULL",
    )
    assert bag(result.drop("score")) == Counter(expected)
    assert all(0 <= row.score <= 1 for row in result.collect())


def test_scores_predict_holdout_year(spark, sample):
    result = learning.repeat_purchase_scores(spark, sample).toPandas()
    labels = result.bought_again
    recency_auc = area_under_roc(pd.to_datetime(result.last_order_date), labels)
    assert area_under_roc(result.score, labels) >= recency_auc - 0.03
    assert ((result.score - labels) ** 2).mean() < labels.var(ddof=0)


def test_scores_have_no_holdout_leakage(spark, small_sample):
    sales = load_silver_layer(spark, small_sample)(SALES)
    with_holdout, without_holdout = (
        dict(score_repeat_purchases(df, 2025).select("customer_id", "score").collect())
        for df in (sales, sales.where("year(sls_order_dt) < 2025"))
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-9)


def test_forecast_reports_actual_and_prior_year_sales(spark, any_data):
    result = learning.category_sales_forecast(spark, any_data)
    expected = sql_rows(
        any_data,
        "described_sales",
        """
        SELECT
            category,
            make_date(2025, m, 1),
            coalesce(sum(sales_amount) FILTER (period = make_date(2025, m, 1)), 0),
            coalesce(sum(sales_amount) FILTER (period = make_date(2024, m, 1)), 0)
        FROM (SELECT *, date_trunc('month', order_date) AS period FROM result),
            range(1, 13) AS months (m)
        WHERE category IS NOT NULL
        GROUP BY category, m
        HAVING bool_or(year(order_date) BETWEEN 2021 AND 2024)
        """,
    )
    assert bag(result.drop("forecast_sales")) == Counter(expected)
    assert all(0 <= row.forecast_sales < float("inf") for row in result.collect())


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    star = load_pruned_star_schema(spark, sample, "category")
    train_fact = star.fact.where("year(order_date) BETWEEN 2021 AND 2024")
    train_star = StarSchema(star.customers, star.products, train_fact)
    with_holdout, without_holdout = (
        forecast.category_sales_forecast(input_star, 2025)
        .sort("category", "forecast_month")
        .toPandas()
        for input_star in (star, train_star)
    )
    errors = (
        with_holdout[["forecast_sales", "prior_year_sales"]]
        .sub(with_holdout.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales < errors.prior_year_sales
    assert list(with_holdout.forecast_sales) == pytest.approx(
        list(without_holdout.forecast_sales)
    )


@pytest.mark.parametrize("amount", [2_800_000_000, -2_800_000_000])
def test_forecast_is_robust_to_single_outlier(spark, sample, amount):
    star = load_pruned_star_schema(spark, sample, "category")
    product_key = star.products.where("category = 'Scooters'").first().product_key
    schema = "product_key long, order_date date, sales_amount long"
    outlier_df = make_df(spark, [(product_key, date(2023, 5, 9), amount)], schema)
    outlier_star = StarSchema(
        star.customers,
        star.products,
        star.fact.select(outlier_df.columns).union(outlier_df),
    )
    result = forecast.category_sales_forecast(outlier_star, 2025).toPandas()
    errors = (
        result[["forecast_sales", "prior_year_sales"]]
        .sub(result.actual_sales, axis=0)
        .abs()
    )
    assert errors.forecast_sales.sum() < errors.prior_year_sales.sum()


def test_forecast_extrapolates_trend_and_seasonality(spark):
    data = [
        (1, date(2020 + n, month, 9), n * month)
        for n in (1, 2, 3, 4)
        for month in (2, 7)
    ]
    fact = make_df(spark, data, "product_key long, order_date date, sales_amount long")
    products = make_df(spark, [(1, "Tents")], "product_key long, category string")
    rows = sorted(
        forecast.category_sales_forecast(
            StarSchema(None, products, fact), 2025
        ).collect()
    )
    expected = [5 * month if month in (2, 7) else 0 for month in range(1, 13)]
    assert [row.forecast_sales for row in rows] == pytest.approx(expected)


def test_every_product_gets_a_category_from_training_set(spark, any_data):
    result = learning.product_category_suggestions(spark, any_data)
    expected = sql_rows(
        any_data,
        "gold_dim_products",
        "SELECT product_key, product_name, category, "
        "if(category IS NULL, 'unknown', if(product_key % 5 = 0, 'test', 'train')) FROM result",
    )
    assert bag(result.drop("suggested_category")) == Counter(expected)
    train_categories = {
        category for _, _, category, subset in expected if subset == "train"
    }
    assert {row.suggested_category for row in result.collect()} <= train_categories


def test_suggestions_are_accurate_on_holdout_without_label_leakage(spark, sample):
    products = dim_products(load_silver_layer(spark, sample))
    masked_category = F.when(F.col("product_key") % 5 == 0, "Hidden").otherwise(
        F.col("category")
    )
    unmasked, masked = (
        categories.suggest_categories(df).sort("product_key").toPandas()
        for df in (products, products.withColumn("category", masked_category))
    )
    holdout = unmasked[unmasked.subset_name == "test"]
    assert (holdout.category == holdout.suggested_category).mean() >= 0.8
    assert unmasked.suggested_category.equals(masked.suggested_category)


@pytest.mark.parametrize("category", [None, "", "Tents"])
def test_suggestions_with_at_most_one_training_category(spark, category):
    schema = "product_key long, product_name string, category string, cost int, product_line string"
    rows = [(1, "Dome", category, 0, "n/a"), (5, None, "Boats", None, "n/a")]
    products = make_df(spark, rows, schema)
    suggestions = categories.suggest_categories(products).select("suggested_category")
    assert bag(suggestions) == {(category,): 2}


def test_recommends_ten_unpurchased_products_when_available(spark, any_data):
    history = products_by_customer(any_data, "< 2025")
    recs = recommendation_lists(spark, any_data)
    known_products = set().union(*history.values())
    assert recs.keys() <= history.keys()
    for customer, purchased in history.items():
        eligible = known_products - purchased
        recommended = recs[customer]
        assert set(recommended) <= eligible
        assert len(set(recommended)) == len(recommended) == min(10, len(eligible))


def test_recommendations_are_personalized_and_competitive_with_popularity_baseline(
    spark, sample
):
    history = products_by_customer(sample, "< 2025")
    holdout = products_by_customer(sample, "= 2025")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in bestsellers if p not in purchased][:10]
        for customer, purchased in history.items()
    }
    recs = recommendation_lists(spark, sample)

    def count_hits(top_k: dict[int, list[str]]) -> int:
        return sum(
            not holdout.get(customer, set()).isdisjoint(top_k[customer])
            for customer in top_k
        )

    assert count_hits(recs) >= 0.9 * count_hits(baseline)
    assert (
        np.mean(
            [
                product not in baseline[customer]
                for customer in recs
                for product in recs[customer]
            ]
        )
        >= 0.1
    )


def test_single_preference_group_recommends_unpurchased_bestsellers(
    spark, small_sample
):
    history = products_by_customer(small_sample, "< 2025")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = Counter(
        (customer, rank_no, product)
        for customer, purchased in history.items()
        for rank_no, product in enumerate(
            [p for p in bestsellers if p not in purchased][:10], start=1
        )
    )
    sales = load_silver_layer(spark, small_sample)(SALES)
    assert bag(recommend_products(sales, 2025, groups=1, passes=0)) == expected


def test_recommendations_include_long_tail_products(spark):
    # Each synthetic customer buys three of fifteen bestsellers and one long-tail product.
    purchases = [
        (customer, product, date(2024, 1, 1), 1)
        for customer, bestseller_ids in enumerate(combinations(range(15), 3), start=1)
        for product in [
            *(f"best-{number}" for number in bestseller_ids),
            f"tail-{customer % 200}",
        ]
    ]
    schema = "sls_cust_id long, sls_prd_key string, sls_order_dt date, sls_sales long"
    recs_df = recommend_products(make_df(spark, purchases, schema), 2025, groups=16)
    assert (
        recs_df.where("product_number LIKE 'tail-%'").count() >= 0.15 * recs_df.count()
    )


def test_recommendations_depend_only_on_purchase_history(spark, small_sample):
    sales = load_silver_layer(spark, small_sample)(SALES)
    history_df = sales.where("year(sls_order_dt) < 2025").repartition(5)
    assert bag(recommend_products(sales, 2025)) == bag(
        recommend_products(history_df, 2025)
    )
