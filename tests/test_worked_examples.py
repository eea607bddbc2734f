"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from salesmart.plans.reports import product_report
from salesmart.queries.catalog import get_all_queries
from salesmart.queries.inputs import AS_OF, load_star_schema
from tests.support import bag, write_inputs

CREATED = date(2020, 1, 1)
TABLES = {
    "crm_cust_info": [
        (10, "K10", " Ann", "Lee ", "M", "F", CREATED),
        (20, "K20", "Bob", "Ray", "S", None, CREATED),
        (30, "K30", "Cy", "Fox", "S", "M", CREATED),
    ],
    "erp_cust_az12": [
        ("NASK10", date(1996, 1, 16), "F"),
        ("K20", date(1996, 1, 15), "Male"),
    ],
    "erp_loc_a101": [("K-10", "DE"), ("K-20", "US")],
    "crm_prd_info": [
        (1, "AA-BB-T", "Tent", 90, "M", date(2020, 1, 1), date(2019, 1, 1)),
        (2, "AA-BB-T", "Tent", 100, "M", date(2021, 1, 1), None),
        (3, "CC-DD-K", "Kayak", 501, "R", date(2022, 1, 1), None),
    ],
    "erp_px_cat_g1v2": [
        ("AA_BB", "Camp", "Tents", "No"),
        ("CC_DD", "Water", "Boats", "Yes"),
    ],
    "crm_sales_details": [
        ("A", "T", 10, 20230131, 20230203, 20230202, 3000, 3, 1000),
        ("A", "K", 10, 20230131, 20230201, 20230210, 1000, 1, 1000),
        ("B", "T", 10, 20240229, 20240229, 20240310, 2000, 1, 2000),
        ("C", "K", 20, 20240601, 20240603, 20240610, 6000, 2, 3000),
        ("D", "T", 99, 0, 0, 0, None, 1, 2000),
    ],
}

# Surrogate keys: Ann 1, Bob 2, Cy 3; Tent 1, Kayak 2. Order D has no dates, an unknown customer and
# a null amount recalculated as 2000, so both products tie at 7000. Ann and Bob also tie.
EXPECTED = {
    "gold_report_customers": [
        (1, "K10", "Ann Lee", 29, "20-29", "VIP", date(2024, 2, 29), 22)
        + (2, 6000, 5, 2, 12, 3000, 500),
        (2, "K20", "Bob Ray", 30, "30-39", "New", date(2024, 6, 1), 19)
        + (1, 6000, 2, 1, 0, 6000, 6000),
    ],
    "gold_report_products": [
        (1, "Tent", "Camp", "Tents", 100, date(2024, 2, 29), 22, "Mid Range")
        + (12, 2, 5000, 4, 1, Decimal(1500), 2500, 5000 / 12),
        (2, "Kayak", "Water", "Boats", 501, date(2024, 6, 1), 19, "Mid Range")
        + (16, 2, 7000, 3, 2, Decimal(2000), 3500, 437.5),
    ],
    "product_yearly_performance": [
        (
            1,
            "2023-01-01",
            "Tent",
            3000,
            2500,
            500,
            "Above_average",
            None,
            None,
            "No change",
        ),
        (
            1,
            "2024-01-01",
            "Tent",
            2000,
            2500,
            -500,
            "Below_average",
            3000,
            -1000,
            "Decrease",
        ),
        (
            2,
            "2023-01-01",
            "Kayak",
            1000,
            3500,
            -2500,
            "Below_average",
            None,
            None,
            "No change",
        ),
        (
            2,
            "2024-01-01",
            "Kayak",
            6000,
            3500,
            2500,
            "Above_average",
            1000,
            5000,
            "Increase",
        ),
    ],
    "top_customers": [
        (1, "Ann Lee", 6000, 1),
        (2, "Bob Ray", 6000, 2),
        (None, None, 2000, 3),
    ],
    "least_active_customers": [(None, None, 1), (2, "Bob Ray", 2), (1, "Ann Lee", 3)],
    "top_and_bottom_products": [
        ("top", 1, "Kayak", 7000),
        ("top", 2, "Tent", 7000),
        ("bottom", 1, "Kayak", 7000),
        ("bottom", 2, "Tent", 7000),
    ],
    "sales_by_year": [(2023, 4000, 1), (2024, 8000, 2)],
    "cumulative_sales_yearly": [
        ("2023-01-01", 4000, 2000, 4000, 2000),
        ("2024-01-01", 8000, 4000, 12_000, 3000),
    ],
    "category_contribution": [("Camp", 7000, "50.0000%"), ("Water", 7000, "50.0000%")],
    "customer_segments": [("VIP", 1), ("New", 1)],
    "product_cost_bands": [("100-500", 1), ("500-1000", 1)],
    "core_measures": [(14_000, 8, 1800, 5, 2, 3)],
    "shipping_times": [
        (date(2023, 1, 1), 2, 2, 2, 3, 1),
        (date(2024, 2, 1), 1, 1, 0, 0, 0),
        (date(2024, 6, 1), 1, 1, 2, 2, 0),
    ],
    "dq_null_fact_keys": [("D", 1, None, None, None, None, 2000, 1, 2000)],
    "current_product_versions": [
        (2, "AA_BB", "T", "Tent", 100, "Mountain", date(2021, 1, 1), None),
        (3, "CC_DD", "K", "Kayak", 501, "Road", date(2022, 1, 1), None),
    ],
}


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("business"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, business, name):
    assert bag(get_all_queries()[name](spark, business)) == Counter(EXPECTED[name])


def test_dashboard_counts_distinct_orders_per_group(spark, business):
    totals = get_all_queries()["sales_dashboard_totals"](spark, business)
    by_category = totals.filter("NOT by_year AND NOT by_country").select(
        *totals.columns[5:]
    )
    expected = [
        (None, 14_000, 8, 4, 2),
        ("Camp", 7000, 5, 3, 1),
        ("Water", 7000, 3, 2, 2),
    ]
    assert bag(by_category) == Counter(expected)


def test_order_stays_open_until_last_line_ships(spark, business):
    backlog = (
        get_all_queries()["daily_order_backlog"](spark, business)
        .orderBy("snapshot_date")
        .collect()
    )
    assert len(backlog) == 490
    assert backlog[:4] == [
        (date(2023, 1, 31), 2, 0, 2, 1, 4000),
        (date(2023, 2, 1), 0, 1, 1, 1, 3000),
        (date(2023, 2, 2), 0, 0, 1, 1, 3000),
        (date(2023, 2, 3), 0, 1, 0, 0, 0),
    ]


def test_product_segment_threshold_is_configurable(spark, business):
    report = product_report(
        load_star_schema(spark, business), AS_OF, mid_threshold=5000
    )
    segments = dict(report.select("product_name", "product_segment").collect())
    assert segments == {"Tent": "Low Performer", "Kayak": "Mid Range"}


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("gold_dim_customers", 3),
        ("gold_dim_products", 2),
        ("gold_fact_sales", 5),
        ("gold_report_customers", 2),
        ("gold_report_products", 2),
    ],
)
def test_gold_views_are_queryable_by_name(spark, business, name, rows):
    spark.catalog.dropTempView(name)
    get_all_queries()[name](spark, business)
    assert spark.sql(f"SELECT count(*) FROM {name}").first() == (rows,)


def test_duplicate_customer_double_counts_sales(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, TABLES | {"erp_loc_a101": [("K20", "US"), ("K20", "DE")]}
    )
    double_counted = get_all_queries()["dq_double_counted_sales"](spark, input_dir)
    assert double_counted.collect() == [("customer_id", "20", 2, 1, 6000)]
    assert get_all_queries()["core_measures"](spark, input_dir).collect() == [
        (20_000, 10, 2000, 6, 2, 4)
    ]


def test_order_consistency_check_ignores_zero_placeholders(spark, tmp_path):
    lines = [("A", 7, 20240105), ("A", 0, 0), ("B", 7, 20240105), ("B", 8, 20240105)]
    sales = [
        (order, "T", customer_id, day, day, day, 1, 1, 1)
        for order, customer_id, day in lines
    ]
    input_dir = write_inputs(tmp_path, {"crm_sales_details": sales})
    violations = get_all_queries()["dq_inconsistent_orders"](spark, input_dir)
    assert violations.collect() == [("B", 2, True, False)]
