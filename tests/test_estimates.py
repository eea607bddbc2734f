"""Test sketch-based estimates against exact aggregates."""

from salesmart.queries import insights, quality
from tests.support import connect_duckdb, sql_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_feed_profile(spark, any_data):
    profile = quality.approx_feed_profile(spark, any_data).collect()
    assert (
        len({(row.table_name, row.column_name) for row in profile})
        == len(profile)
        == 32
    )
    with connect_duckdb(any_data) as connection:
        for row in profile:
            ((*counts, distinct_count),) = connection.sql(
                "SELECT count(*), count(*) - count(v), count(*) FILTER (trim(v::TEXT, ' ') = ''), "
                f"count(DISTINCT v) FROM (SELECT {row.column_name} AS v FROM {row.table_name})"
            ).fetchall()
            assert [row.row_count, row.null_count, row.blank_count] == counts
            assert is_close(row.approx_distinct, distinct_count), row


def test_active_customers(spark, any_data):
    exact = sql_rows(
        any_data,
        "silver_crm_sales_details",
        """
        SELECT period, count(*), count(DISTINCT nullif(sls_cust_id, 0)), count(DISTINCT sls_ord_num)
        FROM (SELECT *, sls_order_dt::TEXT AS t FROM result),
            unnest([t[:7], t[:4], 'all']) AS periods (period)
        WHERE sls_order_dt IS NOT NULL
        GROUP BY period
        """,
    )
    estimates = sorted(insights.approx_active_customers(spark, any_data).collect())
    for row, (period, line_count, customer_count, order_count) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert (row.period_label, row.line_count) == (period, line_count)
        assert is_close(row.approx_customers, customer_count), row
        assert is_close(row.approx_orders, order_count), row


def test_order_value_quantiles(spark, any_data):
    exact = sql_rows(
        any_data,
        "silver_crm_sales_details",
        """
        SELECT order_year, list(worth ORDER BY worth)
        FROM (
            SELECT sls_ord_num, year(sls_order_dt) AS order_year, sum(sls_sales) AS worth
            FROM result GROUP BY ALL
        )
        WHERE sls_ord_num <> '' AND order_year IS NOT NULL AND worth IS NOT NULL
        GROUP BY order_year
        """,
    )
    estimates = insights.approx_order_value_quantiles(spark, any_data).collect()
    for row, (year, values) in zip(sorted(estimates), sorted(exact), strict=True):
        order_count = len(values)
        assert (row.order_year, row.order_count) == (year, order_count)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )
