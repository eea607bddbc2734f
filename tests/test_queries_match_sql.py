"""Tests that every query with a SQL equivalent matches DuckDB in columns, types and rows."""

import pytest

from salesmart.queries.catalog import get_all_queries, has_sql
from tests.support import assert_matches_sql

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_sql(spark, any_data, name):
    assert_matches_sql(QUERIES[name](spark, any_data), any_data, name)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.distinct(),
        lambda df: df.withColumn("new_sls_price", df.new_sls_price * 1.000001),
        lambda df: df.withColumn("sls_price", df.sls_price.cast("long")),
        lambda df: df.fillna(""),
    ],
    ids=["repeats", "floats", "types", "nulls"],
)
def test_comparison_detects_small_differences(spark, awkward, spoil):
    corrupted_df = spoil(QUERIES["dq_repair_preview"](spark, awkward))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, awkward, "dq_repair_preview")
