"""Individual data quality checks and check suites. Each check returns its failing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.quality import run_source_checks, run_star_checks
from salesmart.jobs.quarantine import QUARANTINE_TABLE, gate_sales
from salesmart.operators.checks import row_counts
from salesmart.plans import estimates, source_checks, star_checks
from salesmart.plans.outliers import find_sales_outliers
from salesmart.plans.star import (
    DIMENSIONS,
    FACT_TABLE,
    build_customer_members,
    build_product_members,
)
from salesmart.queries.inputs import (
    AS_OF,
    create_scratch_warehouse,
    load_silver_layer,
    load_star_schema,
    load_pruned_star_schema,
    materialize_fact,
)
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.extracts import read_extract, read_extracts
from salesmart.sources.feeds import FEEDS, SALES

_SURROGATE_KEYS = ("customer_key", "product_key")


def source_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all raw feed checks, write their results and return the status of each check."""
    bronze = read_extracts(spark, data_dir)
    silver = load_silver_layer(spark, data_dir)
    return run_source_checks(create_scratch_warehouse(spark), bronze, silver, AS_OF)


@temporary_scratch()
def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all star schema checks, write their results and return the status of each check."""
    star_schema = materialize_fact(load_star_schema(spark, data_dir))
    return run_star_checks(
        create_scratch_warehouse(spark), star_schema, load_silver_layer(spark, data_dir)
    )


def dq_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or missing raw customer IDs, product IDs and order numbers."""
    return source_checks.primary_key(read_extracts(spark, data_dir))


def dq_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw names, order numbers and category values with leading or trailing spaces."""
    return source_checks.untrimmed(read_extracts(spark, data_dir))


def dq_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value counts for each coded column."""
    return source_checks.value_domains(read_extracts(spark, data_dir))


def dq_invalid_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or invalid raw costs, quantities, prices and amounts."""
    return source_checks.invalid_measures(read_extracts(spark, data_dir))


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions with a missing start or end date."""
    return source_checks.missing_values(read_extracts(spark, data_dir))


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions and order lines whose dates are out of chronological order."""
    return source_checks.date_order(read_extracts(spark, data_dir))


def dq_invalid_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales dates that are not positive or not eight digits long."""
    return source_checks.invalid_int_dates(read_extracts(spark, data_dir))


def dq_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order dates and birth dates outside the valid range."""
    return source_checks.out_of_range(read_extracts(spark, data_dir), AS_OF)


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales and ERP rows with no matching CRM product or customer."""
    return source_checks.orphans(
        read_extracts(spark, data_dir), load_silver_layer(spark, data_dir)
    )


def dq_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched join keys between products, categories and sales, in both directions."""
    return source_checks.key_coverage(
        read_extracts(spark, data_dir), load_silver_layer(spark, data_dir)
    )


def dq_sales_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with inconsistent amount, quantity and price."""
    return source_checks.sales_equation(read_extracts(spark, data_dir))


def dq_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleansed values for each invalid order line."""
    return source_checks.repair_preview(read_extracts(spark, data_dir))


def dq_code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleansed value for each raw code and country."""
    return source_checks.code_mappings(read_extracts(spark, data_dir))


def dq_end_date_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product end dates that cleansing would change."""
    return source_checks.preview_end_date_changes(read_extracts(spark, data_dir))


def dq_inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw orders whose lines have conflicting customers or order dates."""
    return source_checks.find_inconsistent_orders(read_extracts(spark, data_dir))


def dq_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleansed order lines whose quantity or price is far from the product median."""
    return find_sales_outliers(load_silver_layer(spark, data_dir)(SALES))


def dq_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CRM and ERP gender values and show which takes precedence."""
    return star_checks.source_conflicts(load_silver_layer(spark, data_dir))


def dq_null_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null customer key or product key."""
    return star_checks.find_null_fact_keys(
        load_pruned_star_schema(spark, data_dir, *_SURROGATE_KEYS).fact
    )


def dq_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan fact rows that an inner join to either dimension would drop."""
    return star_checks.find_orphan_facts(
        materialize_fact(load_pruned_star_schema(spark, data_dir, *_SURROGATE_KEYS))
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys, natural keys and order numbers in the star schema."""
    return star_checks.duplicate_keys(
        load_pruned_star_schema(spark, data_dir, *_SURROGATE_KEYS)
    )


def dq_double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overcounted revenue for each duplicate customer ID or product number."""
    silver = load_silver_layer(spark, data_dir)
    customers = build_customer_members(silver)
    products = build_product_members(silver)
    return star_checks.find_double_counted_sales(silver(SALES), customers, products)


def current_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current (open-ended) product versions."""
    return star_checks.current_products(load_silver_layer(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 rows of both dimensions and the fact table in long format."""
    return star_checks.sample_rows(load_star_schema(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every bronze table, silver table and star schema object."""
    bronze = read_extracts(spark, data_dir)
    silver = load_silver_layer(spark, data_dir)
    tables = {feed.bronze_table: bronze(feed) for feed in FEEDS}
    tables |= {feed.silver_table: silver(feed) for feed in FEEDS}
    star_schema = load_pruned_star_schema(spark, data_dir)
    tables |= {
        dimension.table: star_schema.members(dimension) for dimension in DIMENSIONS
    }
    fact_count_df = star_schema.totals().select(F.lit(FACT_TABLE), "fact_rows")
    return row_counts(tables, "table_name").union(fact_count_df)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly order line counts and revenue across layers."""
    fact = load_pruned_star_schema(spark, data_dir, *_SURROGATE_KEYS).fact
    return star_checks.reconcile_layers(read_extract(spark, data_dir, SALES), fact)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleansed sales into accepted and quarantined lines and return the quarantined ones."""
    warehouse = create_scratch_warehouse(spark)
    gate_sales(warehouse, load_silver_layer(spark, data_dir))
    return warehouse.read(QUARANTINE_TABLE)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column with row, null, blank and approximate distinct counts."""
    return estimates.profile_feeds(read_extracts(spark, data_dir))
