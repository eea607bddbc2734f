"""Data quality suites that run every check, write its findings and report its status.

Failed checks do not raise. The caller decides whether a failure should block a load.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.checks import count_findings_by_check, row_counts
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.plans import source_checks, star_checks
from salesmart.plans.star import StarSchema
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize, temporary_scratch
from salesmart.sources.feeds import SALES, Feed, Layer
from salesmart.sources.warehouse import Warehouse

# Check names for each findings table. An empty tuple means a single check named "all".
SOURCE_CHECKS = {
    "dq_primary_key": ("cst_id", "prd_id", "sls_ord_num"),
    "dq_untrimmed": tuple(chain(*source_checks.FREE_TEXT_COLUMNS.values())),
    "dq_invalid_measures": ("prd_cost", "sls_quantity", "sls_price", "sls_sales"),
    "dq_missing_values": (),
    "dq_date_order": ("start_after_end", "order_after_ship", "order_after_due"),
    "dq_invalid_int_dates": (
        "order_not_positive",
        "ship_not_positive",
        "due_not_positive",
        "order_malformed",
    ),
    "dq_out_of_range": ("sls_order_dt", "bdate"),
    "dq_orphans": (
        "sales_product",
        "sales_customer",
        "demographics_customer",
        "location_customer",
    ),
    "dq_key_coverage": ("unknown_category", "never_sold", "unused_category"),
    "dq_sales_equation": (),
}
STAR_KEYS = (
    "customer_key",
    "customer_id",
    "product_key",
    "product_number",
    "order_number",
)


@temporary_scratch()
def run_source_checks(
    warehouse: Warehouse, bronze: Layer, silver: Layer, as_of: date
) -> DataFrame:
    """Validate the raw feeds, write findings and profiles, and return each check's status."""

    def run_row_level_checks() -> None:
        suspect_lines = materialize(
            source_checks.filter_suspect_lines(bronze(SALES)), "suspect_lines"
        )

        def read_candidates(feed: Feed) -> DataFrame:
            return suspect_lines if feed == SALES else bronze(feed)

        warehouse.replace_all(
            {
                "dq_untrimmed": partial(source_checks.untrimmed, read_candidates),
                "dq_invalid_measures": partial(
                    source_checks.invalid_measures, read_candidates
                ),
                "dq_date_order": partial(source_checks.date_order, read_candidates),
                "dq_invalid_int_dates": partial(
                    source_checks.invalid_int_dates, read_candidates
                ),
                "dq_out_of_range": partial(
                    source_checks.out_of_range, read_candidates, as_of
                ),
                "dq_sales_equation": partial(
                    source_checks.sales_equation, read_candidates
                ),
                "dq_repair_preview": partial(
                    source_checks.repair_preview, read_candidates
                ),
            }
        )

    table_checks = {
        "dq_orphans": partial(source_checks.orphans, bronze, silver),
        "dq_key_coverage": partial(source_checks.key_coverage, bronze, silver),
        "dq_primary_key": partial(source_checks.primary_key, bronze),
        "dq_missing_values": partial(source_checks.missing_values, bronze),
        "dq_value_domains": partial(source_checks.value_domains, bronze),
    }
    run_concurrently(
        warehouse.spark,
        [run_row_level_checks, partial(warehouse.replace_all, table_checks)],
    )
    counts = union_all(
        prepend_labels(
            count_findings_by_check(
                warehouse.read(table), _build_check_filters(checks)
            ),
            check_query=table,
        )
        for table, checks in SOURCE_CHECKS.items()
    )
    # An order can have multiple lines, so duplicate order numbers are informational only.
    is_order_key_check = (F.col("check_query") == "dq_primary_key") & _is_check(
        "sls_ord_num"
    )
    return counts.withColumn("status", _check_status(informational=is_order_key_check))


@temporary_scratch()
def run_star_checks(warehouse: Warehouse, star: StarSchema, silver: Layer) -> DataFrame:
    """Validate a star schema, write findings, counts and samples, and return check statuses."""

    def write_orphans_and_find_null_keys() -> DataFrame:
        warehouse.replace("dq_missing_dimensions", star_checks.find_orphan_facts(star))
        orphan_facts = warehouse.read("dq_missing_dimensions")
        return star_checks.find_null_fact_keys(orphan_facts.select(*star.fact.columns))

    warehouse.replace_all(
        {
            "dq_null_fact_keys": write_orphans_and_find_null_keys,
            "dq_duplicate_keys": partial(star_checks.duplicate_keys, star),
            "dq_source_conflicts": partial(star_checks.source_conflicts, silver),
            "current_product_versions": partial(star_checks.current_products, silver),
            "gold_row_counts": partial(row_counts, star.by_name(), "object_name"),
            "sample_rows": partial(star_checks.sample_rows, star),
        }
    )
    checks = {
        "dq_null_fact_keys": {"null_fact_keys": F.lit(True)},
        "dq_missing_dimensions": {
            flag: F.col(flag) for flag in ("missing_customer", "missing_product")
        },
        "dq_duplicate_keys": {f"duplicate_{key}": _is_check(key) for key in STAR_KEYS},
    }
    counts = union_all(
        count_findings_by_check(warehouse.read(table), checks[table])
        for table in checks
    )
    return counts.withColumn(
        "status", _check_status(informational=_is_check("duplicate_order_number"))
    )


def _build_check_filters(checks: Sequence[str]) -> dict[str, Column]:
    return {name: _is_check(name) for name in checks} or {"all": F.lit(True)}


def _is_check(name: str) -> Column:
    return F.col("check_name") == name


def _check_status(informational: Column) -> Column:
    return (
        F.when(informational, "info")
        .when(F.col("findings") == 0, "pass")
        .otherwise("fail")
    )
