"""Reporting jobs that build a set of reports from one star schema and write each to a table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.segments import MID_THRESHOLD
from salesmart.plans import exploration, reports, trends
from salesmart.plans.star import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    StarSchema,
    AggregatedStarSchema,
)
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.warehouse import Warehouse

# Display sort order for each report. A leading minus sign means descending.
REPORT_SORT_KEYS = {
    "dimension_members": ("attribute_name", "member_name"),
    "product_hierarchy": ("category", "subcategory", "product_name"),
    "youngest_and_oldest_customers": ("-extreme", "customer_key"),
    "customers_by_country_and_gender": (
        "attribute_name",
        "-number_of_customers",
        "member_name",
    ),
    "products_by_category": ("-number_of_products", "category"),
    "revenue_by_category": ("-revenue_by_category", "category"),
    "revenue_by_customer": ("-revenue_by_customer", "customer_key"),
    "items_share_by_country": ("-items_per_country", "country"),
    "top_and_bottom_products": ("-ranking", "rank_products"),
    "top_customers": ("rank_customers",),
    "least_active_customers": ("rank_customers",),
    "sales_by_year": ("order_year",),
    "sales_by_month": ("order_month",),
    "cumulative_sales_yearly": ("year_bucket",),
    "cumulative_sales_monthly": ("month_bucket",),
    "product_yearly_performance": ("product_name", "product_key", "year_bucket"),
    "category_contribution": ("-total_sales_per_category", "category"),
    "product_cost_bands": ("-number_of_products", "cost_range"),
    "customer_segments": ("-number_of_customers", "customer_category"),
    "dq_repair_preview": ("sls_sales", "sls_quantity", "sls_price"),
    "dq_source_conflicts": ("cst_gndr", "gen"),
    "load_audit": ("run_no", "ended_at"),
}

_ANALYSED_MEASURES = {
    CUSTOMER_DIMENSION: ("sales_amount", "first_order_date", "last_order_date"),
    PRODUCT_DIMENSION: ("sales_amount", "amounts"),
}


@temporary_scratch()
def run_exploration(warehouse: Warehouse, star: StarSchema, as_of: date) -> list[str]:
    """Overwrite the exploratory reports, KPIs and rankings, and return their table names."""
    star = AggregatedStarSchema(star, monthly=False)
    customers = star.customers
    products = star.products
    builders = {
        "kpi_report": partial(exploration.kpi_report, star),
        "revenue_by_category": partial(exploration.revenue_by_category, star),
        "revenue_by_customer": partial(exploration.revenue_by_customer, star),
        "items_share_by_country": partial(exploration.items_share_by_country, star),
        "top_and_bottom_products": partial(exploration.top_and_bottom_products, star),
        "top_customers": partial(exploration.top_customers, star),
        "least_active_customers": partial(exploration.least_active_customers, star),
        "order_date_range": partial(exploration.order_date_range, star.totals()),
        "dimension_members": partial(
            exploration.dimension_members, customers, products
        ),
        "product_hierarchy": partial(exploration.product_hierarchy, products),
        "products_by_category": partial(exploration.products_by_category, products),
        "customers_by_country_and_gender": partial(
            exploration.customers_by_country_and_gender, customers
        ),
        "youngest_and_oldest_customers": partial(
            exploration.youngest_and_oldest_customers, customers, as_of
        ),
    }
    warehouse.replace_all(builders)
    return list(builders)


@temporary_scratch()
def run_analytics(
    warehouse: Warehouse,
    star: StarSchema,
    as_of: date,
    mid_threshold: int = MID_THRESHOLD,
) -> list[str]:
    """Overwrite the trend and segment analyses, publish both BI reports, and return all names."""
    bi_reports = {
        reports.CUSTOMER_REPORT: partial(reports.customer_report, star, as_of),
        reports.PRODUCT_REPORT: partial(
            reports.product_report, star, as_of, mid_threshold
        ),
    }
    analyses = {
        "sales_by_year": trends.sales_by_year,
        "sales_by_month": trends.sales_by_month,
        "cumulative_sales_yearly": trends.cumulative_sales_yearly,
        "cumulative_sales_monthly": trends.cumulative_sales_monthly,
        "product_yearly_performance": trends.product_yearly_performance,
        "category_contribution": trends.category_contribution,
        "customer_segments": trends.customer_segments,
        "product_cost_bands": lambda agg_star: trends.product_cost_bands(
            agg_star.products
        ),
    }

    def write_analyses() -> None:
        agg_star = AggregatedStarSchema(star, monthly=True, measures=_ANALYSED_MEASURES)
        warehouse.replace_all(
            {name: partial(build, agg_star) for name, build in analyses.items()}
        )

    run_concurrently(
        warehouse.spark, [write_analyses, partial(warehouse.replace_all, bi_reports)]
    )
    for name in bi_reports:
        warehouse.publish(name)
    return [*bi_reports, *analyses]


def sort_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort a report for display. Apply on read, since stored tables do not preserve row order."""
    sort_columns = [
        F.desc(column[1:]) if column.startswith("-") else F.asc(column)
        for column in REPORT_SORT_KEYS.get(name, ())
    ]
    return report.orderBy(*sort_columns) if sort_columns else report
