"""Exploratory reports: dimension members, KPIs and rankings.

Undated and unmatched sales are included. Sales are always aggregated by key before being joined to
a dimension, so these joins have one row per key and no hot customer or product key can skew them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import complete_months, complete_years
from salesmart.functions.text import full_name
from salesmart.operators.checks import matching_condition_names, value_counts
from salesmart.operators.ordering import get_top_n
from salesmart.operators.rows import grand_total, prepend_labels, union_all
from salesmart.plans.star import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, StarSchema


def dimension_members(customers: DataFrame, products: DataFrame) -> DataFrame:
    """List the distinct countries and product categories."""
    return union_all(
        prepend_labels(
            df.select(F.col(name).alias("member_name")).distinct(), attribute_name=name
        )
        for name, df in (("country", customers), ("category", products))
    )


def product_hierarchy(products: DataFrame) -> DataFrame:
    """List the distinct category, subcategory and name combinations of current products."""
    return products.select("category", "subcategory", "product_name").distinct()


def order_date_range(totals: DataFrame) -> DataFrame:
    """Return the first and last order dates and the complete years and months between them."""
    first = F.min("first_order_date")
    last = F.max("last_order_date")
    return totals.agg(
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        complete_years(first, last).alias("years_of_sales"),
        complete_months(first, last).alias("months_of_sales"),
    )


def youngest_and_oldest_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Return all customers with the latest or earliest birth date, along with their age."""
    birth_date = F.col("birth_date")
    date_range = customers.agg(
        F.struct(F.max(birth_date).alias("latest"), F.min(birth_date).alias("earliest"))
    )
    conditions = {
        "youngest": birth_date == F.col("span.latest"),
        "oldest": birth_date == F.col("span.earliest"),
    }
    return (
        customers.withColumn("span", date_range.scalar())
        .select(
            F.explode(matching_condition_names(conditions)).alias("extreme"),
            "customer_key",
            "first_name",
            "last_name",
            "birth_date",
            complete_years(birth_date, F.lit(as_of)).alias("age"),
        )
        .dropna(subset="extreme")
    )


def kpi_report(star: StarSchema) -> DataFrame:
    """Return the seven KPIs, one per row. "Orders" here means order lines."""

    def aggregate_measures(df: DataFrame, **measures: Column) -> DataFrame:
        totals = df.agg(
            *(value.cast("double").alias(name) for name, value in measures.items())
        )
        return totals.unpivot([], None, "measure_name", "measure_value")

    sales = aggregate_measures(
        star.totals(CUSTOMER_DIMENSION),
        Total_sales=F.sum("sales_amount"),
        Number_of_customers_in_sales=F.count("customer_key"),
        Total_items=F.sum("quantity"),
        Average_price=F.try_divide(F.sum("price"), F.sum("prices")),
        Number_of_orders=F.zeroifnull(F.sum("order_lines")),
    )
    products = aggregate_measures(star.products, Number_of_products=F.count("*"))
    customers = aggregate_measures(star.customers, Number_of_customers=F.count("*"))
    return union_all([sales, products, customers])


def core_measures(star: StarSchema) -> DataFrame:
    """Return the core measures in one row, with sums and counts as exact integers."""
    return star.totals().select(
        F.col("sales_amount").alias("total_sales"),
        F.col("quantity").alias("total_items"),
        F.try_divide("price", "prices").alias("average_price"),
        F.col("order_lines").alias("no_orders"),
        star.products.agg(F.count("*")).scalar().alias("no_products"),
        star.customers.agg(F.count("*")).scalar().alias("no_customers"),
    )


def customers_by_country_and_gender(customers: DataFrame) -> DataFrame:
    """Count the customers per country and, separately, per gender."""
    counts = value_counts(customers, ["country", "gender"])
    return counts.toDF("attribute_name", "member_name", "number_of_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Return the count and average cost of current products per category."""
    return products.groupBy("category").agg(
        F.count("*").alias("number_of_products"),
        F.avg("cost").alias("average_cost_by_category"),
    )


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Return revenue per category, null if it has no sales. Unknown products are excluded."""
    return (
        star.products.join(revenue_per_product(star), "product_key", "left")
        .groupBy("category")
        .agg(F.sum("total_sales").alias("revenue_by_category"))
    )


def revenue_by_customer(star: StarSchema) -> DataFrame:
    """Return revenue for each customer with orders. Unknown customers share one row."""
    revenue = F.col("sales_amount").alias("revenue_by_customer")
    return _customer_totals_with_names(star).select(
        "customer_key", "full_name", revenue
    )


def items_share_by_country(star: StarSchema) -> DataFrame:
    """Return units sold per customer country and each country's percentage of the total."""
    countries = (
        star.totals(CUSTOMER_DIMENSION)
        .join(star.customers, "customer_key", "left")
        .groupBy("country")
        .agg(F.sum("quantity").alias("items_per_country"))
    )
    total_items = grand_total(countries, "items_per_country")
    share = F.try_divide(F.col("items_per_country") * 100.0, total_items)
    return countries.withColumn("percentage_of_distribution", share)


def top_and_bottom_products(star: StarSchema, count: int = 5) -> DataFrame:
    """Rank the top and bottom product names by revenue. Unsold products are excluded."""
    revenue_by_name = (
        revenue_per_product(star)
        .join(star.products, "product_key", "left")
        .groupBy("product_name")
        .agg(F.sum("total_sales").alias("revenue_by_product"))
    )

    def rank_products(label: str, sort_order: Column) -> DataFrame:
        ranked = get_top_n(
            revenue_by_name, [sort_order, "product_name"], count, "rank_products"
        )
        return prepend_labels(
            ranked.select("rank_products", *revenue_by_name.columns), ranking=label
        )

    revenue = F.col("revenue_by_product")
    return rank_products("top", revenue.desc()).unionByName(
        rank_products("bottom", revenue.asc())
    )


def top_customers(star: StarSchema, count: int = 10) -> DataFrame:
    """Rank the customers with the highest revenue."""
    sort_order = [F.desc("revenue_by_customer"), "customer_key"]
    return get_top_n(revenue_by_customer(star), sort_order, count, "rank_customers")


def least_active_customers(star: StarSchema, count: int = 3) -> DataFrame:
    """Rank the customers with the fewest order lines, excluding those with none."""
    activity = _customer_totals_with_names(star).select(
        "customer_key", "order_lines", "full_name"
    )
    ranked = get_top_n(
        activity, ["order_lines", "customer_key"], count, "rank_customers"
    )
    return ranked.drop("order_lines")


def revenue_per_product(star: StarSchema) -> DataFrame:
    """Return ``total_sales`` per product key."""
    revenue = F.col("sales_amount").alias("total_sales")
    return star.totals(PRODUCT_DIMENSION).select("product_key", revenue)


def _customer_totals_with_names(star: StarSchema) -> DataFrame:
    names = star.customers.select("customer_key", full_name().alias("full_name"))
    return star.totals(CUSTOMER_DIMENSION).join(names, "customer_key", "left")
