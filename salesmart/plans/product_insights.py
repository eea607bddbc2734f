"""Product performance: margins at historical cost and revenue concentration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import rank_with_running_total
from salesmart.operators.rows import grand_total
from salesmart.operators.versions import join_as_of
from salesmart.plans.exploration import revenue_per_product
from salesmart.plans.star import StarSchema


def margin_at_order_date(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each product's yearly margin, using the cost in effect on each line's order date.

    The star schema cannot provide this, as it only holds current versions. Lines without a valid
    version, cost, quantity or amount are counted but excluded from both revenue and cost.
    """
    has_measures = F.isnotnull("sls_quantity") & F.isnotnull("sls_sales")
    daily_sales = (
        sales.dropna(subset="sls_order_dt")
        .groupBy(
            F.col("sls_prd_key").alias("product_number"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_measures).alias("measured_lines"),
            F.sum(F.when(has_measures, F.col("sls_sales"))).alias("amount"),
            F.sum(F.when(has_measures, F.col("sls_quantity"))).alias("units"),
        )
    )

    def sum_if_cost_known(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.isnotnull("cost"), value)), F.lit(0))

    return (
        join_as_of(
            daily_sales, _cost_changes(versions), "product_number", "day", "cost"
        )
        .groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if_cost_known(F.col("measured_lines")).alias("costed_lines"),
            sum_if_cost_known(F.col("amount")).alias("revenue"),
            sum_if_cost_known(F.col("units") * F.col("cost")).alias("total_cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
    )


def revenue_concentration(star: StarSchema) -> DataFrame:
    """Rank all products with positive revenue and compute their cumulative revenue share."""
    products_with_revenue = (
        star.products.select("product_key", "product_name")
        .join(revenue_per_product(star), "product_key")
        .filter(F.col("total_sales") > 0)
    )
    sort_order = [F.desc("total_sales"), "product_key"]
    ranked = rank_with_running_total(
        products_with_revenue,
        sort_order,
        "total_sales",
        rank="revenue_rank",
        total="running_sales",
    )
    share = F.col("running_sales") / grand_total(ranked, "total_sales")
    return ranked.withColumn("running_share", share)


def _cost_changes(versions: DataFrame) -> DataFrame:
    """Return the effective cost for each product number and version start date.

    A version is valid until the next one starts, so the most recently started one always applies,
    even if two categories share a product number. Ties are broken by highest id, then highest cost.
    """
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    return (
        versions.filter(F.isnotnull("prd_key") & (start <= F.coalesce(end, start)))
        .groupBy(F.col("prd_key").alias("product_number"), start.alias("day"))
        .agg(F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].alias("cost"))
    )
