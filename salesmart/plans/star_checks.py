"""Data quality checks for the star schema, and reconciliation against upstream layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import coalesce_unknown
from salesmart.operators.checks import find_duplicate_values
from salesmart.operators.joins import ForeignKey, flag_missing_references
from salesmart.operators.ordering import get_top_n
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.operators.versions import filter_current_versions
from salesmart.plans.silver import clean_sales
from salesmart.plans.star import StarSchema
from salesmart.sources.feeds import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, Layer


def source_conflicts(silver: Layer) -> DataFrame:
    """Count each combination of CRM and ERP gender, and show the resolved value.

    Both sides are pre-aggregated by customer number and gender, leaving at most three rows per
    customer number on each side. Multiplying the counts then avoids a large join fan-out.
    """
    crm = (
        silver(CUSTOMERS)
        .groupBy("cst_key", "cst_gndr")
        .agg(F.count("*").alias("crm_rows"))
    )
    erp = silver(DEMOGRAPHICS).groupBy("cid", "gen").agg(F.count("*").alias("erp_rows"))
    gender = coalesce_unknown(F.col("cst_gndr"), F.col("gen")).alias("gender")
    return (
        crm.join(erp, F.col("cst_key") == F.col("cid"), "left")
        .groupBy("cst_gndr", "gen", gender)
        .agg(
            F.sum(F.col("crm_rows") * F.coalesce("erp_rows", F.lit(1))).alias(
                "pair_count"
            )
        )
    )


def current_products(silver: Layer) -> DataFrame:
    """Return the current product versions, from which the dimension is built."""
    return filter_current_versions(silver(PRODUCTS), "prd_end_dt").select(
        *PRODUCTS.clean_schema.names
    )


def find_null_fact_keys(fact: DataFrame) -> DataFrame:
    """Find fact rows with a null customer or product key."""
    return fact.filter(_has_null_key())


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Find fact rows whose customer or product key is null or not in its dimension."""
    flagged_df = flag_missing_references(
        star.fact,
        missing_customer=ForeignKey("customer_key", star.customers, "customer_key"),
        missing_product=ForeignKey("product_key", star.products, "product_key"),
    )
    return flagged_df.filter(F.col("missing_customer") | F.col("missing_product"))


def duplicate_keys(star: StarSchema) -> DataFrame:
    """Find duplicate keys, including natural keys that fan out fact rows."""
    dimensions_by_key = {
        "customer_key": star.customers,
        "customer_id": star.customers,
        "product_key": star.products,
        "product_number": star.products,
    }
    dimension_duplicates = [
        find_duplicate_values(df, key, "cnt") for key, df in dimensions_by_key.items()
    ]
    order_duplicates = star.totals(key_value=F.col("order_number")).filter(
        F.col("fact_rows") > 1
    )
    order_duplicates = order_duplicates.select(
        "key_value", F.col("fact_rows").alias("cnt")
    )
    return union_all(
        [
            *dimension_duplicates,
            prepend_labels(order_duplicates, check_name="order_number"),
        ]
    )


def find_double_counted_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the excess revenue that each duplicate natural key adds to the fact.

    Each key is evaluated as if it were the only duplicate, so a data steward can prioritize fixes.
    """

    def compute_excess_sales(
        members: DataFrame, natural_key: str, sales_key: str
    ) -> DataFrame:
        duplicates_df = members.groupBy(natural_key).count().filter(F.col("count") > 1)
        sales_by_key = sales.groupBy(F.col(sales_key).alias(natural_key)).agg(
            F.count("*").alias("sales_lines"), F.sum("sls_sales").alias("revenue")
        )
        excess_df = sales_by_key.join(duplicates_df, natural_key).select(
            F.col(natural_key).cast("string").alias("key_value"),
            F.col("count").alias("dimension_rows"),
            "sales_lines",
            ((F.col("count") - 1) * F.coalesce("revenue", F.lit(0))).alias(
                "excess_sales"
            ),
        )
        return prepend_labels(excess_df, check_name=natural_key)

    customer_excess = compute_excess_sales(customers, "customer_id", "sls_cust_id")
    return customer_excess.unionByName(
        compute_excess_sales(products, "product_number", "sls_prd_key")
    )


def sample_rows(star: StarSchema, count: int = 25) -> DataFrame:
    """Preview each table's first rows, sorted by all columns and unpivoted to one row per cell."""

    def unpivot_sample(name: str, df: DataFrame) -> DataFrame:
        sample_df = get_top_n(df, df.columns, count, "row_no")
        string_df = sample_df.select(
            "row_no", *(F.col(column).cast("string") for column in df.columns)
        )
        return prepend_labels(
            string_df.unpivot("row_no", None, "column_name", "cell"), object_name=name
        )

    return union_all(unpivot_sample(name, df) for name, df in star.by_name().items())


def reconcile_layers(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare line counts and revenue per order year across bronze, silver and gold.

    Repairs explain differences between raw and silver sales; duplicate natural keys explain those
    between silver and the fact. ``unmatched_sales`` is revenue with a null customer or product key,
    which reports show without a name.
    """
    lines = clean_sales(raw_sales.withColumn("raw_sales", F.col("sls_sales")))
    source_totals = lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count("*").alias("source_lines"),
        F.sum("raw_sales").alias("raw_sales"),
        F.count_if(~F.equal_null("raw_sales", "sls_sales")).alias("repaired_lines"),
        F.sum("sls_sales").alias("silver_sales"),
    )
    fact_totals = fact.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("fact_rows"),
        F.sum("sales_amount").alias("fact_sales"),
        F.sum(F.when(_has_null_key(), F.col("sales_amount"))).alias("unmatched_sales"),
    )
    combined_df = union_all([source_totals, fact_totals])
    agg_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined_df.columns[1:]
    )
    return combined_df.groupBy("order_year").agg(*agg_exprs)


def _has_null_key() -> Column:
    return F.isnull("customer_key") | F.isnull("product_key")
