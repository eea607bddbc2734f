"""Market basket analysis: which subcategories are bought together."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import divide_truncated
from salesmart.operators.joins import hint_hash_join, join_lookup
from salesmart.operators.rows import union_all
from salesmart.operators.versions import filter_current_versions
from salesmart.runtime.scratch import materialize

MOST_CATEGORIES_AS_BITS = 1024


def build_category_baskets(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return each distinct basket as sorted category ids (``items``) with its ``orders`` count.

    Basket size is bounded by the number of categories, regardless of order size. Unless there are
    too many categories, baskets are aggregated as bitmasks, which avoids sorting the order lines.
    """
    current = filter_current_versions(product_versions, "prd_end_dt").withColumnRenamed(
        "prd_key", "sls_prd_key"
    )
    categories = materialize(
        current["sls_prd_key", "cat_id"].dropna().distinct(), "categories"
    )
    lines = sales.filter(F.col("sls_ord_num") != "").select(
        "sls_ord_num", "sls_prd_key"
    )
    category_rows = (
        categories.select("cat_id").distinct().take(MOST_CATEGORIES_AS_BITS + 1)
    )
    if 0 < len(category_rows) <= MOST_CATEGORIES_AS_BITS:
        return _build_baskets_with_bitmasks(
            lines, categories, sorted(row.cat_id for row in category_rows)
        )
    return (
        lines.join(categories, "sls_prd_key")
        .groupBy("sls_ord_num")
        .agg(F.sort_array(F.collect_set("cat_id")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("orders"))
    )


def find_frequent_category_sets(
    sales: DataFrame,
    product_versions: DataFrame,
    *,
    min_orders: int = 10,
    min_support: float = 0.002,
) -> DataFrame:
    """Find frequent itemsets of category ids, with no limit on itemset size.

    An itemset must appear in at least ``min_orders`` baskets and meet ``min_support``.
    """
    baskets = materialize(build_category_baskets(sales, product_versions), "baskets")
    total_orders = baskets.agg(F.sum("orders")).first()[0] or 0
    threshold = max(min_orders, math.ceil(Fraction(str(min_support)) * total_orders))
    return _mine_frequent_itemsets(baskets, threshold).select(
        F.array_join("items", ",").alias("category_ids"),
        F.size("items").alias("set_size"),
        "order_count",
        F.try_divide("order_count", F.lit(total_orders)).alias("support"),
    )


def _build_baskets_with_bitmasks(
    lines: DataFrame, categories: DataFrame, category_ids: list[str]
) -> DataFrame:
    mask_columns = [
        f"word_{word_index}" for word_index in range(math.ceil(len(category_ids) / 64))
    ]
    mask_aggs = (
        F.expr(
            f"bit_or(if(place div 64 = {word_index}, shiftleft(1L, int(place % 64)), 0L)) AS {column}"
        )
        for word_index, column in enumerate(mask_columns)
    )
    bit_position = F.array_position(F.lit(category_ids), F.col("cat_id")) - 1
    product_masks = (
        categories.withColumn("place", bit_position)
        .groupBy("sls_prd_key")
        .agg(*mask_aggs)
    )

    def is_bit_set(_: Column, index: Column) -> Column:
        return (
            F.getbit(
                F.get(F.array(*mask_columns), divide_truncated(index, 64).cast("int")),
                index % 64,
            )
            == 1
        )

    return (
        join_lookup(lines, hint_hash_join(product_masks), "sls_prd_key", how="inner")
        .groupBy("sls_ord_num")
        .agg(*(F.bit_or(column).alias(column) for column in mask_columns))
        .groupBy(*mask_columns)
        .agg(F.count("*").alias("orders"))
        .select(F.filter(F.lit(category_ids), is_bit_set).alias("items"), "orders")
    )


def _mine_frequent_itemsets(baskets: DataFrame, threshold: int) -> DataFrame:
    """Mine itemsets Apriori-style, extending only frequent ones with later items in their basket.

    Identical baskets are processed once, and each task holds counts for only one itemset size.
    """
    # Repartition first: the stored baskets are tiny compared with the exploded candidates.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = baskets.repartition(num_partitions, "items")
    item_columns = []
    results = []
    while True:
        item_columns.append(f"item_{len(item_columns)}")
        candidates = candidates.select(
            "*", F.posexplode("items").alias("place", item_columns[-1])
        )
        counts = candidates.groupBy(*item_columns).agg(
            F.sum("orders").alias("order_count")
        )
        frequent = materialize(
            counts.filter(F.col("order_count") >= threshold), "frequent_sets"
        )
        results.append(
            frequent.select(F.array(*item_columns).alias("items"), "order_count")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.count() <= len(item_columns):
            return union_all(results)
        remaining_items = F.slice("items", F.col("place") + 2, F.size("items")).alias(
            "items"
        )
        candidates = candidates.join(frequent, item_columns).select(
            *item_columns, "orders", remaining_items
        )
