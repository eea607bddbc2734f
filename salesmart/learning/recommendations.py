"""Product recommendations based on customer clustering.

Customers are clustered into groups with similar purchases (a mixture of multinomials). The full
catalogue is ranked per group, and each customer is recommended their group's top products that they
have not bought yet. The cost is linear in the number of purchases: there is no product-product or
customer-product cross join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import hint_hash_join, join_lookup
from salesmart.operators.ordering import add_row_numbers, get_top_n
from salesmart.plans.silver import filter_customer_purchases
from salesmart.runtime.scratch import materialize

# Interval at which group-specific favourites are interleaved with the overall bestsellers.
BESTSELLERS_PER_DISCOVERY = 3
# Ranks beyond this cutoff are only needed for customers who have bought about this many products.
TOP_PLACES = 250
# A product is popular if it accounts for over 1/N of all purchases, so fewer than N can qualify.
MOST_POPULAR_PRODUCTS = 200_000


def recommend_products(
    sales: DataFrame, year: int, *, count: int = 10, groups: int = 32, passes: int = 2
) -> DataFrame:
    """Recommend ``count`` products to each customer, based on purchases before ``year``.

    Args:
        sales: Cleansed order lines.
        year: The year to recommend for.
        count: Products per customer. Only customers who bought nearly the full catalogue get fewer.
        groups: The number of customer groups (clusters).
        passes: The number of iterations that reassign customers to their best-fitting group.
    """
    past_purchases = (
        filter_customer_purchases(sales)
        .filter(F.year("order_date") < year)
        .dropna(subset="product_number")
    )
    products, history = _index_products(
        past_purchases.select("customer_id", "product_number")
    )

    popularity = history.groupBy("product").count()
    by_buyers = F.desc("count")
    top_sellers = get_top_n(
        popularity, [by_buyers, "product"], groups - 1, "sales_rank"
    )
    bestsellers = materialize(top_sellers.drop("count"), "bestsellers")

    def materialize_groups(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
        members = materialize(assignments, "groups")
        return members, materialize(history.join(members, "customer_id"), "bought")

    members, purchases = materialize_groups(_initialize_groups(history, bestsellers))
    for _ in range(passes):
        members, purchases = materialize_groups(
            _reassign_groups(
                purchases, members, _count_buyers_by_group(purchases, groups), groups
            )
        )

    ranking = _rank_per_group(_count_buyers_by_group(purchases, groups), groups)
    diversified = _promote_group_favourites(ranking, bestsellers, head=groups + count)
    return _select_top_unpurchased(purchases, members, diversified, products, count)


def _index_products(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize an order-preserving integer product index and the distinct customer-product pairs.

    The history is shuffled on every pass, and integer keys are much smaller than strings.
    """
    product_numbers = purchases.select("product_number").distinct()
    products = add_row_numbers(product_numbers, ["product_number"], "product")
    pairs = join_lookup(
        purchases, hint_hash_join(products), "product_number", how="inner"
    )
    history = pairs.select("customer_id", "product").distinct()
    return products, materialize(history.sortWithinPartitions("customer_id"), "history")


def _initialize_groups(history: DataFrame, bestsellers: DataFrame) -> DataFrame:
    """Group customers by the least popular bestseller they bought, using group 0 if there is none."""
    return (
        history.join(bestsellers, "product", "left")
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max("sales_rank"), F.lit(0)).alias("taste"),
            F.count("*").alias("owned"),
        )
    )


def _count_buyers_by_group(purchases: DataFrame, groups: int) -> DataFrame:
    """Count each product's buyers per group, with the mean across groups as a prior."""
    buyer_counts = F.array(
        *(F.expr(f"count_if(taste = {group})") for group in range(groups))
    )
    prior = F.count("*") / groups
    return purchases.groupBy("product").agg(
        buyer_counts.alias("buyers"), prior.alias("prior")
    )


def _reassign_groups(
    purchases: DataFrame, members: DataFrame, demand: DataFrame, groups: int
) -> DataFrame:
    """Reassign each customer to the group that maximises the likelihood of their purchases.

    A customer's own purchases are excluded from their group's counts (leave-one-out); otherwise no
    assignment would change. Popular products are broadcast so that their purchases can be partially
    aggregated per customer before the shuffle.
    """
    volumes = dict(members.groupBy("taste").sum("owned").collect())
    prior_volume = max(sum(volumes.values()), 1) / groups
    group_volume = F.lit(
        [volumes.get(group, 0) + prior_volume for group in range(groups)]
    )

    weights = F.transform(
        "buyers", lambda buyers: _fixed_point_log(buyers + F.col("prior"))
    )
    leave_one_out_weight = _fixed_point_log(
        F.get("buyers", "taste") - 1 + F.col("prior")
    )
    demand = materialize(demand.withColumn("weights", weights), "demand")
    is_popular = F.col("prior") > prior_volume / MOST_POPULAR_PRODUCTS
    weight_sums = (
        purchases.join(F.broadcast(demand.filter(is_popular)), "product")
        .union(purchases.join(demand.filter(~is_popular), "product"))
        .groupBy("customer_id", "taste", "owned")
        .agg(
            F.array(
                *(F.expr(f"sum(weights[{group}])") for group in range(groups))
            ).alias("sums"),
            F.sum(leave_one_out_weight).alias("own_sum"),
        )
    )

    def log_likelihood(total: Column, group: Column) -> Column:
        weight_sum = F.when(group == F.col("taste"), F.col("own_sum")).otherwise(total)
        return weight_sum - F.col("owned") * _fixed_point_log(group_volume[group])

    best_group = (
        F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1
    )
    scored = weight_sums.withColumn("likelihoods", F.transform("sums", log_likelihood))
    return scored.select("customer_id", best_group.alias("taste"), "owned")


def _fixed_point_log(value: Column) -> Column:
    """Return the log in fixed point (scaled by 1e6), so that sums do not depend on row order."""
    return (F.log(value) * 1_000_000).cast("long")


def _rank_per_group(demand: DataFrame, groups: int) -> DataFrame:
    """Rank all products within each group by smoothed buyer count, as a 1-based ``place``."""
    buyer_counts = demand.select(
        "product", "prior", F.posexplode("buyers").alias("taste", "own")
    )
    scored = buyer_counts.withColumn("score", F.col("own") + F.col("prior")).drop(
        "own", "prior"
    )
    # All groups have the same number of products, so ranks can be derived from a global row number.
    numbered = add_row_numbers(
        scored, ["taste", F.desc("score"), "product"], "position"
    )
    num_products = numbered.count() // groups
    rank = F.col("position") - F.col("taste").cast("long") * num_products
    return numbered.select("product", "taste", rank.alias("place"))


def _promote_group_favourites(
    ranking: DataFrame, bestsellers: DataFrame, head: int
) -> DataFrame:
    """Interleave group-specific favourites with the bestsellers in the top ``head`` ranks.

    Otherwise a few bestsellers would dominate and all customers would get the same recommendations.
    """
    is_group_favourite = F.isnull("sales_rank")
    row_num = F.row_number().over(
        Window.partitionBy("taste", is_group_favourite).orderBy("place")
    )
    max_rank = F.when(is_group_favourite, row_num * BESTSELLERS_PER_DISCOVERY)
    rerank_window = Window.partitionBy("taste").orderBy("due", "place")
    reranked = (
        ranking.filter(F.col("place") <= head)
        .join(bestsellers, "product", "left")
        .withColumn("due", F.least("place", max_rank))
        .select("product", "taste", F.row_number().over(rerank_window).alias("place"))
    )
    return ranking.filter(F.col("place") > head).unionByName(reranked)


def _select_top_unpurchased(
    purchases: DataFrame,
    members: DataFrame,
    ranking: DataFrame,
    products: DataFrame,
    count: int,
) -> DataFrame:
    """Select the ``count`` top-ranked products that each customer has not purchased.

    These lie within the top ``owned + count`` ranks, which form alternating unpurchased and
    purchased ranges (gaps and islands). The first ``count`` gaps are always enough, so at most
    ``2 * count`` boundaries are collected, even for a customer who bought most of the catalogue.
    """
    is_top = F.col("place") <= TOP_PLACES
    max_rank = F.col("owned") + count
    top_ranking = materialize(
        ranking.filter(is_top).join(products, "product"), "top_places"
    )
    tail_ranking = ranking.filter(~is_top)
    purchased_ranks = (
        join_lookup(
            purchases,
            top_ranking.drop("product_number"),
            "product",
            "taste",
            how="inner",
        )
        .union(
            join_lookup(
                purchases.filter(max_rank > TOP_PLACES),
                tail_ranking,
                "product",
                "taste",
                how="inner",
            )
        )
        .filter(F.col("place") <= max_rank)
    )
    customer_keys = ["customer_id", "taste"]
    # Adjacent purchased ranks emit the same boundary twice. It is inside an island, so it is dropped.
    boundary = F.explode(F.array("place", F.col("place") + 1)).alias("border")
    row_num = F.row_number().over(Window.partitionBy(*customer_keys).orderBy("border"))
    boundaries = (
        purchased_ranks.select(*customer_keys, boundary)
        .unionByName(members.select(*customer_keys, F.lit(1).alias("border")))
        .groupBy(*customer_keys, "border")
        .count()
        .filter(F.col("count") == 1)
        .withColumn("nth", row_num)
        .filter(F.col("nth") <= 2 * count)
        .groupBy(*customer_keys)
        .agg(F.sort_array(F.collect_list("border")).alias("borders"))
    )

    def expand_gap(start: Column, index: Column) -> Column:
        end = F.least(F.get("borders", index + 1), start + count) - 1
        return F.when(index % 2 == 0, F.sequence(start, end)).otherwise(F.array())

    unpurchased_ranks = F.slice(F.flatten(F.transform("borders", expand_gap)), 1, count)
    selected_ranks = boundaries.select(
        *customer_keys, F.posexplode(unpurchased_ranks).alias("index", "place")
    )
    selected_ranks = materialize(selected_ranks, "best_places")
    tail_matches = materialize(selected_ranks.filter(~is_top), "far_places").join(
        tail_ranking, ["taste", "place"]
    )
    return (
        join_lookup(selected_ranks, top_ranking, "taste", "place", how="inner")
        .unionByName(tail_matches.join(products, "product"))
        .select("customer_id", (F.col("index") + 1).alias("rank_no"), "product_number")
    )
