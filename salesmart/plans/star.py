"""The gold star schema: a customer dimension, a product dimension and the sales fact.

The sources do not enforce unique keys and the model does not deduplicate them: a duplicate natural
key produces multiple dimension rows and fans out its sales. The gold quality checks report this.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import coalesce_unknown
from salesmart.operators.joins import skew_safe_left_join, join_lookup
from salesmart.operators.key_maps import left_join_key_map
from salesmart.operators.ordering import add_row_numbers
from salesmart.operators.versions import filter_current_versions
from salesmart.plans.totals import line_totals, roll_up
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.runtime.storage import fits_broadcast
from salesmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)


@dataclass(frozen=True)
class Dimension:
    """The table name and key definitions of a dimension.

    Attributes:
        table: The name under which it is stored and published.
        key: The surrogate key, which numbers the rows from 1 and is valid within one build.
        natural_key: The join key that order lines use to reference it.
        order: The sort columns for assigning surrogate keys, ascending with nulls first.
    """

    table: str
    key: str
    natural_key: str
    order: tuple[str, ...]


CUSTOMER_DIMENSION = Dimension(
    table="gold_dim_customers",
    key="customer_key",
    natural_key="customer_id",
    order=(
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "marital_status",
        "gender",
        "birth_date",
        "create_date",
    ),
)

PRODUCT_DIMENSION = Dimension(
    table="gold_dim_products",
    key="product_key",
    natural_key="product_number",
    order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
)

DIMENSIONS = (PRODUCT_DIMENSION, CUSTOMER_DIMENSION)

FACT_TABLE = "gold_fact_sales"
FACT_SCHEMA = (
    "order_number string, product_key long, customer_key long, order_date date, "
    "shipping_date date, due_date date, sales_amount long, quantity int, price long"
)
FACT_COLUMNS = tuple(column.split()[0] for column in FACT_SCHEMA.split(", "))

Grouping = Mapping[str, Column]


class StarSchema:
    """The dimension and fact tables of one build, with consistent surrogate keys."""

    def __init__(
        self, customers: DataFrame, products: DataFrame, fact: DataFrame
    ) -> None:
        self.customers = customers
        self.products = products
        self.fact = fact

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their published names."""
        return {
            CUSTOMER_DIMENSION.table: self.customers,
            PRODUCT_DIMENSION.table: self.products,
            FACT_TABLE: self.fact,
        }

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of the given dimension."""
        return self.customers if dimension == CUSTOMER_DIMENSION else self.products

    def totals(
        self,
        dimension: Dimension | None = None,
        *,
        dated: bool = False,
        **group_exprs: Column,
    ) -> DataFrame:
        """Aggregate the fact by the key of ``dimension``, if given, and the named expressions.

        ``plans.totals`` lists the measures. Unmatched sales are grouped under the null key. With
        ``dated``, lines without an order date are excluded.
        """
        return self._totals(
            dimension, F.isnotnull("order_date") if dated else F.lit(True), group_exprs
        )

    def fact_with(self, *attributes: str, unread: Sequence[str] = ()) -> DataFrame:
        """Return the fact joined to the dimension ``attributes``, without the ``unread`` keys."""
        df = self.fact
        for dimension in DIMENSIONS:
            lookup_df = _select_existing_columns(
                self.members(dimension), dimension.key, *attributes
            )
            df = join_lookup(df, lookup_df, dimension.key)
        return df.drop(*unread)

    def _totals(
        self, dimension: Dimension | None, condition: Column, group_exprs: Grouping
    ) -> DataFrame:
        keys = [dimension.key] if dimension else []
        return roll_up(
            line_totals(self.fact.filter(condition), F.lit(1)), *keys, **group_exprs
        )


class VirtualStarSchema(StarSchema):
    """A star schema whose fact is derived from the cleansed order lines rather than stored.

    Totals never build the fact. Lines are pre-aggregated by natural key before the dimension join,
    and a dimension outside the grouping only weights the lines by its duplicate key counts.
    """

    def __init__(
        self, customers: DataFrame, products: DataFrame, sales: DataFrame
    ) -> None:
        self.customers = customers
        self.products = products
        self._sales = sales
        self.repeats: dict[Dimension, DataFrame] = {}

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact."""
        return self.fact_with()

    def fact_with(self, *attributes: str, unread: Sequence[str] = ()) -> DataFrame:
        """Return the fact with the dimension ``attributes``, joining each dimension only once."""
        customers = self.customers.drop(*unread)
        products = self.products.drop(*unread)
        return build_fact_sales(self._sales, customers, products, attributes)

    def _totals(
        self, dimension: Dimension | None, condition: Column, group_exprs: Grouping
    ) -> DataFrame:
        lines = self.weighted_lines(apart_from=dimension).filter(condition)
        if dimension is None:
            return roll_up(lines, **group_exprs)
        keyed_df = self.with_key(
            roll_up(lines, dimension.natural_key, **group_exprs), dimension
        )
        return roll_up(keyed_df, dimension.key, *group_exprs)

    def weighted_lines(self, apart_from: Dimension | None = None) -> DataFrame:
        """Return per-line totals, weighted by the join fan-out from duplicate natural keys."""
        lines = to_order_lines(self._sales)
        weight = F.lit(1)
        for dimension in DIMENSIONS:
            if dimension != apart_from:
                if dimension not in self.repeats:
                    self.repeats[dimension] = find_duplicate_natural_keys(
                        self.members(dimension), dimension
                    )
                count_col = f"copies_by_{dimension.natural_key}"
                duplicates_df = self.repeats[dimension].withColumnRenamed(
                    "copies", count_col
                )
                lines = join_lookup(lines, duplicates_df, dimension.natural_key)
                weight *= F.coalesce(count_col, F.lit(1))
        return line_totals(lines, weight)

    def with_key(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Left join surrogate keys on the natural key: one row per match, or a null key if none."""
        keys = self.members(dimension).select(dimension.natural_key, dimension.key)
        return skew_safe_left_join(df, keys, dimension.natural_key)


class AggregatedStarSchema(StarSchema):
    """A star schema with materialized customer and product totals that reports can share.

    With ``monthly``, totals are stored per order month and can be grouped by any expression of
    ``order_date`` that is constant within a month. Otherwise no grouping expression is supported.
    With ``measures``, only those listed for a dimension are computed, shuffled and stored.
    """

    def __init__(
        self,
        star: StarSchema,
        *,
        monthly: bool,
        measures: Mapping[Dimension, Sequence[str]] | None = None,
    ) -> None:
        self.customers = star.customers
        self.products = star.products
        self._star = star
        group_exprs = {"order_date": F.trunc("order_date", "month")} if monthly else {}

        def materialize_totals(dimension: Dimension) -> DataFrame:
            totals = star.totals(dimension, **group_exprs)
            if measures:
                totals = totals.select(
                    dimension.key, *group_exprs, *measures[dimension]
                )
            return materialize(totals, "totals")

        tasks = [partial(materialize_totals, dimension) for dimension in DIMENSIONS]
        self._stored = dict(
            zip(DIMENSIONS, run_concurrently(star.customers.sparkSession, tasks))
        )

    @property
    def fact(self) -> DataFrame:
        """The sales fact."""
        return self._star.fact

    def _totals(
        self, dimension: Dimension | None, condition: Column, group_exprs: Grouping
    ) -> DataFrame:
        keys = [dimension.key] if dimension else []
        return roll_up(
            self._stored[dimension or PRODUCT_DIMENSION].filter(condition),
            *keys,
            **group_exprs,
        )


def build_customer_members(silver: Layer) -> DataFrame:
    """Join CRM customers to ERP attributes, producing dimension rows without surrogate keys."""
    demographics = silver(DEMOGRAPHICS).select(
        F.col("cid").alias("cst_key"), "bdate", "gen"
    )
    locations = silver(LOCATIONS).select(F.col("cid").alias("cst_key"), "cntry")
    return skew_safe_left_join(
        skew_safe_left_join(silver(CUSTOMERS), demographics, "cst_key"),
        locations,
        "cst_key",
    ).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        coalesce_unknown(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_product_members(silver: Layer) -> DataFrame:
    """Join current products to categories, producing dimension rows without surrogate keys."""
    categories = silver(CATEGORIES).select(
        F.col("id").alias("cat_id"), "cat", "subcat", "maintenance"
    )
    return skew_safe_left_join(
        filter_current_versions(silver(PRODUCTS), "prd_end_dt"), categories, "cat_id"
    ).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def add_surrogate_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the dimension's surrogate key as the first column."""
    sort_columns = [column for column in dimension.order if column in members.columns]
    return add_row_numbers(members, sort_columns, dimension.key).select(
        dimension.key, *members.columns
    )


def dim_customers(silver: Layer) -> DataFrame:
    """Build the customer dimension."""
    return add_surrogate_keys(build_customer_members(silver), CUSTOMER_DIMENSION)


def dim_products(silver: Layer) -> DataFrame:
    """Build the product dimension."""
    return add_surrogate_keys(build_product_members(silver), PRODUCT_DIMENSION)


def to_order_lines(sales: DataFrame) -> DataFrame:
    """Rename cleansed sales columns to match the fact, keeping the natural keys."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *(name for name in sales.columns if name not in SALES.silver_schema.names),
    )


def build_fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Replace natural keys in cleansed order lines with surrogate keys, and add any ``attributes``.

    Unmatched lines are kept with a null key. The product is always the current version, regardless
    of order date. ``sales`` may be a streaming DataFrame. A dimension passed without its surrogate
    key still fans out the lines, but adds no key column.
    """
    lines = to_order_lines(sales)
    for dimension, members in (
        (PRODUCT_DIMENSION, products),
        (CUSTOMER_DIMENSION, customers),
    ):
        lookup_df = _select_existing_columns(
            members, dimension.natural_key, dimension.key, *attributes
        )
        if not fits_broadcast(lookup_df):
            # Spark only estimates a projection's size. Once materialized, it may fit a broadcast.
            lookup_df = materialize(lookup_df, "dimension_keys")
        if lookup_df.columns == [dimension.natural_key, dimension.key]:
            lines = left_join_key_map(lines, lookup_df, *lookup_df.columns)
        else:
            lines = skew_safe_left_join(lines, lookup_df, dimension.natural_key)
    return _select_existing_columns(lines, *FACT_COLUMNS, *attributes)


def find_duplicate_natural_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Materialize one row per duplicate natural key, with its row count in ``copies``.

    There are normally so few that order lines can be joined to them without a shuffle.
    """
    counts = members.groupBy(dimension.natural_key).agg(F.count("*").alias("copies"))
    return materialize(counts.filter(F.col("copies") > 1), "repeats")


def build_star_schema(
    spark: SparkSession, silver: Layer, columns: Sequence[str] | None = None
) -> VirtualStarSchema:
    """Compute both dimensions and define the fact over them.

    A single report can pass the dimension ``columns`` it reads, including keys. Other columns are
    then pruned where possible, without changing the totals or keys. A dimension with no requested
    columns is not assigned surrogate keys.
    """
    duplicates_by_dimension = {}

    def build_dimension(dimension: Dimension, members: DataFrame) -> DataFrame:
        sort_columns = dimension.order
        if columns is None:
            return add_surrogate_keys(members, dimension)
        if {dimension.key, *sort_columns}.isdisjoint(columns):
            duplicates_by_dimension[dimension] = find_duplicate_natural_keys(
                members, dimension
            )
            return members
        # Later sort columns only break ties between rows that are identical once they are pruned.
        last_index = max(
            map(sort_columns.index, {dimension.natural_key, *columns} & {*sort_columns})
        )
        return add_surrogate_keys(
            members.select(*sort_columns[: last_index + 1]), dimension
        )

    tasks = [
        lambda: build_dimension(CUSTOMER_DIMENSION, build_customer_members(silver)),
        lambda: build_dimension(PRODUCT_DIMENSION, build_product_members(silver)),
        lambda: silver(SALES),
    ]
    star = VirtualStarSchema(*run_concurrently(spark, tasks))
    star.repeats |= duplicates_by_dimension
    return star


def _select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, skipping any that do not exist."""
    return df.select(*(column for column in columns if column in df.columns))
