"""Sales totals by year, country and category with every subtotal, precomputed for dashboards."""

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup
from salesmart.operators.ordering import add_row_numbers
from salesmart.plans.star import StarSchema
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize

DASHBOARD_TABLE = "sales_dashboard_totals"

# Maps each cube attribute to the flag column that indicates whether a row is grouped by it.
_GROUPING_FLAG_COLUMNS = {
    "order_year": "by_year",
    "country": "by_country",
    "category": "by_category",
}


def dashboard_totals(star: StarSchema) -> DataFrame:
    """Compute revenue, units and exact distinct order and customer counts for every cube cell."""
    enriched = (
        star.fact_with("country", "category", unread=["product_key"])
        .withColumn("order_year", F.year("order_date"))
        .select(
            *_GROUPING_FLAG_COLUMNS,
            "order_number",
            "customer_key",
            "sales_amount",
            "quantity",
        )
    )
    lines = materialize(enriched, "lines")

    sums = [F.sum(name).alias(name) for name in ("sales_amount", "quantity")]
    cells, bitmasks = _encode_cell_ids(
        materialize(lines.groupBy(*_GROUPING_FLAG_COLUMNS).agg(*sums), "cells")
    )
    lines_with_cell_id = join_lookup(
        lines,
        cells.select(*_GROUPING_FLAG_COLUMNS, "cell"),
        *_GROUPING_FLAG_COLUMNS,
        match_nulls=True,
    )

    grouping_mask = sum(
        F.col(flag).cast("long") * bitmasks[name]
        for name, flag in _GROUPING_FLAG_COLUMNS.items()
    )
    cube = cells.cube(*_GROUPING_FLAG_COLUMNS).agg(
        *_grouping_flags(), *sums, F.max("cell").alias("cell")
    )
    cube = cube.withColumn("cell", F.col("cell").bitwiseAND(grouping_mask))
    for column, count_alias in (
        ("order_number", "orders"),
        ("customer_key", "customers"),
    ):
        cube = join_lookup(
            cube,
            _count_distinct_per_cell(lines_with_cell_id, column, count_alias, bitmasks),
            "cell",
        )
    return cube.select(
        *_GROUPING_FLAG_COLUMNS.values(),
        *_GROUPING_FLAG_COLUMNS,
        F.col("sales_amount").alias("total_sales"),
        F.col("quantity").alias("total_quantity"),
        F.zeroifnull("orders").alias("total_orders"),
        F.zeroifnull("customers").alias("total_customers"),
    )


def _encode_cell_ids(cells: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the finest-grain cells with a bit-packed ``cell`` id, and each attribute's bitmask.

    Values are encoded from 1, so clearing an attribute's bits gives the id of the subtotal over it.
    """

    def encode_attribute(name: str) -> tuple[DataFrame, int]:
        codes = add_row_numbers(cells.select(name).distinct(), [name], "code")
        return codes, codes.count().bit_length()

    encodings = run_concurrently(
        cells.sparkSession,
        [partial(encode_attribute, name) for name in _GROUPING_FLAG_COLUMNS],
    )
    if sum(bit_width for _, bit_width in encodings) > 63:
        raise ValueError("Countries and categories have many millions of values each")
    encoded = cells.withColumn("cell", F.lit(0))
    bitmasks = {}
    shift = 0
    for name, (codes, bit_width) in zip(_GROUPING_FLAG_COLUMNS, encodings, strict=True):
        encoded = join_lookup(encoded, codes, name, match_nulls=True)
        encoded = encoded.withColumn(
            "cell", F.col("cell") + F.shiftleft("code", shift)
        ).drop("code")
        bitmasks[name] = (2**bit_width - 1) << shift
        shift += bit_width
    return materialize(encoded, "coded_cells"), bitmasks


def _count_distinct_per_cell(
    lines: DataFrame, column: str, count: str, bitmasks: dict[str, int]
) -> DataFrame:
    """Count the distinct values of ``column`` in every ``cell`` of the cube.

    A plain cube would shuffle every order eight times. However, the set of finest-grain cells that
    an order's lines fall into determines every cell it counts in. Orders are therefore counted per
    cell set, and each set is expanded to its subtotals within the row. Regardless of how many lines
    an order has, its cell set is smaller than the dashboard table.
    """

    def subtotal_cell_ids(mask: int) -> Column:
        return F.array_distinct(
            F.transform("cells", lambda cell: cell.bitwiseAND(mask))
        )

    grouping_sets = (
        masks
        for n in range(len(bitmasks) + 1)
        for masks in combinations(bitmasks.values(), n)
    )
    cell_ids = F.concat(*(subtotal_cell_ids(sum(masks)) for masks in grouping_sets))
    return (
        lines.dropna(subset=column)
        .groupBy(column)
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias(count))
        .select(F.explode(cell_ids).alias("cell"), count)
        .groupBy("cell")
        .agg(F.sum(count).alias(count))
    )


def _grouping_flags() -> list[Column]:
    return [
        (F.grouping(name) == 0).alias(flag)
        for name, flag in _GROUPING_FLAG_COLUMNS.items()
    ]
