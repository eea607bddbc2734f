"""Sales totals that can be re-aggregated from order lines to any coarser grain.

Besides its grouping columns, a totals table has: ``fact_rows``; the sums ``sales_amount``,
``quantity`` and ``price``; the counts of non-null amounts, prices and order numbers
(``amounts``, ``prices``, ``order_lines``); and ``first_order_date`` and ``last_order_date``.
A measure is omitted if its source column is missing, and Spark computes only those that are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_COLUMNS = ("sales_amount", "quantity", "price")
_COUNT_COLUMNS = {
    "amounts": "sales_amount",
    "prices": "price",
    "order_lines": "order_number",
}
_DATE_AGGREGATES = {"first_order_date": F.min, "last_order_date": F.max}


def line_totals(lines: DataFrame, weight: Column) -> DataFrame:
    """Compute each order line's measures, weighted by the number of fact rows it represents."""
    measures = {
        name: F.col(name) * weight for name in _SUM_COLUMNS if name in lines.columns
    }
    for name, column in _COUNT_COLUMNS.items():
        if column in lines.columns:
            measures[name] = F.when(F.isnotnull(column), weight).otherwise(0)
    dates = dict.fromkeys(_DATE_AGGREGATES, F.col("order_date"))
    return lines.withColumns(measures | dates | {"fact_rows": weight})


def roll_up(totals: DataFrame, *keys: str, **group_exprs: Column) -> DataFrame:
    """Aggregate totals by ``keys`` and the named expressions, or into one row if none are given."""
    measures = {name: F.sum(name) for name in _SUM_COLUMNS}
    measures |= {
        name: F.zeroifnull(F.sum(name)) for name in (*_COUNT_COLUMNS, "fact_rows")
    }
    measures |= {name: agg_func(name) for name, agg_func in _DATE_AGGREGATES.items()}
    grouped = totals.groupBy(
        *keys, *(expr.alias(name) for name, expr in group_exprs.items())
    )
    return grouped.agg(
        *(measures[name].alias(name) for name in measures if name in totals.columns)
    )
