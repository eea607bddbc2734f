"""Control totals of stored tables, used to reconcile one run against another."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rows import prepend_labels, union_all


def control_totals(
    tables: Mapping[str, DataFrame], label_column: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row of control totals per table, with the table name in ``label_column``.

    Each row has the ``row_count``, the distinct count of each column in ``keys``, and the
    ``sales_total``. A metric is null if the table does not have the corresponding column.
    """

    def count_distinct(df: DataFrame, key: str) -> Column:
        # Use a subquery, as multiple distinct counts in one aggregate would replicate every row.
        return (
            df.agg(F.count_distinct(key)).scalar()
            if key in df.columns
            else _null_long()
        )

    def compute_totals(df: DataFrame) -> DataFrame:
        sales_column = next(filter(_is_sales_column, df.columns), None)
        sales_total = F.sum(sales_column) if sales_column else _null_long()
        return df.agg(
            F.count("*").alias("row_count"), sales_total.alias("sales_total")
        ).select(
            "row_count",
            *(count_distinct(df, key).alias(f"{key}s") for key in keys),
            "sales_total",
        )

    return union_all(
        prepend_labels(compute_totals(df), **{label_column: name})
        for name, df in tables.items()
    )


def _is_sales_column(column: str) -> bool:
    return column in ("sls_sales", "sales_amount") or column.startswith("total_sales")


def _null_long() -> Column:
    return F.lit(None).cast("long")
