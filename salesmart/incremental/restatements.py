"""Incrementally maintained monthly revenue, with a log of each delivery's restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.incremental.tables import SalesOrders
from salesmart.operators.joins import join_lookup
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.runtime.scratch import materialize
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.warehouse import Warehouse

_MONTHLY_REVENUE_SCHEMA = "order_month date, total_sales long"
_RESTATEMENT_LOG_SCHEMA = (
    "load_id string, drop_date date, order_month date, lines_added long, lines_removed long, "
    "sales_before long, new_order_sales long, correction_sales long, sales_after long"
)


class RevenueRestatements(SalesOrders):
    """Merges orders one daily delivery at a time and logs the resulting deltas.

    ``months`` holds revenue per order month and is updated from deltas, never fully recomputed.
    Every merge requires a ``load_id``, which makes replays idempotent.
    """

    name = "restated_sales"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.months = KeyedTable(
            warehouse, "monthly_revenue", _MONTHLY_REVENUE_SCHEMA, "order_month"
        )
        self.log = KeyedTable(
            warehouse, "sales_restatements", _RESTATEMENT_LOG_SCHEMA, "load_id"
        )

    def read(self) -> DataFrame:
        """Read the restatement log, with one row per delivery and affected order month."""
        return self.log.read().drop("load_id")

    def _load(self, snapshot: DataFrame) -> None:
        revenue = F.zeroifnull(F.sum("sls_sales")).alias("total_sales")
        self.months.replace(self._clean(snapshot).groupBy(_order_month()).agg(revenue))
        super()._load(snapshot)

    def _store(self, incoming_df: DataFrame, load_id: str) -> None:
        if not load_id:
            raise ValueError("A restatement needs a load id")
        incoming_df = materialize(incoming_df, "entering")
        self.log.upsert(
            prepend_labels(self._bookings(incoming_df), load_id=load_id), load_id
        )
        restatements_df = self.log.read().filter(F.col("load_id") == load_id)
        self.months.upsert(
            restatements_df.withColumnRenamed("sales_after", "total_sales"), load_id
        )
        super()._store(incoming_df, load_id)

    def _bookings(self, incoming_df: DataFrame) -> DataFrame:
        def sum_sales_if(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col("sls_sales"))))

        is_new = F.col("is_new_key")
        is_removed = F.isnull("is_new_key")
        changes_df = union_all(
            [incoming_df, self.table.rows_of(incoming_df.filter(~is_new))]
        )
        deltas_df = changes_df.groupBy(_order_month()).agg(
            F.count_if(~is_removed).alias("lines_added"),
            F.count_if(is_removed).alias("lines_removed"),
            sum_sales_if(is_new).alias("new_order_sales"),
            (sum_sales_if(~is_new) - sum_sales_if(is_removed)).alias(
                "correction_sales"
            ),
        )
        sales_before = F.zeroifnull("total_sales")
        return join_lookup(
            deltas_df, self.months.read(), "order_month", match_nulls=True
        ).withColumns(
            {
                "drop_date": incoming_df.agg(F.max("drop_date")).scalar(),
                "sales_before": sales_before,
                "sales_after": sales_before
                + F.col("new_order_sales")
                + F.col("correction_sales"),
            }
        )


def _order_month() -> Column:
    return F.trunc("sls_order_dt", "month").alias("order_month")
