"""Streaming jobs that maintain per-customer state.

The state grows with the customer base and must be queryable as a table, so it is kept in the target
table instead of Spark's state store. Each micro-batch is reduced to one row per customer and
upserted. The table records the applied batch IDs, which makes replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.dates import complete_months
from salesmart.functions.segments import customer_segment
from salesmart.operators.versions import keep_latest
from salesmart.plans.silver import (
    clean_customers,
    clean_sales,
    filter_customer_purchases,
)
from salesmart.runtime.scratch import materialize, temporary_scratch
from salesmart.sources.feeds import CUSTOMERS
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.control import apply_batches


class StreamingTable(ABC):
    """A keyed table maintained by upserting micro-batches of bronze rows."""

    table: KeyedTable

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts each micro-batch into the table."""
        return apply_batches(raw_df, self.table.warehouse, self.table.name, self.apply)

    @temporary_scratch()
    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, reading and writing only the customers it contains."""
        if not self.table.has_applied(load_id := f"batch-{batch_id}"):
            incoming_df = materialize(self._reduce(raw_df), "batch")
            existing_df = self.table.rows_of(incoming_df).select(*incoming_df.columns)
            self.table.upsert(self._combine(existing_df.union(incoming_df)), load_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def _reduce(self, raw_df: DataFrame) -> DataFrame:
        """Compute per-customer state from a single micro-batch."""

    @abstractmethod
    def _combine(self, states_df: DataFrame) -> DataFrame:
        """Merge each customer's existing and incoming state into the rows to upsert."""


class LatestCustomers(StreamingTable):
    """The silver customer table, maintained from updates that may arrive out of order."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = KeyedTable(
            warehouse, "live_customers", CUSTOMERS.clean_schema, "cst_id"
        )

    def _reduce(self, raw_df: DataFrame) -> DataFrame:
        return clean_customers(raw_df)

    def _combine(self, states_df: DataFrame) -> DataFrame:
        return keep_latest(states_df, "cst_id", "cst_create_date")


class CustomerSegments(StreamingTable):
    """Each customer's first and last order dates, spend and segment, updated from order lines."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = (
            "customer_id long, first_order_date date, last_order_date date, lifespan int, "
            "total_sales long, customer_segment string"
        )
        self.table = KeyedTable(
            warehouse, "live_customer_segments", schema, "customer_id"
        )

    def _reduce(self, raw_df: DataFrame) -> DataFrame:
        return (
            filter_customer_purchases(clean_sales(raw_df))
            .groupBy("customer_id")
            .agg(
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
                F.sum("sales_amount").alias("total_sales"),
            )
        )

    def _combine(self, states_df: DataFrame) -> DataFrame:
        first_date = F.min("first_order_date")
        last_date = F.max("last_order_date")
        lifespan = complete_months(first_date, last_date)
        total_sales = F.sum("total_sales")
        return states_df.groupBy("customer_id").agg(
            first_date.alias("first_order_date"),
            last_date.alias("last_order_date"),
            lifespan.alias("lifespan"),
            total_sales.alias("total_sales"),
            customer_segment(lifespan, total_sales).alias("customer_segment"),
        )
