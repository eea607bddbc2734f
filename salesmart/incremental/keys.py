"""Surrogate keys that are stable across loads, unlike those generated by a full rebuild."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.incremental.tables import IncrementalTable
from salesmart.operators.joins import join_lookup
from salesmart.operators.ordering import add_row_numbers
from salesmart.plans.silver import drop_invalid_keys
from salesmart.runtime.scratch import materialize
from salesmart.sources.feeds import CUSTOMERS, PRODUCTS
from salesmart.sources.keyed_table import AppendOnlyTable
from salesmart.sources.warehouse import Warehouse


class SurrogateKeyTable(IncrementalTable):
    """Maps each natural key to its surrogate key and ``added_on`` date.

    Only new natural keys are inserted, so a surrogate key never changes once assigned.
    """

    @abstractmethod
    def _newcomers(self, df: DataFrame) -> DataFrame:
        """Return one row per natural key. Column order sets the sort order for key assignment."""

    def _load(self, snapshot: DataFrame) -> None:
        self._merge(snapshot, load_id="")

    def _merge(self, delivery_df: DataFrame, load_id: str) -> None:
        natural_key, surrogate_key, _ = self.table.schema.names
        existing_df = self.table.read()
        new_df = join_lookup(
            self._newcomers(delivery_df), existing_df, natural_key, how="anti"
        )
        next_key = (existing_df.agg(F.max(surrogate_key)).first()[0] or 0) + 1
        keyed_df = add_row_numbers(
            materialize(new_df, "unseen"), new_df.columns, surrogate_key, first=next_key
        )
        if self.table.exists():
            self.table.upsert(keyed_df, load_id)
        else:
            self.table.replace(keyed_df)


class CustomerKeys(SurrogateKeyTable):
    """Customer surrogate keys, assigned in order of first delivery date, then customer id."""

    feed = CUSTOMERS

    def __init__(self, warehouse: Warehouse) -> None:
        schema = "customer_id long, customer_key long, added_on date"
        self.table = AppendOnlyTable(warehouse, "customer_keys", schema, "customer_id")

    def _newcomers(self, df: DataFrame) -> DataFrame:
        return (
            drop_invalid_keys(df, "cst_id")
            .groupBy(F.col("cst_id").alias("customer_id"))
            .agg(F.min("drop_date").alias("added_on"))
            .select("added_on", "customer_id")
        )


class ProductKeys(SurrogateKeyTable):
    """Product surrogate keys, ordered by first delivery date, latest start date, then number."""

    feed = PRODUCTS

    def __init__(self, warehouse: Warehouse) -> None:
        schema = "product_number string, product_key long, added_on date"
        self.table = AppendOnlyTable(
            warehouse, "product_keys", schema, "product_number"
        )

    def _newcomers(self, df: DataFrame) -> DataFrame:
        is_valid = F.isnull("drop_date") | (F.col("prd_id") != 0)
        return (
            df.withColumn("product_number", F.substr("prd_key", F.lit(7)))
            .filter(is_valid & (F.col("product_number") != ""))
            .groupBy("product_number", F.col("drop_date").alias("added_on"))
            .agg(F.max("prd_start_dt").alias("started"))
            .groupBy("product_number")
            .agg(F.min(F.struct("added_on", "started")).alias("first"))
            .select("first.*", "product_number")
        )
