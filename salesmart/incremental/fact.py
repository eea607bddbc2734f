"""An incrementally maintained sales fact table with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from salesmart.incremental.keys import CustomerKeys, ProductKeys
from salesmart.incremental.tables import SalesOrders
from salesmart.operators.joins import join_lookup
from salesmart.operators.rows import union_all
from salesmart.operators.sifting import split_by_bloom_filter
from salesmart.plans.star import FACT_COLUMNS, to_order_lines
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.sources.feeds import extend_schema
from salesmart.sources.warehouse import Warehouse


class IncrementalFact(SalesOrders):
    """Order lines with surrogate keys from ``key_tables``, which each load must update first.

    Supports late-arriving dimensions: a line with an unknown customer or product is stored with a
    null key. The load that delivers the missing record backfills the key and sets ``keyed_late``.
    """

    name = "incremental_fact_sales"
    schema = extend_schema(
        SalesOrders.schema,
        product_key=LongType(),
        customer_key=LongType(),
        keyed_late=BooleanType(),
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._keys = {
            "sls_cust_id": CustomerKeys(warehouse),
            "sls_prd_key": ProductKeys(warehouse),
        }
        self.key_tables = tuple(self._keys.values())

    def read(self) -> DataFrame:
        """Read the fact table, including ``drop_date`` and ``keyed_late``."""
        return to_order_lines(self.table.read()).select(
            *FACT_COLUMNS, "drop_date", "keyed_late"
        )

    def _load(self, snapshot: DataFrame) -> None:
        self.table.replace(self._keyed(self._clean(snapshot)))

    def _store(self, incoming_df: DataFrame, load_id: str) -> None:
        tasks = [
            partial(materialize, df, "orders")
            for df in (incoming_df, self._now_keyable())
        ]
        incoming_df, resolvable_df = run_concurrently(incoming_df.sparkSession, tasks)
        incoming_keys_df = incoming_df.select("sls_ord_num").distinct()
        backfill_df = self.table.rows_of(
            join_lookup(resolvable_df, incoming_keys_df, "sls_ord_num", how="anti")
        )
        lines_df = union_all(
            df.select(*SalesOrders.schema.names) for df in (incoming_df, backfill_df)
        )
        self.table.upsert(self._keyed(lines_df), load_id)

    def _now_keyable(self) -> DataFrame:
        """Return the stored order numbers with a null surrogate key that can now be resolved."""
        unresolved_df = self.table.read().filter(
            F.isnull("customer_key") | F.isnull("product_key")
        )
        unresolved_df = unresolved_df.select(
            "sls_ord_num", *self._keys, "customer_key", "product_key"
        )
        materialized_df = materialize(unresolved_df, "unkeyed")
        matched_dfs = []
        for join_key, key_table in self._keys.items():
            natural_key, surrogate_key, _ = key_table.table.schema.names
            lookup_df = key_table.read().select(F.col(natural_key).alias(join_key))
            missing_key_df = materialized_df.filter(F.isnull(surrogate_key))
            lookup_df, _ = split_by_bloom_filter(lookup_df, missing_key_df, join_key)
            matched_dfs.append(
                join_lookup(missing_key_df, lookup_df, join_key, how="semi")
            )
        return union_all(matched_dfs).select("sls_ord_num").distinct()

    def _keyed(self, df: DataFrame) -> DataFrame:
        is_late = F.coalesce(
            F.col("added_on") > F.col("drop_date"), F.isnotnull("added_on")
        )
        df = df.withColumn("keyed_late", F.lit(False))
        for join_key, key_table in self._keys.items():
            df = join_lookup(
                df,
                key_table.read().withColumnRenamed(key_table.table.key, join_key),
                join_key,
            )
            df = df.withColumn("keyed_late", F.col("keyed_late") | is_late).drop(
                "added_on"
            )
        return df
