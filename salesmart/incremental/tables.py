"""The six silver tables, each updated incrementally by merging incoming batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from salesmart.operators.joins import get_distinct_keys, join_lookup
from salesmart.operators.rows import union_all
from salesmart.operators.sifting import split_by_bloom_filter
from salesmart.operators.versions import drop_stale_changes
from salesmart.plans.silver import (
    clean_customers,
    clean_sales,
    derive_product_end_dates,
    decode_product_line,
    drop_invalid_keys,
    split_product_key,
)
from salesmart.runtime.scratch import materialize, temporary_scratch
from salesmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES, Feed, extend_schema
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.warehouse import Warehouse


class IncrementalTable(ABC):
    """A table initialized from a snapshot of ``feed`` and updated with incremental batches.

    Each row stores its ``drop_date``, so a late-arriving batch never overwrites newer data.
    """

    feed: Feed
    table: KeyedTable

    @temporary_scratch()
    def load(self, snapshot: DataFrame) -> None:
        """Load a full bronze snapshot of the feed, treating its rows as older than any batch."""
        self._load(snapshot.withColumn("drop_date", F.lit(None).cast("date")))

    @temporary_scratch()
    def merge(self, batch: DataFrame, load_id: str = "") -> None:
        """Merge a batch of complete bronze files, with ``drop_date`` and ``file_path`` columns.

        The merge is atomic and idempotent, so it is safe to retry after a failure. It is skipped
        if ``load_id`` has already been applied. Rows with a null ``drop_date`` raise
        ``ValueError`` because they cannot be ordered against existing rows.
        """
        if self.table.has_applied(load_id):
            return
        if not batch.filter(F.isnull("drop_date")).isEmpty():
            raise ValueError(
                f"A delivery for {self.table.name} has rows without a drop date"
            )
        self._merge(batch, load_id)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read()

    @abstractmethod
    def _load(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot."""

    @abstractmethod
    def _merge(self, batch: DataFrame, load_id: str) -> None:
        """Merge a batch. ``table`` must be written last, since that write commits the load."""


class CustomerRevisions(IncrementalTable):
    """The silver customer table. Revisions older than the customer's stored record are ignored.

    The ``outcome`` column records whether a row was ``kept`` from the initial load, or
    ``inserted`` or ``updated`` by a merge.
    """

    feed = CUSTOMERS

    def __init__(self, warehouse: Warehouse) -> None:
        schema = extend_schema(
            CUSTOMERS.clean_schema, outcome=StringType(), drop_date=DateType()
        )
        self.table = KeyedTable(warehouse, "merged_customers", schema, "cst_id")

    def read(self) -> DataFrame:
        """Read the merged customers."""
        return self.table.read().drop("drop_date")

    def _load(self, snapshot: DataFrame) -> None:
        self.table.replace(
            clean_customers(snapshot).withColumn("outcome", F.lit("kept"))
        )

    def _merge(self, batch: DataFrame, load_id: str) -> None:
        changes = materialize(clean_customers(batch.drop("file_path")), "changes")
        version = F.struct("cst_create_date", "drop_date")
        upserts = drop_stale_changes(
            self.table.rows_of(changes), changes, "cst_id", version
        )
        outcome = F.when(F.col("is_new_key"), "inserted").otherwise("updated")
        self.table.upsert(upserts.withColumn("outcome", outcome), load_id)


class ProductHistory(IncrementalTable):
    """All product versions with their derived end dates. Batches upsert versions by id.

    Product keys are stored unsplit because versions are grouped by the full key.
    """

    feed = PRODUCTS

    def __init__(self, warehouse: Warehouse) -> None:
        schema = extend_schema(PRODUCTS.raw_schema, drop_date=DateType())
        self.table = KeyedTable(warehouse, "merged_products", schema, "prd_key")

    def read(self) -> DataFrame:
        """Read the history with the schema of the silver product table."""
        return split_product_key(self.table.read())

    def _load(self, snapshot: DataFrame) -> None:
        self.table.replace(derive_product_end_dates(decode_product_line(snapshot)))

    def _merge(self, batch: DataFrame, load_id: str) -> None:
        """Upsert versions and recompute end dates for each product that gains or loses one."""
        history = self.table.read()
        grouped = drop_invalid_keys(batch, "prd_id").groupBy(*PRODUCTS.raw_schema.names)
        changes = decode_product_line(
            grouped.agg(F.max("drop_date").alias("drop_date"))
        )
        changes = materialize(changes, "changes")
        existing = join_lookup(
            history,
            get_distinct_keys(changes, "prd_id", "prd_id"),
            "prd_id",
            how="semi",
        )
        existing = materialize(existing, "known_versions")
        upserts = drop_stale_changes(
            existing, changes, "prd_id", F.col("drop_date")
        ).drop("is_new_key")

        affected = existing.unionByName(changes)
        upsert_ids = get_distinct_keys(upserts, "prd_id", "prd_id")
        retained = join_lookup(
            self.table.rows_of(affected), upsert_ids, "prd_id", how="anti"
        )
        self.table.upsert(
            derive_product_end_dates(retained.unionByName(upserts)),
            load_id,
            cleared=existing,
        )


class ReplaceByKeyTable(IncrementalTable):
    """A table that replaces all rows of a redelivered key with those from its latest drop date.

    Incoming rows with a null or empty key cannot be matched. They are quarantined in the
    ``set_aside`` table, which is keyed by file path.
    """

    def __init__(
        self,
        table: KeyedTable,
        feed: Feed,
        clean: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = table
        self.feed = feed
        self._clean = clean
        schema = extend_schema(
            feed.clean_schema, drop_date=DateType(), file_path=StringType()
        )
        self.set_aside = KeyedTable(
            table.warehouse, f"{table.name}_set_aside", schema, "file_path"
        )

    def _load(self, snapshot: DataFrame) -> None:
        self.table.replace(self._clean(snapshot))

    def _merge(self, batch: DataFrame, load_id: str) -> None:
        key = self.table.key
        changes = materialize(self._clean(batch), "changes")
        has_key = F.coalesce(F.col(key) != "", F.lit(False))
        upserts = self._entering(changes.filter(has_key).drop("file_path"))
        self.set_aside.upsert(changes.filter(~has_key), load_id)
        self._store(upserts, load_id)

    def _entering(self, changes: DataFrame) -> DataFrame:
        """Return each key's latest rows, flagged with ``is_new_key``, unless newer ones are stored.

        Only keys and drop dates are compared. Full rows are shuffled only for conflicting keys:
        those that already exist in the table or arrive with multiple drop dates.
        """
        key = self.table.key
        drop_date = F.col("drop_date")
        incoming_keys = changes.select(key, drop_date, F.lit(True).alias("is_new_key"))
        existing_keys = self.table.rows_of(changes).select(key, drop_date, F.lit(False))
        date_ranges = (
            incoming_keys.union(existing_keys)
            .groupBy(key)
            .agg(
                F.min(drop_date).alias("_first"),
                F.max(drop_date).alias("_last"),
                F.every("is_new_key").alias("is_new_key"),
            )
        )
        conflicts = date_ranges.filter("NOT is_new_key OR _first < _last").drop(
            "_first"
        )
        conflicts = materialize(conflicts, "contested_keys")
        candidates, non_conflicting = split_by_bloom_filter(changes, conflicts, key)
        latest = join_lookup(candidates, conflicts, key).filter(
            drop_date == F.coalesce("_last", drop_date)
        )
        upserts = union_all([latest.drop("_last"), non_conflicting])
        return upserts.withColumn("is_new_key", F.coalesce("is_new_key", F.lit(True)))

    def _store(self, upserts: DataFrame, load_id: str) -> None:
        """Upsert the rows left after conflict resolution, which carry the ``is_new_key`` flag."""
        self.table.upsert(upserts, load_id)


class ErpRecords(ReplaceByKeyTable):
    """One of the three silver ERP tables, merged by its cleansed key."""

    def __init__(
        self, warehouse: Warehouse, feed: Feed, clean: Callable[[DataFrame], DataFrame]
    ) -> None:
        schema = extend_schema(feed.clean_schema, drop_date=DateType())
        table = KeyedTable(warehouse, f"merged_{feed.name}", schema, feed.key)
        super().__init__(table, feed, clean)


class SalesOrders(ReplaceByKeyTable):
    """The silver sales table. Order lines have no primary key, so entire orders are replaced."""

    name = "merged_sales"
    schema = extend_schema(SALES.clean_schema, drop_date=DateType())

    def __init__(self, warehouse: Warehouse) -> None:
        table = KeyedTable(warehouse, self.name, self.schema, "sls_ord_num")
        super().__init__(table, SALES, clean_sales)
