"""A merge-on-read warehouse table that supports upserts without rewriting existing files."""

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from salesmart.operators.joins import join_lookup
from salesmart.operators.rows import conform_to_schema, union_all
from salesmart.operators.sifting import split_by_bloom_filter
from salesmart.runtime import storage
from salesmart.sources.feeds import extend_schema
from salesmart.sources.warehouse import Warehouse

CHANGES_BEFORE_COMPACTION = 32

_BASE = "base"
_CHANGES = "changes"
_PROGRESS = "_progress"
_BASE_STEP = -1


class _Commit(NamedTuple):
    """A commit log entry for a completed write."""

    number: int
    folder: str
    load_id: str


class KeyedTable:
    """A Parquet table stored as a base snapshot plus one change folder per subsequent upsert.

    A change folder holds all new rows for the affected keys, and readers take each key from the
    latest folder that contains it, so an upsert writes only its changes. A folder becomes visible
    once it is recorded in the commit log. This takes a single file system call after all rows are
    written, so a crash during a write leaves the table unchanged.

    Reads shuffle the earlier changes and the base rows that may have been superseded. The rest of
    the base is not shuffled, nor are the rows of the latest upsert, which nothing can supersede.
    Null is treated as a regular key value. Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | str, key: str
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self._root = warehouse.path(name)
        self._change_schema = extend_schema(
            self.schema, _step=LongType(), _is_row=BooleanType()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._steps())

    def has_applied(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed. Always false for an empty ID."""
        return bool(load_id) and any(
            commit.load_id == load_id for commit in self._steps()
        )

    def version(self) -> str:
        """Return the current version ID. Every commit produces a new, unique ID."""
        return "".join(self._live_folders()[-1:])

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result."""
        base_df, changes_df = self._stored()
        return base_df if changes_df is None else self._resolve(base_df, changes_df)

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose key occurs in ``lookup_df``, pre-filtering to minimize the shuffle."""
        keys_df = conform_to_schema(lookup_df, StructType([self.schema[self.key]]))
        base_df, changes_df = self._stored()
        if changes_df is None:
            candidates_df, _ = split_by_bloom_filter(base_df, keys_df, self.key)
        else:
            versions_df, _ = split_by_bloom_filter(
                self._versions(base_df, changes_df), keys_df, self.key
            )
            candidates_df = self._current(
                versions_df, versions_df.filter(F.col("_step") > _BASE_STEP)
            )
        # Use an inner join because the optimizer would push a semi join below the Bloom filter.
        return join_lookup(
            candidates_df, keys_df.distinct(), self.key, how="inner", match_nulls=True
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(_BASE, conform_to_schema(rows, self.schema))

    def upsert(
        self, rows: DataFrame, load_id: str = "", cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys.

        Existing rows for the keys in ``cleared`` are deleted even if they have no replacement.
        Does nothing if ``load_id`` has already been applied.
        """
        if self.has_applied(load_id):
            return
        dfs = [rows.withColumn("_is_row", F.lit(True))]
        if cleared is not None:
            dfs.append(cleared.select(self.key, F.lit(False).alias("_is_row")))
        changes_df = union_all(dfs).withColumn("_step", F.lit(len(self._steps())))
        self._write(
            _CHANGES, conform_to_schema(changes_df, self._change_schema), load_id
        )
        if len(self._live_folders()) > CHANGES_BEFORE_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new base snapshot so that reads need no join."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List folders orphaned by compactions or crashes, safe to delete once no job reads them."""
        retained_names = {_PROGRESS, *self._live_folders()}
        names = storage.list_names(self.warehouse.spark, self._root)
        return [f"{self._root}/{name}" for name in names if name not in retained_names]

    def _stored(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base snapshot and subsequent changes (``None`` if there are no changes)."""
        folders = self._live_folders()
        base_df = self._scan(
            [name for name in folders if name.startswith(_BASE)], self.schema
        )
        change_folders = [name for name in folders if name.startswith(_CHANGES)]
        return base_df, (
            self._scan(change_folders, self._change_schema) if change_folders else None
        )

    def _resolve(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, changes_df, self.key
        )
        versions_df = self._versions(candidates_df, changes_df)
        if storage.fits_broadcast(changes_df):
            return unchanged_df.union(self._current(versions_df, changes_df))
        is_latest = F.col("_step").eqNullSafe(changes_df.agg(F.max("_step")).first()[0])
        latest_df = changes_df.filter(is_latest & F.col("_is_row")).select(
            *self.schema.names
        )
        return unchanged_df.union(latest_df).union(
            self._current(versions_df.filter(~is_latest), changes_df)
        )

    def _versions(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        base_metadata = {
            "_step": F.lit(_BASE_STEP).cast("long"),
            "_is_row": F.lit(True),
        }
        return base_df.withColumns(base_metadata).unionByName(changes_df)

    def _current(self, versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Drop tombstones and rows superseded by a later commit in ``changes_df``."""
        commit_number = F.col("_step")
        latest_commits_df = changes_df.groupBy(self.key).agg(
            F.max(commit_number).alias("_last")
        )
        return (
            join_lookup(versions_df, latest_commits_df, self.key, match_nulls=True)
            .filter(
                F.col("_is_row") & (commit_number == F.coalesce("_last", commit_number))
            )
            .select(*self.schema.names)
        )

    def _write(self, kind: str, rows: DataFrame, load_id: str = "") -> None:
        folder = f"{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._root}/{folder}")
        log_entry = f"{len(self._steps())}~{folder}~{quote(load_id, safe='')}"
        storage.make_folder(
            self.warehouse.spark, f"{self._root}/{_PROGRESS}/{log_entry}"
        )

    def _steps(self) -> list[_Commit]:
        names = storage.list_names(self.warehouse.spark, f"{self._root}/{_PROGRESS}")
        log_entries = (name.split("~", 2) for name in names)
        return sorted(
            _Commit(int(number), folder, unquote(load_id))
            for number, folder, load_id in log_entries
        )

    def _live_folders(self) -> list[str]:
        """Return the latest base folder and the change folders committed after it."""
        folders = [commit.folder for commit in self._steps()]
        base_indices = [
            index for index, folder in enumerate(folders) if folder.startswith(_BASE)
        ]
        return folders[max(base_indices, default=0) :]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.warehouse.spark.read.schema(schema)
        return reader.parquet(*(f"{self._root}/{folder}" for folder in folders))


class AppendOnlyTable(KeyedTable):
    """A keyed table that only receives new keys and can therefore be read without a join."""

    def _resolve(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.union(changes_df.select(*self.schema.names))
