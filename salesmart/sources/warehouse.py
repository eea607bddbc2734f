"""Warehouse storage: one Parquet folder per table under a common root."""

import secrets
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from salesmart.operators.rows import conform_to_schema
from salesmart.runtime import storage
from salesmart.runtime.concurrency import run_concurrently
from salesmart.sources.feeds import Feed

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class Warehouse:
    """Reads, writes and publishes the tables under ``root``.

    Publishing creates a session-scoped temporary view. If ``database`` is set, stored tables also
    get a permanent view in that database, so other sessions and BI tools can query them.

    Concurrent writers to the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._declared: dict[str, StructType] = {}
        self._written: dict[str, StructType] = {}
        self._partition_columns: dict[str, str | None] = {}

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Return whether a table has been created or written."""
        return storage.exists(self.spark, self.path(table))

    def create(
        self, table: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create a table, keeping existing rows. Later writes use its schema and partitioning."""
        storage.make_folder(self.spark, self.path(table))
        self._declared[table] = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._partition_columns[table] = partition_by

    def read(self, table: str) -> DataFrame:
        """Read a table's current contents, skipping schema inference if the schema is known."""
        schema = self._declared.get(table) or self._written.get(table)
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        df = self.spark.read.schema(schema).parquet(self.path(table))
        # Restore the column order, since Spark moves the partition column to the end.
        return df.select(*schema.names) if self._partition_columns.get(table) else df

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables into a dict keyed by table name."""
        return {table: self.read(table) for table in tables}

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's bronze table."""
        return self.read(feed.bronze_table)

    def silver(self, feed: Feed) -> DataFrame:
        """Read a feed's silver table."""
        return self.read(feed.silver_table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table."""
        writer = self._writer(table, df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path(table))
        self._written[table] = df.schema

    def replace_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and overwrite independent tables concurrently."""

        def replace_table(table: str) -> None:
            self.replace(table, builders[table]())

        run_concurrently(
            self.spark, [partial(replace_table, table) for table in builders]
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""
        # Use a random attempt ID: Hadoop commits every file in the attempt folder, including those
        # left by a killed append.
        writer = self._writer(table, df).option(_ATTEMPT_SETTING, secrets.randbits(31))
        writer.mode("append").parquet(self.path(table))

    def publish(self, table: str) -> DataFrame:
        """Register a stored table as a SQL view and return the view as a DataFrame."""
        df = self.read(table)
        if self.database:
            database = _quote_identifier(self.database)
            columns = ", ".join(map(_quote_identifier, df.columns))
            location = storage.qualified_path(self.spark, self.path(table))
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(table)} "
                f"AS SELECT {columns} FROM parquet.{_quote_identifier(location)}"
            )
        return publish_view(table, df)

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        if table in self._declared:
            df = conform_to_schema(df, self._declared[table])
        if partition_col := self._partition_columns.get(table):
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            return df.hint("rebalance", partition_col).write.partitionBy(partition_col)
        return df.write


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
