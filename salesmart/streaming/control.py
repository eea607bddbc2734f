"""Utilities for starting, stopping and resuming streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmart.sources.warehouse import Warehouse

_POLL_SECONDS = 0.05
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def append_to_table(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Return a writer that appends a stream to a table with exactly-once semantics.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    warehouse.create(table, df.schema)
    writer = _checkpointed_writer(df, warehouse, table)
    return writer.format("parquet").option("path", warehouse.path(table))


def apply_batches(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that passes each batch and its ID to ``process_batch`` to update ``table``.

    The callback must be idempotent: a restart may replay the last batch with the same ID and rows.
    """
    return _checkpointed_writer(df, warehouse, table).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_first_batch(writer: DataStreamWriter) -> None:
    """Run the query until one batch completes, then stop it, interrupting any in-flight batch."""
    query = writer.trigger(availableNow=True).start()
    try:
        while not query.awaitTermination(_POLL_SECONDS) and query.lastProgress is None:
            continue
    finally:
        query.stop()


def run_continuously(writer: DataStreamWriter, interval: str) -> None:
    """Trigger the query every ``interval`` (e.g. ``"1 minute"``) until it is stopped."""
    writer.trigger(processingTime=interval).start().awaitTermination()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state store partitions for queries first started in this context.

    The count is fixed for the life of the checkpoint. By default, a query gets one state store per
    shuffle partition and commits each on every batch, however little it holds. The session's
    shuffle partition setting is overridden until the context exits.
    """
    previous_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous_count)


def _checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Store the checkpoint in the warehouse, since it is only valid together with the table."""
    return df.writeStream.option(
        "checkpointLocation", warehouse.path(f"stream_progress/{table}")
    )
