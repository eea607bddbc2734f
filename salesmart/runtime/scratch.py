"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from salesmart.runtime import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once, write it to a new scratch directory and read it back.

    This truncates the lineage like ``checkpoint()``. Parquet also allows column pruning and
    provides the size statistics Spark uses to choose broadcast joins.
    """
    return _store(rows, _new_path(rows.sparkSession, purpose))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, then delete its intermediate results."""
    path = _new_path(spark, purpose)
    with temporary_scratch():
        return _store(build(), path)


def materialize_parts(
    spark: SparkSession, parts: Iterable[DataFrame], purpose: str
) -> DataFrame:
    """Materialize the parts sequentially to limit peak shuffle disk usage, then union them.

    If ``parts`` is a generator, anything it materializes is deleted after the last part is written.
    """
    path = _new_path(spark, purpose)
    with temporary_scratch():
        materialized_parts = [
            _store(part, f"{path}/{index}") for index, part in enumerate(parts)
        ]
    return reduce(DataFrame.union, materialized_parts)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within a block or function.

    Intended for jobs that write their own output and return nothing that reads those directories.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _new_path(spark: SparkSession, purpose: str) -> str:
    if stack := _cleanup_stack.get():
        temp_dir = stack.enter_context(
            storage.temporary_folder(spark, _application_folder(spark))
        )
        return f"{temp_dir}/{purpose}"
    return scratch_path(spark, purpose)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark)}/salesmart-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()
