"""Load auditing (timings and row counts) and progress tracking for resuming interrupted loads."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rows import prepend_labels, create_literal_df
from salesmart.runtime.concurrency import DEFAULT_WORKERS, run_concurrently
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.warehouse import Warehouse

AUDIT_TABLE = "load_audit"
PROGRESS_TABLE = "load_progress"
TOTAL = "TOTAL"

_TIMING_COLUMNS = (
    "object_name string, rows_written long, started_at timestamp, ended_at timestamp"
)
_AUDIT_COLUMNS = f"run_no int, {_TIMING_COLUMNS}, duration_sec decimal(12,3)"
_PROGRESS_COLUMNS = f"load_id string, attempt int, {_TIMING_COLUMNS}"


class LoadStopped(Exception):
    """Raised when a load is stopped on request. Rerun it with the same load id to resume."""


@dataclass(frozen=True)
class Timing:
    """The start time, end time and row count of one table build."""

    object_name: str
    rows_written: int
    started_at: datetime
    ended_at: datetime


class LoadProgress:
    """A persisted record of which tables a load has completed, and in which attempt.

    Each instance starts a new attempt. A table is marked complete only after all its rows are
    written, so tables left incomplete by an interruption are rebuilt.
    """

    def __init__(self, warehouse: Warehouse, load_id: str) -> None:
        self._warehouse = warehouse
        self._load_id = load_id
        self._lock = Lock()
        warehouse.create(PROGRESS_TABLE, _PROGRESS_COLUMNS)
        records = (
            warehouse.read(PROGRESS_TABLE).filter(F.col("load_id") == load_id).collect()
        )
        self.completed = {record.object_name: record.attempt for record in records}
        self.attempt = max(self.completed.values(), default=0) + 1

    def mark_complete(self, timing: Timing) -> None:
        """Mark a table complete and save its timing, since a killed run writes no audit rows."""
        record = {"load_id": self._load_id, "attempt": self.attempt, **asdict(timing)}
        progress_df = create_literal_df(
            self._warehouse.spark, [record], _PROGRESS_COLUMNS
        )
        with self._lock:
            self._warehouse.append(PROGRESS_TABLE, progress_df)
            self.completed[timing.object_name] = self.attempt


class LoadRun:
    """A context manager for one run of a load.

    On exit, appends one audit row per table written, plus a total row if the run finished
    successfully.

    Args:
        warehouse: Destination for the tables and audit rows.
        load_id: Makes the load resumable: tables already completed under this id are skipped.
        workers: Maximum number of independent tables to build concurrently.
        should_stop: Called with each table name after its rows are written. Returning True stops
            the run before that table is marked complete.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        load_id: str | None = None,
        workers: int = DEFAULT_WORKERS,
        should_stop: Callable[[str], bool] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.progress = LoadProgress(warehouse, load_id) if load_id else None
        self._workers = workers
        self._should_stop = should_stop
        self._timings: list[Timing] = []
        self._started_at = _now()

    def __enter__(self) -> "LoadRun":
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *_exc_info: object
    ) -> None:
        if exc_type is None:
            total_rows = sum(timing.rows_written for timing in self._timings)
            self._timings.append(Timing(TOTAL, total_rows, self._started_at, _now()))
        if self._timings:
            self._append_audit()

    def store(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and overwrite independent tables concurrently, skipping completed ones."""
        completed = self.progress.completed if self.progress else {}
        pending = [name for name in builders if name not in completed]
        actions = [partial(self._store, name, builders[name]) for name in pending]
        run_concurrently(self.warehouse.spark, actions, self._workers)

    @temporary_scratch()
    def _store(self, name: str, build: Callable[[], DataFrame]) -> None:
        started_at = _now()
        self.warehouse.replace(name, build())
        if self._should_stop and self._should_stop(name):
            raise LoadStopped(f"Stopped while loading {name}")
        # The count comes from Parquet footers, so the data is not rescanned.
        timing = Timing(name, self.warehouse.read(name).count(), started_at, _now())
        self._timings.append(timing)
        if self.progress:
            self.progress.mark_complete(timing)

    def _append_audit(self) -> None:
        self.warehouse.create(AUDIT_TABLE, _AUDIT_COLUMNS)
        last_run = self.warehouse.read(AUDIT_TABLE).agg(F.max("run_no")).first()[0] or 0
        records = [asdict(timing) for timing in self._timings]
        timings_df = create_literal_df(self.warehouse.spark, records, _TIMING_COLUMNS)
        micros = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast(
            "decimal(18,0)"
        )
        audit_df = timings_df.withColumn("duration_sec", F.round(micros / 1_000_000, 3))
        self.warehouse.append(
            AUDIT_TABLE, prepend_labels(audit_df, run_no=last_run + 1)
        )


def read_latest_run(warehouse: Warehouse) -> DataFrame:
    """Read the audit rows of the most recent run."""
    audit_df = warehouse.read(AUDIT_TABLE)
    return audit_df.filter(F.col("run_no") == audit_df.agg(F.max("run_no")).scalar())


def _now() -> datetime:
    return datetime.now(timezone.utc)
