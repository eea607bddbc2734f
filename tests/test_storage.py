"""Tests for table storage and the scratch directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    temporary_scratch,
)
from salesmart.sources import keyed_table
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.warehouse import Warehouse
from tests.support import bag, data_files, make_df

SCHEMA = "id long, label string"


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Stub a SparkSession, since a real one cannot change its master or checkpoint config."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.fixture
def keyed(spark, warehouse) -> KeyedTable:
    table = KeyedTable(warehouse, "keyed", SCHEMA, "id")
    table.replace(make_df(spark, [(n, "old") for n in range(100)], SCHEMA))
    return table


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"}
    )
    assert scratch_path(session, "x").startswith(
        "hdfs://shared/checkpoints/salesmart-app/x-"
    )
    assert scratch_path(session, "x") != scratch_path(session, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_stub_session(master, {}), "x")


def test_local_session_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert (
        Path(scratch_path(session, "x")).parent
        == Path(scratch_path(session, "y")).parent
    )


def test_temporary_scratch_removes_only_data_created_in_context(spark):
    def get_data_dir(df: DataFrame) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    before_df = materialize(spark.range(1), "before")
    with temporary_scratch():
        temp_dfs = run_concurrently(
            spark, [lambda: materialize(before_df, "inside")] * 2
        )
        assert all(get_data_dir(df).exists() for df in temp_dfs)
    after_df = materialize(before_df, "after")

    assert not any(get_data_dir(df).exists() for df in temp_dfs)
    assert get_data_dir(before_df).exists() and get_data_dir(after_df).exists()


def test_replace_preserves_declared_schema(spark, warehouse):
    warehouse.create("t", SCHEMA)
    assert warehouse.read("t").isEmpty()
    warehouse.replace("t", make_df(spark, [(1, "first")], SCHEMA))
    warehouse.replace(
        "t", make_df(spark, [(7, 2, True)], "label int, id int, extra boolean")
    )
    stored_df = spark.read.parquet(warehouse.path("t"))
    assert stored_df.dtypes == [("id", "bigint"), ("label", "string")]
    assert bag(stored_df) == {(2, "7"): 1}


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    # A completed task's output stays in this staging directory if its job never commits.
    staging_dir = f"{warehouse.path('t')}/_temporary/0/task_202601150000_0001_m_000000"
    make_df(spark, [(1, "never committed")], SCHEMA).write.parquet(staging_dir)
    warehouse.append("t", make_df(spark, [(1, "second try")], SCHEMA))
    assert bag(warehouse.read("t")) == {(1, "second try"): 1}


def test_database_view_is_visible_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="mart")
    for label in ("first", "second"):
        warehouse.replace("t", make_df(spark, [(1, label)], SCHEMA))
        warehouse.publish("t")
        assert spark.newSession().sql("SELECT label FROM mart.t").first() == (label,)


def test_upsert_writes_only_changed_rows(spark, warehouse, keyed):
    files_before = data_files(warehouse, "keyed")
    reopened_table = KeyedTable(Warehouse(spark, warehouse.root), "keyed", SCHEMA, "id")
    reopened_table.upsert(make_df(spark, [(5, "new")], "id int, label string"))

    new_files = data_files(warehouse, "keyed") - files_before
    assert files_before < data_files(warehouse, "keyed")
    assert spark.read.parquet(*map(str, new_files)).count() == 1
    assert bag(keyed.read()) == Counter(
        (n, "new" if n == 5 else "old") for n in range(100)
    )


def test_compaction_preserves_rows_and_applied_load_ids(spark, keyed, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGES_BEFORE_COMPACTION", 2)
    first_batch = make_df(spark, [(None, "first"), (1, "first"), (2, "first")], SCHEMA)
    keyed.upsert(first_batch, "2026/01/08~a")
    keyed.upsert(
        make_df(spark, [(None, "second")] * 2, SCHEMA), cleared=spark.range(2, 100)
    )
    keyed.upsert(first_batch, "2026/01/08~a")

    assert bag(keyed.read()) == {(None, "second"): 2, (0, "old"): 1, (1, "first"): 1}
    assert len(keyed.obsolete_folders()) == 3
    assert all("/base-" in path for path in keyed.read().inputFiles())


def test_failed_upsert_leaves_table_unchanged(keyed):
    rows_before = bag(keyed.read())
    failing_label = F.when(F.col("id") == 50, F.raise_error("disk full")).otherwise(
        "new"
    )
    with pytest.raises(PySparkException, match="disk full"):
        keyed.upsert(keyed.read().withColumn("label", failing_label))
    assert bag(keyed.read()) == rows_before
