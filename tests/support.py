"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.queries.catalog import build_duckdb_sql
from salesmart.runtime import storage
from salesmart.sources.archive import ARCHIVE_SCHEMA
from salesmart.sources.feeds import FEEDS
from salesmart.sources.warehouse import Warehouse

INPUT_SCHEMAS = {feed.name: feed.raw_schema for feed in FEEDS} | {
    "feed_lines": ARCHIVE_SCHEMA
}


def arrow_table(rows: Iterable[Sequence], schema: StructType | str) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def bag(rows: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect()))


def evaluate(
    spark: SparkSession, expression: Column, rows: Iterable, schema: str
) -> list:
    """Evaluate an expression for each row, in order. Single-column rows may be scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        result[0]
        for result in make_df(spark, tuples, schema).select(expression).collect()
    ]


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the input tables as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sql_result(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(build_duckdb_sql(query_name)))


def sql_rows(data_dir: str, query_name: str, statement: str) -> list[tuple]:
    """Run a statement with the output of a query's reference SQL available as table ``result``."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TABLE result AS {build_duckdb_sql(query_name)}")
        return connection.sql(statement).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column names, types and rows match the reference SQL, ignoring row order."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(sql_result(data_dir, query_name))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            pairs = zip(
                actual[column].to_pylist(), expected[column].to_pylist(), strict=True
            )
            for index, (actual_value, expected_value) in enumerate(pairs):
                assert _is_equal(actual_value, expected_value), (
                    f"{column} differs: {actual.slice(index, 1).to_pylist()} "
                    f"instead of {expected.slice(index, 1).to_pylist()}"
                )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def write_landing_file(
    landing_dir: Path, relative_path: str, *lines: str, ending: str = "\r\n"
) -> None:
    """Write a CSV file with a placeholder header and the given lines to a landing directory."""
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(("\r\n".join(["any,header", *lines]) + ending).encode())


@contextmanager
def crash_on_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure after a keyed table's changes are written but before commit."""
    make_folder = storage.make_folder

    def failing_make_folder(spark: SparkSession, path: str) -> None:
        if f"/{table}/_progress/" in path:
            raise OSError("power cut")
        make_folder(spark, path)

    with patch.object(storage, "make_folder", failing_make_folder), pytest.raises(
        OSError, match="power cut"
    ):
        yield


def data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return a table's data files. Spark generates new file names on every write."""
    return set(Path(warehouse.path(table)).rglob("part-*"))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Normalize nullability, time zone metadata and row order, which may differ between engines."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
