"""Look up predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import (
    bronze,
    exploration,
    gold,
    incremental,
    insights,
    learning,
    loads,
    quality,
    silver,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loads,
    bronze,
    silver,
    gold,
    quality,
    exploration,
    trends,
    incremental,
    streams,
    insights,
    learning,
)

_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL.

    Estimates, model outputs and wall-clock times cannot be reproduced in SQL.
    """
    return _sql_file(name).is_file()


def build_duckdb_sql(name: str) -> str:
    """Build a single SQL statement that computes a query's result from the input tables alone.

    A file lists its dependencies in ``-- Uses:`` lines; they become its CTEs. A file referenced
    as ``${name}`` is inlined instead, so enclosing CTEs can shadow its input tables.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        if query_name not in ctes:
            sql = _sql_file(query_name).read_text(encoding="utf-8")
            for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
                collect_ctes(dependency)
            ctes[query_name] = _INCLUDE_PATTERN.sub(
                lambda match: build_duckdb_sql(match[1]), sql
            )

    collect_ctes(name)
    definitions = ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _sql_file(name: str) -> Traversable:
    return resources.files("salesmart.queries") / "sql" / f"{name}.sql"
