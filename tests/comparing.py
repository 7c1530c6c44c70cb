"""Helpers for comparing query results with DuckDB reference SQL and checking physical plans."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.schemas import INPUT_TABLES

# These surrogate keys can be any unique numbers, so the reference SQL omits them.
NONDETERMINISTIC_KEYS = ("audit_id", "event_key")

# These columns hold the user running the tests, so the reference SQL omits them too.
SESSION_USER_COLUMNS = ("last_user",)


def run_sql(sql: str, directory: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(directory) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, directory: Path | str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL, ignoring row order."""
    actual, expected = result_df.toArrow(), run_sql(sql, directory)
    for key in set(NONDETERMINISTIC_KEYS) & set(actual.column_names):
        assert actual[key].null_count == 0 and len(actual[key].unique()) == len(actual)
        actual = actual.drop_columns(key)
    actual = actual.drop_columns(set(SESSION_USER_COLUMNS) & set(actual.column_names))

    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def assert_plans_scale(plans: list[str]) -> None:
    """Assert that no plan has a nested-loop or Cartesian join, a single-partition window or a Python UDF."""
    for plan in plans:
        assert not re.search(r"NestedLoop|Cartesian|Python|InPandas", plan), plan
        assert not re.search(
            r"Window .*\n.*Sort .*\n(.*Stage.*\n)?.*Exchange SinglePartition", plan
        ), plan


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return table.sort_by(sort_keys).to_pylist()


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-15)
    return one == other
