"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import importlib
import math
import pkgutil
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillscope import jobs, plans, streaming
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.store import Store, open_store, open_output_store

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def copy_store(spark: SparkSession, source: str) -> Store:
    """Copy the tables in ``source`` to a new store that tests can safely modify."""
    store = open_output_store(spark, None)
    store.copy_missing(open_store(spark, source), TABLE_SCHEMAS)
    return store


def run_sql(data_dir: object, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the column names and rows."""
    # Use a single thread: multithreaded DuckDB 2.0 intermittently fails an internal assertion in some joins.
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_path in Path(str(data_dir)).glob("*.parquet"):
            if table_path.stem in sql:
                connection.sql(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir: object, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def sql_statements() -> dict[str, str]:
    """Return the DuckDB reference SQL for store queries, keyed by query name."""
    statements = {}
    for package in (plans, jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql"):
                constants = vars(importlib.import_module(module.name))
                statements |= {
                    name[:-4].lower(): sql
                    for name, sql in constants.items()
                    if name.endswith("_SQL")
                }
    return statements


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_same, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: object, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding cannot reorder rows with different keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _same(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(other) and value == other
