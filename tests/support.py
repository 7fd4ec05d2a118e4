"""Test helpers for comparing job output with independently computed results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deckmill.sources.schemas import SCHEMAS
from deckmill.sources.store import Transaction
from deckmill.sql_twins import build_sql_equivalent

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Write rows to a new Parquet file in the table's directory."""
    columns = dict(column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


@cache
def _connect_database(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB on the tables in `data_dir` and return its rows."""
    result = _connect_database(str(data_dir)).sql(build_sql_equivalent(name))
    columns = list(result.columns)
    return [dict(zip(columns, row)) for row in result.fetchall()]


def decklists(data_dir: str) -> list[dict]:
    """Return the current non-empty decks with their attributes and `cards`."""
    return [deck for deck in run_reference_sql("name_sets", data_dir) if deck["cards"]]


def build_membership_matrix(sets: Sequence[Sequence[str]]) -> np.ndarray:
    """Build a binary matrix with one row per set and one column per item."""
    column_by_item = {item: idx for idx, item in enumerate(set().union(*sets))}
    matrix = np.zeros((len(sets), len(column_by_item)), np.float32)
    for row, items in zip(matrix, sets):
        row[[column_by_item[item] for item in items]] = 1
    return matrix


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: Iterable, tolerance: float = 1e-12
) -> None:
    """Assert rows match in any order. Expected rows are tuples, or dicts with the same columns."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert actual.columns == list(expected[0])
        expected = [row.values() for row in expected]
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = all(
            (
                math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(left, float) and isinstance(right, float)
                else left == right and type(left) is type(right)
            )
            for left, right in zip(row, expected_row, strict=True)
        )
        assert (
            is_equal
        ), f"{row} is not {expected_row} ({len(actual_rows)} rows found, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(at_commit: int, committed: bool = False):
    """Simulate a crash just before the n-th commit, or just after it if `committed` is true."""
    original_commit = Transaction.commit
    commit_counter = count(1)

    def commit_or_crash(transaction: Transaction) -> None:
        should_crash = next(commit_counter) == at_commit
        if committed or not should_crash:
            original_commit(transaction)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Transaction, "commit", commit_or_crash):
        yield
