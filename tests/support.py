"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_archive(scale_factor: str) -> str:
    """Return the path of the sample archive for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_event(
    seq: int, symbol: str | None, seconds: float, delay: float = 0, **values: object
) -> dict:
    """Build a typed feed row that arrives ``delay`` seconds after its event time."""
    return {
        "seq": seq,
        "stock_symbol": symbol,
        "ts": at(seconds),
        "received_at": at(seconds + delay),
        **values,
    }


def tick(
    seq: int, symbol: str | None, seconds: float, close: float | None, **values: object
) -> dict:
    """Build a ``ticks`` row."""
    return make_event(seq, symbol, seconds, closing_price=close, **values)


def signal(
    seq: int,
    stock: str | None,
    action: str | None,
    seconds: float = 0,
    **values: object,
) -> dict:
    """Build a ``signal_posts`` row whose default reason includes its ``seq``."""
    return {
        "stock": stock,
        "action": action,
        "reason": f"r{seq}",
        **make_event(seq, stock, seconds, **values),
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an archive table name; omitted values are null."""
    columns = (column.split() for column in TABLES.get(schema, schema).split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_archive(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


def inject_crash(
    target: object, method: str, afterwards: bool = False
) -> AbstractContextManager:
    """Patch a method to raise ``SimulatedCrash``, calling the original first if ``afterwards`` is set."""
    original = getattr(target, method)

    def crash(*args: object) -> None:
        if afterwards:
            original(*args)
        raise SimulatedCrash

    return mock.patch.object(target, method, crash)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over an archive."""
    with duckdb.connect() as connection:
        connection.sql("set timezone = 'UTC'")
        for name in TABLES:
            connection.sql(f"create view {name} as from '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def values(
    df: DataFrame, *columns: str, order: str | Sequence[str] | None = None
) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted by ``order`` or else by ``columns``."""
    sorted_rows = records(df.orderBy(order or list(columns)).select(*columns))
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in sorted_rows
    ]


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        (value is None, str(value))
        for value in map(_normalize_value, row.values())
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict):
        value = list(value.values())
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return _normalize_value(actual) == _normalize_value(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(records(table), key=_sort_key) for table in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
