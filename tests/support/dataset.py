"""Helpers to read input tables as Python rows, query them with DuckDB, and compare results ignoring row order."""

import math
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pitchframe.queries import sql
from pitchframe.schema import TableSpec
from pitchframe.sources.data_folder import INPUT_TABLES
from tests.support.plain_loader import ReferenceLoader

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,5)": pa.decimal128(6, 5),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(rows: list[dict], spec: TableSpec) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
        ),
    )


def run_sql(query_name: str, tables: dict[str, list[dict]]) -> list[dict]:
    """Run a named SQL statement in DuckDB and return its rows. Omitted input tables default to empty."""
    connection = duckdb.connect()
    for table_name, spec in INPUT_TABLES.items():
        connection.from_arrow(to_arrow_table(tables.get(table_name, []), spec)).create(
            table_name
        )
    result = connection.sql(sql.statement(query_name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


class Dataset:
    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def write(cls, output_dir: Path, **tables: list[dict]) -> "Dataset":
        for name, spec in INPUT_TABLES.items():
            pq.write_table(
                to_arrow_table(tables.get(name, []), spec),
                output_dir / f"{name}.parquet",
            )
        return cls(output_dir)

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            name: pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
            for name in INPUT_TABLES
        }

    def sql(self, query_name: str) -> list[dict]:
        return run_sql(query_name, self.tables)

    @cached_property
    def reload(self) -> ReferenceLoader:
        """Reference result for an incremental load of the landed files into the stored tables."""
        return ReferenceLoader(self.tables)

    @cached_property
    def first_load(self) -> ReferenceLoader:
        """Reference result for an initial load of the landed files into an empty store."""
        return ReferenceLoader(
            self.tables
            | {"stored_matches": [], "stored_lineups": [], "stored_events": []}
        )


def covers_queries(*query_names: str):
    """Parametrize a test over the named queries. The `result` fixture provides each query's rows."""
    return pytest.mark.parametrize("query", query_names)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _is_inexact(value) -> bool:
    return isinstance(value, float | Decimal)


def _sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not _is_inexact(v)], [
        float(v) for v in row if _is_inexact(v)
    ]


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match on the columns of `actual`, ignoring order but counting duplicates.

    Floats and decimals are compared within `tolerance`.
    """
    rows = collect_as_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    columns = list(rows[0]) if rows else []
    inexact_columns = {
        name for name in columns if any(_is_inexact(row[name]) for row in rows)
    }

    def normalize_row(row: dict) -> tuple:
        return tuple(
            float(row[c]) if c in inexact_columns and row[c] is not None else row[c]
            for c in columns
        )

    for actual_row, expected_row in zip(
        sorted(map(normalize_row, rows), key=_sort_key),
        sorted(map(normalize_row, expected), key=_sort_key),
    ):
        for name, a, b in zip(columns, actual_row, expected_row):
            is_close = (
                _is_inexact(a)
                and _is_inexact(b)
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            )
            assert (
                is_close or a == b
            ), f"{name}: got {dict(zip(columns, actual_row))}, expected {dict(zip(columns, expected_row))}"
