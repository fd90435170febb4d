"""Helpers for comparing Spark results with DuckDB queries over the same archive."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moorline.queries.statements import expand_statement

ARCHIVE_TABLES = ("ais_reports", "ais_reissues", "feed_files", "ports", "geofences")


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement against an archive in DuckDB."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            connection.read_parquet(f"{archive_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def expected_rows(archive_dir: str, query: str) -> list[dict]:
    """Return the rows of a ``SELECT`` that may reference any library statement by name."""
    return run_sql(archive_dir, expand_statement(query)).to_pylist()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}, first:\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
