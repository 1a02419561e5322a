"""Helpers for comparing query results, ignoring row order but counting duplicates."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest


def parametrize_query(query, *datasets):
    """Parametrize a test over the input ``datasets``. The ``result`` fixture provides the query output."""
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for name in datasets]
    )


def run_sql(statement, folder):
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        for index in np.flatnonzero(~matches)[:1]:
            rows = [
                table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(
                "{} differs:\n  actual   {}\n  expected {}".format(name, *rows)
            )


def collect_by_key(df, key, *value_cols):
    """Collect a DataFrame into a dict from ``key`` (one or more columns) to ``value_cols``, or else the whole row."""

    def get_values(row, names):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = df.collect()
    key = [key] if isinstance(key, str) else list(key)
    result = {
        get_values(row, key): get_values(row, value_cols) if value_cols else row
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def _columns(table):
    return [(field.name, str(field.type)) for field in table.schema]
