"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each input table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert_tables_equal(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [
        (field.name, get_type_name(field.type).removeprefix("large_"))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors can't reorder them."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
