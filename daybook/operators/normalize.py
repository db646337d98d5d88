"""Normalize raw feed records into typed events."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.parsing import (
    cast_double,
    cast_int,
    extract_year,
    null_if_blank,
    parse_date,
    parse_epoch,
)
from daybook.functions.text import column_names, quoted
from daybook.schema import EVENT_COLUMNS, FEED_FIELDS, RENAMED_FIELDS, STRING

# Type conversion for each non-string feed field.
CONVERSIONS = {
    "event_date": parse_date,
    "timestamp": parse_epoch,
    "year": extract_year,
    "fatalities": cast_int,
    "geo_precision": cast_int,
    "time_precision": cast_int,
    "inter1": cast_int,
    "inter2": cast_int,
    "interaction": cast_int,
    "latitude": cast_double,
    "longitude": cast_double,
}


def rename_columns(
    records: DataFrame, name_map: Mapping[str, str] = RENAMED_FIELDS
) -> DataFrame:
    """Rename feed fields to their event table column names."""
    return records.withColumnsRenamed(dict(name_map))


def blank_to_null(records: DataFrame) -> DataFrame:
    """Replace "" with null in every string column. Whitespace and "null" are left unchanged."""
    return records.select(
        *(_clean_column(records, name).alias(name) for name in records.columns)
    )


def typed_columns(get_raw_column: Callable[[str], Column]) -> list[Column]:
    """Build the 31 typed event columns, given a function returning each field's string column."""
    return [
        CONVERSIONS.get(field, null_if_blank)(get_raw_column(field)).alias(column)
        for field, column in zip(FEED_FIELDS, EVENT_COLUMNS, strict=True)
    ]


def normalize_events(records: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Cast raw batch or streaming records. All rows are kept, and invalid values become null.

    The result has the `leading` columns, the 31 event columns, and then any extra input columns,
    so that fields newly added to the feed reach storage. Known fields missing from the input are
    null.
    """
    input_types = dict(records.dtypes)

    def get_raw_column(field: str) -> Column:
        column = F.col(field) if field in input_types else F.lit(None)
        return column if input_types.get(field) == "string" else column.cast("string")

    event_cols = typed_columns(get_raw_column)
    extra_names = [
        name for name in input_types if name not in FEED_FIELDS and name not in leading
    ]
    name_map = column_names(extra_names, taken=(*leading, *EVENT_COLUMNS))
    passthrough_cols = [
        _clean_column(records, name).alias(name_map[name]) for name in extra_names
    ]
    return records.select(*leading, *event_cols, *passthrough_cols)


def typed_updates(records: DataFrame) -> DataFrame:
    """Normalize weekly update records, keeping `record_id` first and dropping `batch_date`."""
    return normalize_events(records.drop("batch_date"), leading=["record_id"])


def typed_events(records: DataFrame) -> DataFrame:
    """Normalize weekly update records into events, dropping the ingestion metadata columns."""
    return normalize_events(records.drop("record_id", "batch_date"))


def _clean_column(records: DataFrame, name: str) -> Column:
    column = F.col(quoted(name))
    return null_if_blank(column) if records.schema[name].dataType == STRING else column
