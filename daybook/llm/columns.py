"""Helpers for adding result columns without temporary names colliding with the caller's."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Return a unique column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a column, evaluating the struct only once."""
    struct_col = temp_column_name()
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns({f: F.col(struct_col)[f] for f in fields}).drop(
        struct_col
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, matching `key` to its `key` column, and add its other columns.

    The join is null-safe. This also gives both sides a dedicated shuffle, which adaptive query
    execution needs to split a skewed key across tasks.
    """
    key_col = temp_column_name()
    values_col = temp_column_name()
    values = F.struct(*(name for name in lookup_df.columns if name != "key"))
    packed_df = lookup_df.select(F.col("key").alias(key_col), values.alias(values_col))
    joined_df = df.join(packed_df, key.eqNullSafe(F.col(key_col)), how)
    return with_struct_fields(joined_df, F.col(values_col)).drop(key_col, values_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once, which Spark doesn't guarantee in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
