"""Distributed ordered window operations for keys or tables too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import temp_column_name
from daybook.operators.joins import join_per_key
from daybook.session import materialize

# Inputs with at most this many rows fit in a single task and skip range partitioning.
SINGLE_SPAN_MAX_ROWS = 1_024
SPANS_PER_PARTITION = 4


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each of `values` over all preceding rows with the same key.

    Summing a constant 1 gives a zero-based row number. Ties in `order` are broken
    nondeterministically, null keys form their own group, and null values are ignored.

    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned
    into spans, and each row's prefix sum within its span is added to the total of the preceding
    spans.
    """
    tiebreak_col = temp_column_name()
    span_col = temp_column_name()
    offset_col = temp_column_name()

    def sum_preceding(
        name: str, partition_by: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    # Tie-breakers and span ids are nondeterministic, so materialize each before use.
    materialized = materialize(
        df.withColumns({tiebreak_col: F.monotonically_increasing_id(), **values})
    )
    if materialized.count() <= SINGLE_SPAN_MAX_ROWS:
        sums = {
            name: sum_preceding(name, keys, *order, tiebreak_col) for name in values
        }
        return materialized.withColumns(sums).drop(tiebreak_col)

    partitioned = materialized.repartitionByRange(*keys, *order, tiebreak_col)
    with_spans = materialize(partitioned.withColumn(span_col, F.spark_partition_id()))
    totals = with_spans.groupBy(*keys, span_col).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = F.struct(
        *(sum_preceding(name, keys, span_col).alias(name) for name in values)
    )
    with_offsets = join_per_key(
        with_spans,
        totals.select(*keys, span_col, offsets.alias(offset_col)),
        [*keys, span_col],
    )
    sums = {
        name: F.col(offset_col)[name]
        + sum_preceding(name, [*keys, span_col], *order, tiebreak_col)
        for name in values
    }
    return with_offsets.withColumns(sums).drop(tiebreak_col, span_col, offset_col)


def with_lead_columns(
    df: DataFrame, key: str, derived: Mapping[str, Column], passed: Mapping[str, str]
) -> DataFrame:
    """Add the next row's value of each column in `passed`, which maps input to output names.

    Rows are ordered by the integer `key`, wrapping around from the last row to the first. Ties are
    broken by the hash of the first `passed` column, so identical rows are adjacent. A row with a
    null key gets its own values. The `derived` columns are computed once per row after the shuffle
    and may also appear in `passed`.

    Rows are split into key ranges (spans) with balanced row counts. Each span also receives a copy
    of the next span's first row as a lookahead.
    """
    span_col = temp_column_name()
    lookahead_col = temp_column_name()
    tiebreak_col = temp_column_name()
    sort_key = F.col(key).cast("long")
    keyed = df.filter(sort_key.isNotNull()).withColumn(
        tiebreak_col, F.xxhash64(next(iter(passed)))
    )
    boundaries = _compute_span_boundaries(keyed.select(sort_key.alias("key")))
    is_span_start = _long_array_literal(boundaries)[F.col(span_col)] == sort_key
    lookahead_flags = F.when(is_span_start, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    partitioned = (
        keyed.withColumn(span_col, _span_index(sort_key, boundaries))
        .withColumn(lookahead_col, F.explode(lookahead_flags))
        .withColumn(
            span_col,
            F.pmod(
                F.col(span_col) - F.col(lookahead_col).cast("int"),
                F.lit(len(boundaries)),
            ),
        )
        .repartition(span_col)
    )
    window = Window.partitionBy(span_col).orderBy(lookahead_col, sort_key, tiebreak_col)
    with_leads = (
        partitioned.withColumns(derived)
        .withColumns(
            {name: F.lead(column).over(window) for column, name in passed.items()}
        )
        .filter(~F.col(lookahead_col))
        .drop(span_col, lookahead_col, tiebreak_col)
    )
    null_key_rows = df.filter(sort_key.isNull()).withColumns(derived)
    return with_leads.union(
        null_key_rows.withColumns(
            {name: F.col(column) for column, name in passed.items()}
        )
    )


def _compute_span_boundaries(keys: DataFrame) -> list[int]:
    """Return the sorted minimum `key` of each span, using a few spans per shuffle partition."""
    n_spans = SPANS_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = F.expr(
        f"array({', '.join(f'{i / n_spans}D' for i in range(n_spans))})"
    )
    if not (
        quantiles := keys.agg(F.percentile_approx("key", probabilities)).first()[0]
    ):
        return [0]
    # Quantiles are computed in floating point, so large values may not match an actual key.
    spans = keys.groupBy(
        _span_index(F.col("key"), sorted(set(quantiles))).alias("span")
    )
    return sorted(min_key for _, min_key in spans.agg(F.min("key")).collect())


def _span_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Binary search for the index of the last boundary <= `key`, or 0 if there is none."""
    boundary_array = _long_array_literal(boundaries)

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride) <= key, index + stride
        ).otherwise(index)

    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _long_array_literal(numbers: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")
