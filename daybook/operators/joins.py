"""Skew-tolerant join and ranking helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 100_000
# Key sets above the broadcast limit use a bitmap with 16 bits per key, capped at 64 MB.
MAX_BITMAP_WORDS = 8 << 20
# Chunks of this many bitmap words are sorted in parallel, so the final task only concatenates them.
BITMAP_CHUNK_WORDS = 4_096


def join_per_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed keys of `rows` across tasks. Skew handling requires a dedicated shuffle on both sides,
    which a plain join directly after a `groupBy` on the same keys lacks. Null-safe keys are hashed
    differently from grouping keys, so this join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti-join `rows` against `keys`, a single-column DataFrame with at most `n_keys` rows.

    Avoids shuffling wide rows just to drop a few. Small key sets are broadcast. Large ones are
    hashed into a bitmap of bounded size, and only rows that match the bitmap are joined.
    """
    return union_by_name(*anti_join_parts(rows, keys, n_keys))


def anti_join_parts(rows: DataFrame, keys: DataFrame, n_keys: int) -> list[DataFrame]:
    """Return the `anti_join_keys` result in parts: unshuffled rows, then any shuffled rows."""
    (key,) = keys.columns
    if n_keys == 0:
        return [rows]
    if n_keys <= MAX_BROADCAST_KEYS:
        return [rows.join(F.broadcast(keys), key, "left_anti")]
    might_match = might_be_in_keys(F.col(key), keys, n_keys)
    return [
        rows.filter(~might_match),
        rows.filter(might_match).join(keys, key, "left_anti"),
    ]


def join_sparse(rows: DataFrame, lookup: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Left-join a `lookup` of at most `n_keys` rows. Only `rows` that may match are shuffled."""
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup), key, "left")
    might_match = might_be_in_keys(F.col(key), lookup.select(key), n_keys)
    joined = rows.filter(might_match).join(lookup, key, "left")
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def might_be_in_keys(value: Column, keys: DataFrame, n_keys: int) -> Column:
    """Test whether `value` may be in the single column of `keys`, which must have the same type.

    Uses a single-hash Bloom filter, so rows can be filtered before a shuffle. False positives are
    possible, but false negatives are not.
    """
    n_words = min(n_keys // 4 + 1, MAX_BITMAP_WORDS)

    def hash_to_word_and_mask(key: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(key), F.lit(64 * n_words))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return F.shiftright(bit_index, 6).cast("int"), mask

    def collect_sorted_bits(sort_column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_column, "bits")))["bits"]

    zero_words = keys.sparkSession.range(n_words).select(
        F.col("id").cast("int"), F.lit(0).cast("long")
    )
    bitmap = (
        keys.select(*hash_to_word_and_mask(keys[0]))
        .union(zero_words)
        .toDF("word", "bits")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / BITMAP_CHUNK_WORDS).alias("chunk"))
        .agg(collect_sorted_bits("word").alias("bits"))
        .agg(F.flatten(collect_sorted_bits("chunk")))
    )
    word_index, mask = hash_to_word_and_mask(value)
    return F.get(bitmap.scalar(), word_index).bitwiseAND(mask) != 0


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in the column named by `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), each task
    shuffles only its local top `k` rows per group, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def union_by_name(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null.

    Columns with conflicting types across batches are cast to string, so no values are lost.
    """
    column_types: dict[str, set[str]] = {}
    for batch in batches:
        for name, type_name in batch.dtypes:
            column_types.setdefault(name, set()).add(type_name)
    conflicting = {
        name for name, types in column_types.items() if len(types - {"void"}) > 1
    }
    aligned = [
        batch.withColumns(
            {
                name: batch[name].cast("string")
                for name in conflicting & {*batch.columns}
            }
        )
        for batch in batches
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def distinct_days_array(rows: DataFrame, column: str) -> Column:
    """Return a scalar subquery holding a sorted array of the distinct non-null dates in `column`.

    The array size is bounded regardless of row count: 365 values for a year of data.
    """
    return rows.agg(F.sort_array(F.collect_set(column))).scalar()
