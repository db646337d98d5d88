"""Standardize actor and category spellings so that exact matches find all relevant rows."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import joins
from daybook.schema import EVENT_SCHEMA, INT, concat_schemas, build_schema

STANDARDIZED_SCHEMA = concat_schemas(EVENT_SCHEMA, build_schema(n_changed=INT))

# Maps each column to the vocabulary that its values come from.
VOCABULARIES = {
    "event_type": "event_type",
    "sub_event_type": "sub_event_type",
    **dict.fromkeys(("actor1", "actor2", "assoc_actor_1", "assoc_actor_2"), "actors"),
}


def find_replacements(events: DataFrame) -> DataFrame:
    """Map each non-standard `spelling` in a `vocabulary` to its `standard` spelling.

    Spellings are equivalent if they differ only in ASCII case or extra spaces. The standard is the
    most frequent one, with ties going to the first in sort order. Blank values map to null.
    """
    stack_args = (
        arg
        for column, vocab in VOCABULARIES.items()
        for arg in (F.lit(vocab), F.col(column))
    )
    single_spaced = F.regexp_replace(F.trim("spelling"), " +", " ")
    spelling_counts = (
        events.select(
            F.stack(F.lit(len(VOCABULARIES)), *stack_args).alias(
                "vocabulary", "spelling"
            )
        )
        .dropna()
        .groupBy("vocabulary", "spelling")
        .count()
        .withColumn(
            "name", F.translate(single_spaced, ascii_uppercase, ascii_lowercase)
        )
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("count"), "spelling"))
    standards = spelling_counts.groupBy("vocabulary", "name").agg(
        F.when(F.col("name") != "", most_frequent).alias("standard")
    )
    return (
        joins.join_per_key(spelling_counts, standards, ["vocabulary", "name"])
        .filter(~F.col("spelling").eqNullSafe(F.col("standard")))
        .select("vocabulary", "spelling", "standard")
    )


def apply_replacements(events: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply materialized `replacements` to `events`, counting each row's changes in `n_changed`.

    A small lookup table is broadcast. Otherwise, only rows that may need a change are shuffled.
    """
    events = events.withColumn("n_changed", F.lit(0))
    if (n_replacements := replacements.count()) <= joins.MAX_BROADCAST_KEYS:
        return _replace_spellings(events, F.broadcast(replacements))
    spellings = replacements.select("spelling")
    predicates = (
        joins.might_be_in_keys(F.col(column), spellings, n_replacements)
        for column in VOCABULARIES
    )
    is_candidate = reduce(or_, predicates)
    return events.filter(~is_candidate).unionByName(
        _replace_spellings(events.filter(is_candidate), replacements)
    )


def _replace_spellings(events: DataFrame, replacements: DataFrame) -> DataFrame:
    for column, vocabulary in VOCABULARIES.items():
        lookup = replacements.filter(F.col("vocabulary") == vocabulary)
        lookup = lookup.select(
            F.col("spelling").alias(column), F.struct("standard").alias("_new")
        )
        is_changed = F.col("_new").isNotNull()
        value = F.when(is_changed, F.col("_new.standard")).otherwise(F.col(column))
        events = (
            joins.join_per_key(events, lookup, [column], "left")
            .withColumns(
                {
                    column: value,
                    "n_changed": F.col("n_changed") + is_changed.cast("int"),
                }
            )
            .drop("_new")
        )
    return events
