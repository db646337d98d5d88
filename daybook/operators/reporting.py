"""Text search over event notes and coverage metrics per source outlet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import row_and_fatality_aggregates, total
from daybook.functions.text import count_phrase, split_distinct_items, tokenize_term


def notes_search(
    events: DataFrame,
    terms: Sequence[str],
    columns: Sequence[str] = ("data_id", "event_date", "location"),
) -> DataFrame:
    """Return one row per event and term found in its notes, with the number of occurrences.

    Tokens are alphanumeric runs, so "power line" matches "POWER-line" but not "powerline".
    """
    terms = list(dict.fromkeys(terms))
    notes = F.col("notes")

    def count_hits(term: str) -> Column:
        # Prefilter on the longest token: most notes lack it, and it is much cheaper to search for.
        longest_token = F.upper(F.lit(max(tokenize_term(term), key=len)))
        n_hits = F.when(
            F.col("capitals").contains(longest_token), count_phrase(notes, term)
        )
        return F.struct(F.lit(term).alias("term"), n_hits.alias("n_hits"))

    events_with_notes = events.filter(notes.isNotNull()).withColumn(
        "capitals", F.upper(notes)
    )
    hit_counts = events_with_notes.select(
        *columns, F.inline(F.array(*map(count_hits, terms)))
    )
    return hit_counts.filter(F.col("n_hits") > 0)


def source_coverage(events: DataFrame) -> DataFrame:
    """Compute row count, sole-source row count, fatalities and distinct provinces per outlet.

    Rows are pre-aggregated by source list, so each distinct list is split only once per province.
    """
    sources = (
        events.filter(F.col("source").isNotNull())
        .groupBy("source", "admin1")
        .agg(*row_and_fatality_aggregates())
        .withColumn("outlets", split_distinct_items(F.col("source")))
    )
    # With a plain explode, Catalyst would push a per-row empty-array check below the aggregation.
    return (
        sources.withColumns(
            {"sole": F.size("outlets") == 1, "outlet": F.explode_outer("outlets")}
        )
        .filter(F.col("outlet").isNotNull())
        .groupBy("outlet")
        .agg(
            total("n_rows").alias("n_rows"),
            total(F.when(F.col("sole"), F.col("n_rows"))).alias("n_sole"),
            total("fatalities").alias("fatalities"),
            F.count_distinct("admin1").alias("n_provinces"),
        )
    )
