"""Text statistics for heuristic quality filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import let, join_lookup, temp_column_name, with_struct_fields
from daybook.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#$%&*|]"


def compute_text_stats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace the text column with statistics computed over the full text.

    Adds `n_words` and `n_distinct_words` (split on ASCII whitespace and compared exactly),
    `n_code_points`, `n_capitals` (A to Z), `has_symbol` and `is_repeat`, which is true if a row
    with a smaller id has the same text. Null text is treated as empty. Rows with the same id are
    not duplicates of each other, and rows with a null id are ignored in duplicate detection. Texts
    are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    text = F.coalesce(text_col, F.lit(""))
    digest_col = temp_column_name()
    min_id_col = temp_column_name()
    word_counts = let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        ),
    )
    extra_columns = {
        "n_code_points": F.length(text).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "has_symbol": text.rlike(SYMBOL),
        digest_col: F.unhex(F.sha2(text, 256)),
    }
    stats = materialize(
        with_struct_fields(docs, word_counts).withColumns(extra_columns).drop(text_col)
    )
    duplicate_groups = (
        stats.groupBy(F.col(digest_col).alias("key"))
        .agg(F.when(F.count("*") > 1, F.min(id_col)).alias(min_id_col))
        .dropna()
    )
    is_duplicate = F.coalesce(F.col(min_id_col) < F.col(id_col), F.lit(False))
    flagged = join_lookup(stats, F.col(digest_col), duplicate_groups).withColumn(
        "is_repeat", is_duplicate
    )
    return flagged.drop(digest_col, min_id_col)
