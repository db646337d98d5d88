"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is materialized to Parquet, so losing an executor recomputes at most one stage's tasks. All
stages except the last return the `documents` schema and ignore extra columns. Every stage accepts
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.language import fit_language_dictionaries, identify_languages
from daybook.llm.minhash import MinHash, drop_near_duplicates
from daybook.llm.mixing import explode_copies, word_count
from daybook.llm.piece_model import load_piece_model
from daybook.llm.pieces import encode_pieces
from daybook.llm.queries import build_training_mix
from daybook.llm.secret_scan import redact_secrets, scan_secrets
from daybook.llm.tables import read_corpus
from daybook.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confidently identified language and set `lang` to the prediction.

    Language dictionaries are fitted on the input's existing labels. Texts that are null or contain
    no letters are dropped, as are all texts if none is labeled. Long texts are not truncated, and
    duplicate rows are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    identified = identify_languages(docs, fit_language_dictionaries(docs)).filter(
        ~F.col("rejected")
    )
    return identified.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest id.

    Duplicate rows collapse to one. Null texts, texts without words and rows with a null id are
    always kept. Long texts are not truncated.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), MinHash(words=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, leaving documents without secrets unchanged.

    Null and empty texts pass through, long texts are scanned in full, and duplicate rows are kept.
    """
    redacted = redact_secrets(scan_secrets(docs.select(*COLUMNS)))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit zero, one or two copies of each document, as sampled by `build_training_mix`.

    A null source is treated as a separate source. Texts that are null or contain no words are never
    sampled. Long texts are not truncated, and duplicate rows are sampled together.
    """
    mix = build_training_mix(docs.select(*COLUMNS), word_count(F.col("text")))
    return explode_copies(mix.documents)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and whether the ids decode back to its text.

    All three are null for a null text, and an empty text yields no ids. Long texts are not
    truncated, and duplicate rows get identical token ids.
    """
    encoded = encode_pieces(docs.select(*COLUMNS), load_piece_model())
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
