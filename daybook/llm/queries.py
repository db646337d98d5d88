"""Queries that apply each operator to a full corpus table with production settings.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import join_lookup
from daybook.llm.embedding_dedup import GraphSearch, find_embedding_duplicates
from daybook.llm.filter_audit import audit_filters
from daybook.llm.html_text import extract_text
from daybook.llm.language import fit_language_dictionaries, identify_languages
from daybook.llm.minhash import MinHash, find_near_duplicates
from daybook.llm.mixing import Mix, mix_sources, cyclic_weights, word_count
from daybook.llm.neighbours import find_nearest_neighbours
from daybook.llm.piece_model import load_piece_model
from daybook.llm.pieces import encode_pieces
from daybook.llm.secret_scan import BASE_RULES, RULES, find_secrets, scan_secrets
from daybook.llm.spotsigs import assign_fingerprint_classes
from daybook.llm.tables import read_corpus
from daybook.llm.text_filters import compute_text_stats
from daybook.llm.trigram_store import TrigramStore
from daybook.llm.trigrams import build_trigram_query
from daybook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from daybook.llm.vector_codes import encode_vectors, fit_codebooks
from daybook.operators.joins import join_per_key
from daybook.session import materialize, new_work_path
from daybook.sources.tables import get_table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether the ids decode to its text."""
    encoded_df = encode_pieces(
        read_corpus(spark, data_dir, "documents"), load_piece_model()
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def build_training_mix(docs_df: DataFrame, size: Column) -> Mix:
    """Sample 150% of the corpus with cyclic source weights 3, 1, 2 and at most two epochs each."""
    weights = cyclic_weights(3, 1, 2)
    return mix_sources(
        docs_df, weights, F.array("source"), size, budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words `build_training_mix` samples per document, with source size and target."""
    docs_df = read_corpus(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mix = build_training_mix(sizes_df, F.col("size"))
    plan_df = mix.sources.withColumnRenamed("source", "key")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return join_lookup(mix.documents, F.col("source"), plan_df).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of `BASE_RULES` matches."""

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def indexed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a trigram index, then use it to find secrets without a full scan."""
    store = TrigramStore(
        spark, get_table_path(data_dir, "documents"), new_work_path(spark, "trigrams")
    )
    matches_df = find_secrets(
        store, [rule for rule in RULES if build_trigram_query(rule.pattern)]
    )
    return matches_df.select("doc_id", F.inline("secrets"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text."""
    pages_df = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "title", "text", F.length("text").alias("n_chars")
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.85 on 3-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHash(words=3, threshold=0.85)
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents and cluster those that share at least 80% of their signatures."""
    classes_df = assign_fingerprint_classes(
        read_corpus(spark, data_dir, "documents"), threshold=0.8
    )
    return classes_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document languages, training on two thirds of the labels; the rest are `held_out`."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    dictionaries = fit_language_dictionaries(docs_df.filter(~F.col("held_out")))
    predictions_df = identify_languages(docs_df, dictionaries)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    components_df = find_embedding_duplicates(vectors_df, GraphSearch(threshold=0.95))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's link-based scores."""
    verdicts_df = filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize vectors using 8 subspaces with 16 centroids each.

    Returns each vector's code, its quantization error, and the total error for its label.
    """
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors_df, n_parts=8, n_entries=16, rounds=6, scale=4096)
    encoded_df = encode_vectors(vectors_df, codebooks)
    codes_df = materialize(encoded_df.select("vec_id", "label", "code", "error"))
    label_errors_df = codes_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    return join_per_key(codes_df, materialize(label_errors_df), ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents removed per language at each step of every ordering of five quality filters.

    A text fails A if it is short, B if it has many repeated words, C if it has many capitals, D if
    it contains a symbol, and E if it is an exact duplicate of an earlier document.
    """
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels_df = (
        read_corpus(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(
            *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
        )
    )
    audit_df = audit_filters(
        compute_text_stats(docs_df).join(labels_df, "doc_id", "left"),
        failures={
            "A": F.col("n_words") < 100,
            "B": 100 * F.col("n_distinct_words") < 80 * F.col("n_words"),
            "C": 100 * F.col("n_capitals") > 10 * F.col("n_code_points"),
            "D": F.col("has_symbol"),
            "E": F.col("is_repeat"),
        },
        part=F.coalesce("lang", F.lit("")),
        marks={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )
    return audit_df.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )
