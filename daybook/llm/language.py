"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from its vocabulary. The full text is
compressed with every dictionary, and the smallest output determines the predicted language. A
baseline with no dictionary is also compared, so text in an unseen language gets a low margin.
"""

from collections.abc import Mapping
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import Kernel, map_arrays
from daybook.llm.columns import with_struct_fields
from daybook.operators.joins import top_per_group
from daybook.schema import DOUBLE, STRING, build_schema
from daybook.session import materialize, small_frame

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in chunks, or a long text would mostly match its own content instead of the dictionary.
CHUNK_BYTES = 1024
# Per-chunk overhead of a frame with no magic number, content size or checksum.
FRAME_BYTES = 5

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_language_dictionaries(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 2_000,
    dictionary_bytes: int = 64 << 10,
    total_rows: int = 500_000,
    total_bytes: int = 16 << 20,
    seed: int = 0,
) -> dict[str, bytes]:
    """Fit a compression dictionary for each label, ordered by descending label frequency.

    Training uses up to `sample_rows` distinct, untruncated texts per label. Texts are sampled by a
    seeded content hash, so partitioning and heavily duplicated texts don't bias the sample. Rows
    with a null label, null text or no words contribute nothing to the dictionaries.

    Any number of labels is supported. With many labels, the `total_rows` sample budget and the
    `total_bytes` dictionary budget are split evenly. If there are more labels than `total_rows`,
    the most frequent labels get one text each.
    """
    df = labelled_df.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    df = df.dropna(subset="label")
    label_counts_df = df.groupBy("label").count().orderBy(F.desc("count"), "label")
    languages = [row.label for row in label_counts_df.limit(total_rows).collect()]
    if not languages:
        return {}
    sample_rows = min(sample_rows, total_rows // len(languages))
    dictionary_bytes = min(dictionary_bytes, max(1, total_bytes // len(languages)))

    normalized_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / 2**53
    eligible_df = _with_label_value(df.dropna(), dict.fromkeys(languages, 0.0))
    hashed_df = eligible_df.select("label", "text", normalized_hash.alias("draw"))
    cutoffs = _compute_sample_cutoffs(
        materialize(hashed_df.select("label", "draw").distinct()), sample_rows
    )
    if not cutoffs:
        return {}

    sample_df = _with_label_value(hashed_df, cutoffs).filter(
        F.col("draw") <= F.col("value")
    )
    sample_df = materialize(sample_df.dropDuplicates(["label", "draw"]))
    dictionaries = _build_dictionaries(sample_df, dictionary_bytes)
    return {
        language: dictionaries[language]
        for language in languages
        if language in dictionaries
    }


def identify_languages(
    df: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, its `score`, and a `rejected` flag for scores below `min_margin`.

    The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the next best
    compressor, measured on the full text regardless of length. Ties resolve to the first language
    with a score of 0. Text that is null or has no letters is labelled `und`, scored 0 and rejected,
    as is all text if there are no dictionaries. Identical texts get identical results.
    """
    languages = list(dictionaries)
    return_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def create_kernel() -> Kernel:
        compressors = [
            _create_compressor(content) for content in [*dictionaries.values(), b""]
        ]

        def predict_language(value: str | None) -> tuple[str, float]:
            if not languages or not any(map(str.isalpha, value or "")):
                return UNDETERMINED, 0.0
            normalized = b" %b " % b" ".join(_tokenize(value))
            chunks = [
                normalized[i : i + CHUNK_BYTES]
                for i in range(0, len(normalized), CHUNK_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(chunk)) - FRAME_BYTES for chunk in chunks)
                for compressor in compressors
            ]
            best_index = sizes.index(min(sizes[:-1]))
            best_size = sizes.pop(best_index)
            return languages[best_index], max(0.0, 1 - best_size / min(sizes))

        return lambda texts: pa.array(
            map(predict_language, texts.to_pylist()), return_type
        )

    prediction = map_arrays(
        F.col(text), "lang_pred string, score double", create_kernel
    )
    is_rejected = (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    return with_struct_fields(df, prediction).withColumn("rejected", is_rejected)


def _compute_sample_cutoffs(hashes_df: DataFrame, sample_rows: int) -> dict[str, float]:
    """Return the cutoff that selects each label's `sample_rows` smallest hashes.

    The hashes, in the `draw` column, must be distinct within each label and between 0 and 1.
    """
    text_counts = dict(hashes_df.groupBy("label").count().collect())
    target_rows = sum(min(count, sample_rows) for count in text_counts.values())
    # Rank only about `n_candidates` hashes per label so the ranking cost doesn't grow with the
    # input. If too few hashes happen to fall in that range, widen it and retry.
    n_candidates, cutoff_rows = 2 * sample_rows, []
    while sum(row.n_chosen for row in cutoff_rows) < target_rows:
        candidates_df = _with_label_value(hashes_df, text_counts).filter(
            F.col("draw") * F.col("value") < n_candidates
        )
        by_label = top_per_group(
            candidates_df, ["label"], ["draw"], sample_rows
        ).groupBy("label")
        cutoff_rows = by_label.agg(
            F.count("*").alias("n_chosen"), F.max("draw").alias("draw")
        ).collect()
        n_candidates *= 2
    return {row.label: row.draw for row in cutoff_rows}


def _with_label_value(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Add each label's `value`, dropping rows whose `label` is not in `values`.

    The lookup table is safe to broadcast because fitting caps the number of labels.
    """
    lookup_df = small_frame(
        df.sparkSession, values.items(), build_schema(label=STRING, value=DOUBLE)
    )
    return df.join(F.broadcast(lookup_df), "label")


def _tokenize(text: str) -> list[bytes]:
    """Split text into lowercase words, preserving order and removing consecutive duplicates.

    Digits and punctuation don't distinguish languages. Neither does an immediately repeated word,
    which matches its previous occurrence regardless of the dictionary.
    """
    return [
        word
        for word, _ in groupby(text.lower().encode().translate(_LETTERS_ONLY).split())
    ]


def _build_dictionaries(sample_df: DataFrame, max_bytes: int) -> dict[str, bytes]:
    """Build each label's dictionary from its most frequent words.

    The most frequent words go last, where matches are cheapest to encode. Using raw text would be
    less accurate: a licence or quotation in one language's sample would bias every text containing
    it toward that language. Only about `max_bytes` bytes per label are collected to the client.
    """

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            ([*{*_tokenize(text)}] for text in texts.to_pylist()), pa.list_(pa.binary())
        )

    words = map_arrays(F.col("text"), "array<binary>", lambda: extract_distinct_words)
    word_counts_df = (
        sample_df.select("label", words.alias("words"))
        .select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    length = F.octet_length("word")
    window = Window.partitionBy("label").orderBy(F.desc("count"), length, "word")
    offsets_df = word_counts_df.withColumn(
        "before", F.sum(length + 1).over(window) - length - 1
    )
    # If a word overflows the start of the dictionary, keep only its suffix.
    entry = F.struct("before", F.substring("word", -max_bytes, max_bytes).alias("word"))
    sorted_words = F.sort_array(F.collect_list(entry), asc=False)["word"]
    vocabulary_df = (
        offsets_df.filter(F.col("before") < max_bytes)
        .groupBy("label")
        .agg(sorted_words)
    )
    return {
        label: (b" %b " % b" ".join(words))[-max_bytes:]
        for label, words in vocabulary_df.collect()
    }


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length stores literals uncompressed. With entropy coding they
    # would cost about as much as a short match, and all dictionaries would give similar sizes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=(
            min(max(len(dictionary).bit_length() + 1, 8), 17) if dictionary else 17
        ),
        window_log=18,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=parameters)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
