"""Near-duplicate document detection with MinHash LSH.

1. Compute each document's MinHash signature in a single pass, using universal hash functions over
   its word shingles. Documents with identical shingle sets are reduced to one representative.
2. Assign documents to the same LSH bucket if their signatures match across an entire band.
3. Compare full signatures within each bucket and merge matches into clusters. A bucket larger than
   one block is merged unverified, and its signatures are checked in the next step.
4. Verify edges within each cluster on the full shingle sets, then compute connected components.

All comparisons run in bounded tiles (`tiles`), so no bucket is capped and no pairs are emitted.
Documents built from the same template can pass every signature check without being near-duplicates.
An exact prefix filter on their rarest shingles (`prefix_filter`) keeps that case linear as well.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import SLICE_BYTES, map_arrays, lengths_to_offsets
from daybook.llm.columns import join_lookup, temp_column_name
from daybook.llm.overlaps import TileSets, meets_threshold
from daybook.llm.prefix_filter import (
    filter_active_postings,
    build_prefix_postings,
    assign_tiles,
)
from daybook.llm.stars import find_star_components
from daybook.llm.tiles import label_within_tiles, label_in_blocks, labels_to_edges
from daybook.llm.waves import eager_shuffle_cleanup
from daybook.operators.joins import join_per_key, might_be_in_keys
from daybook.session import materialize, overridden

# Probability that signature verification rejects a pair exactly at the similarity threshold.
VERIFICATION_LOSS = 1e-7
SHINGLE_BATCH_SIZE = 256
# Up to this many candidates, direct comparison is cheaper than building the prefix filter.
FEW_OTHERS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Banding misses a pair of similarity s with probability (1 - s ** `rows`) ** `bands`: by default
    3 in a million at 0.8 and 7 in a billion at 0.85. A block holds about `block_rows` documents, or
    fewer if their shingles reach `block_bytes`.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 0
    block_rows: int = 512
    block_bytes: int = 4 << 20

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Short texts yield a single shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the signature: 16 bits of the minimum of each multiply-add hash function."""
        multipliers, addends = self._functions
        minima = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            hashed = shingles[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            hashed += addends
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return (minima >> np.uint64(24)).astype("<u2").tobytes()

    def relabel(self, items: pa.StructArray, labels: np.ndarray) -> None:
        """Merge labels in place for items that match on signature and, if present, on shingles."""
        sizes = items.field("n_shingles").to_numpy()
        signatures = b"".join(items.field("signature").to_pylist())
        signatures = np.frombuffer(signatures, "<u2").reshape(len(items), -1)
        sets, use_prefix_filter = None, False
        if "shingles" in items.type.names:
            sets = TileSets(
                items.field("shingles").flatten().to_numpy(), sizes, self._ratio
            )

        for i in range(len(items)):
            others = i + np.flatnonzero(labels[i:] != labels[i])
            if not len(others):
                break
            # Near-identical items all merge with the first item, before the filter is ever built.
            use_prefix_filter |= i > 0 and len(others) > FEW_OTHERS
            if sets and use_prefix_filter:
                others = others[sets.candidates[i, others]]
            pair = sizes[others], sizes[i]
            others = others[
                meets_threshold(np.minimum(*pair), np.maximum(*pair), self._ratio)
            ]
            agreements = (signatures[others] == signatures[i]).sum(axis=1)
            others = others[agreements >= self._min_agreements]
            if sets and len(others):
                others = others[sets.are_alike(i, others)]
            if len(others):
                merged_labels = np.unique(labels[[i, *others]])
                labels[np.isin(labels, merged_labels)] = merged_labels[0]

    def relabel_tiles(self, members: Column) -> Column:
        """Apply `relabel` to each tile in a column and return the updated labels."""

        def relabel_batch(tiles: pa.ListArray) -> pa.Array:
            offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
            rows = tiles.flatten()
            labels = rows.field("label").to_numpy().copy()
            items = rows.field("item")
            for start, end in pairwise(offsets.tolist()):
                self.relabel(items[start:end], labels[start:end])
            return pa.ListArray.from_arrays(offsets.astype(np.int32), labels)

        return map_arrays(members, "array<long>", lambda: relabel_batch)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            2**64, size=(2, self.bands * self.rows), dtype=np.uint64
        )
        return multipliers | np.uint64(1), addends

    @cached_property
    def _min_agreements(self) -> int:
        """Minimum number of matching hashes: the binomial quantile at `VERIFICATION_LOSS`."""
        n, p = self.bands * self.rows, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > VERIFICATION_LOSS
        )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` and a `kept` flag.

    Text is split on ASCII whitespace, and only A-Z is lowercased. `component_id` is the smallest id
    in the connected component, and that document is kept. Texts are never truncated. A text that is
    null or has no words has no shingles and matches nothing. Ids must be integers. Rows with the
    same id belong to the same component, and rows with a null id are kept with a null
    `component_id`.
    """
    sketches = _compute_sketches(docs, minhash, id_col, text_col)
    with eager_shuffle_cleanup(docs.sparkSession):
        components = _find_components(docs, sketches, minhash, id_col, text_col)
    labelled = join_lookup(sketches, F.col("id"), components)
    component_id = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, taking the first by text for each id."""
    with eager_shuffle_cleanup(docs.sparkSession):
        components = _find_components(
            docs,
            _compute_sketches(docs, minhash, id_col, text_col),
            minhash,
            id_col,
            text_col,
        )
    duplicate_ids = components.select(F.col("key").alias(id_col)).hint("shuffle_hash")
    rank_col = temp_column_name()
    deduplicated = (
        docs.filter(F.col(id_col).isNotNull())
        .join(duplicate_ids, id_col, "left_anti")
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(F.col(id_col).isNull()).unionByName(deduplicated)


def _compute_sketches(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `id`, text `checksum`, and shingle set size, `digest` and `signature`."""
    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
    )

    def sketch_text(text: bytes | None) -> tuple[int, bytes, bytes]:
        shingles = minhash.shingles(text or b"")
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash.signature(shingles),
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(sketch_text, texts.to_pylist()), sketch_type)

    schema = "n_shingles long, digest binary, signature binary"
    sketches = docs.select(
        *_id_and_checksum_columns(id_col, text_col),
        map_arrays(F.col(text_col).cast("binary"), schema, lambda: sketch_batch).alias(
            "sketch"
        ),
    )
    # Limit the batch size: both the JVM and the Python worker hold a full Arrow batch off-heap.
    with overridden(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
    ):
        return materialize(sketches.select("id", "checksum", "sketch.*"))


def _id_and_checksum_columns(id_col: str, text_col: str) -> tuple[Column, Column]:
    return F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias(
        "checksum"
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Map each id (`key`) to its `component_id`, omitting the smallest id of each component."""
    valid = sketches.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    first = F.min(F.struct("id", "checksum", "n_shingles", "signature")).alias("first")
    unique_sketches = materialize(
        valid.groupBy("digest").agg(first).select("digest", "first.*")
    )
    exact_edges = join_per_key(
        valid.select("digest", F.col("id").alias("a")),
        unique_sketches.select("digest", F.col("id").alias("b")),
        ["digest"],
    )
    candidates = _build_candidates(
        docs.select(*_id_and_checksum_columns(id_col, text_col), text_col),
        unique_sketches,
        minhash,
    )
    return find_star_components(
        _verify_candidates(candidates, minhash).unionByName(exact_edges.drop("digest"))
    )


def _build_candidates(
    texts: DataFrame, unique_sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidates with their cluster (`group`) and shingles, shuffling only their texts."""
    buckets = _build_lsh_buckets(unique_sketches, minhash)
    is_small = F.col("n") <= minhash.block_rows
    verified = label_within_tiles(
        buckets.filter(is_small)
        .select("bucket", "id", "id")
        .toDF("tile", "id", "label"),
        unique_sketches.select("id", F.struct("n_shingles", "signature").alias("item")),
        minhash.relabel_tiles,
    )
    edges = labels_to_edges(verified).union(
        buckets.filter(~is_small).select("id", "first")
    )
    clusters = find_star_components(edges).toDF("id", "group")
    roots = clusters.select(F.col("group").alias("id"), "group").distinct()
    clusters = materialize(clusters.unionByName(roots))

    def shingle_batch(values: pa.Array) -> pa.Array:
        sets = [minhash.shingles(value).view(np.int64) for value in values.to_pylist()]
        return pa.array(sets, pa.list_(pa.int64()))

    maybe_candidate = might_be_in_keys(
        F.col("id"), clusters.select("id"), clusters.count()
    )
    members = unique_sketches.filter(maybe_candidate).join(
        clusters.hint("shuffle_hash"), "id"
    )
    shingles = map_arrays(
        F.col("text").cast("binary"), "array<long>", lambda: shingle_batch
    )
    weight = F.greatest(
        8 * F.col("n_shingles") / minhash.block_bytes, F.lit(1 / minhash.block_rows)
    )
    item = F.struct("n_shingles", "signature", shingles.alias("shingles"))
    return materialize(
        texts.toDF("id", "checksum", "text")
        .filter(maybe_candidate)
        .join(members.hint("shuffle_hash"), ["id", "checksum"])
        .dropDuplicates(["id", "checksum"])
        .select("group", "id", weight.alias("weight"), item.alias("item"))
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges that give the same components as comparing all pairs within each cluster."""
    items = candidates.select("id", "item")
    labelled = label_in_blocks(candidates.drop("item"), items, minhash.relabel_tiles)
    unmatched = labelled.filter(
        (F.col("n_blocks") > 1) & (F.col("label") != F.col("pivot"))
    )
    if not unmatched.count():
        return labels_to_edges(labelled)

    unresolved = join_per_key(
        labelled, unmatched.select("group").distinct(), ["group"], "left_semi"
    )
    unresolved = materialize(unresolved.select("id", "label", "weight"))
    # Salt shingles with the cluster id so that their frequencies are counted per cluster.
    elements = F.transform(
        "item.shingles", lambda shingle: shingle.bitwiseXOR(F.xxhash64("group"))
    )
    sets = candidates.join(unresolved, "id", "left_semi").select(
        "id", elements.alias("elements")
    )
    postings = materialize(
        build_prefix_postings(sets, minhash.threshold).join(unresolved, "id")
    )
    postings = materialize(filter_active_postings(postings, minhash.threshold))
    if not postings.count():
        return labels_to_edges(labelled)
    tiled = assign_tiles(postings, minhash.threshold)
    return labels_to_edges(labelled).union(
        labels_to_edges(label_within_tiles(tiled, items, minhash.relabel_tiles))
    )


def _build_lsh_buckets(unique_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each non-singleton `bucket`, with its size `n` and minimum id `first`.

    Buckets with identical members are deduplicated.
    """
    band_bytes = 2 * minhash.rows
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(minhash.bands)
    )
    members = unique_sketches.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "id"
    )
    members_hash = F.bit_xor(F.xxhash64("id")).alias("roster")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("id").alias("first"), members_hash)
        .filter(F.col("n") > 1)
        .groupBy("n", "first", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        members.join(buckets.drop("roster").hint("shuffle_hash"), "bucket")
    )
