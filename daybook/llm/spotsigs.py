"""SpotSigs document fingerprinting using only built-in DataFrame functions.

Stopwords act as anchors that distinguish prose from menus or tables. A signature is an anchor plus
the chain of content words after it, and a fingerprint is a text's set of signatures (Theobald,
Siddharth and Paepcke, 2008). Similar sets must have similar sizes, so sets are partitioned by size
and most comparisons are pruned before any element is read.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import let, join_lookup, temp_column_name
from daybook.llm.prefix_filter import (
    ROUNDING_TOLERANCE,
    assign_primary_lists,
    filter_active_postings,
    build_prefix_postings,
    assign_tiles,
)
from daybook.llm.running import with_lead_columns
from daybook.llm.stars import find_star_components
from daybook.llm.tiles import label_within_tiles, label_in_blocks, labels_to_edges
from daybook.llm.waves import eager_shuffle_cleanup
from daybook.operators.joins import join_per_key
from daybook.session import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from had has have in is it of on that the this to was were with
    au avec dans de des du en est et il la le les par pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())
# Pairs of sets whose sizes alone rule out this similarity are scored as 0.
MIN_SIMILARITY = 0.05
# Signature budget per block. A block holds fewer sets if their total would exceed it.
BLOCK_SIGNATURES = 1 << 18


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Compute the sorted, distinct 64-bit signatures of the full text in linear time.

    Words are lowercased runs of letters and digits. An anchor's chain takes every `distance`-th
    content word after it, up to `chain` words. If no anchor has a chain, every word is used as an
    anchor. Text without words gets a single signature, the hash of the whole string. Null or empty
    text has no signatures. Identical texts have identical signatures.
    """
    text = F.coalesce(text, F.lit(""))
    offsets = [distance * (i + 1) - 1 for i in range(chain)]

    def hash_chain(anchor: Column, tokens: Column, start: Column) -> Column:
        return F.xxhash64(
            anchor, *(F.get(tokens, start + offset) for offset in offsets)
        )

    def build_anchored_signatures(words: Column, anchor_positions: Column) -> Column:
        # Anchor k at position pos is preceded by pos - k content words.
        def hash_all_chains(content_words: Column) -> Column:
            positions = F.filter(anchor_positions, lambda pos: pos.isNotNull())
            with_chain = F.filter(
                positions, lambda pos, k: pos - k < F.size(content_words)
            )
            return F.transform(
                with_chain,
                lambda pos, k: hash_chain(words[pos], content_words, pos - k),
            )

        return let(
            F.filter(words, lambda _, pos: anchor_positions[pos].isNull()),
            hash_all_chains,
        )

    def build_signatures(words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors), pos)
        )
        unanchored = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        return let(
            let(
                anchor_positions,
                lambda positions: build_anchored_signatures(words, positions),
            ),
            lambda anchored: F.when(F.size(anchored) > 0, anchored)
            .when((F.size(words) > 0) | (text == ""), unanchored)
            .otherwise(F.array(F.xxhash64(text))),
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(let(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Format the signatures as a space-separated string of hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Return the set's size partition. Non-empty sets that meet `threshold` are at most 1 apart."""
    return _partition_for_length(F.size(signatures), threshold)


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes alone rule out `threshold`.

    Two empty sets have a similarity of 1. `threshold` must be positive.
    """
    sizes = F.size(left), F.size(right)
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    passes_size_filter = (partition_gap <= 1) & (
        F.least(*sizes) >= (threshold - ROUNDING_TOLERANCE) * F.greatest(*sizes)
    )
    intersection_size = F.size(F.array_intersect(left, right))
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(
            passes_size_filter,
            let(intersection_size, lambda n: n / (sizes[0] + sizes[1] - n)),
        )
        .otherwise(0.0)
    )


def compare_with_next(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `signatures`, the next text by id (`next_text`) and the similarity to it (`near_next`).

    In an ordered crawl or edit history, this identifies rows that are revisions of their neighbour.
    See `running.with_lead_columns` for the row order. Null and empty texts have no signatures. The
    similarity is 0 if the set sizes alone rule out `min_similarity`.
    """
    next_signatures_col = temp_column_name()
    paired = with_lead_columns(
        docs,
        id_col,
        derived={"signatures": spot_signatures(F.col(text_col))},
        passed={text_col: "next_text", "signatures": next_signatures_col},
    )
    similarity = pruned_jaccard(
        F.col("signatures"), F.col(next_signatures_col), min_similarity
    )
    return paired.withColumn("near_next", similarity).drop(next_signatures_col)


def compare_with_version(
    docs: DataFrame, version: str, text: Column, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Compare each document with `text`, adding `<version>_signatures` and `near_<version>`.

    `docs` must have a `signatures` column. Null handling and pruning match `compare_with_next`.
    """
    version_signatures_col = f"{version}_signatures"
    similarity = pruned_jaccard(
        F.col("signatures"), F.col(version_signatures_col), min_similarity
    )
    return docs.withColumn(version_signatures_col, spot_signatures(text)).withColumn(
        f"near_{version}", similarity
    )


def assign_fingerprint_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 128,
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, `fingerprint` and `class_id`.

    Documents are connected if their signature similarity is at least `threshold`, and `class_id` is
    the smallest id in the connected component. The search is exact and compares two blocks of about
    `block_rows` sets at a time. A document without signatures matches nothing, and a null id gets a
    null class. Rows with the same id share a class.
    """
    signatures = spot_signatures(F.col(text_col)).alias("signatures")
    signature_sets = materialize(docs.select(F.col(id_col).alias("id"), signatures))
    valid_sets = signature_sets.filter(
        F.col("id").isNotNull() & (F.size("signatures") > 0)
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        distinct_sets = materialize(
            valid_sets.groupBy("signatures").agg(
                F.min("id").alias("id"), F.count("*").alias("n")
            )
        )
        duplicate_sets = distinct_sets.filter(F.col("n") > 1).select(
            "signatures", F.col("id").alias("first")
        )
        duplicates = join_per_key(
            valid_sets, duplicate_sets.hint("shuffle_hash"), ["signatures"]
        )
        edges = _find_links(distinct_sets, threshold, block_rows).union(
            duplicates.select("id", "first")
        )
        components = find_star_components(edges)
    return join_lookup(
        signature_sets, F.col("id"), components.hint("shuffle_hash")
    ).select(
        F.col("id").alias(id_col),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("class_id"),
    )


def _find_links(
    distinct_sets: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs meeting `threshold`."""
    # Each size partition has its own posting lists. Every set is also indexed in the next one.
    partition = _partition_for_length(F.col("size"), threshold)
    weight = F.greatest(F.col("size") / BLOCK_SIGNATURES, F.lit(1 / block_rows))
    postings = (
        build_prefix_postings(
            distinct_sets.withColumnRenamed("signatures", "elements"), threshold
        )
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .withColumns({"list": F.xxhash64("list", "partition"), "weight": weight})
        .withColumn("label", F.col("id"))
        .drop("partition")
    )
    postings = materialize(filter_active_postings(materialize(postings), threshold))

    # Near-duplicates share a primary posting list, so merge them there before comparing blocks.
    items = distinct_sets.select("id", F.col("signatures").alias("item"))
    relabel = partial(_merge_tile_labels, threshold=threshold)
    primary_postings = assign_primary_lists(postings).select(
        F.col("home").alias("group"), "id", "weight"
    )
    labelled = label_in_blocks(primary_postings, items, relabel)
    relabelled = postings.drop("label", "length").join(
        labelled.select("id", "label"), "id"
    )
    active_postings = materialize(filter_active_postings(relabelled, threshold))
    if not active_postings.count():
        return labels_to_edges(labelled)
    tile_labels = label_within_tiles(
        assign_tiles(active_postings, threshold), items, relabel
    )
    return labels_to_edges(labelled).union(labels_to_edges(tile_labels))


def _merge_tile_labels(members: Column, threshold: float) -> Column:
    """Compare each tile member with later, differently labelled ones and merge labels on a match."""
    indices = F.sequence(F.lit(0), F.size(members) - 1)

    def merge_later_matches(labels: Column, i: Column) -> Column:
        def is_match(label: Column, j: Column) -> Column:
            similarity = pruned_jaccard(
                members[i]["item"], members[j]["item"], threshold
            )
            return (j == i) | (j > i) & (label != labels[i]) & (similarity >= threshold)

        def merge_labels(matched: Column) -> Column:
            merged = F.transform(
                labels,
                lambda label: F.when(
                    F.array_contains(matched, label), matched[0]
                ).otherwise(label),
            )
            return F.when(F.size(matched) > 1, merged).otherwise(labels)

        return let(
            F.sort_array(F.array_distinct(F.filter(labels, is_match))), merge_labels
        )

    return F.aggregate(indices, members["label"], merge_later_matches)


def _partition_for_length(length: Column, threshold: float) -> Column:
    return F.floor(
        F.log(F.greatest(length, F.lit(1))) / (ROUNDING_TOLERANCE - math.log(threshold))
    )
