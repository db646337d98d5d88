"""Exact top-k nearest neighbour search for a tile's queries within their probed buckets.

Candidates first get a fast approximate score: each large bucket is scored against its queries by
matrix multiplication, while members of small buckets are gathered per query. Only candidates within
rounding error of a query's top k are then rescored with a deterministic summation order.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm.batches import lengths_to_offsets, concat_ranges
from daybook.llm.vectors import to_padded_matrix

SCORED_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)

# Number of array elements processed per batch, sized to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 1 << 18
# Minimum bucket size at which matrix multiplication is faster. Does not affect the result.
MATRIX_ROWS = 32
# Summation order changes an inner product by far less than this fraction of its upper bound.
ROUNDING_TOLERANCE = 1e-10


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


class _ScoreBlock(NamedTuple):
    """Approximate scores (`rough`) for a batch of query indices (`asking`).

    `members` holds candidate indices: one row per query (padded with -1), or one shared row.
    """

    asking: np.ndarray
    members: np.ndarray
    rough: np.ndarray


def rerank(
    members: pa.Table,
    probes: pa.Table,
    k: int,
    width: int,
    shift: int,
    matrix_rows: int = MATRIX_ROWS,
) -> pa.Table:
    """Return the top `k` bucket members for each query in `probes`.

    Each query's `probed` column lists the low `shift` bits of the buckets to search. Members that
    cannot reach the query's minimum score, `floor`, are pruned.
    """
    if not (len(members) and len(probes)):
        return SCORED_SCHEMA.empty_table()
    members, probed = members.sort_by("bucket"), probes["probed"].combine_chunks()
    corpus, queries = (
        _VectorBatch(table["id"].to_numpy(), to_padded_matrix(table["vector"], width))
        for table in (members, probes)
    )
    probe_buckets = probed.flatten().to_numpy()
    query_idx = np.repeat(
        np.arange(len(probes), dtype=np.int32), probed.value_lengths().to_numpy()
    )
    member_buckets = members["bucket"].to_numpy() & ((1 << shift) - 1)
    sizes = np.bincount(member_buckets, minlength=probe_buckets.max() + 1)
    is_large = (sizes >= matrix_rows)[probe_buckets]
    is_small = ((sizes > 0) & (sizes < matrix_rows))[probe_buckets]

    top_k = _TopKCandidates(
        corpus, queries, probes["floor"].fill_null(-np.inf).to_numpy(), k
    )
    for block in chain(
        _score_by_bucket(
            corpus.vectors,
            queries.vectors,
            sizes,
            query_idx[is_large],
            probe_buckets[is_large],
        ),
        _score_by_query(
            corpus.vectors,
            queries.vectors,
            sizes,
            query_idx[is_small],
            probe_buckets[is_small],
        ),
    ):
        top_k.offer(block)
    top_query_idx, top_member_idx, scores = top_k.settle()
    return pa.table(
        [queries.ids[top_query_idx], corpus.ids[top_member_idx], scores], SCORED_SCHEMA
    )


def top_k_indices(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` highest scores per group, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]


class _TopKCandidates:
    """Tracks each query's top-`k` candidates, raising its score cutoff as blocks are added."""

    def __init__(
        self,
        corpus: _VectorBatch,
        queries: _VectorBatch,
        min_scores: np.ndarray,
        k: int,
    ):
        self._held = corpus
        self._queries = queries
        self._k = min(k, len(corpus.ids))
        # Top-k approximate scores per query, with the lowest in the first column.
        self._leading = np.repeat(min_scores[:, None], self._k, axis=1)
        self._slack = (
            ROUNDING_TOLERANCE
            * np.abs(queries.vectors).sum(axis=1)
            * np.abs(corpus.vectors).max()
        )
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._n_pairs = 0

    def offer(self, block: _ScoreBlock) -> None:
        query_idx, member_idx, approx_scores = block
        is_valid = (member_idx >= 0) & (
            self._held.ids[member_idx] != self._queries.ids[query_idx, None]
        )
        approx_scores[~is_valid] = -np.inf
        rows = np.flatnonzero(~(approx_scores.max(axis=1) < self._least(query_idx)))
        merged_scores = np.hstack([self._leading[query_idx[rows]], approx_scores[rows]])
        merged_scores.partition(-self._k, axis=1)
        self._leading[query_idx[rows]] = merged_scores[:, -self._k :]

        candidate_idx = np.flatnonzero(
            is_valid & ~(approx_scores < self._least(query_idx)[:, None])
        )
        coords = np.divmod(candidate_idx, approx_scores.shape[1])
        self._pairs.append(
            (
                query_idx[coords[0]],
                np.broadcast_to(member_idx, approx_scores.shape)[coords],
                approx_scores[coords],
            )
        )
        self._n_pairs += len(candidate_idx)
        # The cutoff cannot prune tied scores, so compact the buffer when it grows too large.
        if self._n_pairs > 4 * self._leading.size + MAX_BATCH_ELEMENTS:
            self._pairs, self._n_pairs = [self.settle()], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, member indices and exact scores of the current top-k pairs."""
        query_idx, member_idx, approx_scores = map(np.concatenate, zip(*self._pairs))
        meets_cutoff = ~(approx_scores < self._least(query_idx))
        query_idx = query_idx[meets_cutoff]
        member_idx = member_idx[meets_cutoff]
        scores = approx_scores[meets_cutoff]
        batch_size = max(1, MAX_BATCH_ELEMENTS // self._held.vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(scores), batch_size)
        ):
            terms = (
                self._queries.vectors[query_idx[batch]]
                * self._held.vectors[member_idx[batch]]
            )
            # Sum left to right so that a pair gets the same score in every tile.
            scores[batch] = np.cumsum(terms, axis=1, out=terms)[:, -1] + 0.0
        top_idx = top_k_indices(query_idx, scores, self._held.ids[member_idx], self._k)
        return query_idx[top_idx], member_idx[top_idx], scores[top_idx]

    def _least(self, query_idx: np.ndarray) -> np.ndarray:
        return self._leading[query_idx, 0] - self._slack[query_idx]


def _score_by_bucket(
    corpus: np.ndarray,
    queries: np.ndarray,
    sizes: np.ndarray,
    query_idx: np.ndarray,
    probe_buckets: np.ndarray,
) -> Iterator[_ScoreBlock]:
    """Score each bucket in `probe_buckets` against all queries that probe it."""
    bucket_offsets = lengths_to_offsets(sizes)
    order = np.argsort(probe_buckets, kind="stable")
    buckets, probe_offsets = np.unique(probe_buckets[order], return_index=True)
    for bucket, bucket_queries in zip(
        buckets.tolist(), np.split(query_idx[order], probe_offsets[1:])
    ):
        start, end = bucket_offsets[bucket : bucket + 2]
        batch_size = max(1, 4 * MAX_BATCH_ELEMENTS // (end - start))
        for batch in (
            bucket_queries[i : i + batch_size]
            for i in range(0, len(bucket_queries), batch_size)
        ):
            yield _ScoreBlock(
                batch, np.arange(start, end), queries[batch] @ corpus[start:end].T
            )


def _score_by_query(
    corpus: np.ndarray,
    queries: np.ndarray,
    sizes: np.ndarray,
    query_idx: np.ndarray,
    probe_buckets: np.ndarray,
) -> Iterator[_ScoreBlock]:
    """Score each query against the members of all buckets it probes.

    `query_idx` must be sorted. Queries with similar candidate counts are batched together.
    """
    n_probed = np.bincount(query_idx)
    n_candidates = np.bincount(query_idx, sizes[probe_buckets]).astype(np.int64)
    bucket_offsets = lengths_to_offsets(sizes)
    probe_offsets = lengths_to_offsets(n_probed)
    pending = np.argsort(-n_candidates)[: np.count_nonzero(n_candidates)]
    while len(pending):
        max_candidates = n_candidates[pending[0]]
        batch, pending = np.split(
            pending, [max(1, MAX_BATCH_ELEMENTS // (max_candidates * corpus.shape[1]))]
        )
        buckets = probe_buckets[concat_ranges(probe_offsets[batch], n_probed[batch])]
        member_idx = np.full((len(batch), max_candidates), -1)
        member_idx[np.arange(max_candidates) < n_candidates[batch, None]] = (
            concat_ranges(bucket_offsets[buckets], sizes[buckets])
        )
        yield _ScoreBlock(
            batch,
            member_idx,
            (corpus.take(member_idx, axis=0) @ queries[batch, :, None])[:, :, 0],
        )
