"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors.

Follows Malkov and Yashunin (2018), with inserts and searches batched so that they can be
vectorized. Input vectors arrive shuffled, so any prefix is a random sample: each upper layer is a
snapshot of the graph after inserting such a prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

NEW_LINKS = 16
MAX_LINKS = 32
BUILD_BEAM = 32
UPPER_BEAM = 2
# Above this beam width, a brute-force scan is cheaper than a graph search and is also exact.
MAX_BEAM = 512
VECTOR_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 4 << 20
CORE_MEMBERS = 16
# Enough probes to distinguish 99.9% recall from 99.5%.
AUDIT_PROBES = 2_048
# A node up to this far below the threshold still makes its cluster a candidate.
SLACK = 0.02
# Maximum vector components gathered per batch, sized to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 1 << 17

# Beams are ordered by 32-bit ranks, which sort several times faster than an `argsort` of cosines.
# A rank is a negated cosine quantized at this scale, with low bits cleared for a column index.
RANK_STEPS = 1 << 30
COLUMN_MASK = (1 << 10) - 1
MAX_RANK = np.iinfo(np.int32).max & ~COLUMN_MASK


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the adjacency lists of each layer, top layer first, padded with -1."""
    vectors = vectors.astype(np.float32)
    layer_sizes = [len(vectors)]
    while layer_sizes[0] > 2 * NEW_LINKS:
        layer_sizes.insert(0, layer_sizes[0] // NEW_LINKS)
    links = np.full((len(vectors), MAX_LINKS), -1, np.int32)
    layers, n_inserted = [], 1
    for size in layer_sizes:
        while n_inserted < size:
            end = min(size, n_inserted + min(VECTOR_BATCH_SIZE, n_inserted // 2 + 1))
            _insert(vectors, [*layers, links[:end]], n_inserted)
            n_inserted = end
        layers.append(links[:size].copy())
    return layers


class Match(NamedTuple):
    """Element-wise (query, node) pairs, or their full cross product if `is_complete`."""

    queries: np.ndarray
    nodes: np.ndarray
    is_complete: bool = False


class _Core(NamedTuple):
    centre: np.ndarray
    inside: np.ndarray
    outside: np.ndarray


@dataclass(frozen=True)
class Shard:
    """Index for finding the `vectors` whose cosine similarity to a query is at least `threshold`.

    `clump_of` maps each node to its cluster: its connected component over edges meeting `threshold`.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    clump_of: np.ndarray
    threshold: float

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "Shard":
        layers = build_layers(vectors)
        vectors_f32 = vectors.astype(np.float32)
        cluster_ids = np.arange(len(vectors))
        for neighbours in layers[-1].T:
            cosines = np.einsum("ij,ij->i", vectors_f32, vectors_f32[neighbours])
            nodes = np.flatnonzero((neighbours >= 0) & (cosines >= threshold))
            union_sets(cluster_ids, nodes, neighbours[nodes])
        return cls(vectors, layers, cluster_ids, threshold)

    def matches(self, queries: np.ndarray, beam: int) -> Iterator[Match]:
        """Yield the matches for any number of queries, all verified in double precision.

        A query that reaches a near-duplicate cluster is compared with every member, so the beam
        width doesn't cap the match count. At most about `PAIR_BATCH_SIZE` pairs are held in memory.
        """
        n_compared = (
            len(self.vectors) if beam > MAX_BEAM else np.bincount(self.clump_of).max()
        )
        batch_size = np.clip(PAIR_BATCH_SIZE // n_compared, 1, VECTOR_BATCH_SIZE)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            pairs = [(np.empty(0, int), np.empty(0, int))]
            for block in self._blocks(batch, beam):
                if block.is_complete:
                    yield block._replace(queries=start + block.queries)
                else:
                    cosines = batch[block.queries] @ self.vectors[block.nodes].T
                    rows, columns = np.nonzero(cosines >= self.threshold)
                    pairs.append((start + block.queries[rows], block.nodes[columns]))
            yield Match(*map(np.concatenate, zip(*pairs)))

    def audited_beam(self, queries: np.ndarray, beam: int, recall: float) -> int:
        """Return `beam`, doubled until the mean per-query recall reaches `recall`."""
        exact_counts = self._count_links(queries, MAX_BEAM + 1)
        queries = queries[exact_counts > 0]
        exact_counts = exact_counts[exact_counts > 0]
        while len(queries) and beam <= MAX_BEAM:
            if np.mean(self._count_links(queries, beam) / exact_counts) >= recall:
                break
            beam *= 2
        return beam

    def probes(self, seed: int) -> np.ndarray:
        """Generate worst-case queries, each just above the threshold for an indexed vector."""
        rng = np.random.default_rng(seed)
        targets = self.vectors[rng.permutation(len(self.vectors))[:AUDIT_PROBES]]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= (orthogonal * targets).sum(axis=1, keepdims=True) * targets
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
        cosine = min(self.threshold + 1e-6, 1.0)
        return cosine * targets + np.sqrt(1 - cosine**2) * orthogonal

    def _count_links(self, queries: np.ndarray, beam: int) -> np.ndarray:
        counts = np.zeros(len(queries), np.int64)
        for query_ids, nodes, is_complete in self.matches(queries, beam):
            np.add.at(counts, query_ids, len(nodes) if is_complete else 1)
        return counts

    def _blocks(self, queries: np.ndarray, beam: int) -> Iterator[Match]:
        """Yield candidate blocks, each a group of queries and the candidate nodes they share."""
        if beam > MAX_BEAM:
            yield Match(np.arange(len(queries)), np.arange(len(self.vectors)))
            return
        nodes, cosines = _search_layers(
            self._coarse, self.layers, queries.astype(np.float32), beam
        )
        is_near = cosines >= self.threshold - SLACK
        pair_keys = np.unique(
            self.clump_of[nodes[is_near]] * len(queries) + np.nonzero(is_near)[0]
        )
        cluster_ids, starts = np.unique(pair_keys // len(queries), return_index=True)
        for cluster_id, query_ids in zip(
            cluster_ids.tolist(), np.split(pair_keys % len(queries), starts[1:])
        ):
            if core := self._cores.get(cluster_id):
                is_central = self._is_central(queries[query_ids], core.centre)
                central_ids = query_ids[is_central]
                query_ids = query_ids[~is_central]
                if len(central_ids):
                    yield Match(central_ids, core.inside, is_complete=True)
                    yield Match(central_ids, core.outside)
            if len(query_ids):
                yield Match(query_ids, self._members(cluster_id))

    def _members(self, cluster_id: int) -> np.ndarray:
        nodes, cluster_ids = self._by_clump
        return nodes[slice(*np.searchsorted(cluster_ids, [cluster_id, cluster_id + 1]))]

    def _is_central(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """Flag vectors within half the threshold angle of `centroid`. Any two of them match."""
        return vectors @ centroid >= np.sqrt((1 + self.threshold) / 2) + 1e-9

    @cached_property
    def _cores(self) -> dict[int, _Core]:
        """The core of each large cluster, where matches are counted without enumerating pairs."""
        cores = {}
        for cluster_id in np.flatnonzero(
            np.bincount(self.clump_of) >= CORE_MEMBERS
        ).tolist():
            members = self._members(cluster_id)
            centroid = self.vectors[members].sum(axis=0)
            centroid /= np.linalg.norm(centroid) or 1
            if (is_central := self._is_central(self.vectors[members], centroid)).any():
                cores[cluster_id] = _Core(
                    centroid, members[is_central], members[~is_central]
                )
        return cores

    @cached_property
    def _coarse(self) -> np.ndarray:
        return self.vectors.astype(np.float32)

    @cached_property
    def _by_clump(self) -> tuple[np.ndarray, np.ndarray]:
        """Node indices sorted by cluster, and the corresponding cluster IDs."""
        order = np.argsort(self.clump_of, kind="stable")
        return order, self.clump_of[order]


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each node pair in place. `roots` maps each node to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam` nearest nodes found per query and their cosines (-inf for empty slots)."""
    nodes = np.zeros((len(queries), 1), np.int32)
    ranks = _compute_ranks(vectors, nodes, queries)
    for links, width in zip(layers, [UPPER_BEAM] * (len(layers) - 1) + [beam]):
        padding = ((0, 0), (0, max(0, width - nodes.shape[1])))
        nodes = np.pad(nodes, padding, constant_values=-1)
        ranks = np.pad(ranks, padding, constant_values=MAX_RANK)
        _beam_search(vectors, links, queries, nodes, ranks)
    return nodes, np.where(nodes >= 0, ranks / -RANK_STEPS, -np.inf)


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    ranks: np.ndarray,
) -> None:
    """Expand each beam's best unexpanded node until none remain, updating the beams in place.

    There is no visited set, so search memory doesn't grow with the shard size. A revisited node is
    either still in the beam or no better than the beam's worst entry.
    """
    active = np.arange(len(queries))
    unexpanded = nodes >= 0
    width = nodes.shape[1]
    columns = np.arange(width + MAX_LINKS, dtype=np.int32)
    while len(active):
        best = unexpanded[active].argmax(axis=1)
        unexpanded[active, best] = False
        neighbours = links.take(nodes[active, best], axis=0)
        neighbour_ranks = _compute_ranks(
            vectors, neighbours, queries.take(active, axis=0)
        )
        is_candidate = (neighbour_ranks < ranks[active, -1:]) & (neighbours >= 0)
        candidate_idx = np.flatnonzero(is_candidate)
        in_beam = (
            nodes.take(active[candidate_idx // MAX_LINKS], axis=0)
            == neighbours.take(candidate_idx)[:, None]
        )
        is_candidate.flat[candidate_idx[np.flatnonzero(in_beam) // width]] = False

        improved = np.flatnonzero(is_candidate.any(axis=1))
        rows = active[improved]
        merged_ranks = np.hstack(
            [ranks[rows], np.where(is_candidate, neighbour_ranks, MAX_RANK)[improved]]
        )
        top_keys = np.sort(merged_ranks | columns, axis=1)[:, :width]
        top_idx = (top_keys & COLUMN_MASK) + len(columns) * np.arange(len(rows))[
            :, None
        ]
        ranks[rows] = top_keys & ~COLUMN_MASK
        nodes[rows] = np.hstack([nodes[rows], neighbours[improved]]).take(top_idx)
        unexpanded[rows] = np.hstack([unexpanded[rows], is_candidate[improved]]).take(
            top_idx
        )
        active = active[unexpanded[active].any(axis=1)]


def _compute_ranks(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (_cosine_similarities(vectors, nodes, queries) * -RANK_STEPS).astype(
        np.int32
    ) & ~COLUMN_MASK


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    cosines = np.empty((*nodes.shape, 1), np.float32)
    batch_size = max(1, MAX_BATCH_ELEMENTS // (nodes.shape[1] * vectors.shape[1]))
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            vectors.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=cosines[batch],
        )
    return cosines[:, :, 0]


def _insert(vectors: np.ndarray, layers: list[np.ndarray], start: int) -> None:
    """Insert the bottom layer's nodes from `start` on, linking to existing nodes and each other."""
    links = layers[-1]
    new_nodes = np.arange(start, len(links))
    neighbours, cosines = _search_layers(
        vectors, layers, vectors[new_nodes], BUILD_BEAM
    )
    batch_cosines = vectors[new_nodes] @ vectors[new_nodes].T
    masked_cosines = np.where(
        np.tri(len(new_nodes), k=-1, dtype=bool), batch_cosines, -np.inf
    )
    peers = np.argsort(-masked_cosines, axis=1)[:, : NEW_LINKS // 2]
    peers = np.where(peers < np.arange(len(new_nodes))[:, None], start + peers, -1)
    candidates = np.hstack([np.where(cosines > -np.inf, neighbours, -1), peers])
    links[new_nodes, :NEW_LINKS] = selected = _select_diverse_neighbours(
        vectors, new_nodes, candidates, NEW_LINKS
    )

    # Add reverse edges, then rerun neighbour selection for any node that exceeds `MAX_LINKS`.
    sources = np.repeat(new_nodes, NEW_LINKS)[selected.ravel() >= 0]
    targets = selected[selected >= 0]
    order = np.argsort(targets, kind="stable")
    unique_targets, starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    slot = np.arange(len(order)) - starts[row]
    reverse_links = np.full((len(unique_targets), NEW_LINKS), -1, np.int32)
    reverse_links[row[slot < NEW_LINKS], slot[slot < NEW_LINKS]] = sources[order][
        slot < NEW_LINKS
    ]
    candidates = -np.sort(-np.hstack([links[unique_targets], reverse_links]), axis=1)
    links[unique_targets] = candidates[:, :MAX_LINKS]
    overflow_rows = np.flatnonzero(candidates[:, MAX_LINKS] >= 0)
    for offset in range(0, len(overflow_rows), VECTOR_BATCH_SIZE):
        rows = overflow_rows[offset : offset + VECTOR_BATCH_SIZE]
        links[unique_targets[rows]] = _select_diverse_neighbours(
            vectors, unique_targets[rows], candidates[rows], MAX_LINKS
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n: int
) -> np.ndarray:
    """Select `n` candidates per node, preferring those closer to it than to any already selected.

    Unlike plain top-n selection, this keeps near-duplicate clusters connected to the wider graph.
    """
    cosines = np.where(
        candidates >= 0,
        _cosine_similarities(vectors, candidates, vectors[nodes]),
        -np.inf,
    )
    rows = np.arange(len(nodes))[:, None]
    nearest_first = rows, np.argsort(-cosines, axis=1)
    candidates = candidates[nearest_first]
    cosines = cosines[nearest_first]
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > cosines[:, None, :]
    )
    is_pruned = candidates < 0
    for i in range(candidates.shape[1] - 1):
        is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
    return candidates[rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :n]]
