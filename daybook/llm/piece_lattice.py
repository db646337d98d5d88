"""Segment a batch of words into SentencePiece pieces using suffix-array matching.

Build a suffix array over the concatenated words, then binary search for each vocabulary piece to
find the range of suffixes that start with it. Each occurrence is a lattice edge from its start
position to its end position. Relaxing the edges in position order records the last piece of the
best path to each position, and backtracking recovers the paths.

For a unigram model, the best path has the highest score. For a BPE model, it is the unique path in
which no adjacent pair of pieces would merge across its boundary if encoded together. This is
exactly the segmentation produced by applying merges in score order.
"""

import numpy as np
import pyarrow as pa

from daybook.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffers
from daybook.llm.piece_merges import MergeTable
from daybook.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel

# Unigram score penalty for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
# Few lattice spans are longer than this, so later steps have too few edges to be worth vectorizing.
ARRAY_STEPS = 128


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` values, using prefix doubling."""
    keys = np.cumsum(np.bincount(codes) > 0)[codes]
    prefix_len = 1
    while True:
        bits = int(keys.max()).bit_length()
        while prefix_len < depth and 2 * bits < 64:
            next_keys = np.zeros_like(keys)
            next_keys[:-prefix_len] = keys[prefix_len:]
            keys = keys << bits | next_keys
            bits = 2 * bits
            prefix_len = 2 * prefix_len
        order = np.argsort(keys)
        if prefix_len >= depth:
            return order
        keys[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


def find_occurrence_ranges(
    codes: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of `suffixes` that start with each zero-padded row of `patterns`."""
    successors = patterns.copy()
    successors[np.arange(len(patterns)), (patterns > 0).sum(axis=1) - 1] += 1
    # Big-endian values sort bytewise, so suffixes can be compared as overlapping byte strings.
    padded = np.pad(codes, (0, patterns.shape[1])).astype(">u4")
    prefixes = np.ndarray(
        len(codes), f"S{4 * patterns.shape[1]}", padded, strides=padded.strides
    )
    bounds = (
        np.stack([patterns, successors]).astype(">u4").view(prefixes.dtype)[:, :, 0]
    )
    low, high = np.searchsorted(prefixes, bounds, sorter=suffixes)
    return low, high


class Segmenter:
    """Segments words into pieces from a model's vocabulary."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        self._model = model
        self._ids = np.fromiter(vocab.values(), np.int32)
        self._unknown = model.kinds.index(UNKNOWN)
        self._bytes = np.array(
            [id_ for _, id_ in sorted(model.ids_of(BYTE).items())], np.int32
        )
        self._lengths = np.ones(len(model.pieces), np.int32)
        self._lengths[self._ids] = [len(piece) for piece in vocab]
        self._scores = np.array(model.scores)
        self._scores[self._unknown] = self._scores[self._ids].min() - UNKNOWN_PENALTY
        # Shift code points by one to reserve 0 for padding.
        codes = np.array(list(vocab)).view(np.int32).reshape(len(vocab), -1)
        self._patterns = codes + (
            np.arange(codes.shape[1]) < self._lengths[self._ids, None]
        )
        self._merges = MergeTable(model) if model.algorithm == BPE else None

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and the token count per word. Words must be non-empty."""
        raw, word_offsets = get_utf8_buffers(words)
        codes = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.int32) + 1
        byte_offsets = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        word_starts = np.searchsorted(byte_offsets, word_offsets)
        ends, ids = self._best_paths(*self._edges(codes, word_starts), len(codes))

        unk_idx = np.flatnonzero(ids == self._unknown)
        counts = np.ones(len(ids), np.int64)
        if len(self._bytes):
            byte_starts = byte_offsets[ends[unk_idx] - 1]
            counts[unk_idx] = byte_offsets[ends[unk_idx]] - byte_starts
            ids = np.repeat(ids, counts)
            ids[ids == self._unknown] = self._bytes[
                raw[concat_ranges(byte_starts, counts[unk_idx])]
            ]
        else:
            # Collapse consecutive unknown characters within a word into one token.
            inner_idx = unk_idx[~np.isin(ends[unk_idx] - 1, word_starts)]
            counts[inner_idx[ids[inner_idx - 1] == self._unknown]] = 0
            ids = ids[counts > 0]
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(ends, word_starts, "right")]
        )

    def _edges(
        self, codes: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match within a word and each unknown character."""
        suffixes = build_suffix_array(codes, self._patterns.shape[1])
        low, high = find_occurrence_ranges(codes, suffixes, self._patterns)
        matched = np.flatnonzero(high > low)
        if self._model.algorithm == BPE:
            matched = matched[self._merges.is_built[self._ids[matched]]]
        starts = suffixes.astype(np.int32)[
            concat_ranges(low[matched], (high - low)[matched])
        ]
        ids = np.repeat(self._ids[matched], (high - low)[matched])

        lengths = self._lengths[ids]
        word_ends = np.repeat(word_starts[1:].astype(np.int32), np.diff(word_starts))
        within_word = starts + lengths <= word_ends[starts]
        is_unknown = np.ones(len(codes), bool)
        is_unknown[starts[lengths == 1]] = False
        return (
            np.append(starts[within_word], np.flatnonzero(is_unknown).astype(np.int32)),
            np.append(
                ids[within_word], np.full(is_unknown.sum(), self._unknown, np.int32)
            ),
        )

    def _best_paths(
        self, starts: np.ndarray, ids: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each piece on the best paths, in text order.

        A cut is a position that no edge crosses. Every path passes through it, so the spans between
        cuts are independent. Each step relaxes all edges that end at the same depth in their span.
        """
        ends = starts + self._lengths[ids]
        deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
            ends, minlength=size + 1
        )
        is_cut = np.cumsum(deltas) == 0
        cuts = np.flatnonzero(is_cut)
        depths = np.arange(size) - np.repeat(cuts[:-1], np.diff(cuts))
        n_steps = max(ARRAY_STEPS, self._patterns.shape[1])
        edge_depths = depths.clip(max=n_steps).astype(np.uint16)[ends - 1]
        edge_order = np.argsort(edge_depths, kind="stable")
        step_ends = np.cumsum(np.bincount(edge_depths))[:n_steps]
        *steps, tail = np.split(edge_order, step_ends)

        last_ids = np.zeros(size + 1, np.int32)
        path_scores = np.full(size + 1, -np.inf)
        for step in steps:
            start = starts[step]
            end = ends[step]
            piece = ids[step]
            if self._model.algorithm == BPE:
                selected = is_cut[start]
                inner = np.flatnonzero(~selected)
                selected[inner] = self._merges.stay_apart(
                    last_ids[start[inner]], piece[inner]
                )
            else:
                new_scores = (
                    np.where(is_cut[start], 0, path_scores[start]) + self._scores[piece]
                )
                ranked = np.lexsort((start, -new_scores, end))
                selected = ranked[np.diff(end[ranked], prepend=-1) != 0]
                path_scores[end[selected]] = new_scores[selected]
            last_ids[end[selected]] = piece[selected]
        tail = tail[np.lexsort((starts[tail], ends[tail]))]
        self._relax_in_turn(
            *map(
                memoryview, (starts[tail], ends[tail], ids[tail], last_ids, path_scores)
            )
        )

        on_path = np.zeros(size + 1, bool)
        positions = cuts[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions = positions[~is_cut[positions]]
        return np.flatnonzero(on_path), last_ids[on_path]

    def _relax_in_turn(
        self,
        starts: memoryview,
        ends: memoryview,
        ids: memoryview,
        last_ids: memoryview,
        path_scores: memoryview,
    ) -> None:
        """Relax edges sequentially, e.g. in a long run of one letter. None may start at a cut."""
        scores = memoryview(self._scores)
        for start, end, piece in zip(starts, ends, ids):
            if self._model.algorithm == BPE:
                if self._merges.pair_stays_apart(last_ids[start], piece):
                    last_ids[end] = piece
            elif (new_score := path_scores[start] + scores[piece]) > path_scores[end]:
                path_scores[end], last_ids[end] = new_score, piece
