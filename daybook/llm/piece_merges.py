"""Check whether two adjacent BPE pieces remain separate when encoded together.

Each piece has one state per merge, plus a final state. A state holds the piece's first and last
symbols and the score of its next merge. Two pieces remain separate unless, when their states are
replayed together, a merge across their boundary takes priority over the next merge within either.
"""

from functools import lru_cache

import numpy as np
import pandas as pd

from daybook.llm.piece_model import NORMAL, PieceModel

PAIR_CACHE_SIZE = 50_000


class MergeTable:
    """Merge states for all pieces of a model. `is_built` flags the pieces reachable by merging."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        # The first id past the vocabulary is a sentinel for a missing symbol or merge result.
        self._none = len(model.pieces)
        self._scores = np.append(model.scores, -np.inf)
        self._result_of = {
            self._key(vocab[piece[:split]], vocab[piece[split:]]): id_
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._keys = pd.Index(np.fromiter(self._result_of, np.int64))
        self._results = np.array([*self._result_of.values(), self._none])
        self._record_states(vocab)
        self.pair_stays_apart = lru_cache(PAIR_CACHE_SIZE)(self.pair_stays_apart)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the (left, right) pairs that do not merge across their boundary."""
        inverse, pairs = pd.factorize(self._key(left_ids.astype(np.int64), right_ids))
        left, right = (ids * self._width for ids in np.divmod(pairs, self._none + 1))
        is_separate = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            boundary_score = self._scores[
                self._merged(self._tails[left], self._heads[right])
            ]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
            pending = pending[is_active]
        return is_separate[inverse]

    def pair_stays_apart(self, left_id: int, right_id: int) -> bool:
        """Scalar version of `stay_apart` that avoids array overhead for a single pair."""
        left = left_id * self._width
        right = right_id * self._width
        while True:
            left_score = self._next_scores.item(left)
            right_score = self._next_scores.item(right)
            key = self._key(self._tails.item(left), self._heads.item(right))
            boundary_score = self._scores.item(self._result_of.get(key, self._none))
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            left, right = (
                (left + 1, right) if left_score >= right_score else (left, right + 1)
            )

    def _key(self, left, right):
        return left * (self._none + 1) + right

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        return self._results[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)

    def _record_states(self, vocab: dict[str, int]) -> None:
        """Run BPE on all pieces at once and record each state. Ties go to the leftmost pair."""
        ids = np.array(list(vocab.values()))
        lengths = np.array(list(map(len, vocab)))
        self._width = int(lengths.max())
        symbols = np.full((len(ids), self._width + 1), self._none)
        symbols[np.arange(self._width + 1) < lengths[:, None]] = [
            vocab[character] for character in "".join(vocab)
        ]
        self.is_built = np.zeros(self._none, bool)
        self._next_scores = np.full(self._none * self._width, -np.inf)
        self._heads, self._tails = np.full((2, len(self._next_scores)), self._none)
        for step in range(self._width):
            rows = np.arange(len(ids))
            states = ids * self._width + step
            merged = self._merged(symbols[:, :-1], symbols[:, 1:])
            merge_pos = self._scores[merged].argmax(axis=1)
            best_ids = merged[rows, merge_pos]
            self._next_scores[states] = self._scores[best_ids]
            self._heads[states], self._tails[states] = (
                symbols[:, 0],
                symbols[rows, lengths - 1],
            )
            self.is_built[ids[lengths == 1]] = True

            is_before_merge = np.arange(merged.shape[1]) < merge_pos[:, None]
            symbols = np.where(is_before_merge, symbols[:, :-1], symbols[:, 1:])
            symbols[rows, merge_pos] = best_ids
            is_active = best_ids != self._none
            ids = ids[is_active]
            symbols = symbols[is_active]
            lengths = lengths[is_active] - 1
