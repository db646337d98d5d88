"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each hash applies a pseudo-random rotation to a unit vector (three rounds of random sign flips and
the fast Hadamard transform) and returns the nearest signed axis. Vectors separated by a small angle
tend to hash to the same axis. A table's bucket id concatenates several such hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from daybook.llm.batches import concat_ranges
from daybook.llm.vectors import normalize_rows

SIGN_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. Its length must be a power of 2."""
    size, n_columns = columns.shape
    current = columns.copy()
    buffer = np.empty(columns.shape, columns.dtype)
    for level in range(size.bit_length() - 1):
        shape = size >> (level + 1), 2, n_columns << level
        pairs = current.reshape(shape)
        output = buffer.reshape(shape)
        np.add(pairs[:, 0], pairs[:, 1], out=output[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=output[:, 1])
        current, buffer = buffer, current
    current *= size**-0.5
    return current


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH for `width`-dimensional vectors, with any number of tables of 2 ** `bits` buckets."""

    width: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return bucket ids for non-zero vectors, with a row per vector and a column per table."""
        columns = self._columns(vectors)
        buckets = np.zeros((len(tables), len(vectors)), np.int64)
        for table_buckets, table in zip(buckets, tables):
            for rotated in self._turned(columns, table):
                axis = np.abs(rotated).argmax(axis=1)
                is_negative = rotated[np.arange(len(rotated)), axis] < 0
                table_buckets[:] = (2 * table_buckets + is_negative) * rotated.shape[
                    1
                ] + axis
        return buckets.T

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each vector's top `n_probes` buckets by summed axis projection, best first."""
        rows = np.arange(len(vectors))[:, None]
        buckets = np.zeros(rows.shape, np.int64)
        scores = np.zeros(rows.shape, np.float32)
        for rotated in self._turned(self._columns(vectors), table):
            projections = np.hstack([rotated, -rotated])
            axes = np.argsort(-projections, axis=1)
            # Prune candidates: i * j - 1 pairs outrank the i-th best bucket with the j-th best axis.
            lengths = np.minimum(
                n_probes // np.arange(1, buckets.shape[1] + 1), axes.shape[1]
            )
            i = np.repeat(np.arange(len(lengths)), lengths)
            j = concat_ranges(0 * lengths, lengths)
            sums = scores.take(i, axis=1) + projections[rows, axes].take(j, axis=1)
            best = np.argpartition(-sums, min(n_probes, len(i)) - 1, axis=1)[
                :, :n_probes
            ]
            best = best[rows, np.argsort(-sums[rows, best], axis=1)]
            buckets = buckets[rows, i[best]] * axes.shape[1] + axes[rows, j[best]]
            scores = sums[rows, best]
        return buckets

    def _columns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the normalized vectors as columns, zero-padded to a power-of-2 length."""
        columns = np.zeros(
            (1 << (self.width - 1).bit_length(), len(vectors)), np.float32
        )
        columns[: self.width] = normalize_rows(vectors).T
        return columns

    def _turned(self, columns: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated vectors for each hash of a table, truncating the last to fit `bits`."""
        rng = np.random.default_rng([self.seed, table])
        for bits_left in range(self.bits, 0, -len(columns).bit_length()):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (SIGN_ROUNDS, len(columns), 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            yield rotated[: 1 << (bits_left - 1)].T
