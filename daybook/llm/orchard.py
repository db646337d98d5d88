"""Vectorized nearest-neighbour search over a codebook, using Orchard's algorithm (1991).

Each entry stores the other entries sorted by distance. For each point, the search scans the list of
the current best entry and switches lists whenever it finds a better one, evaluating no entry twice.
By the triangle inequality, an entry more than twice as far from the best entry as the point is must
be a worse match, as must all later entries, so the scan stops there. The result is exact.
"""

import numpy as np


class OrchardIndex:
    """Search index over the rows of `entries`. Integer distances are exact unless they overflow."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        distances = np.stack([_squared_norms(entries - entry) for entry in entries])
        self._neighbours = np.argsort(distances, axis=1, kind="stable")
        self._apart = np.take_along_axis(distances, self._neighbours, axis=1)
        self.n_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (lowest on ties) and its squared distance."""
        n_entries = len(self._entries)
        best = np.zeros(len(points), np.intp)
        distances = self._measure(points, 0)
        visited = np.zeros((len(points), n_entries), bool)
        visited[:, 0] = True
        active = np.arange(len(points))
        positions = np.zeros(len(points), np.intp)
        while len(active):
            # The 2x bound is 4x for squared distances. An entry exactly on the bound can still tie.
            within_bound = self._apart[best[active], positions] <= 4 * distances[active]
            active = active[within_bound]
            positions = positions[within_bound]
            neighbours = self._neighbours[best[active], positions]
            unvisited = np.flatnonzero(~visited[active, neighbours])
            rows = active[unvisited]
            candidates = neighbours[unvisited]
            visited[rows, candidates] = True

            new_dist = self._measure(points.take(rows, axis=0), candidates)
            best_dist = distances[rows]
            is_better = (new_dist < best_dist) | (
                (new_dist == best_dist) & (candidates < best[rows])
            )
            best[rows[is_better]], distances[rows[is_better]] = (
                candidates[is_better],
                new_dist[is_better],
            )
            positions += 1
            positions[unvisited[is_better]] = 0
            has_next = positions < n_entries
            active = active[has_next]
            positions = positions[has_next]
        return best, distances

    def _measure(self, points: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        self.n_measured += len(points)
        return _squared_norms(points - self._entries.take(entries, axis=0))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
