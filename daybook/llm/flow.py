"""Allocate words from overlapping sources to per-source quotas using min-cost max-flow."""

from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]
Node = Pattern | Source

# Number of increments per epoch in the cost of repeating a pattern's words.
STEPS_PER_EPOCH = 16


def solve_word_allocation(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern allocates to each of its sources, by min-cost max-flow.

    A pattern is a set of sources, and its size is the word count of the documents belonging to
    exactly those sources. It supplies up to `max_epochs` times its size, in steps of increasing
    cost. Only these supply arcs have a cost, so the shortest augmenting paths start at the cheapest
    step, and capacity can be added one step at a time.
    """
    network, supplied = _FlowNetwork(sizes, quotas), dict.fromkeys(sizes, 0)
    level_graph = network.ways_to_open_quotas()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        pending = list(supplied)
        while pending:
            capacity = {
                pattern: sizes[pattern] * step // STEPS_PER_EPOCH for pattern in pending
            }
            for pattern, words in capacity.items():
                supplied[pattern] += network.send(
                    pattern, words - supplied[pattern], level_graph
                )
            if pending := [
                pattern for pattern in pending if supplied[pattern] < capacity[pattern]
            ]:
                # Once a pattern can't reach an unfilled quota it never will, so drop it.
                level_graph = network.ways_to_open_quotas()
                supplied = {
                    pattern: n
                    for pattern, n in supplied.items()
                    if pattern in level_graph
                }
                pending = [pattern for pattern in pending if pattern in level_graph]
    return network.flow


class _FlowNetwork:
    """Bipartite flow network whose augmenting paths alternate pattern-to-source and reverse edges.

    As in Dinitz's algorithm, all patterns share one BFS level graph until its paths are exhausted,
    so a source that overlaps a hundred thousand others isn't searched once per overlap.
    """

    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._members: dict[Source, list[Pattern]] = {}
        for pattern in sizes:
            for source in pattern:
                self._members.setdefault(source, []).append(pattern)
        self._lacking = {source: quotas[source] for source in self._members}

    def ways_to_open_quotas(self) -> dict[Node, list[Node]]:
        """Build the level graph: map each node that reaches an unfilled quota to its next hops."""
        frontier = {source: [] for source, words in self._lacking.items() if words > 0}
        level_graph = {}
        while frontier:
            level_graph |= frontier
            next_frontier: dict[Node, list[Node]] = {}
            for node in frontier:
                with_flow = (
                    source for source, words in self.flow.get(node, {}).items() if words
                )
                for neighbor in self._members.get(node, with_flow):
                    if neighbor not in level_graph:
                        next_frontier.setdefault(neighbor, []).append(node)
            frontier = next_frontier
        return level_graph

    def send(
        self, pattern: Pattern, max_words: int, level_graph: dict[Node, list[Node]]
    ) -> int:
        """Push up to `max_words` more words from a pattern to quotas and return the amount sent."""
        sent = 0
        while sent < max_words and (path := self._path(pattern, level_graph)):
            reverse_edges = list(zip(path[2::2], path[1::2]))
            residuals = (
                self.flow[supplier][source] for supplier, source in reverse_edges
            )
            bottleneck = min(max_words - sent, self._lacking[path[-1]], *residuals)
            for supplier, source in zip(path[::2], path[1::2]):
                self.flow[supplier][source] += bottleneck
            for supplier, source in reverse_edges:
                self.flow[supplier][source] -= bottleneck
            self._lacking[path[-1]] -= bottleneck
            sent += bottleneck
        return sent

    def _path(self, start: Pattern, level_graph: dict[Node, list[Node]]) -> list[Node]:
        """Return an augmenting path, or an empty list. Prunes dead ends from `level_graph`."""
        path = [start]
        while path and self._lacking.get(node := path[-1], 0) <= 0:
            if not level_graph.get(node):
                path.pop()
                if path:
                    level_graph[path[-1]].pop()
            elif node in self._members and not self.flow[level_graph[node][-1]][node]:
                level_graph[node].pop()
            else:
                path.append(level_graph[node][-1])
        return path
