"""A prefix tree of shingle sets that finds all sets alike to a given one.

Every set is a path of its shingles in one global order, the most frequent first,
so alike sets run together from the root. A search adds up the overlap once for
all sets below a node, and leaves a branch when the shingles that remain can no
longer make any set below it similar enough.
"""

from __future__ import annotations

import numpy as np


class ShingleTrie:
    """Holds distinct non-empty sets, given as arrays of ranks in the global order.

    A node is a stretch of shingles that the same sets share: `spans` has its
    place in `ranks`, and `last` the index after its subtree, nodes being in
    depth-first order.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        shared = [0]
        for a, b in zip(order, order[1:]):
            a, b = sets[a], sets[b]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            shared.append(int(differ[0]) if len(differ) else n)
        shared.append(0)

        # The open nodes on the current path, as (depth where it starts, node index).
        self.nodes: list[list] = []  # path start, path end, set that spells it, index after subtree, smallest and largest set below, set that ends here
        path: list[int] = []
        for k, i in enumerate(order):
            size = len(sets[i])
            keep = shared[k]
            while path and self.nodes[path[-1]][0] >= keep:
                path.pop()
            if path and self.nodes[path[-1]][1] > keep:
                self._split(path[-1], keep, path)
            self.nodes.append([keep, size, i, 0, size, size, i])
            path.append(len(self.nodes) - 1)
        self._close(sets)

    def _split(self, node: int, depth: int, path: list[int]) -> None:
        """Cut a node in two, so that a new branch can leave between its shingles."""
        start, end, spelled, *_ = self.nodes[node]
        lower = [depth, *self.nodes[node][1:]]
        self.nodes.insert(node + 1, lower)
        self.nodes[node] = [start, depth, spelled, 0, 0, 0, -1]

    def _close(self, sets: list[np.ndarray]) -> None:
        """Lay out all nodes' shingles in one array, and find each subtree's end and sizes."""
        count = len(self.nodes)
        open_nodes: list[int] = []
        for i in range(count + 1):
            start = self.nodes[i][0] if i < count else -1
            while open_nodes and self.nodes[open_nodes[-1]][1] > start:
                done = open_nodes.pop()
                self.nodes[done][3] = i
            # A node that ends where this one starts is its parent and stays open.
            if i < count:
                open_nodes.append(i)
        for i in range(count - 1, -1, -1):
            node = self.nodes[i]
            small, large = (node[1], node[1]) if node[6] >= 0 else (1 << 60, 0)
            child = i + 1
            while child < node[3]:
                small, large = min(small, self.nodes[child][4]), max(large, self.nodes[child][5])
                child = self.nodes[child][3]
            node[4], node[5] = small, large
        self.ranks = np.concatenate([sets[n[2]][n[0] : n[1]] for n in self.nodes] or [np.zeros(0, np.int64)])
        ends = np.cumsum([n[1] - n[0] for n in self.nodes])
        self.spans = [0, *ends.tolist()]
        self.ends_at = [int(sets[n[2]][n[1] - 1]) if n[1] else -1 for n in self.nodes]

    def similar(self, wanted: np.ndarray, vocabulary: int) -> list[int]:
        """The indexes of all sets with 100 * intersection >= percent * union."""
        member = np.zeros(vocabulary + 1, np.int64)
        member[wanted] = 1
        upto = np.cumsum(member).tolist()  # shingles of the wanted set up to each rank
        counted = np.append(0, np.cumsum(member[self.ranks])).tolist()
        size, percent = len(wanted), self.percent
        found, path = [], [(1 << 60, 0)]  # subtree end and overlap of the nodes above
        i, count = 0, len(self.nodes)
        while i < count:
            while path[-1][0] <= i and len(path) > 1:
                path.pop()
            start, end, _, after, small, large, own = self.nodes[i]
            overlap = path[-1][1] + counted[self.spans[i + 1]] - counted[self.spans[i]]
            # Both what is left of the wanted set and what is left of the longest set below bound the overlap.
            most = overlap + min(size - upto[self.ends_at[i]] if end else size, large - end)
            if 100 * most < percent * (size + max(small, most) - most):
                i = after
                continue
            if own >= 0 and 100 * overlap >= percent * (size + end - overlap):
                found.append(own)
            path.append((after, overlap))
            i += 1
        return found
