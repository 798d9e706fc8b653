"""Vantage-point trees over integers under Hamming distance.

A node holds a vantage point and a radius: values at most that far from the
vantage point lie on its near side, all others on its far side.  Values
within ``reach`` bits of a query can lie on both sides only if the query's own
distance is within ``reach`` of the radius (the triangle inequality), so a
search skips every other branch and still misses nothing.

The same tree serves twice: built on the driver from a bounded sample it deals
values out to shards, and built from the values of one shard it finds that
shard's pairs.
"""

from __future__ import annotations

import numpy as np


def distances(values: np.ndarray, point: int | np.ndarray) -> np.ndarray:
    return np.bitwise_count(values ^ point)


class VantageTree:
    """A tree whose leaves are numbered from 0 and hold about ``leaf_size`` of ``values`` each."""

    def __init__(self, values: np.ndarray, leaf_size: int):
        # Per node: vantage point, radius, near child, far child; a child below 0 is leaf ~child.
        self.dtype = values.dtype
        self.nodes: list[list[int]] = []
        self.leaves = 0
        waiting = [(values, -1, 0)]
        while waiting:
            held, parent, side = waiting.pop()
            split = self._split(held) if len(held) > leaf_size else None
            if split is None:
                child, self.leaves = ~self.leaves, self.leaves + 1
            else:
                point, radius, near = split
                child = len(self.nodes)
                self.nodes.append([point, radius, 0, 0])
                waiting += [(held[near], child, 2), (held[~near], child, 3)]
            if parent >= 0:
                self.nodes[parent][side] = child

    @staticmethod
    def _split(held: np.ndarray) -> tuple[int, int, np.ndarray] | None:
        """The most even split among a few vantage points; None if all distances are equal."""
        best = None
        for point in held[:: max(1, len(held) // 5)]:
            away = distances(held, point)
            radius = int(np.partition(away, len(away) // 2)[len(away) // 2])
            for r in (radius, radius - 1):
                near = away <= r
                uneven = abs(2 * int(near.sum()) - len(held))
                if uneven < len(held) and (best is None or uneven < best[0]):
                    best = uneven, int(point), r, near
        return best and best[1:]

    def route(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, home) for every leaf that may hold a value within ``reach`` of a row's value.

        ``home`` marks the one leaf in which the row's own value belongs.
        """
        rows, leaves, homes = [], [], []
        everything = np.arange(len(values))
        waiting = [(0 if self.nodes else ~0, everything, np.ones(len(values), dtype=bool))]
        while waiting:
            node, row, home = waiting.pop()
            if not len(row):
                continue
            if node < 0:
                rows.append(row)
                leaves.append(np.full(len(row), ~node, dtype=np.int32))
                homes.append(home)
                continue
            point, radius, near, far = self.nodes[node]
            away = distances(values[row], self.dtype.type(point)).astype(np.int16)
            inner, outer = away <= radius + reach, away > radius - reach
            waiting.append((near, row[inner], home[inner] & (away[inner] <= radius)))
            waiting.append((far, row[outer], home[outer] & (away[outer] > radius)))
        if not rows:
            return everything, everything.astype(np.int32), np.ones(0, dtype=bool)
        return np.concatenate(rows), np.concatenate(leaves), np.concatenate(homes)


class Forest:
    """Keeps, of the pairs it is shown, only those that join two groups not yet joined."""

    def __init__(self, size: int):
        self.group = np.arange(size)
        self.kept: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ga, gb = self.group[a], self.group[b]
            apart = ga != gb
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            high, low = np.maximum(ga, gb)[apart], np.minimum(ga, gb)[apart]
            high, pick = np.unique(high, return_index=True)  # each group joins one smaller group
            self.kept.append((a[pick], b[pick]))
            parent = np.arange(len(self.group))
            parent[high] = low[pick]
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
            self.group = parent[self.group]


def linked_pairs(fingerprints: np.ndarray, resident: np.ndarray, shift: int, reach: int,
                 max_bits: int, leaf_size: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different fingerprints at most ``max_bits`` apart, one of each pair a resident.

    Of the pairs within a group of linked fingerprints only enough are
    returned to connect the group, so a dense group gives no square number of
    rows.  The tree is built over the 32 bits above ``shift``, on which linked
    pairs differ by at most ``reach`` bits for at least one choice of ``shift``.
    """
    part = (fingerprints >> np.uint64(shift)).astype(np.uint32)
    home = np.flatnonzero(resident)
    forest = Forest(len(fingerprints))
    tree = VantageTree(part[home], leaf_size)
    row, leaf, _ = tree.route(part, reach)
    own, own_leaf, at_home = tree.route(part[home], 0)
    own, own_leaf = own[at_home], own_leaf[at_home]
    row, own = row[np.argsort(leaf, kind="stable")], home[own[np.argsort(own_leaf, kind="stable")]]
    ends = np.cumsum(np.bincount(leaf, minlength=tree.leaves))
    own_ends = np.cumsum(np.bincount(own_leaf, minlength=tree.leaves))
    start = own_start = 0
    for end, own_end in zip(ends, own_ends):
        queries, held = row[start:end], own[own_start:own_end]
        start, own_start = end, own_end
        step = max(1, 2_000_000 // max(1, len(held)))  # a bounded table of distances at a time
        for at in range(0, len(queries), step):
            some = queries[at:at + step]
            near = distances(fingerprints[some][:, None], fingerprints[held][None, :]) <= max_bits
            q, h = np.nonzero(near)
            forest.add(some[q], held[h])
    if not forest.kept:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return (np.concatenate([a for a, _ in forest.kept]), np.concatenate([b for _, b in forest.kept]))
