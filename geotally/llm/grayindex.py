"""Search for 64-bit fingerprints that differ in few bits.

The index sorts fingerprints by Gray rank, which puts values that share long
bit patterns next to each other, and groups neighbours into a tree.  Each node
holds the bits that all fingerprints below it share, less those its ancestors
hold already.  A search walks down the tree for many queries at once, adds up
the differing bits of each node passed, and leaves a whole group as soon as the
sum exceeds the limit.  Groups that are already known to be connected to the
query are left as well, so dense clusters never list all their pairs.
"""

from __future__ import annotations

import numpy as np

#: Children of a tree node.
FANOUT = 8
#: Queries that start together, and (query, node) pairs handled at a time.
BLOCK, FRAME = 65_536, 1_000_000


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray-code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level:
    """Nodes of one tree level: children [start, end) below, own shared bits."""

    def __init__(self, start, end, mask, pattern):
        self.start, self.end, self.mask, self.pattern = start, end, mask, pattern
        self.own = mask


def build_levels(keys: np.ndarray, prints: np.ndarray) -> list[Level]:
    """Tree levels from the leaves up; ``keys`` (sorted) get a root each."""
    n = len(prints)
    at = np.arange(n)
    levels = [Level(at, at + 1, np.full(n, ~np.uint64(0)), prints)]
    while True:
        below = levels[-1]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        if len(levels) > 1 and len(first) == len(keys):
            return levels
        place = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
        start = np.flatnonzero(place % FANOUT == 0)
        end = np.r_[start[1:], len(keys)]
        lead = np.repeat(below.pattern[start], end - start)
        differs = np.bitwise_or.reduceat((below.pattern ^ lead) | ~below.mask, start)
        level = Level(start, end, ~differs, below.pattern[start] & ~differs)
        below.own = below.mask & ~np.repeat(level.mask, end - start)
        levels.append(level)
        keys = keys[start]


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a label is its group's first member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, up := label[label]):
            label = up


def _settled(levels: list[Level], label: np.ndarray) -> list[np.ndarray]:
    """Per level, the group that all fingerprints below a node belong to, else -1."""
    groups = [label]
    for level in levels[1:]:
        low = np.minimum.reduceat(groups[-1], level.start)
        high = np.maximum.reduceat(groups[-1], level.start)
        groups.append(np.where(low == high, low, -1))
    return groups


def link_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Group label of each fingerprint, linking those of one key within ``max_bits``.

    ``keys`` and ``prints`` are sorted by key, then Gray rank.
    """
    n = len(prints)
    label = np.arange(n)
    if n < 2:
        return label
    near = np.flatnonzero((keys[1:] == keys[:-1])
                          & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits))
    label = unite(label, near, near + 1)
    levels = build_levels(keys, prints)
    root = np.searchsorted(keys[_leaf_of(levels)], keys)
    for begin in range(0, n, BLOCK):
        groups = _settled(levels, label)
        query = np.arange(begin, min(begin + BLOCK, n))
        stack = [(len(levels) - 1, query, root[query], np.zeros(len(query), np.uint8))]
        while stack:
            depth, query, node, bits = stack.pop()
            if len(query) > FRAME:
                half = len(query) // 2
                stack += [(depth, query[:half], node[:half], bits[:half]),
                          (depth, query[half:], node[half:], bits[half:])]
                continue
            level = levels[depth]
            bits = bits + np.bitwise_count((prints[query] ^ level.pattern[node]) & level.own[node])
            stay = (bits <= max_bits) & (groups[depth][node] != label[query])
            query, node, bits = query[stay], node[stay], bits[stay]
            if not len(query):
                continue
            if depth == 0:
                label = unite(label, query, node)
                continue
            width = level.end[node] - level.start[node]
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            stack.append((depth - 1, np.repeat(query, width),
                          np.repeat(level.start[node], width) + step, np.repeat(bits, width)))
    return label


def _leaf_of(levels: list[Level]) -> np.ndarray:
    """The first fingerprint below each root."""
    leaf = np.arange(len(levels[-1].start))
    for level in reversed(levels[1:]):
        leaf = level.start[leaf]
    return leaf
