"""Double-array tries over sequences of whole numbers, walked by many sequences at once.

The child of state ``s`` under label ``c`` is ``base[s] + c`` if ``check`` of that place is ``s``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Places that are tried at once for a state with several children.
TRIES = 64


@dataclass(frozen=True)
class DoubleArray:
    """``accepts`` has the number of the sequence that ends at a state, or -1."""

    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indexes of the states that have a child under their label, and these children."""
        child = self.base[states] + labels
        alive = np.flatnonzero(self.check[child] == states)
        return alive, child[alive]


def _levels(labels: np.ndarray, lengths: np.ndarray, radix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and label of every node in breadth-first order, node 0 being the root, and each sequence's last node."""
    parents, marks = [np.array([-1])], [np.array([0])]
    node, last, made = np.zeros(len(labels), dtype=np.int64), np.zeros(len(labels), dtype=np.int64), 1
    for depth in range(labels.shape[1]):
        on = np.flatnonzero(lengths > depth)
        keys, same = np.unique(node[on] * radix + labels[on, depth], return_inverse=True)
        parents.append(keys // radix)
        marks.append(keys % radix)
        node[on] = made + same
        last[on] = node[on]
        made += len(keys)
    return np.concatenate(parents), np.concatenate(marks), last


def build_double_array(labels: np.ndarray, lengths: np.ndarray, radix: int) -> DoubleArray:
    """A trie of the sequences in the rows of ``labels``, whose values are below ``radix``; ``lengths`` has their lengths.

    States with many children are placed first, each at the next place that
    fits; those with one child fill the gaps.
    """
    parent, mark, last = _levels(labels, lengths, radix)
    children = np.bincount(parent[1:], minlength=len(parent))
    first = np.cumsum(children) - children + 1
    slot, base = np.zeros(len(parent), dtype=np.int64), np.zeros(len(parent), dtype=np.int64)
    used = np.zeros(2 * len(parent) + 4 * radix, dtype=bool)
    used[:radix] = True  # bases are never negative, and the root is at 0
    at = radix
    for node in np.argsort(-children, kind="stable")[:int((children > 1).sum())]:
        kids = slice(first[node], first[node] + children[node])
        own = mark[kids]
        while True:
            while at + TRIES + 2 * radix > len(used):
                used = np.concatenate((used, np.zeros(len(used), dtype=bool)))
            places = np.arange(at, at + TRIES) - own[0]
            free = np.flatnonzero(~used[places[:, None] + own].any(axis=1))
            if len(free):
                break
            at += TRIES
        at += free[0]
        base[node] = places[free[0]]
        slot[kids] = base[node] + own
        used[slot[kids]] = True
    single = np.flatnonzero(children == 1)
    left = radix + np.flatnonzero(~used[radix:])
    if len(left) < len(single):
        left = np.concatenate((left, np.arange(len(used), len(used) + len(single))))
    slot[first[single]] = left[:len(single)]
    base[single] = slot[first[single]] - mark[first[single]]
    size = int(max(slot.max(), base.max())) + radix + 1
    trie = DoubleArray(np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32), np.full(size, -1, dtype=np.int32))
    trie.base[slot] = base
    trie.check[slot[1:]] = slot[parent[1:]]
    trie.accepts[slot[last]] = np.arange(len(labels))
    return trie
