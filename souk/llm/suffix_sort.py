"""Deep-shallow sorting of suffixes: numpy sorts a few words deep, blind tries do the rest."""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW_WORDS = 8


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (different.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings that share long prefixes, looking at few of their bytes.

    An inner node stores only the depth at which its strings part and the byte that each
    branch has there. A new string follows those bytes blindly to some leaf; one comparison
    with that leaf gives the depth where it really parts from the others.
    """

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, [0]  # a leaf: the rows of equal strings
        for row in range(1, len(strings)):
            self._insert(row)

    def _byte(self, text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def _insert(self, row: int) -> None:
        text, node = self.strings[row], self.root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(self._byte(text, depth)) or next(iter(branches.values()))
        other = self.strings[node[0]]
        parts = common_prefix(text, other)
        if parts == len(text) == len(other):
            node.append(row)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < parts:
            above, node = node, node[1][self._byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == parts:
            node[1][self._byte(text, parts)] = [row]
            return
        split = (parts, {self._byte(other, parts): node, self._byte(text, parts): [row]})
        if above is None:
            self.root = split
        else:
            above[1][self._byte(text, above[0])] = split

    def in_order(self) -> tuple[list[int], list[int]]:
        """Rows in order, and the prefix that each shares with the row before it."""
        rows, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            if isinstance(node, tuple):
                depth, branches = node
                keys = sorted(branches, reverse=True)
                stack += [(branches[k], depth) for k in keys[:-1]]
                stack.append((branches[keys[-1]], before))
            else:
                rows += node
                shared += [before] + [len(self.strings[node[0]])] * (len(node) - 1)
        return rows, shared


def sort_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings data[start:end] within each group, and how many bytes each
    shares with the one before it (0 for the first of a group).

    Multikey quicksort with eight bytes as one symbol: strings that are equal so far are
    sorted by their next symbol, ``SHALLOW_WORDS`` deep. What is still equal then has a long
    common prefix, and a blind trie orders it.
    """
    padded = np.concatenate([data, np.zeros(WORD, np.uint8)])
    order, shared = np.argsort(groups, kind="stable"), np.zeros(len(starts), np.int64)
    new = np.ones(len(order), bool)  # by position in the order: begins a set of equal strings
    new[1:] = groups[order][1:] != groups[order][:-1]
    for depth in range(0, WORD * SHALLOW_WORDS, WORD):
        alone = new & np.r_[new[1:], True]
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        rows, sets = order[at], np.cumsum(new)[at]
        left = np.clip(ends[rows] - starts[rows] - depth, 0, WORD)
        where = np.minimum(starts[rows] + depth, len(data))
        symbol = np.zeros(len(rows), np.uint64)
        for k in range(WORD):
            symbol = (symbol << np.uint64(8)) | np.where(k < left, padded[where + k], 0).astype(np.uint64)
        by = np.lexsort((left, symbol, sets))
        order[at], symbol, left = rows[by], symbol[by], left[by]
        same = ~new[at[1:]] if len(at) > 1 else np.zeros(0, bool)
        parted = np.flatnonzero(same & ((symbol[1:] != symbol[:-1]) | (left[1:] != left[:-1])))
        different = symbol[parted] ^ symbol[parted + 1]
        equal = np.zeros(len(parted), np.int64)
        for k in range(1, WORD + 1):
            equal += (different >> np.uint64(64 - 8 * k)) == 0
        new[at[parted + 1]] = True
        shared[at[parted + 1]] = depth + np.minimum(equal, np.minimum(left[parted], left[parted + 1]))
    first = np.flatnonzero(new)
    sizes = np.diff(np.r_[first, len(order)])
    raw = data.tobytes()
    for a, n in zip(first[sizes > 1], sizes[sizes > 1]):
        rows = order[a : a + n].copy()
        found, common = BlindTrie([raw[starts[r] : ends[r]] for r in rows]).in_order()
        order[a : a + n] = rows[found]
        shared[a + 1 : a + n] = common[1:]
    return order, shared
