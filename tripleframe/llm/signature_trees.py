"""Run a set similarity join over one or two small signature trees within a single task.

Each leaf stores a set as a bitmap over the shingles in the input. An inner node stores the OR of
its children's bitmaps and the range of their set sizes, which bound the overlap of any two sets
under a pair of nodes. For two leaves, the bound is the exact overlap. Node pairs already in the
same connected component are also pruned, so a cluster of near-duplicates costs one comparison per
member rather than one per pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tripleframe.llm.words import run_start_mask


class TreeEntry(NamedTuple):
    """A set's size and packed shared shingles. Entries with the same ``label`` are connected."""

    label: int
    size: int
    shared: bytes


@dataclass
class _Node:
    bitmap: int
    min_size: int
    max_size: int
    max_shared: int
    # The label of one set in this subtree, and whether all its sets are known to be connected.
    label: int
    united: bool = True
    height: int = 0
    children: tuple["_Node", ...] = ()


class TreeJoin:
    """A dual-tree traversal that collects ``links``, a spanning forest of the connected labels."""

    def __init__(self, threshold: Fraction, *trees: Sequence[TreeEntry]):
        self.links: list[tuple[int, int]] = []
        self._part, self._whole = threshold.as_integer_ratio()
        self._parents: dict[int, int] = {}
        packed = b"".join(entry.shared for tree in trees for entry in tree)
        shingles = np.sort(np.frombuffer(packed, np.int64))
        self._shingles = shingles[run_start_mask(shingles)]
        self._roots = [self._build(tree) for tree in trees]

    def within(self) -> "TreeJoin":
        """Self-join a single tree."""
        self._within(*self._roots)
        return self

    def between(self) -> "TreeJoin":
        """Join two trees with each other."""
        self._between(*self._roots)
        return self

    def leader(self, label: int) -> int:
        """Return the union-find root of ``label``, the smallest label in its component."""
        while label in self._parents:
            label = self._parents[label]
        return label

    def _build(self, entries: Sequence[TreeEntry]) -> _Node:
        if len(entries) == 1:
            ((label, size, shared),) = entries
            bits = np.zeros(len(self._shingles), bool)
            bits[self._shingles.searchsorted(np.frombuffer(shared, np.int64))] = True
            bitmap = int.from_bytes(np.packbits(bits).tobytes())
            return _Node(bitmap, size, size, bitmap.bit_count(), label)
        mid = len(entries) // 2
        left = self._build(entries[:mid])
        right = self._build(entries[mid:])
        return _Node(
            left.bitmap | right.bitmap,
            min(left.min_size, right.min_size),
            max(left.max_size, right.max_size),
            max(left.max_shared, right.max_shared),
            left.label,
            self._connected(left, right),
            right.height + 1,
            (left, right),
        )

    def _within(self, node: _Node) -> None:
        if not node.united:
            for child in node.children:
                self._within(child)
            self._between(*node.children)
            node.united = self._connected(*node.children)

    def _between(self, left: _Node, right: _Node) -> None:
        if not self._may_link(left, right) or self._connected(left, right):
            return
        if left.height < right.height:
            left, right = right, left
        for child in left.children:
            self._between(child, right)
        if not left.children:
            min_root, max_root = sorted(
                (self.leader(left.label), self.leader(right.label))
            )
            self._parents[max_root] = min_root
            self.links.append((min_root, max_root))

    def _may_link(self, left: _Node, right: _Node) -> bool:
        min_union = max(left.min_size, right.min_size)
        max_intersection = min(left.max_size, right.max_size)
        if self._whole * max_intersection < self._part * min_union:
            return False
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.max_shared, right.max_shared
        )
        return self._whole * overlap >= self._part * (
            left.min_size + right.min_size - overlap
        )

    def _connected(self, left: _Node, right: _Node) -> bool:
        return (
            left.united
            and right.united
            and self.leader(left.label) == self.leader(right.label)
        )
