"""A z-fast trie over sequences whose prefixes are known by their hashes.

Only nodes where sequences part or end are stored. A node stands for an edge from the depth
of the node above it to its own depth, and is filed under the prefix whose depth on that
edge is divisible by the highest power of two. A binary search over such depths finds where
a sequence leaves the trie with a number of look-ups that grows with the logarithm of its
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple


class Path(NamedTuple):
    """A sequence from some depth on: the prefix there, and after each further step."""

    above: int  # depth of the first prefix
    prefixes: list[bytes]
    before: list[int]  # what the steps before a prefix's last one weigh together
    sizes: list[int]  # what its last step weighs


class Node:
    __slots__ = ("path", "parent", "depth", "members", "ends", "first")

    def __init__(self, path: Path, parent: Node | None, depth: int):
        self.path, self.parent, self.depth = path, parent, depth
        self.members, self.ends, self.first = 0, 0, None

    def count(self, members: int, first: Any) -> None:
        self.members += members
        if first is not None and (self.first is None or first < self.first):
            self.first = first


def two_fattest(low: int, high: int) -> int:
    """The number in `(low, high]` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class FatTrie:
    """Depths are counted from the first prefix of a path; paths that start at the same
    prefix share a root."""

    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}
        self.below: dict[bytes, Node] = {}  # by the first prefix of a node's edge
        self.nodes: list[Node] = []

    def _file(self, node: Node) -> None:
        prefixes, top = node.path.prefixes, node.parent.depth
        self.handles[prefixes[two_fattest(top, node.depth)]] = node
        self.below[prefixes[top + 1]] = node

    def _add(self, path: Path, parent: Node | None, depth: int) -> Node:
        node = Node(path, parent, depth)
        self.nodes.append(node)
        return node

    def exit(self, path: Path) -> tuple[Node, int]:
        """The node on whose edge `path` leaves the trie or ends, and the depth up to which
        they agree."""
        prefixes, length = path.prefixes, len(path.prefixes) - 1
        node = self.roots[prefixes[0]]
        low, high = 0, length
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(prefixes[middle])
            if found is None:
                high = middle - 1
            elif found.depth <= length and prefixes[found.depth] == found.path.prefixes[found.depth]:
                node, low = found, found.depth
            else:
                return found, self._agreement(path, found, middle)
        # a longer edge may be filed beyond the end of the path
        while node.depth < length and (child := self.below.get(prefixes[node.depth + 1])):
            agreed = self._agreement(path, child, node.depth + 1)
            node = child
            if agreed < child.depth:
                return node, agreed
        return node, node.depth

    @staticmethod
    def _agreement(path: Path, node: Node, low: int) -> int:
        """The last depth on the edge at which `path` and the node's prefixes are equal."""
        high = min(node.depth, len(path.prefixes) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if path.prefixes[middle] == node.path.prefixes[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, path: Path, member: Any, ends: bool = True) -> None:
        """Add a member that follows `path` and, if `ends`, goes no further."""
        length = len(path.prefixes) - 1
        if path.prefixes[0] not in self.roots:
            self.roots[path.prefixes[0]] = self._add(path, None, 0)
        node, agreed = self.exit(path)
        if agreed < node.depth:
            upper = self._add(node.path, node.parent, agreed)
            node.parent = upper
            self._file(upper)
            self._file(node)
            node = upper
        if agreed < length:
            node = self._add(path, node, length)
            self._file(node)
        node.count(1, member)
        node.ends += ends

    def expand(self) -> Iterator[tuple]:
        """A row for every prefix on every edge: the prefix, the one before it, its depth,
        what the steps before its last one weigh, what that one weighs, its least member,
        and how many members share it and end there. Ends the life of the trie."""
        for node in sorted(self.nodes, key=lambda n: n.depth, reverse=True):
            if node.parent:
                node.parent.count(node.members, node.first)
        for node in self.nodes:
            above, prefixes, before, sizes = node.path
            if node.parent is None and above == 0:
                yield prefixes[0], None, 0, 0, 0, node.first, node.members, node.ends
            for depth in range(node.parent.depth + 1 if node.parent else 1, node.depth + 1):
                ends = node.ends if depth == node.depth else 0
                yield prefixes[depth], prefixes[depth - 1], above + depth, before[depth], sizes[depth], node.first, node.members, ends
