"""An adaptive radix tree over byte strings.

A node keeps the bytes on which all keys below it agree (its path) and one branch
for each next byte. Branches are laid out by their number: up to 16 as a list of
bytes searched in order, up to 48 through an index of 256 places, beyond that in
256 places of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

FEW, SOME = 16, 48


class Node:
    __slots__ = ("path", "bytes", "index", "branches", "values")

    def __init__(self, path: bytes) -> None:
        self.path = path
        self.bytes: bytearray | None = bytearray()  # few branches: their bytes, in the order of `branches`
        self.index: bytearray | None = None  # some branches: place in `branches` plus one, by byte
        self.branches: list[Node | None] = []
        self.values: list = []  # of the keys that end here

    def place(self, byte: int) -> int:
        """Where the branch for a byte is, or -1."""
        if self.bytes is not None:
            return self.bytes.find(byte)
        if self.index is not None:
            return self.index[byte] - 1
        return byte if self.branches[byte] else -1

    def add(self, byte: int, node: Node) -> None:
        """Add a branch, in a larger layout when this one is full."""
        if self.bytes is not None and len(self.branches) == FEW:
            self.index = bytearray(256)
            for place, known in enumerate(self.bytes):
                self.index[known] = place + 1
            self.bytes = None
        if self.index is not None and len(self.branches) == SOME:
            self.branches = [self.branches[place - 1] if place else None for place in self.index]
            self.index = None
        if self.bytes is not None:
            self.bytes.append(byte)
            self.branches.append(node)
        elif self.index is not None:
            self.branches.append(node)
            self.index[byte] = len(self.branches)
        else:
            self.branches[byte] = node

    def below(self) -> list[Node]:
        return [b for b in self.branches if b]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(key):
            place = node.place(key[at])
            if place < 0:
                below = Node(key[at:])
                node.add(key[at], below)
            else:
                below = node.branches[place]
                shared = _common(below.path, key[at : at + len(below.path)])
                if shared < len(below.path):  # the key leaves this path halfway
                    upper = Node(below.path[:shared])
                    below.path = below.path[shared:]
                    upper.add(below.path[0], below)
                    node.branches[place] = below = upper
            node, at = below, at + len(below.path)
        node.values.append(value)

    def walk(self) -> Iterator[tuple[Node, int, bool]]:
        """Every node with the length of the key up to and with its path, before (False) and after (True) those below it."""
        stack = [(self.root, 0, False)]
        while stack:
            node, length, after = stack.pop()
            yield node, length, after
            if not after:
                stack.append((node, length, True))
                stack.extend((below, length + len(below.path), False) for below in node.below())
