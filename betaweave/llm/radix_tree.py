"""An adaptive radix tree over byte strings: nodes of four layouts that grow, and compressed paths."""

from __future__ import annotations

from collections.abc import Iterator

_LAYOUTS = (4, 16, 48, 256)


class Node:
    """Children by their first byte, behind a path that all keys below share.

    Nodes of 4 and 16 list the bytes of their children, nodes of 48 have a table from byte to place,
    and nodes of 256 have a place for each byte. ``value`` is set where a key ends.
    """

    __slots__ = ("path", "value", "layout", "index", "children")

    def __init__(self, path: bytes, value: object = None) -> None:
        self.path, self.value = path, value
        self.layout, self.index, self.children = 4, bytearray(), []

    def _place(self, byte: int) -> int:
        if self.layout == 256:
            return byte if self.children[byte] is not None else -1
        if self.layout == 48:
            return self.index[byte] - 1
        return self.index.find(byte)

    def child(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self.children[place] if place >= 0 else None

    def _grow(self) -> None:
        kept = list(self)
        self.layout = _LAYOUTS[_LAYOUTS.index(self.layout) + 1]
        if self.layout == 16:
            return
        self.index = bytearray(256 if self.layout == 48 else 0)
        self.children = [None] * 256 if self.layout == 256 else []
        for byte, child in kept:
            self.put(byte, child)

    def put(self, byte: int, child: Node) -> None:
        place = self._place(byte)
        if place >= 0:
            self.children[place] = child
        elif self.layout == 256:
            self.children[byte] = child
        elif len(self.children) == self.layout:
            self._grow()
            self.put(byte, child)
        else:
            self.children.append(child)
            if self.layout == 48:
                self.index[byte] = len(self.children)
            else:
                self.index.append(byte)

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        """Children with their bytes, in no fixed order."""
        if self.layout == 256:
            return ((byte, child) for byte, child in enumerate(self.children) if child is not None)
        if self.layout == 48:
            return ((byte, self.children[place - 1]) for byte, place in enumerate(self.index) if place)
        return zip(self.index, self.children)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Put a key into the tree; a value that the key had is replaced."""
    node, above = root, None
    while True:
        shared = _shared(node.path, key)
        if shared < len(node.path):
            fork = Node(node.path[:shared])
            fork.put(node.path[shared], node)
            node.path = node.path[shared:]
            above.put(fork.path[0], fork)
            node = fork
        key = key[shared:]
        if not key:
            node.value = value
            return
        above, node = node, node.child(key[0])
        if node is None:
            above.put(key[0], Node(key, value))
            return
