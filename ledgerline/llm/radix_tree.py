"""An adaptive radix tree over byte strings.

Inner nodes hold the bytes that all keys below them share (path compression)
and grow through three layouts as they gain children: a short sorted list of
bytes, a 256-byte index into up to 48 places, and one place for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

LISTED, INDEXED = 16, 48
_NONE = 255


class Node:
    """``prefix`` follows the parent's branching byte; ``value`` belongs to the key that ends here."""

    __slots__ = ("prefix", "value", "keys", "places")

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.keys: bytearray | None = bytearray()
        self.places: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.places[byte]
        if len(self.keys) == 256:
            place = self.keys[byte]
            return None if place == _NONE else self.places[place]
        place = self.keys.find(byte)
        return None if place < 0 else self.places[place]

    def put(self, byte: int, node: Node) -> None:
        """Set the child of ``byte``, moving to the next layout when this one is full."""
        if self.keys is not None and self.child(byte) is None:
            if len(self.keys) == LISTED:
                index = bytearray([_NONE]) * 256
                for place, key in enumerate(self.keys):
                    index[key] = place
                self.keys = index
            elif len(self.places) == INDEXED:
                self.places = [self.child(key) for key in range(256)]
                self.keys = None
        if self.keys is None:
            self.places[byte] = node
        elif len(self.keys) == 256:
            if self.keys[byte] == _NONE:
                self.keys[byte] = len(self.places)
                self.places.append(node)
            else:
                self.places[self.keys[byte]] = node
        else:
            place = self.keys.find(byte)
            if place >= 0:
                self.places[place] = node
            else:
                place = sum(key < byte for key in self.keys)
                self.keys.insert(place, byte)
                self.places.insert(place, node)

    def children(self) -> Iterator[Node]:
        return (node for node in self.places if node is not None)


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while low + 1 < high:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, value) -> None:
    """Add ``key`` below ``root``, whose prefix is empty; ``value`` is not null."""
    node, at = root, 0
    while at < len(key):
        byte, rest = key[at], key[at + 1:]
        below = node.child(byte)
        if below is None:
            node.put(byte, Node(rest, value))
            return
        shared = shared_bytes(below.prefix, rest)
        if shared < len(below.prefix):
            fork = Node(below.prefix[:shared])
            fork.put(below.prefix[shared], below)
            below.prefix = below.prefix[shared + 1:]
            node.put(byte, fork)
            below = fork
        node, at = below, at + 1 + shared
    node.value = value


def bottom_up(root: Node) -> Iterator[tuple[Node, int, int]]:
    """``(node, start, end)`` with children before parents: the bytes ``start..end`` of a key lead into the node."""
    stack = [(root, 0, 0, False)]
    while stack:
        node, start, end, opened = stack.pop()
        if opened:
            yield node, start, end
            continue
        stack.append((node, start, end, True))
        stack += [(below, end, end + 1 + len(below.prefix), False) for below in node.children()]
