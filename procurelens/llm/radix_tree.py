"""Adaptive radix tree over keys of fixed-width parts, which counts the keys below every whole part.

A node stands for a stretch of bytes that all keys below it share (path compression). Its children are found by their first
byte: by search among up to 16, by an index of 256 bytes for up to 48, and directly beyond that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

WIDTH = 16


class Node:
    """Bytes ``start`` to ``end`` of ``key``, how many keys go through here, and the least id of theirs."""

    __slots__ = ("key", "sizes", "start", "end", "count", "least", "first_bytes", "children")

    def __init__(self, key: bytes, sizes: list[int], start: int, end: int, count: int, least: int):
        self.key, self.sizes, self.start, self.end, self.count, self.least = key, sizes, start, end, count, least
        self.first_bytes, self.children = bytearray(), []

    def _slot(self, byte: int) -> int:
        """Where the child that begins with ``byte`` is; -1 if there is none."""
        if len(self.first_bytes) <= 16:
            return self.first_bytes.find(byte)
        if len(self.children) <= 48:
            return self.first_bytes[byte] - 1
        return byte if self.children[byte] else -1

    def child(self, byte: int) -> Node | None:
        slot = self._slot(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace a child; a full layout grows into the next one."""
        if (slot := self._slot(byte)) >= 0:
            self.children[slot] = node
        elif len(self.children) < 16:
            self.first_bytes.append(byte)
            self.children.append(node)
        elif len(self.children) < 48:
            if len(self.first_bytes) == 16:
                index = bytearray(256)
                for at, known in enumerate(self.first_bytes):
                    index[known] = at + 1
                self.first_bytes = index
            self.children.append(node)
            self.first_bytes[byte] = len(self.children)
        else:
            if len(self.children) == 48:
                self.children = [self.children[at - 1] if at else None for at in self.first_bytes]
            self.children[byte] = node

    def below(self) -> Iterator[Node]:
        return filter(None, self.children)


def _shared(a: bytes, b: bytes, start: int, end: int) -> int:
    """The first place from ``start`` on at which the keys differ, ``end`` at most."""
    if a[start:end] == b[start:end]:
        return end
    end = min(end, len(a), len(b))
    return next((at for at in range(start, end) if a[at] != b[at]), end)


class RadixTree:
    """Keys are runs of parts of ``WIDTH`` bytes; ``sizes`` has a number for each part of a key."""

    def __init__(self):
        self.root = Node(b"", [], 0, 0, 0, 2**63 - 1)

    def insert(self, key: bytes, sizes: list[int], name: int) -> None:
        node = self.root
        while True:
            node.count, node.least, at = node.count + 1, min(node.least, name), node.end
            if at == len(key):
                return
            child = node.child(key[at])
            if child is None:
                node.put(key[at], Node(key, sizes, at, len(key), 1, name))
                return
            fork = _shared(key, child.key, at, child.end)
            if fork < child.end:
                upper = Node(child.key, child.sizes, at, fork, child.count, child.least)
                upper.put(child.key[fork], child)
                child.start = fork
                node.put(key[at], upper)
                child = upper
            node = child

    def prefixes(self, first: bytes, last: bytes) -> Iterator[tuple]:
        """One row per distinct run of leading whole parts; none for byte depths inside a part.

        ``(digest, digest of the run without its last part, depth, keys, least id, least id of the shorter run, next parts,
        leaves, saved, size of the last part, open)``. Runs that begin ``first`` or ``last`` are open: other trees may have them,
        too. Their next parts, leaves and saved sizes leave out what is in open runs below them.
        """
        # a stack instead of recursion: keys may fork at every part
        visits, rows, stack = [], [], [(self.root, -1, -1, hashlib.sha256())]
        while stack:
            node, above, upper, digest = stack.pop()
            own, visit = [], len(visits)
            for end in range(0 if upper < 0 else (node.start // WIDTH + 1) * WIDTH, node.end + 1, WIDTH):
                digest = digest.copy()
                digest.update(node.key[max(0, end - WIDTH) : end])
                run = node.key[:end]
                is_open = (above < 0 or rows[above][-1]) and (first.startswith(run) or last.startswith(run))
                rows.append([digest.digest()[:WIDTH], rows[above][0] if above >= 0 else None, end // WIDTH, node.count, node.least,
                             rows[above][4] if above >= 0 else None, 0, 0, 0, node.sizes[end // WIDTH - 1] if end else 0, is_open])
                above = len(rows) - 1
                own.append(above)
            visits.append((own, upper))
            stack += [(child, above, visit, digest) for child in node.below()]
        sums = [[0, 0, 0] for _ in visits]
        for visit in range(len(visits) - 1, -1, -1):
            own, upper = visits[visit]
            total = sums[visit]
            for at in reversed(own):
                row = rows[at]
                if row[-1]:
                    row[6:9], total = total, [0, 0, 0]
                else:
                    row[6:9] = total[0], total[1] or 1, total[2] + (row[3] - 1) * row[9]
                    total = [1, row[7], row[8]]
            if upper >= 0:
                sums[upper] = [a + b for a, b in zip(sums[upper], total)]
        return map(tuple, rows)
