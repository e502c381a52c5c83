"""Token ids as directly addressable codes: any token can be read without decoding the ones before it.

An id is cut into chunks of eight bits. Level 0 has the lowest chunk of every id; a bitmap marks the ids that go on in
level 1, which has their next chunk, and so on. The place in the next level is the number of marks before the id, which a
directory of counts per 512 marks gives at once. A file holds, level by level, chunks, marks and directory, and then the
number of ids at each level, the number of levels and a closing mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLOSING = b"DACIDS01"
MARKS_PER_COUNT = 512


class TokenWriter:
    """Gives the bytes of a file as ids arrive. The lowest chunks go out at once; only marks and higher chunks are held."""

    def __init__(self):
        self.counts: list[int] = []
        self.chunks: list[list[bytes]] = []
        self.marks: list[list[bytes]] = []
        self.odd: list[np.ndarray] = []  # marks that don't fill a byte yet

    def add(self, ids: np.ndarray) -> bytes:
        """The lowest chunks of ``ids``, unsigned integers of up to 32 bits."""
        level, rest = 0, ids
        while len(rest) or not self.counts:
            if level == len(self.counts):
                self.counts.append(0)
                self.chunks.append([])
                self.marks.append([])
                self.odd.append(np.zeros(0, bool))
            more = rest > 255
            self.counts[level] += len(rest)
            if level:
                self.chunks[level].append(rest.astype(np.uint8).tobytes())
            bits = np.concatenate([self.odd[level], more])
            whole = len(bits) // 8 * 8
            self.marks[level].append(np.packbits(bits[:whole], bitorder="little").tobytes())
            self.odd[level] = bits[whole:]
            level, rest = level + 1, rest[more] >> 8
        return ids.astype(np.uint8).tobytes()

    def rest(self) -> Iterator[bytes]:
        """What follows the lowest chunks, piece by piece."""
        for n, chunks, marks, odd in zip(self.counts, self.chunks, self.marks, self.odd):
            yield b"".join(chunks)
            packed = b"".join([*marks, np.packbits(odd, bitorder="little").tobytes()])
            packed = packed.ljust(-(-n // MARKS_PER_COUNT) * (MARKS_PER_COUNT // 8), b"\0")
            yield packed
            counts = np.bitwise_count(np.frombuffer(packed, np.uint8).reshape(-1, MARKS_PER_COUNT // 8)).sum(axis=1, dtype="<u8")
            yield np.concatenate([[0], np.cumsum(counts)])[:-1].astype("<u8").tobytes()
        yield np.array([*self.counts, len(self.counts)], "<u8").tobytes() + CLOSING


def encode(ids: np.ndarray) -> bytes:
    """The whole file of ``ids``."""
    writer = TokenWriter()
    return writer.add(ids) + b"".join(writer.rest())


class TokenFile:
    """Reads ids from a file; ``read_at(n_bytes, offset)`` gives its bytes and ``size`` their number."""

    def __init__(self, read_at, size: int):
        self.read_at = read_at
        end = read_at(16, size - 16)
        if end[8:] != CLOSING:
            raise ValueError("not a complete file of directly addressable codes")
        levels = int(np.frombuffer(end, "<u8", 1)[0])
        self.counts = np.frombuffer(read_at(8 * levels, size - 16 - 8 * levels), "<u8").astype(int).tolist()
        self.levels, at = [], 0
        for n in self.counts:
            blocks = -(-n // MARKS_PER_COUNT)
            self.levels.append((at, at + n, at + n + blocks * MARKS_PER_COUNT // 8))
            at += n + blocks * (MARKS_PER_COUNT // 8 + 8)

    def __len__(self) -> int:
        return self.counts[0]

    def tokens(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from place ``first`` on, as unsigned 32-bit integers; reads only their chunks and marks."""
        if first < 0 or n < 0 or first + n > len(self):
            raise IndexError(f"{n} ids from {first} on; the file has {len(self)}")
        return self._read(0, first, n)

    def _read(self, level: int, first: int, n: int) -> np.ndarray:
        if not n:
            return np.zeros(0, "<u4")
        chunks, marks, directory = self.levels[level]
        out = np.frombuffer(self.read_at(n, chunks + first), np.uint8).astype("<u4")
        if level + 1 == len(self.levels):
            return out
        block = first // MARKS_PER_COUNT
        start = block * MARKS_PER_COUNT
        packed = np.frombuffer(self.read_at(-(-(first + n - start) // 8), marks + start // 8), np.uint8)
        bits = np.unpackbits(packed, bitorder="little").astype(bool)
        more = bits[first - start : first - start + n]
        before = int(np.frombuffer(self.read_at(8, directory + 8 * block), "<u8")[0]) + int(bits[: first - start].sum())
        out[more] |= self._read(level + 1, before, int(more.sum())) << np.uint32(8)
        return out
