"""Wavelet matrices of token ids: one compressed file that answers queries without being unpacked.

The matrix has one plane of bits for each bit of the largest id, the highest first.
Each plane holds that bit of every token; before the next plane, the tokens with a
0 move in front of those with a 1.  With the number of ones before a place (its
rank), a token, the number of its occurrences in a stretch, or the place of its
k-th occurrence follows from one look at each plane.  Planes are stored in
compressed blocks with the rank at each block's start, so that a query reads one
block of a plane.
"""

from __future__ import annotations

import io
import json
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa

MAGIC = b"TOKWM001"
BLOCK_BITS = 1 << 16
_CODEC = "zstd"


def write_matrix(tokens: np.ndarray, documents: pa.Table, out) -> int:
    """Write unsigned ``tokens`` and a small table about them to the stream ``out``; return the size in bytes.

    The file consists of the blocks, the ranks and ends of all blocks, the table, a
    JSON header, the header's length and a mark.
    """
    levels, size = max(int(tokens.max(initial=0)).bit_length(), 1), 0
    values = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
    zeros, ranks, ends = [], [], []
    for level in range(levels):
        ones = (values >> (levels - 1 - level) & 1).astype(bool)
        packed = np.packbits(ones)
        for start in range(0, len(packed), BLOCK_BITS // 8):
            data = pa.compress(packed[start:start + BLOCK_BITS // 8].tobytes(), _CODEC, asbytes=True)
            size += out.write(data) or len(data)
            ends.append(size)
        counts = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BITS), dtype=np.int64) if len(ones) else np.empty(0, np.int64)
        ranks.append(np.cumsum(counts) - counts)
        zeros.append(int(len(ones) - counts.sum()))
        values = np.concatenate([values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]])
    table = io.BytesIO()
    with pa.ipc.new_stream(table, documents.schema, options=pa.ipc.IpcWriteOptions(compression=_CODEC)) as writer:
        writer.write_table(documents)
    directory = np.concatenate([*ranks, np.array(ends, np.int64)]).astype("<i8").tobytes()
    header = json.dumps({"tokens": len(tokens), "block_bits": BLOCK_BITS, "zeros": zeros, "blocks": size,
                         "directory": len(directory), "documents": len(table.getvalue())}).encode()
    tail = directory + table.getvalue() + header + struct.pack("<I", len(header)) + MAGIC
    out.write(tail)
    return size + len(tail)


class TokenFile:
    """Reads a matrix from a stream that can seek; only the directory is held in memory."""

    def __init__(self, stream):
        self.stream = stream
        stream.seek(0, 2)
        end = stream.tell() - len(MAGIC) - 4
        length, mark = struct.unpack(f"<I{len(MAGIC)}s", self._read(end, len(MAGIC) + 4))
        if mark != MAGIC:
            raise ValueError("not a token file")
        header = json.loads(self._read(end - length, length))
        self.size, self.block_bits, self.zeros, at = header["tokens"], header["block_bits"], header["zeros"], header["blocks"]
        directory = np.frombuffer(self._read(at, header["directory"]), "<i8").reshape(2, len(self.zeros), -1)
        self.ranks, self.ends = directory[0], directory[1]
        self.documents = pa.ipc.open_stream(self._read(at + header["directory"], header["documents"])).read_all()
        self._block = lru_cache(maxsize=64)(self._load)

    def __len__(self) -> int:
        return self.size

    def _read(self, start: int, length: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(length)

    def _load(self, level: int, block: int) -> np.ndarray:
        """The packed bits of one block."""
        number = level * self.ends.shape[1] + block
        start, end = (int(self.ends.flat[number - 1]) if number else 0), int(self.ends.flat[number])
        bits = min(self.block_bits, self.size - block * self.block_bits)
        return np.frombuffer(pa.decompress(self._read(start, end - start), (bits + 7) // 8, _CODEC, asbytes=True), np.uint8)

    def _rank(self, level: int, at: int) -> int:
        """The ones among the first ``at`` bits of a plane."""
        if at == self.size:
            return self.size - self.zeros[level]
        block, bit = divmod(at, self.block_bits)
        data = self._block(level, block)
        whole, rest = divmod(bit, 8)
        return int(self.ranks[level, block]) + int(np.bitwise_count(data[:whole]).sum()) + (
            (int(data[whole]) >> (8 - rest)).bit_count() if rest else 0)

    def _select(self, level: int, one: int, k: int) -> int:
        """The place of the ``k``-th (from 0) bit of a plane that equals ``one``."""
        before = self.ranks[level] if one else np.arange(self.ranks.shape[1]) * self.block_bits - self.ranks[level]
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self._block(level, block))
        return block * self.block_bits + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def token(self, at: int) -> int:
        """The token at a place."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            one = self._rank(level, at + 1) - ones
            at = zeros + ones if one else at - ones
            value = value << 1 | one
        return value

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the tokens of a stretch that equal ``token`` lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            first, last = self._rank(level, start), self._rank(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + first, zeros + last) if one else (start - first, end - last)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` to before ``end``."""
        first, last = self._descend(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, k: int = 0) -> int:
        """The place of a token's ``k``-th occurrence, from 0; -1 if it occurs less often."""
        first, last = self._descend(token, 0, self.size)
        if not 0 <= k < last - first:
            return -1
        at = first + k
        for level in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def tokens(self) -> np.ndarray:
        """All tokens, rebuilt from the last plane to the first."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            packed = np.concatenate([self._load(level, b) for b in range(self.ends.shape[1])] or [np.empty(0, np.uint8)])
            ones = np.unpackbits(packed, count=self.size).astype(bool)
            above = np.empty(self.size, kind)
            above[np.flatnonzero(~ones)] = values[:self.zeros[level]]
            above[np.flatnonzero(ones)] = values[self.zeros[level]:] | kind(1 << (len(self.zeros) - 1 - level))
            values = above
        return values.astype("<u4")
