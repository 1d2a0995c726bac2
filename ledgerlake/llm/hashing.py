"""Vectorised 64-bit hashes of byte ranges."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
_tables: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _tables or len(_tables[0]) < size:
        _tables[:] = [np.multiply.accumulate(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * MIX


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each of the ascending byte ranges of ``data``.

    Ranges are polynomials modulo 2**64, so one running sum serves all ranges of a piece.
    """
    out, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + _PIECE, "right")), i + 1)
        first, piece = starts[i], data[starts[i]:ends[j - 1]]
        powers, inverses = _powers(max(len(piece) + 1, _PIECE + 1))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * powers[:len(piece)], out=total[1:])
        out[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * inverses[starts[i:j] - first]
        i = j
    return mix(out)
