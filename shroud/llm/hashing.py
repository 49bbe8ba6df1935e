"""Words and rolling hashes over UTF-8 bytes, a block of documents at a time.

All hashes are 64-bit polynomials modulo 2**64, read off one running sum: the hash of any slice is
the difference of two running sums, moved to position 0 by the inverse power. A final mix spreads
them over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: ASCII characters other than letters and digits; with them as separators, words are runs of
#: letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0xD1B54A32D192ED03
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@cache
def byte_values(separators: bytes) -> np.ndarray:
    """A random value per byte, equal for A-Z and a-z; 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def running(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=total[1:])
    return total


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = running(values)
    return mix((total[size:] - total[:n]) * powers(n)[1])


def words(data: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word: a longest run of bytes that are no separators."""
    values = byte_values(separators)[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = running(values)
    return starts, ends, mix((total[ends] - total[starts]) * powers(len(data) + 1)[1][starts])


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null becomes empty."""
    return [t or b"" for t in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Documents joined by line feeds into blocks of about ``size`` bytes, never cutting one.

    Yields the first document's index, the index after the last, the bytes, and where each
    document starts in them, with the end of the last one's line feed at the end.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= size or i + 1 == len(texts):
            part = texts[first : i + 1]
            bounds = np.zeros(len(part) + 1, np.int64)
            np.cumsum([len(t) + 1 for t in part], out=bounds[1:])
            yield first, i + 1, b"\n".join(part) + b"\n", bounds
            first, held = i + 1, 0
