"""Vectorised hashing of words, word runs and character n-grams inside Python tasks.

A text is handled as UTF-8 bytes. All functions return 64-bit hashes as numpy
arrays and touch each byte a few times, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes handled at once: bounds the memory that a very long text needs.
PIECE = 1 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_powers: list[np.ndarray] = []


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z in lower case; null is empty."""
    return text.encode("utf-8", "surrogatepass").lower() if text else b""


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on integers much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 14)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text cut at white space into parts of about ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _piece_words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word (run of bytes other than ASCII white space), in order."""
    if len(text) <= PIECE:
        return _piece_words(text)
    return np.concatenate([_piece_words(p) for p in pieces(text)])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, in order; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mixed(total)


def byte_gram_hashes(text: bytes, n: int) -> np.ndarray:
    """A hash of each run of ``n`` (up to 8) bytes, in order."""
    count = len(text) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    # every run of 8 bytes as one number, without a copy per byte
    runs = np.ndarray((count,), dtype="<u8", buffer=text + bytes(8), strides=(1,))
    return mixed((runs & np.uint64((1 << 8 * n) - 1)) + np.uint64(n * _BASE & (1 << 64) - 1))
