"""Helpers that walk over the texts of an Arrow batch in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Arrays for pieces of this size are reused by the allocator instead of being mapped anew each time.
PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

# A-Z to a-z; every other byte stays, so UTF-8 sequences are left alone.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def pieces(texts: Sequence[bytes], limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``limit`` bytes each.

    A text over the limit forms a range of its own, so it is always seen whole.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def utf8(values) -> list[bytes]:
    """Texts as UTF-8 bytes, nulls as empty bytes."""
    return [v.encode("utf-8", "surrogatepass") if isinstance(v, str) else b"" for v in values]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the consecutive groups of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        table = np.full(max(n, 2 * PIECE_BYTES), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the values, equal for equal spans wherever they stand."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(BASE, n), out=total[1:])
    # Dividing by the power at the start makes a span's polynomial begin with the power 0.
    return mix64((total[ends] - total[starts]) * powers(INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: list[bytes], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts and the number of words in each text.

    A-Z count as a-z. ``separators`` tells for each byte value whether it ends a word; a space must.
    """
    data = np.frombuffer(b" ".join(texts).translate(LOWER) + b" ", np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    limits = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel().astype(np.uint64)


def joined(column, width: int) -> np.ndarray:
    """All packed values of a column of binaries, one row after the other."""
    return unpack(b"".join(column), width)
