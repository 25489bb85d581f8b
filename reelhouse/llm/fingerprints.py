"""Fingerprints of texts that survive insertions, deletions and replaced parts.

A gear hash over the last bytes decides where a text is cut, so an edit moves only the cuts near
it. The fingerprint is the set of the chunks' digests with their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.batches import PIECE_BYTES, mix64, pieces, span_hashes, utf8

# Bytes of the shortest chunk (also the hash's window), of the size aimed at, and of the longest chunk.
LEAST, NORMAL, MOST = 8, 24, 96
# Up to the normal size a cut needs more zero bits than after it, which keeps sizes close together.
STRICT, LOOSE = np.uint32(0b11111 << 27), np.uint32(0b111 << 29)
GEAR = mix64(np.arange(1, 257, dtype=np.uint64))


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each place the first place from there on that is true, or the length."""
    n = len(flags)
    at = np.where(flags, np.arange(n, dtype=np.int32), np.int32(n))
    return np.minimum.accumulate(at[::-1])[::-1]


def chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Distinct chunks of each text, sorted by digest."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    gear = GEAR[data]
    window = (gear >> np.uint64(32)).astype(np.uint32)
    for shift in (1, 2, 4):  # doubles the bytes that the hash covers
        window[shift:] += window[:-shift] << np.uint32(shift)
    pad = np.full(MOST + 1, n, np.int32)
    strict = np.append(_next_true(window & STRICT == 0), pad)
    loose = np.append(_next_true(window & LOOSE == 0), pad)
    # Where the chunk that starts at each place ends. The window then lies inside the chunk.
    start = np.arange(n, dtype=np.int32)
    early, late = strict[LEAST - 1 : n + LEAST - 1], loose[NORMAL - 1 : n + NORMAL - 1]
    follow = memoryview(np.where(early < start + NORMAL - 1, early, np.minimum(late, start + MOST - 1)) + 1)
    cuts, counts, at = [], [], 0
    for text in texts:
        end, before = at + len(text), len(cuts)
        while at < end:
            cuts.append(at)
            at = follow[at]
        at = end
        counts.append(len(cuts) - before)
    cuts = np.array(cuts, np.int64)
    ends = np.append(cuts[1:], n)
    digests = span_hashes(gear | np.uint64(1), cuts, ends)
    keys = (digests >> np.uint64(16) << np.uint64(8)) | (ends - cuts).astype(np.uint64)
    for own in np.split(keys, np.cumsum(counts)[:-1]):
        yield np.unique(own)


def _hex(keys: np.ndarray) -> str:
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 1:].tobytes().hex()


def _keys(fingerprint: str | None) -> np.ndarray:
    """Seven bytes a chunk: six of its digest, then its length."""
    parts = np.frombuffer(bytes.fromhex(fingerprint or ""), np.uint8).reshape(-1, 7)
    out = np.zeros((len(parts), 8), np.uint8)
    out[:, 1:] = parts
    return out.view(">u8").ravel().astype(np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Length of the chunks in both sets, as a share of the smaller set's length; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    length = lambda keys: int((keys & np.uint64(255)).sum())
    return length(np.intersect1d(a, b, assume_unique=True)) / min(length(a), length(b))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as hex digits; equal texts have equal ones. Null and empty texts give an empty one."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        return pd.Series([_hex(keys) for a, b in pieces(texts) for keys in chunk_sets(utf8(texts[a:b]))], dtype=object)

    return prints(text.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """How much of the shorter of two fingerprinted texts the other one holds, from 0 to 1.

    Two empty or null fingerprints have likeness 1, an empty and another one 0.
    """
    @F.pandas_udf("double")
    def shares(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([containment(_keys(x), _keys(y)) for x, y in zip(left, right, strict=True)], dtype=float)

    return shares(a, b)


def compare(text: Column, *others: Column) -> Column:
    """Fingerprint texts and compare the first one with each other one, all in one pass.

    Gives a struct of ``fingerprints`` (as of ``fingerprint``, the first text's first) and ``likenesses`` (as of
    ``likeness``, one for each other text). A null text counts as empty.
    """
    @F.arrow_udf("fingerprints array<string>, likenesses array<double>")
    def compared(*columns: pa.Array) -> pa.Array:
        # Rows are taken in small slices, so a batch is never held a second time as Python strings.
        columns = [c.cast(pa.string()).cast(pa.binary()) for c in columns]
        step = max(1, len(columns[0]) * PIECE_BYTES // (1 + sum(c.nbytes for c in columns)))
        kind = pa.struct([("fingerprints", pa.list_(pa.string())), ("likenesses", pa.list_(pa.float64()))])
        parts = []
        for at in range(0, len(columns[0]), step):
            sets = [list(chunk_sets([x or b"" for x in c.slice(at, step).to_pylist()])) for c in columns]
            parts.append(pa.array([{"fingerprints": [_hex(keys) for keys in row], "likenesses": [containment(row[0], x) for x in row[1:]]}
                                   for row in zip(*sets, strict=True)], kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return compared(*(c.cast("string") for c in (text, *others)))
