r"""Words of raw text inside Python tasks.

Words are runs of bytes between ASCII white space (``\x20`` and ``\x09-\x0D``).
They are compared by 64-bit hashes, the same on every executor, which numpy
computes for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that Python steps work on at once; one longer document is a chunk of its own.
CHUNK = 1_000_000
#: Bytes hashed in one sweep; bounds the memory that a very long text needs.
SWEEP = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BASE = np.uint64(0xA0761D6478BD642B)  # 3 modulo 8, so that swapped letters change the hash
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def powers(of: np.uint64, count: int) -> np.ndarray:
    """1, of, of^2, ... modulo 2^64."""
    out = np.full(count, of, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every bit."""
    values = (values ^ (values >> _HALF)) * _MORE
    values = (values ^ (values >> _HALF)) * _MORE
    return values ^ (values >> _HALF)


_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = scrambled(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_POWERS, _BACKS = powers(_BASE, SWEEP * 2), powers(_BACK, SWEEP * 2)


def hashed(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all texts in order, and the number of words of each text.

    With ``lower``, the letters A to Z count as a to z.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    gap = np.concatenate(([True], _GAP[data]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    counts = np.diff(np.searchsorted(start, ends), prepend=0)
    out = np.empty(len(start), dtype=np.uint64)
    letters = _LOWER if lower else _EXACT
    cuts = np.unique(np.searchsorted(start, np.arange(0, len(data) + SWEEP, SWEEP)))
    for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        a, b = int(start[i]), int(end[j - 1])
        up, down = (_POWERS, _BACKS) if b - a <= len(_POWERS) else (powers(_BASE, b - a), powers(_BACK, b - a))
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(letters[data[a:b]] * up[:b - a], out=sums[1:])
        out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * down[start[i:j] - a]
    return scrambled(out), counts


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs."""
    return scrambled(left * _ODD + right)


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK) -> Iterator[tuple[list, ...]]:
    """The columns of the rows as lists, about ``most`` bytes of the last column, a binary text, at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows.append(row)
            size += len(row[-1])
            if size > most:
                yield tuple(map(list, zip(*rows, strict=True)))
                rows, size = [], 0
    if rows:
        yield tuple(map(list, zip(*rows, strict=True)))


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a packed column in one array."""
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), dtype=kind)
