"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  These six are single bytes in UTF-8, so texts are cut and
hashed as bytes without building a string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters between words, as a regular expression class for Spark and Python.
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 2)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64),
                                      np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                      for base in (_BASE, _INVERSE)]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lowered(data: bytes) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[np.frombuffer(data, dtype=np.uint8)]


def hash_words(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, their first byte positions and their ends."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    values = (_LOWER[raw] if lower else raw).astype(np.uint64)
    np.cumsum((values + np.uint64(1)) * power[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cut a column of texts into runs of about ``size`` bytes; a longer text is one run.

    Yields the first and last row (exclusive), the texts joined by line feeds (a null
    counts as empty) and each text's first byte position, with the end as last entry.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        part = [t or b"" for t in texts.slice(first, last - first).to_pylist()]
        yield first, last, b"\n".join(part) + b"\n", np.append(0, ends[first:last] - before)
        first = last


def hashed_texts(texts: pa.Array, lower: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of each chunk of texts, and the bounds of every text in them."""
    for lo, hi, data, offsets in chunks(texts):
        hashes, starts, _ = hash_words(data, lower)
        yield lo, hi, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and each text's bounds among them.

    A text of fewer words has one window, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(width, len(hashes))):
        step = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        rolled[:len(hashes) - k] += hashes[k:] * step
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    take = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    windows = rolled[take]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[i])
        for h in hashes[bounds[i]:bounds[i + 1]].tolist():
            value = (value * 0x9E3779B97F4A7C15 + h) % (1 << 64)
        windows[out_bounds[i]] = value
    return mix(windows), out_bounds
