"""Hashing the words of many texts at once, on the bytes of an Arrow array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# A word is a run of ASCII letters and digits and of any non-ASCII characters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_CHUNK = 1 << 16  # bytes hashed at a time

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2^64."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _CHUNK), base, np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, out=table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 1 << 21, max_rows: int = 4000) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of a bounded size; a longer text makes a run of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
        stop = min(max(stop, start + 1), start + max_rows)
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (with the end as last item)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return data, offsets - first


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word in the bytes of texts laid out by ``offsets``, and where each word begins and ends."""
    n = len(data)
    inside = _IN_WORD[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A word's hash is the sum of its bytes times rising powers, brought back to the power at its begin.
    before, after, scale = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    total = np.uint64(0)
    for low in range(0, n, _CHUNK):
        part = data[low : low + _CHUNK].astype(np.uint64) + np.uint64(1)
        part *= _powers(_BASE, len(part))
        part *= np.uint64(pow(_BASE, low, 1 << 64))
        sums = np.r_[total, total + np.cumsum(part)]
        total = sums[-1]
        own = slice(*np.searchsorted(starts, (low, low + len(part))))
        before[own] = sums[starts[own] - low]
        scale[own] = _powers(_INVERSE, len(part))[starts[own] - low] * np.uint64(pow(_INVERSE, low, 1 << 64))
        own = slice(*np.searchsorted(stops, (low + 1, low + len(part) + 1)))
        after[own] = sums[stops[own] - low]
    return mix((after - before) * scale), starts, stops


def hash_runs(words: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The hash of each run of words from number ``first`` up to ``stop``, from the hashes of all words."""
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)))]
    return mix((sums[stop] - sums[first]) * _powers(_INVERSE, len(words))[first])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, letter case ignored, and where the words of each text begin (with the end as last item)."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    hashes, starts, _ = hash_words(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items laid out by ``bounds``, the number of the text that each belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
