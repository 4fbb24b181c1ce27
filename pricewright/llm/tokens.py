"""Word hashes of whole Arrow batches at once.

A batch's texts lie behind each other in one byte buffer. Word bounds come from
a white-space mask over that buffer and word hashes from prefix sums, so the
cost is a few array operations however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19  # bytes handled together
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes between runs of ASCII letters, digits and characters outside ASCII.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


@cache
def _byte_values() -> np.ndarray:
    """A random value for each lower-cased byte."""
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[LOWER]


@cache
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: nearby values get unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the n+1 bounds of its rows; null rows are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), bounds


def _span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every span the sum of its byte values times powers of ``BASE``, letter case of A-Z ignored."""
    n = len(data) + 1
    size = 1 << max(10, n.bit_length())  # few sizes, so the powers are made once
    sums = np.zeros(n, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(BASE, size)[:n - 1], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span, letter case of A-Z ignored."""
    return mixed(_span_sums(data, starts, ends) + (ends - starts).astype(np.uint64))


def small(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``limit`` bytes of text in ``column``, so that
    what a task makes of them stays small."""
    for batch in batches:
        for first, last in row_chunks(text_buffer(batch.column(column))[1], limit):
            yield batch.slice(first, last - first)


def row_chunks(bounds: np.ndarray, limit: int = CHUNK):
    """Ranges of rows with about ``limit`` bytes together; a longer row is alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_spans(part: np.ndarray, cuts: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``part``, whose rows have the bounds ``cuts``.
    ``breaks`` tells for every byte whether it lies between words."""
    inside = np.zeros(len(part) + 1, bool)
    inside[:-1] = ~breaks[part]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = cuts[:-1][cuts[:-1] < cuts[1:]]
    begins[rows] = inside[rows]  # a word ends with its row
    stops = ~inside
    stops[0] = False
    stops[1:] &= inside[:-1]
    stops[rows[rows > 0]] = inside[rows[rows > 0] - 1]
    stops[len(part)] = len(part) > 0 and inside[len(part) - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops)


def word_hashes(data: np.ndarray, bounds: np.ndarray, first: int, last: int,
                breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of rows ``first`` to ``last`` and the last - first + 1
    bounds of each row's words among them. A long row is read in pieces, and a word
    that lies in several is put together, so memory follows the number of words."""
    lo, hi = int(bounds[first]), int(bounds[last])
    sums, sizes, begins = [], [], []
    for a in range(lo, hi, 2 * CHUNK):
        part = data[a:min(a + 2 * CHUNK, hi)]
        cuts = np.unique(np.clip(bounds[first:last + 1] - a, 0, len(part)))
        starts, ends = word_spans(part, cuts, breaks)
        value, size = _span_sums(part, starts, ends), ends - starts
        goes_on = a > lo and not breaks[part[0]] and not breaks[data[a - 1]] and a not in bounds[first:last + 1]
        if goes_on:
            sums[-1][-1:] += value[:1] * np.uint64(pow(BASE, int(sizes[-1][-1]), 1 << 64))
            sizes[-1][-1] += size[0]
            value, size, starts = value[1:], size[1:], starts[1:]
        if len(starts):
            sums.append(value)
            sizes.append(size)
            begins.append(starts + a)
    if not sums:
        return np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
    starts = np.concatenate(begins)
    return mixed(np.concatenate(sums) + np.concatenate(sizes).astype(np.uint64)), np.searchsorted(starts, bounds[first:last + 1])


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the bounds of each
    row's runs. A row with fewer words has one run of all its words, an empty row none."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(bounds[:-1] - out[:-1], runs) + np.arange(out[-1])
    value = np.repeat(np.minimum(counts, size), runs).astype(np.uint64)
    end = np.repeat(bounds[1:], runs)
    for k in range(size):
        at = start + k
        word = hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else hashes
        value = np.where(at < end, value * np.uint64(BASE) + word, value)
    return mixed(value), out
