"""Suffix arrays of byte texts by induced sorting, in array operations.

A suffix is "smaller" if it sorts before the one that starts a byte later. The
leftmost suffix of each stretch of smaller ones is sorted directly; all others
follow from those in two passes over the first bytes, in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _spread(found: np.ndarray, text: np.ndarray, queues: list[list[np.ndarray]]) -> None:
    """Append suffixes to the queues of their first bytes, keeping their order."""
    first = text[found]
    order = np.argsort(first, kind="stable")
    values, starts = np.unique(first[order], return_index=True)
    for value, part in zip(values.tolist(), np.split(found[order], starts[1:])):
        queues[value].append(part)


def _waves(queue: list[np.ndarray], run_start: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The suffixes of one first byte in order: those found, then the ones a byte
    before in the same run of that byte, and so on. From ``depth`` equal bytes on
    the order within the run no longer matters, so the rest comes at once."""
    wave = np.concatenate(queue) if queue else np.zeros(0, np.int64)
    for _ in range(depth):
        if not len(wave):
            return
        yield wave
        wave = wave[wave > run_start[wave]] - 1
    counts = wave - run_start[wave] + 1
    if len(wave):
        yield np.repeat(wave, counts) - np.arange(counts.sum()) + np.repeat(np.cumsum(counts) - counts, counts)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text``, sorted by their first ``depth`` bytes."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1]) + 1
    bounds = np.concatenate([[0], change, [n]])
    rising = np.append(text[change] > text[change - 1], False)
    smaller, run_start = np.repeat(rising, np.diff(bounds)), np.repeat(bounds[:-1], np.diff(bounds))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[leftmost]
    ends = pa.py_buffer(np.arange(len(leftmost) + 1, dtype=np.int64) * depth)
    order = pc.array_sort_indices(pa.Array.from_buffers(pa.large_binary(), len(leftmost), [None, ends, pa.py_buffer(keys)]))
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _spread(leftmost[order.to_numpy()], text, seeds)

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([n - 1]))
    upper = []
    for value in range(256):  # larger suffixes, from small first bytes to large ones
        upper.append(list(_waves(larger[value], run_start, depth)))
        for part in upper[-1] + seeds[value]:
            before = part[part == run_start[part]] - 1
            before = before[before >= 0]
            _spread(before[~smaller[before]], text, larger)
    lower: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for value in range(255, -1, -1):  # smaller suffixes, the other way round
        parts = list(_waves(lower[value], run_start, depth)) + [part[::-1] for part in upper[value][::-1]]
        for part in parts:
            before = part[part == run_start[part]] - 1
            before = before[before >= 0]
            _spread(before[smaller[before]], text, lower)
        out += parts
    return np.concatenate(out)[::-1]


def share_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For sorted suffixes of at least ``depth`` bytes: whether each has its first
    ``depth`` bytes (eight or more) in common with the one before it."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)).view(np.uint64)[:, 0]
    same = np.arange(1, len(suffixes))
    for k in [*range(0, depth - 8, 8), depth - 8]:
        same = same[words[suffixes[same] + k] == words[suffixes[same - 1] + k]]
    out = np.zeros(len(suffixes), bool)
    out[same] = True
    return out
