"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for the packing itself, and
there are at most ``size`` lengths. So Spark tokenizes, counts pieces by length,
and the plan is made from those counts: a sequence is a combination of lengths,
used so many times. Combinations that fill a sequence exactly come first: the
gap beside a piece is looked up among single lengths, sums of two and sums of
three, while pieces of those lengths last. The rest is packed best-fit. Each
piece then finds its sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import read_table, settle

SIZE = 1024
END_OF_TEXT = 2  # token after every document
SPECIAL = "<|endoftext|>"  # one token, also where a text contains it
LONG_SPACE = 50_000  # characters of white space in a row from which on the faster form may run out of stack
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(folder: str):
    """The byte-level BPE vocabulary of ``byte_bpe_50k`` in its faster form; ids are the same."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@cache
def _tokenizer(folder: str):
    """The same vocabulary in a slower form that also splits very long white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The ids of a whole text and the end mark."""
    encoding, text = _encoding(folder), text or ""
    if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.array([*_tokenizer(folder).encode(text, add_special_tokens=False).ids, END_OF_TEXT], "<u4")
    ids = encoding.encode(text, allowed_special="all") if SPECIAL in text else encoding.encode_ordinary(text)
    return np.array([*ids, END_OF_TEXT], "<u4")


def _pieces(batches: Iterator[pa.RecordBatch], folder: str, size: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document, each with its rank among this task's pieces of that length."""
    part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for batch in tokens.small(batches, 1):
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = token_ids(text, folder)
            cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                seen[b - a] += 1
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])


def _exact(counts: np.ndarray, first: int, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, beside one of length ``first``."""
    left = counts.copy()
    left[first] -= 1
    if left[gap] > 0:
        return [gap]

    def pair(total: int) -> list[int] | None:
        a = np.arange(total - 1, (total - 1) // 2, -1)  # the larger part, largest first
        fits = (left[a] > 0) & (left[total - a] > (a == total - a))
        return [int(a[fits.argmax()]), total - int(a[fits.argmax()])] if fits.any() else None

    found = pair(gap) if gap > 1 else None
    for third in np.flatnonzero(left[:gap // 3 + 1]).tolist() if not found else ():
        left[third] -= 1
        found = pair(gap - third) if gap - third > 1 else None
        left[third] += 1
        if found:
            return [*found, third]
    return found


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used; ``counts[n]`` pieces have
    length n and ``len(counts) - 1`` is the size of a sequence."""
    counts, size = counts.copy(), len(counts) - 1
    plan = []
    if counts[size]:
        plan.append(([size], int(counts[size])))
        counts[size] = 0
    for length in range(size - 1, 0, -1):
        while counts[length] and (rest := _exact(counts, length, size - length)):
            lengths, uses = np.unique([length, *rest], return_counts=True)
            times = int((counts[lengths] // uses).min())
            counts[lengths] -= uses * times
            plan.append(([length, *rest], times))
    open_: dict[int, list[tuple[list[int], int]]] = {}  # by gap
    for length in range(size - 1, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g, bins in open_.items() if g >= length and bins), default=None)
            if gap is None:
                each = min(left, size // length)
                times, lengths = left // each, [length] * each
                left -= times * each
                open_.setdefault(size - length * each, []).append((lengths, times))
                continue
            lengths, times = open_[gap].pop()
            used = min(times, left)
            left -= used
            if times > used:
                open_[gap].append((lengths, times - used))
            open_.setdefault(gap - length, []).append(([*lengths, length], used))
    return plan + [b for bins in open_.values() for b in bins]


def _slots(plan: list[tuple[list[int], int]], size: int) -> tuple[np.ndarray, ...]:
    """For runs of ranks of one length: (length, first rank) as one number, first
    rank, first sequence and offset, sorted by the first."""
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length << 48 | int(used[length]), int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _place(batches: Iterator[pa.RecordBatch], slots: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    keys, first, sequence, offset = slots
    for batch in batches:
        length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
        at = np.searchsorted(keys, (length << 48) | rank, "right") - 1
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                                         [*batch.schema.names[:5], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                   size: int = SIZE) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the plan finds.

    ``folder`` holds the tokenizer files (default: the environment variable
    TOKENIZER_DIR). Documents with more tokens than ``size`` are cut into pieces of
    ``size``, of which the first may be shorter. Returns one row per piece: doc_id,
    piece, start (tokens of the document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), sequence_id and offset. A null or empty text is the
    end mark alone; repeated rows are packed each; other columns are ignored; an
    empty table gives an empty result."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = settle(docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(
        lambda it: _pieces(it, folder, size),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"), "pack-pieces")
    per_part = settle(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "pack-counts")
    counts = np.zeros(size + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row.length] = row.n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = settle(per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                    "pack-starts")
    slots = docs.sparkSession.sparkContext.broadcast(_slots(packing_plan(counts), size))
    ranked = pieces.join(starts, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(lambda it: _place(it, slots.value), "doc_id long, piece int, start long, length long, "
                             "ids_crc32 long, sequence_id long, offset long")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
