"""Importance resampling towards a target collection.

Single words and word pairs fall into buckets by their CRC-32. How much more frequent
a bucket is in the target than among the documents is its gain, and the mean gain of a
document is its weight. Weights with random noise of the Gumbel distribution, cut
at the wanted number, are a draw without replacement in proportion to them.

Text is read in batches. Each batch enters its words and pairs in an open-addressed
table of NumPy arrays, by 64-bit xxHash and with their bytes compared. A slot holds the
bucket and the number of occurrences, so a CRC is computed once for each entry, and
every occurrence finds its gain through the number of its slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewright.llm import tokens
from pricewright.llm.common import read_table, settle

BUCKETS = 10_000
WORDS_AT_ONCE = 1 << 17
LANES = 64  # longer entries are compared as a whole

# The constants of xxHash.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


class Table(NamedTuple):
    """The slot of every occurrence; bucket and number of occurrences by slot."""
    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(text: bytes, lanes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of the ``size`` bytes from each start on, for all short
    entries at once: whole lanes first, then half a lane, then single bytes."""
    one, two, three, four, five = PRIMES
    value = size.astype(np.uint64) + five
    for k in (0, 8, 16):
        more = np.flatnonzero(size >= k + 8)
        value[more] = _turned(value[more] ^ _turned(lanes[starts[more] + k] * two, 31) * one, 27) * one + four
    at = starts + (size & ~7)
    more = np.flatnonzero(size & 4)
    value[more] = _turned(value[more] ^ (lanes[at[more]] & np.uint64(0xFFFFFFFF)) * one, 23) * two + three
    at = starts + (size & ~3)
    for k in range(3):
        more = np.flatnonzero((size & 3) > k)
        value[more] = _turned(value[more] ^ (lanes[at[more] + k] & np.uint64(0xFF)) * five, 11) * one
    value = (value ^ value >> np.uint64(33)) * two
    value = (value ^ value >> np.uint64(29)) * three
    value ^= value >> np.uint64(32)
    for i in np.flatnonzero(size >= 32).tolist():
        value[i] = xxh64_intdigest(text[starts[i]:starts[i] + size[i]])
    return value


def _equal(text: bytes, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` on are those from ``b`` on."""
    same = np.ones(len(a), bool)
    for i in np.flatnonzero((size > LANES) & (a != b)).tolist():
        same[i] = text[a[i]:a[i] + size[i]] == text[b[i]:b[i] + size[i]]
    for k in range(0, LANES, 8):
        more = np.flatnonzero((size > k) & (size <= LANES) & same)
        if not len(more):
            break
        unused = 8 * (8 - np.minimum(size[more] - k, 8)).astype(np.uint64)
        same[more] = (lanes[a[more] + k] ^ lanes[b[more] + k]) << unused == 0
    return same


def intern(text: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int = BUCKETS) -> Table:
    """Enter text[start:end] of all occurrences in a table. Occurrences of one entry
    look at the same slots in step, so they end in one slot."""
    lanes = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))  # eight bytes from every place on
    size = ends - starts
    keys = xxhash64(text, lanes, starts, size)
    last = (1 << (2 * len(starts)).bit_length()) - 1
    owner = np.full(last + 1, -1)
    slots, left = (keys & np.uint64(last)).astype(np.int64), np.arange(len(starts))
    while len(left):
        at = slots[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        held = owner[at]
        same = (keys[held] == keys[left]) & (size[held] == size[left])
        same[same] = _equal(text, lanes, starts[held[same]], starts[left[same]], size[left[same]])
        left = left[~same]
        slots[left] = (slots[left] + 1) & last
    used = np.flatnonzero(owner >= 0)
    of_slot = np.zeros(last + 1, np.int64)
    first = owner[used]
    of_slot[used] = [crc32(text[a:b]) % buckets for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return Table(slots, of_slot, np.bincount(slots, minlength=last + 1))


def _tables(texts: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Table]]:
    """The words and pairs of some rows at a time: first and last row, number of words
    and row of each occurrence, and their table. Long rows come in several parts."""
    data, bounds = tokens.text_buffer(texts)
    for first, last in tokens.row_chunks(bounds):
        part, cuts = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        starts, ends = tokens.word_spans(part, cuts, tokens.SIGNS)
        # One space after every word, and none elsewhere.
        kept = ~tokens.SIGNS[part]
        kept[ends[ends < len(part)]] = True
        place = np.cumsum(kept)
        clean = np.where(tokens.SIGNS[part], ord(" "), tokens.LOWER[part]).astype(np.uint8)[kept]
        row = np.searchsorted(cuts, starts, "right") - 1
        starts, ends = place[starts] - 1, place[ends - 1]
        for a in range(0, max(1, len(starts)), WORDS_AT_ONCE):
            b = min(a + WORDS_AT_ONCE, len(starts))
            pair = np.flatnonzero(row[a:b][:len(row) - 1 - a] == row[a + 1:b + 1]) + a
            begin, end = np.concatenate([starts[a:b], starts[pair]]), np.concatenate([ends[a:b], ends[pair + 1]])
            lo, hi = (int(begin.min()), int(end.max())) if len(begin) else (0, 0)
            yield (first, last, np.bincount(row[a:b], minlength=last - first), np.concatenate([row[a:b], row[pair]]),
                   intern(clean[lo:hi].tobytes(), begin - lo, end - lo, buckets))


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in tokens.small(batches, 0):
        for *_, table in _tables(batch.column(0), buckets):
            np.add.at(total, table.buckets, table.counts)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of words and pairs by bucket in a table with one column of texts."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in (texts.mapInArrow(lambda it: _count(it, buckets), "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # a row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of words and features of every document, and the mean gain of its features."""
    for batch in tokens.small(batches, 1):
        words, features, gain = np.zeros((3, len(batch)), np.int64)
        for first, last, n, row, table in _tables(batch.column(1), len(gains)):
            words[first:last] += n
            features[first:last] += np.bincount(row, minlength=last - first)
            gain[first:last] += np.bincount(row, gains[table.buckets[table.slots]], last - first).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, gain // np.maximum(features, 1)))],
                                         ["id", "words", "n_features", "weight"])


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                   buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``least_words`` words,
    preferring those that resemble the texts of ``target``.

    Words are runs of ASCII letters and digits and of all characters outside ASCII, A-Z
    lower-cased. Returns one row per input row: ``id_col``, n_features (words and
    pairs), weight, score (weight with noise that depends on ``seed`` and the id only)
    and rank (from 1 in falling order of score, ties to the smaller id; null if not
    drawn). Null and empty texts have no features and weight 0. Rows that repeat an id
    have the same noise and are drawn each for itself, as are those without id, which
    come first among ties. Other columns are ignored; an empty table gives an empty
    result."""
    text = F.col(f"`{text_col}`")
    gains = bucket_gains(bucket_counts(docs.select(text), buckets), bucket_counts(target.select(F.col(f"`{target_col}`")), buckets))
    held = docs.sparkSession.sparkContext.broadcast(gains)
    chance = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    rated = settle(docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text)
                   .mapInArrow(lambda it: _weigh(it, held.value), "id long, words long, n_features long, weight long")
                   .withColumn("score", F.col("weight") + noise), "importance-scores")
    # Scores are whole numbers between logarithms of counts: some ten thousand different ones, however many documents.
    able, before, left = F.col("words") >= least_words, [], 0
    sizes = sorted(rated.where(able).groupBy("score").count().collect(), reverse=True)
    wanted = sum(n for _, n in sizes) * percent // 100
    for score, n in sizes:
        if left >= wanted:
            break
        before.append((score, left))
        left += n
    least = before[-1][0] if before else None
    high = able & (F.col("score") >= least) if before else F.lit(False)
    start = docs.sparkSession.createDataFrame(before, "score long, before long")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    drawn = rated.where(high).join(F.broadcast(start), "score").withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return drawn.select(columns).unionByName(rated.where(~high).withColumn("rank", F.lit(None).cast("long")).select(columns))


def document_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return draw_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
