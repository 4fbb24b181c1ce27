"""Line deduplication with two Bloom filters.

A first pass over the texts builds two Bloom filters of line keys: one for keys
seen once and one for keys seen in a second document. A second pass tests every
line against the second filter, so only suspected repeats are shuffled. Those
are confirmed by a 128-bit digest of their full key, so a long line costs no more
than a short one, and every line but those of the smallest document id goes.

The filters have a fixed size (``filter_bits``; about ten bits for each distinct
line keep false alarms rare). A fuller filter only lets more lines through to
the exact step; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import likely_members, read_table, settle

SPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MIN_CHARS = 10
SEGMENT = 1 << 21  # bits of a filter that are merged together
FLUSH = 4_000_000  # line hashes that a task holds at once


def line_keys(text: bytes | None) -> list[bytes]:
    """The key of each line: white space stripped at both ends, A-Z lower-cased."""
    return [line.strip(SPACE) for line in (text or b"").translate(LOWER).split(b"\n")]


def long_enough(key: bytes) -> bool:
    """Whether the key has ``MIN_CHARS`` code points."""
    return len(key) >= MIN_CHARS and (len(key) >= 4 * MIN_CHARS or len(key.decode("utf-8", "replace")) >= MIN_CHARS)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter bits of each hash, one row per hash."""
    h = hashes.astype(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)], 1).astype(np.uint32)


def _fill(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Bits of this task's once-seen and twice-seen keys, by segment."""
    def parts(hashes: list[int]) -> pa.RecordBatch:
        keys, counts = np.unique(np.array(hashes, np.uint64), return_counts=True)
        once, twice = np.unique(_places(keys, bits)), np.unique(_places(keys[counts > 1], bits))
        rows = [(s, once[np.searchsorted(once, s * SEGMENT):np.searchsorted(once, (s + 1) * SEGMENT)],
                 twice[np.searchsorted(twice, s * SEGMENT):np.searchsorted(twice, (s + 1) * SEGMENT)])
                for s in np.unique(once // SEGMENT).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                           pa.array([r[1].tobytes() for r in rows], pa.binary()),
                                           pa.array([r[2].tobytes() for r in rows], pa.binary())],
                                          ["segment", "once", "twice"])

    held: list[int] = []
    for batch in tokens.small(batches, 0):
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            held += [xxhash.xxh3_64_intdigest(k) for k in set(line_keys(text)) if long_enough(k)]
            if len(held) >= FLUSH:
                yield parts(held)
                held = []
    if held:
        yield parts(held)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The merged twice-seen filter of each segment: keys that one task saw twice
    or two tasks saw once."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            seen, again = filters.setdefault(segment, (np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)))
            at = np.frombuffer(once, np.uint32) % SEGMENT
            again[at] |= seen[at]
            again[np.frombuffer(twice, np.uint32) % SEGMENT] = True
            seen[at] = True
    for segment, (_, again) in filters.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()),
                                          pa.array([np.packbits(again).tobytes()], pa.binary())], ["segment", "twice"])


def repeat_filter(docs: DataFrame, text_col: str, bits: int) -> np.ndarray:
    """The Bloom filter, as packed bits, of line keys found in more than one row."""
    parts = docs.select(text_col).mapInArrow(lambda it: _fill(it, bits), "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge, "segment int, twice binary")
    packed = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():  # as large as the filter; merged by all tasks at once
        packed[row.segment * SEGMENT // 8:(row.segment + 1) * SEGMENT // 8] = np.frombuffer(row.twice, np.uint8)
    return packed


def _suspects(batches: Iterator[pa.RecordBatch], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lines whose key the filter knows: id, text_hash, digest of the key and its line numbers."""
    bits = len(packed) * 8
    for batch in tokens.small(batches, 2):
        ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        owner, keys, lines = [], [], []
        for i, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
            places: dict[bytes, list[int]] = {}
            for n, key in enumerate(line_keys(text)):
                places.setdefault(key, []).append(n)
            for key, at in places.items():
                if long_enough(key):
                    owner.append(i)
                    keys.append(key)
                    lines.append(at)
        if keys:
            at = _places(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64), bits)
            hit = np.flatnonzero(((packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(1)).tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[owner[i]] for i in hit], pa.int64()), pa.array([hashes[owner[i]] for i in hit], pa.int64()),
                pa.array([blake2b(keys[i], digest_size=16).digest() for i in hit], pa.binary()), pa.array([lines[i] for i in hit], pa.list_(pa.int32()))],
                ["id", "text_hash", "key", "lines"])


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.small(batches, 1):
        texts, totals, dropped = [], [], []
        for text, drops in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            lines, gone = (text or b"").split(b"\n"), set(drops or ())
            texts.append(b"\n".join(x for n, x in enumerate(lines) if n not in gone) if gone else text or b"")
            totals.append(len(lines))
            dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                                          pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                                         ["id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        filter_bits: int = 1 << 27) -> DataFrame:
    """Remove lines that a document with a smaller id has as well.

    Lines shorter than ten characters always stay. Returns one row per input
    row: ``id_col``, text (remaining lines), n_lines and n_dropped. A null or
    empty text is one empty line. Rows with the same id count as one document;
    rows with a null id lose the lines that any numbered document has. Other
    columns are ignored; an empty table gives an empty result."""
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash"),
                       F.col(f"`{text_col}`").alias("text"))
    packed = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, "text", filter_bits))
    suspects = settle(docs.mapInArrow(lambda it: _suspects(it, packed.value),
                                      "id long, text_hash long, key binary, lines array<int>"), "line-suspects")
    repeated = settle(suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                                  F.max(F.col("id").isNull()).alias("unnumbered"))
                      .where("first < last or (first is not null and unnumbered)").select("key", "first"), "line-repeats")
    drops = settle(suspects.join(repeated, "key").where("id is null or id > first")
                   .groupBy(F.col("id").alias("d_id"), F.col("text_hash").alias("d_hash"))
                   .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("drops")), "line-drops")
    marked = likely_members(docs, drops.select(F.col("d_hash").alias("text_hash")), "text_hash")
    same = F.col("id").eqNullSafe(F.col("d_id")) & (F.col("text_hash") == F.col("d_hash"))
    return (marked.where("not likely").select("id", "text", F.lit(None).cast("array<int>").alias("drops"))
            .unionByName(marked.where("likely").join(drops, same, "left").select("id", "text", "drops"))
            .mapInArrow(_drop_lines, "id long, text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines before and dropped, and the digest of the text without repeated lines."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
