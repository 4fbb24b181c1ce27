"""Removal of passages that occur earlier in the collection.

Every byte goes that lies in a string of ``SPAN`` bytes which also starts earlier.
To find such strings without exchanging all texts, each one is named by the
smallest hash of the short byte groups in it. Neighbouring strings mostly share
that name and form a run. Then:

1. Names that occur once cannot lie in a repeated string; a bitmap of the others
   goes to all tasks.
2. Of equal runs with such a name only the first is compared further; all later
   ones are repeats as a whole.
3. Where one name has different runs, their bytes go to one shard. Its suffix array,
   made by induced sorting, brings equal strings together, and common prefixes of
   neighbours tell them apart. A name with very many runs is spread over all tasks
   by the hashes of its strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import likely_members, read_table, settle
from pricewright.llm.suffixes import share_prefix, suffix_array

SPAN, GROUP = 100, 32  # bytes of a repeated string and of the groups that name it
BITS = 27  # of a bitmap of names or places: 16 MB
SHARD = 1 << 20  # bytes sorted together; sorting takes over a hundred times that memory
CROWDED = 5_000  # runs of one name that are too many for a shard
VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)


def hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes in ``data``."""
    starts = np.arange(len(data) - size + 1)
    return range_hashes(data, starts, starts + size)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] for every range."""
    n = 1 << max(10, (len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * tokens._powers(tokens.BASE, n)[:len(data)], out=sums[1:])
    return tokens.mixed((sums[ends] - sums[starts]) * tokens._powers(tokens.INVERSE, n)[starts] + (ends - starts).astype(np.uint64))


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the runs of strings in one text, the n+1 bounds of the runs, and
    whether the byte group that names a run recurs in it: only then can the run
    repeat a string in itself."""
    if len(data) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, bool)
    groups, width, wanted = hashes(data, GROUP), 1, SPAN - GROUP + 1
    least = groups
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = wanted - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    names, cuts = least[starts], np.append(starts, len(least))
    recurs, ordered = np.zeros(len(names), bool), np.sort(groups)
    several = ordered[1:][ordered[1:] == ordered[:-1]]
    for i in np.flatnonzero(np.isin(names, several)) if len(several) else ():
        recurs[i] = np.count_nonzero(groups[cuts[i]:cuts[i + 1] + wanted - 1] == names[i]) > 1
    return names, cuts, recurs


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.small(batches, 0):
        data, bounds = tokens.text_buffer(batch.column(0))
        found = []
        for names, _, recurs in (runs(data[a:b]) for a, b in zip(bounds, bounds[1:])):
            found += [names, names[recurs]]  # such a run can repeat strings by itself
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))], ["name"])


def _marked(values: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = (values & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _repeated_runs(batches: Iterator[pa.RecordBatch], names_seen: np.ndarray, places: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Runs with a name in the first bitmap, identified by hashes; with a bitmap of
    places, only the runs at those, and their bytes."""
    for batch in tokens.small(batches, 2):
        data, bounds = tokens.text_buffer(batch.column(2))
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        parts, pieces = [], []
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            names, cuts, recurs = runs(data[a:b])
            kept = np.flatnonzero(_marked(names, names_seen))
            start, n = cuts[kept], cuts[kept + 1] - cuts[kept]
            place = tokens.mixed(tokens.mixed(start.view(np.uint64) + np.uint64(1)) ^ ids[row:row + 1].view(np.uint64))
            if places is not None:
                kept = _marked(place, places)
                pieces += [data[a + i:a + i + k + SPAN - 1].tobytes() for i, k in zip(start[kept].tolist(), n[kept].tolist())]
                run = place = place[kept]
                start, n, names, recurs = start[kept], n[kept], names[_marked(names, names_seen)][kept], recurs[:0]
            else:
                names, recurs = names[kept], recurs[kept]
                run = range_hashes(data[a:b], start, start + n + SPAN - 1)
            parts.append((names.view(np.int64), np.full(len(n), ids[row]), np.full(len(n), keys[row]), start, n,
                          place.view(np.int64), run.view(np.int64), recurs))
        columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] if parts else [pa.array([], pa.int64())] * 7 + [pa.array([], pa.bool_())]
        if places is not None:
            columns[6:] = [pa.array(pieces, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["name", "id", "text_hash", "start", "n", "place",
                                                   *(["run", "recurs"] if places is None else ["bytes"])])


def _repeats(shard: pa.Table) -> pa.RecordBatch:
    """Stretches of strings in a shard's runs that also start earlier."""
    data, bounds = tokens.text_buffer(shard["bytes"].combine_chunks())
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    ids, keys, start, n = (shard[c].to_numpy() for c in ("id", "text_hash", "start", "n"))
    row = np.repeat(np.arange(len(n)), np.diff(bounds))
    found = suffix_array(data, SPAN)
    found = found[found - bounds[row[found]] < n[row[found]]]  # strings within a run
    group = np.cumsum(~share_prefix(data, found, SPAN))
    several = np.bincount(group, minlength=1)[group] > 1
    found, group = found[several], group[several]
    at = start[row[found]] + found - bounds[row[found]]
    order = np.lexsort((at, ids[row[found]], group))
    found, group, at = found[order], group[order], at[order]
    first = np.searchsorted(group, group)
    later = np.sort(found[(at != at[first]) | (ids[row[found]] != ids[row[found[first]]])])
    begins = np.flatnonzero(np.diff(later, prepend=-2) > 1) if len(later) else later
    begins = np.union1d(begins, np.flatnonzero(np.diff(row[later], prepend=-1))).astype(np.int64)
    own, head = row[later[begins]], later[begins]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (
        ids[own], keys[own], start[own] + head - bounds[own], np.diff(np.append(begins, len(later))))],
        ["id", "text_hash", "start", "n"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in runs sorted by name, as many whole names at a time as fill a shard."""
    held, size = [], 0
    for batch in batches:
        for part in tokens.small(iter([batch]), 5, SHARD):
            held.append(part)
            size += part.nbytes
            if size > SHARD:
                table = pa.Table.from_batches(held)
                names = table["name"].to_numpy()
                whole = int(np.searchsorted(names, names[-1]))
                if whole:
                    yield _repeats(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
                    size = sum(b.nbytes for b in held)
    if size:
        yield _repeats(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All strings of the given runs: name, hash and place of each."""
    for batch in tokens.small(batches, 4):
        found = [hashes(np.frombuffer(x, np.uint8), SPAN) for x in batch.column(4).to_pylist()]
        row = np.repeat(np.arange(len(batch)), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x)) for x in found] or [row])
        columns = [batch.column(i).to_numpy(zero_copy_only=False)[row] for i in range(4)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:3]), pa.array(columns[3] + place),
                                          pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))],
                                         ["name", "id", "text_hash", "start", "string"])


def _repeats_of_crowded(pieces: DataFrame) -> DataFrame:
    """The repeats among runs whose names have very many, string by string."""
    strings = settle(pieces.select("name", "id", "text_hash", "start", "bytes")
                     .mapInArrow(_strings, "name long, id long, text_hash long, start long, string long"), "passage-strings")
    earliest = (strings.groupBy("name", "string").agg(F.min(F.struct("id", "start")).alias("f"), F.count("*").alias("c"))
                .where("c > 1").drop("c"))
    return (strings.join(earliest, ["name", "string"]).where(F.struct("id", "start") > F.col("f"))
            .select("id", "text_hash", "start", F.lit(1).cast("long").alias("n")))


def _bitmap(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the low bits of a column's values, of fixed size."""
    place = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    bitmap = np.zeros(1 << BITS - 3, np.uint8)
    for row in (values.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        bitmap[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.small(batches, 1):
        out = []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            data = np.frombuffer(text or b"", np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for s in spans or ():
                change[s["start"]] += 1
                change[s["start"] + s["n"] + SPAN - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, (
            pa.binary(), pa.int64(), pa.int64(), pa.int64())))], ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte within a string of 100 bytes that also starts earlier: in a
    document with a smaller id, or further ahead in the same one.

    Texts count as UTF-8 bytes, null as none; strings never cross documents.
    Returns one row per input row: ``id_col``, kept (remaining bytes; a character can
    be cut), n_bytes, n_removed and n_spans. Rows without id come last; rows with
    the same id do not count as earlier than each other at the same place. Other
    columns are ignored; an empty table gives an empty result."""
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), last).alias("id"),
                       F.xxhash64(f"`{text_col}`").alias("text_hash"), F.col(f"`{text_col}`").alias("text"))
    context, columns = docs.sparkSession.sparkContext, "name long, id long, text_hash long, start long, n long, place long, "
    repeated = docs.select("text").mapInArrow(_names, "name long").groupBy("name").count().where("count > 1")
    names = context.broadcast(_bitmap(repeated, "name"))
    found = settle(docs.mapInArrow(lambda it: _repeated_runs(it, names.value, None), columns + "run long, recurs boolean"), "passage-runs")
    first = settle(found.groupBy("name", "run").agg(F.min(F.struct("id", "start", "place", "recurs")).alias("f")), "passage-first")
    later = (found.join(first.select("name", "run", F.struct("f.id", "f.start").alias("f")), ["name", "run"])
             .where(F.struct("id", "start") > F.col("f")).select("id", "text_hash", "start", "n"))
    several = settle(first.groupBy("name").agg(F.count("*").alias("runs"), F.max("f.recurs").alias("recurs"))
                     .where((F.col("runs") > 1) | F.col("recurs")), "passage-names")
    places = context.broadcast(_bitmap(first.join(several, "name", "left_semi").select("f.place"), "place"))
    pieces = docs.mapInArrow(lambda it: _repeated_runs(it, names.value, places.value), columns + "bytes binary")
    pieces = settle(likely_members(pieces.drop("place"), several.where(F.col("runs") > CROWDED).select("name"), "name"),
                    "passage-pieces")
    shards = pieces.where("not likely").repartition("name").sortWithinPartitions("name")
    repeats = (shards.select("name", "id", "text_hash", "start", "n", "bytes")
               .mapInArrow(_shards, "id long, text_hash long, start long, n long")
               .unionByName(_repeats_of_crowded(pieces.where("likely"))))
    spans = settle(later.unionByName(repeats).groupBy(F.col("id").alias("s_id"), F.col("text_hash").alias("s_hash"))
                   .agg(F.collect_list(F.struct("start", "n")).alias("spans")), "passage-spans")
    marked = likely_members(docs, spans.select(F.col("s_hash").alias("text_hash")), "text_hash")
    same = (F.col("id") == F.col("s_id")) & (F.col("text_hash") == F.col("s_hash"))
    none = F.lit(None).cast("array<struct<start:long,n:long>>").alias("spans")
    return (marked.where("not likely").select("id", "text", none)
            .unionByName(marked.where("likely").join(spans, same, "left").select("id", "text", "spans"))
            .mapInArrow(_cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumn("id", F.when(F.col("id") < last, F.col("id"))).withColumnRenamed("id", id_col))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and the digest of what remains."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
