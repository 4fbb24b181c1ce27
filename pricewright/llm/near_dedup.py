"""Near-duplicate documents with SetSketch registers.

Every document's set of five-word shingles is reduced to registers: truncated
logarithms of the smallest of exponentially distributed hashes. Registers of two
sets merge by maximum, and equal registers become more frequent as the sets
become more alike. The steps:

1. Documents with the same set form a class, of which one stands for all.
2. Bands of four registers bring possible partners together; documents that
   bands connect form a family.
3. Within a family, a joint maximum-likelihood estimate from all registers
   rejects pairs that are clearly too different.
4. The full sets of the other pairs decide, and links make up the components.

Large families are compared in pairs of blocks, so neither a task's memory nor
its rows depend on how many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import likely_members, passing_tables, read_table, settle, without
from pricewright.llm.components import connected_components

WORDS = 5
REGISTERS, BAND = 128, 4  # at 0.75 similarity all 32 bands differ for 5 of a million pairs
B, RATE, TOP = 1.001, 20.0, (1 << 16) - 1  # base, rate and largest value of the registers
BLOCK_DOCS, BLOCK_BYTES = 256, 16 << 20
NODE = "struct<unnumbered: boolean, number: long>"  # a document: its id, or a hash of its text where it has none

FACTORS = np.random.default_rng(5).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, bounds = tokens.text_buffer(texts)
    sets = []
    for first, last in tokens.row_chunks(bounds):
        runs, cuts = tokens.windows(*tokens.word_hashes(data, bounds, first, last), WORDS)
        sets += [np.unique(runs[cuts[i]:cuts[i + 1]]) for i in range(last - first)]
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (FACTORS[:, None] * shingles[None, i:i + 4096]).min(1), out=least)
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(B)), 0, TOP).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.small(batches, 1):
        sets = shingle_sets(batch.column(1))
        keys = [np.array([s.sum(), tokens.mixed(s ^ np.uint64(tokens.BASE)).sum()], np.uint64).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
            pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["node", "n_shingles", "set_key", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(len(batch), -1)
        keys = tokens.mixed(rows ^ tokens.mixed(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), rows.shape[1]))),
                                          pa.array(keys.ravel().view(np.int64))], ["node", "band"])


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs, jointly from how many registers are
    larger, smaller and equal and from the known set sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    best, value = np.full(len(a), -np.inf), np.zeros(len(a))

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (B - 1) / B) / np.log(B), 1e-12)

    for j in np.linspace(0, 1, 41):
        possible = j <= np.minimum(u / v, v / u) + 1e-9
        up, down = chance(u - v * j), chance(v - u * j)
        score = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
        better = possible & (score > best)
        best, value = np.where(better, score, best), np.where(better, j, value)
    return value


def link_matrix(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs share at least ``percent`` percent of their union, from the full sets."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[lo:hi], column[lo:hi] - first] = 1
        common += has @ has.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Links of one group of documents, as one link from each to the first of its part."""
    nodes, sizes = table["node"].combine_chunks(), table["n_shingles"].to_numpy()
    sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(nodes), -1)
    i, j = np.triu_indices(len(nodes), 1)
    near = np.minimum(sizes[i], sizes[j]) * 100 >= percent * np.maximum(sizes[i], sizes[j])
    i, j = i[near], j[near]
    likely = np.zeros(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        # five standard errors below the limit
        likely[k:k + (1 << 16)] = likely_similarity(sketch[x], sketch[y], sizes[x], sizes[y]) >= percent / 100 - 0.2
    i, j = i[likely], j[likely]
    rows = np.unique(np.concatenate([i, j]))
    first = np.arange(len(nodes))
    if len(rows):
        texts = table["text"].combine_chunks()
        exact = link_matrix(shingle_sets(texts.take(pa.array(rows))), percent)
        a, b = np.searchsorted(rows, i), np.searchsorted(rows, j)
        i, j = i[exact[a, b]], j[exact[a, b]]
        while True:  # smallest reachable place
            new = first.copy()
            np.minimum.at(new, i, first[j])
            np.minimum.at(new, j, first[i])
            if (new == first).all():
                break
            first = new
    moved = np.flatnonzero(first != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(pa.array(moved)), "b": nodes.take(pa.array(first[moved]))})


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """The group of every document among near copies.

    Documents whose sets of five-word shingles share at least ``percent`` percent
    of their union are linked, also through others. A text with fewer words is one
    shingle; null and empty texts have none and no links. Returns one row per
    input row: ``id_col``, n_shingles, component_id (smallest id of the group) and
    kept (the id is that smallest one). Rows with the same id are one document;
    those without an id have component null unless linked to a numbered one, and
    then stay. Other columns are ignored; an empty table gives an empty result."""
    number = F.col(f"`{id_col}`").cast("long")
    node = F.struct(number.isNull().alias("unnumbered"), F.coalesce(number, F.xxhash64(f"`{text_col}`")).alias("number"))
    texts = docs.select(node.alias("node"), F.col(f"`{text_col}`").alias("text"))
    sketches = settle(texts.mapInArrow(_sketch, f"node {NODE}, n_shingles long, set_key binary, registers binary"), "near-sketches")
    classes = settle(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("node", "n_shingles", "registers")).alias("c")).select("set_key", "c.*"), "near-classes")
    bands = settle(classes.select("node", "registers").mapInArrow(_bands, f"node {NODE}, band long")
                   .groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z"), F.count("*").alias("n"))
                   .where("n > 1"), "near-bands")
    more = (classes.select("node", "registers").mapInArrow(_bands, f"node {NODE}, band long")
            .join(bands.where("n > 2").select("band", "a"), "band").select("a", F.col("node").alias("b")))
    family = connected_components(bands.select("a", F.col("z").alias("b")).unionByName(more))

    known = settle(classes.join(family, "node").drop("set_key"), "near-families")
    members = (likely_members(texts, known, "node").where("likely").join(known, "node")
               .dropDuplicates(["node"]).select("component", "node", "n_shingles", "registers", "text"))
    members = settle(members, "near-members")
    blocks = settle(members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum(F.length("text")) / BLOCK_BYTES)).cast("int").alias("blocks")),
        "near-blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    groups = (members.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(others))
              .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "node", "n_shingles", "registers", "text"))
    links = groups.groupBy("component", "i", "j").applyInArrow(lambda t: _link(t, percent), f"a {NODE}, b {NODE}")
    joined = connected_components(links)

    # From class members to their representative, and on to its component.
    of_class = settle(classes.select("set_key", F.col("node").alias("first")).join(
        joined.withColumnRenamed("node", "first"), "first", "left")
        .select("set_key", F.coalesce("component", "first").alias("component")), "near-result")
    found = sketches.select("node", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        "node", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("node")).alias("component"))
    number = {c: F.when(~F.col(c)["unnumbered"], F.col(c)["number"]) for c in ("node", "component")}
    return found.select(number["node"].alias(id_col), "n_shingles", number["component"].alias("component_id"),
                        number["node"].eqNullSafe(number["component"]).alias("kept"))


def keep_one_near_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """The documents, with all their columns, without those that ``near_copies``
    links to one with a smaller id."""
    with passing_tables(docs.sparkSession):
        gone = settle(near_copies(docs, id_col, text_col, percent).where(~F.col("kept") & F.col(id_col).isNotNull())
                      .select(F.col(id_col).alias("gone")).distinct(), "near-gone", lasting=True)
    return without(docs, gone, id_col)


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read_table(spark, sf_dir, "documents"))
