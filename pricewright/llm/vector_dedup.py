"""Near-duplicate embeddings by random-hyperplane sign hashing.

1. Equal vectors of one label form a class, of which one stands for all.
2. Several tables hash every class by the signs of its products with random
   hyperplanes. Their number follows from the number of classes, so that a bucket
   holds about ``CROWD`` unrelated vectors, and from the chance of missing a pair
   at the limit in all tables.
3. Classes that share a bucket are compared by their exact cosine. A pair counts
   in the first table that brings it together, so links are counted once without
   ever being listed. Large buckets are compared in pairs of blocks.
4. Each comparison passes on one link per vector, to the first one of its part, and
   the distributed components of those are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.common import likely_members, read_table, settle
from pricewright.llm.components import connected_components

CROWD = 0.25  # unrelated vectors in a bucket
MISSED = 1e-5  # chance that a pair exactly at the limit shares no bucket
BLOCK, SHARD = 1024, 8192  # vectors compared at once and, roughly, in one group of buckets


def tables_for(classes: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes of a table, and the number of tables."""
    bits = min(40, max(8, ceil(log2(max(classes, 1) / CROWD))))
    together = (1 - acos(min(max(cosine, 0.0), 1.0)) / pi) ** bits
    return bits, max(1, ceil(log(MISSED) / log(1 - together))) if together < 1 else 1


@cache
def _planes(size: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(7).normal(size=(size, bits * tables))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of huge and tiny components stay finite
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def signs(rows: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of every row in every table."""
    positive = rows @ _planes(rows.shape[1], bits, tables) > 0
    return positive.reshape(len(rows), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _hash(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and table. Batches hold vectors of all lengths."""
    for batch in batches:
        sizes = batch.column(2).to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            for at in range(0, len(part), 4096):
                some = part.slice(at, 4096)
                every = pa.array(np.repeat(np.arange(len(some)), tables))
                yield pa.RecordBatch.from_arrays([
                    *(some.column(i).take(every) for i in range(3)), pa.array(np.tile(np.arange(tables, dtype=np.int32), len(some))),
                    pa.array(signs(unit_rows(some.column(3)), bits, tables).ravel())], ["node", "label", "size", "place", "bucket"])


def _first_of_part(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.arange(len(near))
    while True:
        new = np.minimum(first, np.where(near, first, len(near)).min(1))
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _compare(table: pa.Table, cosine: float, bits: int, tables: int) -> pa.Table:
    """Number of links of every vector in its buckets, and the first vector of its part there."""
    node, copies, place, own = (table[c].to_numpy() for c in ("node", "copies", "place", "own"))
    group = np.stack([table[c].to_numpy() for c in ("number", "i", "j")])
    order = np.lexsort((node, *group))
    cuts = np.flatnonzero((np.diff(group[:, order], prepend=-1, append=-1) != 0).any(0))
    rows = unit_rows(table["vector"].combine_chunks())
    codes = signs(rows, bits, tables)
    found = []
    for a, b in zip(cuts, cuts[1:]):
        at = order[a:b]
        near = rows[at] @ rows[at].T >= cosine
        np.fill_diagonal(near, False)
        if group[1, at[0]] != group[2, at[0]]:  # two blocks: pairs within one are compared by themselves
            near &= own[at][:, None] != own[at][None, :]
        if not near.any():
            continue
        for earlier in range(place[at[0]]):
            near &= codes[at, earlier][:, None] != codes[at, earlier][None, :]
        links = near.astype(float) @ copies[at].astype(float)
        linked = links > 0
        found.append((node[at][linked], node[at][_first_of_part(near)][linked], links[linked]))
    a, b, links = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
    return pa.table({"a": a, "b": b, "links": links.astype(np.int64)})


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """The group of every vector among near duplicates with the same label.

    Vectors with a cosine of at least ``cosine`` (above 0) are linked. Returns one row
    per input row: ``id_col``, n_links (other rows linked directly), component_id (smallest id that
    links lead to) and kept (the id is that smallest one). Rows with a null label, and
    vectors that are null, zero or hold null or non-finite components have no links;
    vectors of different lengths are not compared. Rows that repeat an id count each.
    Rows without id link like others, and stay only in groups without any id. Other
    columns are ignored; an empty table gives an empty result."""
    vector, label = F.col(f"`{vector_col}`"), F.col(f"`{label_col}`")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), label.alias("label"), vector.alias("vector"),
                          (label.isNotNull() & usable(vector)).alias("linkable"))
    rows = rows.withColumn("vector", F.when(F.col("linkable"), F.transform("vector", lambda x: x + F.lit(0).cast("float"))))  # no -0.0
    classes = settle(rows.where("linkable").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
                     .select(F.monotonically_increasing_id().alias("node"), "label", F.size("vector").alias("size"), "vector",
                             "copies", "least"), "vector-classes")
    bits, tables = tables_for(classes.count(), cosine)
    bucket = ["label", "size", "place", "bucket"]
    hashed = settle(classes.select("node", "label", "size", "vector").mapInArrow(
        lambda it: _hash(it, bits, tables),
        f"node long, label {classes.schema['label'].dataType.simpleString()}, size int, place int, bucket long"), "vector-buckets")
    shared = settle(hashed.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
                    .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
                    .withColumn("number", F.monotonically_increasing_id()), "vector-shared")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = hashed.join(shared, bucket).select("node", "place", "number", "blocks", own.alias("own")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = settle(met.select(
        "node", "place", "number", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"), "vector-met")
    shards = met.count() // SHARD + 1
    found = settle(met.join(classes.select("node", "size", "vector", "copies"), "node")
                   .groupBy("size", F.pmod(F.xxhash64("number", "i", "j"), F.lit(shards)).alias("shard"))
                   .applyInArrow(lambda t: _compare(t, cosine, bits, tables), "a long, b long, links long"), "vector-links")

    component = connected_components(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = settle(classes.join(links, "node", "left").join(component, "node", "left").where("copies > 1 OR links > 0").select(
        "label", "vector", "least", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector-grouped")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = settle(grouped.drop("least").join(least, "component").drop("component")
                     .withColumn("key", F.xxhash64("label", "vector")), "vector-groups")
    marked = likely_members(rows.withColumn("key", F.xxhash64("label", "vector")), grouped, "key")
    alone = marked.where("not likely").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = marked.where("likely").join(grouped, ["key", "label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    return alone.unionByName(linked).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all embeddings with the same label."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
