"""Approximate nearest neighbours with a hash-prefix forest.

The index is dealt into shards. A shard keeps several trees; each tree gives every
vector a string of hash bits, one per random hyperplane, and is nothing but the
sorted array of these strings. A query descends in each tree to the rows with the
longest common prefix and then ascends in all trees together, one bit at a time,
until enough rows have matched. Those are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.common import read_table, settle

TREES, BITS = 32, 24
SHARD_ROWS, QUERY_ROWS = 4096, 4096
SCHEMA = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(len(vectors), -1)


def search_shard(rows: np.ndarray, queries: np.ndarray, effort: float, least: int) -> list[np.ndarray]:
    """For each query the places of the rows that the forest proposes: those of
    the longest prefixes that match ``effort`` times as often, over all trees, as
    the shard has rows, and that ``least`` different rows have."""
    rng, centre = np.random.default_rng(9), rows.mean(0)
    weights = 1 << np.arange(BITS - 1, -1, -1)
    orders, bounds = [], np.zeros((TREES, BITS + 1, 2, len(queries)), np.int64)
    for tree in range(TREES):
        planes = rng.normal(size=(rows.shape[1], BITS))
        keys, own = (((x - centre) @ planes > 0) @ weights for x in (rows, queries))
        order = np.argsort(keys, kind="stable")
        orders.append(order)
        for bits in range(BITS + 1):
            prefix = own >> (BITS - bits)
            bounds[tree, bits] = np.searchsorted(keys[order], [prefix << (BITS - bits), (prefix + 1) << (BITS - bits)])
    matches = (bounds[:, :, 1] - bounds[:, :, 0]).sum(0)
    depth = (matches >= min(effort, TREES) * len(rows)).sum(0) - 1  # longest common length with enough matches
    found = []
    for q, bits in enumerate(depth):
        near = np.zeros(len(rows), bool)
        while True:
            for tree in range(TREES):
                near[orders[tree][slice(*bounds[tree, bits, :, q])]] = True
            if bits == 0 or near.sum() >= least:
                break
            bits -= 1
        found.append(np.flatnonzero(near))
    return found


def _nearest(index: pa.Table, queries: pa.Table, k: int, effort: float) -> pa.Table:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        rows, ids = _matrix(index["vector"]), index["vec_id"].to_numpy()
        wanted = _matrix(queries["vector"])
        for query, vector, near in zip(queries["vec_id"].to_pylist(), wanted, search_shard(rows, wanted, effort, k + 1)):
            near = near[ids[near] != query]
            score = np.sqrt(((rows[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], score))[:k]
            out["query_id"] += [query] * len(best)
            out["vec_id"] += ids[near[best]].tolist()
            out["score"] += score[best].tolist()
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, effort: float = 1.5,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance in double
    precision), ties to the smaller id. A row is never its own neighbour. Vectors
    that are null, zero or hold null or non-finite components take no part, nor do
    rows without id; vectors of different lengths are not compared. Of equal
    vectors only the k + 1 smallest ids can be among the nearest, so only those are
    indexed. ``effort`` trades time for recall. Other columns are ignored; an empty
    table gives an empty result."""
    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(f"`{vector_col}`")
        return df.where(usable(vector) & F.col(f"`{id_col}`").isNotNull()).select(
            F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector.alias("vector")).dropDuplicates(["vec_id"])

    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = settle(rows(vectors).withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "ann-index")
    wanted = settle(rows(queries), "ann-queries")
    shards, blocks = index.count() // SHARD_ROWS + 1, wanted.count() // QUERY_ROWS + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).withColumn("size", F.size("vector"))
                .groupBy("size", "shard", "block"))

    found = dealt(index, "shard", shards, "block", blocks).cogroup(dealt(wanted, "block", blocks, "shard", shards)) \
        .applyInArrow(lambda a, b: _nearest(a, b, k, effort), SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
