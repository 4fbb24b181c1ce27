import numpy as np
from conftest import data_dir

from pricewright.llm import ann


def exact(ids, vectors, query, k=10):
    score = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
    score[ids == query] = np.inf
    best = np.lexsort((ids, score))[:min(k, len(ids) - 1)]
    return list(zip(ids[best].tolist(), score[best].tolist()))


def test_recall_against_brute_force(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in ann.embedding_neighbours(spark, data_dir("sf0.1")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 100 == 0}
    hits = 0
    for query, got in found.items():
        want = exact(ids, vectors, query)
        assert [r for r, _, _ in sorted(got)] == list(range(1, 11))
        hits += len({v for _, v, _ in got} & {v for v, _ in want})
    assert hits >= 0.92 * 10 * len(found)


def test_unusable_vectors_and_equal_ones(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100, [1.0, 2.5]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]),
                                                   (104, [1.0, None]), (105, [inf, 1.0]), (None, [1.0, 2.0]), (106, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in ann.nearest_neighbours(df, df.where("vec_id in (0, 30, 100, 101, 102, 106)")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert got == {0: {i: (i, 0.0) for i in range(1, 11)}, 30: {i + 1: (i, 0.0) for i in range(10)},
                   100: {i + 1: (i, 0.5) for i in range(10)}}
    assert ann.nearest_neighbours(df.limit(0), df).collect() == []
