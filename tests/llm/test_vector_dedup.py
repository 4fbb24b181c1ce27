import math

import numpy as np
from conftest import data_dir

from pricewright.llm import vector_dedup
from pricewright.llm.components import connected_components


def expected(rows):
    """Links and groups by comparing every pair."""
    first, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        return i if first[i] == i else root(first[i])

    for i, (_, a, x) in enumerate(rows):
        for j, (_, b, y) in enumerate(rows[:i]):
            if x is None or x != y or any(v is None or len(v) == 0 or None in v or not all(map(math.isfinite, v)) or not any(v)
                                          for v in (a, b)) or len(a) != len(b):
                continue
            if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i] += 1
                links[j] += 1
                first[root(i)] = root(j)
    groups = {}
    for i, (number, _, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(number)
    least = {k: min((n for n in v if n is not None), default=None) for k, v in groups.items()}
    return sorted((repr(n), links[i], repr(least[root(i)]), n == least[root(i)]) for i, (n, _, _) in enumerate(rows))


def found(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_dedup.near_vectors(df.selectExpr("*", "1 AS node", "2 AS n_links")).collect()
    return sorted((repr(r.vec_id), r.n_links, repr(r.component_id), r.kept) for r in got)


def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(12, 16)):
        for _ in range(25):  # made-up neighbours on both sides of the limit
            v = centre + rng.normal(size=16) * np.linalg.norm(centre) * rng.choice([0.01, 0.04, 0.06])
            rows.append((int(rng.integers(1 << 40)), v.astype("f4").tolist(), int(rng.integers(3)) or None))
    rows += [(i, rows[0][1], 1) for i in range(40)]  # copies
    rows += [(100 + i, [2.0 ** i, 1.0], 1) for i in range(-3, 4)] + [(200, [5.0], 1), (201, [-2.0], 1), (202, [1.0], 1)]
    for block in (1024, 7):
        monkeypatch.setattr(vector_dedup, "BLOCK", block)
        assert found(spark, rows) == expected(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [nan, 1.0], 1), (5, [inf, 1.0], 1), (6, [None, 1.0], 1),
            (7, [1.0, 0.0], 1), (8, [1.0, -0.0], 1), (9, [1e-30, 0.0], 1), (9, [1e30, 0.0], 1), (10, [1.0, 0.0], None),
            (None, [1.0, 0.0], 1), (None, [0.0, 1.0], 2), (11, [1.0, 0.0], 2)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:0]) == []


def test_no_link_is_missed_in_larger_tables(spark):
    rng = np.random.default_rng(5)
    angle = math.acos(0.9801)
    one = rng.normal(size=(3000, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(1)[:, None] * one
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    two = math.cos(angle) * one + math.sin(angle) * aside  # pairs just above the limit
    rows = [(2 * i + k, v.tolist(), 0) for i in range(len(one)) for k, v in enumerate((one[i], two[i]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_dedup.near_vectors(df)
    assert got.where("n_links = 1 AND component_id = vec_id - vec_id % 2").count() == len(rows)


def test_links_of_given_vectors(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    assert found(spark, rows := [tuple(r) for r in df.collect()]) == expected(rows)


def test_rounds_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    from pricewright.llm import components

    tables = []
    settle = components.settle
    monkeypatch.setattr(components, "settle", lambda df, name: tables.append(name) or settle(df, name))
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    got = connected_components(chain.unionByName(spark.createDataFrame([(5000, 5001), (5001, 5000), (7, 7)], "a long, b long")))
    assert {r.node: r.component for r in got.collect()} == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000}
    assert tables.count("links-step") <= 16
