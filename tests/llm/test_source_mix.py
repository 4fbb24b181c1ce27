import re
from collections import defaultdict

import pytest

from pricewright.llm import source_mix
from rows import SCHEMA, made_up_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(size, cap=3):
    """Targets by repeated sharing of what the full sources leave."""
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(size.values())
    while True:
        free = total - sum(cap * size[s] for s in full)
        open_ = {s: free * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        above = {s for s, t in open_.items() if t > cap * size[s]}
        if not above:
            return open_ | {s: cap * size[s] for s in full}
        full |= above


def test_sources_come_near_their_targets(spark):
    docs = made_up_docs(600)
    df = spark.createDataFrame(docs, SCHEMA)
    got = {r.id: r for r in source_mix.mixed_sizes(df).collect()}
    size, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for d in docs:
        n = len(WORD.findall(d[1] or ""))
        assert got[d[0]].size == n and got[d[0]].taken <= 3 * n and (n == 0 or got[d[0]].taken % n == 0)
        size[d[3]] += n
        taken[d[3]] += got[d[0]].taken
        largest[d[3]] = max(largest[d[3]], n)
    targets = plain_targets(size)
    for d in docs:
        assert got[d[0]].target == pytest.approx(targets[d[3]]) and got[d[0]].source_size == size[d[3]]
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in size)
    mixed = source_mix.mix_documents(df.repartition(5)).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values()) and list(mixed[0].asDict()) == df.columns


def test_small_sources_stop_at_three_times_their_size(spark):
    docs = [(i, "w " * (1000 if i == 0 else 2), str(i % 4)) for i in range(4)] + [(9, None, "empty")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    targets = {r.id: r.target for r in source_mix.mixed_sizes(df).collect()}
    assert targets == pytest.approx({0: 988.0, 1: 6.0, 2: 6.0, 3: 6.0, 9: 0.0})
    assert source_mix.mixed_sizes(df.limit(0)).collect() == []
