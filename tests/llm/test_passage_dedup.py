import random
from itertools import groupby

import pyarrow as pa
from pricewright.llm import passage_dedup
from rows import SCHEMA, made_up_docs


def expected(docs):
    seen, out = set(), {}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            s = data[p:p + 100]
            if s in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(s)
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), sum(g for g, _ in groupby(gone)))
    return out


def test_removed_bytes_equal_those_of_all_strings(spark):
    docs = made_up_docs(150)
    docs += [(2000, "abc" * 90, *[None] * 5), (2001, "x" * 99, *[None] * 5), (2002, "x" * 100, *[None] * 5)]
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got}
    assert found == expected(docs) and len(got) == len(docs)
    assert sum(r.n_removed > 0 for r in got) > 20
    assert passage_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_periodic_texts_lose_their_own_repeats(spark):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=period)) * 171, *[None] * 5)
            for i, period in enumerate([1, 2, 3, 5, 7, 11, 20, 30, 45, 60] * 8)]
    docs = [(i, text[:101 + i * 69 // 79], *rest) for i, text, *rest in docs]
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected(docs)


def test_names_with_very_many_runs_and_small_shards(spark, monkeypatch):
    docs = made_up_docs(150, seed=9)
    table = spark.createDataFrame(docs, SCHEMA)
    monkeypatch.setattr(passage_dedup, "CROWDED", 2)
    got = passage_dedup.drop_repeated_passages(table).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected(docs)


def test_shards_hold_whole_names(monkeypatch):
    text = bytes(range(200))
    rows = [(name, i, 0, 0, 101, text) for name in (1, 2, 3) for i in range(3)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["name", "id", "text_hash", "start", "n", "bytes"])
    monkeypatch.setattr(passage_dedup, "SHARD", 500)
    found = [r for b in passage_dedup._shards(batch.slice(i, 1) for i in range(9)) for r in b.to_pylist()]
    assert found == [{"id": i, "text_hash": 0, "start": 0, "n": 101} for _ in range(3) for i in (1, 2)]
