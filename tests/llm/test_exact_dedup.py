import hashlib
import string
from collections import defaultdict
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from pricewright.llm import exact_dedup
from rows import SCHEMA, made_up_docs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(docs):
    groups = defaultdict(list)
    for d in docs:
        groups[(d[1] or "").translate(LOWER)].append(d[0])
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_groups_equal_a_plain_grouping(spark):
    docs = made_up_docs()
    got = exact_dedup.exact_copies(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected(docs) and len(got) == len(docs)
    texts = {d[0]: (d[1] or "").translate(LOWER).encode() for d in docs}
    assert all(bytes(r.digest) == hashlib.sha256(texts[r.doc_id]).digest() for r in got)


def test_full_texts_decide_when_digests_collide(spark):
    def weak(text):
        return F.encode(F.length(text).cast("string"), "utf-8")

    docs = made_up_docs(60)
    df = spark.createDataFrame(docs, SCHEMA)
    got = exact_dedup.exact_copies(df, digest=weak).collect()
    kept = exact_dedup.keep_one_copy(df, digest=weak)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, e in expected(docs).items() if e[2])
    assert kept.columns == df.columns
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected(docs) and len(got) == len(docs)


def test_one_row_stays_of_rows_that_repeat_in_full(spark):
    docs = [(1, "A b"), (1, "A b"), (None, "a b"), (None, None), (2, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((r.doc_id is None, r.doc_id) for r in exact_dedup.keep_one_copy(df).collect()) == [(False, 1), (False, 2)]
    assert exact_dedup.keep_one_copy(df.limit(0)).collect() == []


def test_no_state_store_stays_open(spark):
    """An open store has a folder of its own among the session's local files."""
    def opened():
        return set(Path(SparkFiles.getRootDirectory()).parent.parent.glob("*/StateStoreId*"))

    before = opened()
    assert exact_dedup.exact_copies(spark.createDataFrame(made_up_docs(20), SCHEMA)).count() == 29
    assert opened() <= before
