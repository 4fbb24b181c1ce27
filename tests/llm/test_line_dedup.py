from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import line_dedup
from rows import SCHEMA, made_up_docs

SPACE = " \t\n\x0b\x0c\r"


def expected(docs):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("bits", [line_dedup.SEGMENT, 1 << 23])
def test_lines_stay_only_in_the_first_document(spark, bits):
    docs = made_up_docs()
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA), filter_bits=bits).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected(docs) and len(got) == len(docs)


def test_rows_without_number_or_with_the_same_number(spark):
    line = "a line that repeats"
    df = spark.createDataFrame([(5, line), (5, line), (None, line), (7, "x\n" + line)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in line_dedup.drop_repeated_lines(df).collect())
    assert got == [("5", line), ("5", line), ("7", "x"), ("None", "")]
    assert line_dedup.drop_repeated_lines(df.limit(0)).collect() == []


def test_long_lines_are_compared_by_short_digests():
    texts = ["x" * 50_000 + "\nshort", "  " + "X" * 50_000]
    rows = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([3, 4]), pa.array(texts)], ["id", "text_hash", "text"])
    known = np.full(line_dedup.SEGMENT // 8, 255, np.uint8)
    found = [row for batch in line_dedup._suspects(iter([rows]), known) for row in batch.to_pylist()]
    assert [(r["id"], r["lines"]) for r in found] == [(1, [0]), (2, [0])]
    assert found[0]["key"] == found[1]["key"] and len(found[0]["key"]) == 16
