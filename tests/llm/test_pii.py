import hashlib
import random
import re
import time

from pricewright.llm import pii
from rows import SCHEMA, made_up_docs

# The patterns as they are defined, without the possessive forms that the operator uses for speed.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items())
                  for m in re.finditer(p, text or "") if valid(kind, m[0]))


def test_strict_spans_equal_the_plain_patterns(spark):
    docs = made_up_docs(300)
    got = pii.personal_data(spark.createDataFrame(docs, SCHEMA)).collect()
    texts = {d[0]: d[1] for d in docs}
    for r in got:
        assert [tuple(s) for s in r.base] == expected(texts[r.doc_id]), texts[r.doc_id][:200]
        assert set(r.base) <= set(r.spans)
    assert sum(len(r.base) for r in got) > 50 and len(got) == len(docs)


def test_documents_are_counted_by_kind(spark, tmp_path):
    """Addresses and numbers here are made up."""
    texts = {1: "a@b.c and d@e.f, 10.0.0.1", 2: "+1 (555) 010-9999, x@y.z, 1.2.3.4, 5.6.7.8, 4111 1111 1111 1111", 3: None, 4: "1.2.3.4"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.document_personal_data(spark, str(tmp_path)).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in got.items()} == {
        1: (2, 1, 0, 0), 2: (1, 2, 1, 1), 3: (0, 0, 0, 0), 4: (0, 1, 0, 0)}
    for i, text in texts.items():
        listed = ",".join(f"{pii.KINDS[k]}:{start}:{end}" for start, k, end in expected(text))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_redaction_replaces_spans_only(spark):
    df = spark.createDataFrame([(1, "Ü x@y.de, 10.0.0.1!"), (2, None), (3, "plain words")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.redact(pii.personal_data(df)).collect()}
    assert texts == {1: "Ü <email>, <ip>!", 2: "", 3: "plain words"}
    assert pii.personal_data(df.limit(0)).collect() == []


def test_trees_add_what_strict_patterns_miss(spark):
    """Numbers and addresses here are made up."""
    rng = random.Random(2)

    def d(n):
        return "".join(rng.choices("123456789", k=n))

    learnt = [(i, f"text before {rng.choice(['call', 'and', 'the'])} +1 ({d(3)}) 555-{d(4)} or ab.{d(2)}@mail{d(1)}.example.com, more")
              for i in range(400)]
    missed = {"address": [f"name{d(1)} [at] example [dot] com", f"x.y{d(2)} (at) host (dot) example (dot) org"],
              "number": [f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}-{d(2)}-{d(4)}", f"0{d(2)} {d(7)}", f"({d(3)}) {d(3)}-{d(4)}"]}
    plain = [d(10), d(8), "2024-01-15", "3 250 125 975", "1234567.89", "9 apples @ 3.50", "plain words"]
    docs, want = list(learnt), {}
    for kind, values in missed.items():
        for value in values:
            want[len(docs)] = [(3, pii.KINDS.index(kind), 3 + len(value))]
            docs.append((len(docs), f"Ü: {value} x"))
    for value in plain:
        want[len(docs)] = []
        docs.append((len(docs), f"Ü: {value} x"))
    got = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: [tuple(s) for s in got[i].spans] for i in want} == want
    assert all(len(got[i].base) == 2 and got[i].spans == got[i].base for i, _ in learnt)


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    def seconds(n):
        df = spark.createDataFrame([(1, "1.2.3.4 and 10.20.30.40 " * n)], "doc_id long, text string")
        start = time.time()
        assert pii.scan(df, "doc_id", "text").selectExpr("size(base) AS n", "size(loose) AS m").first().n == 2 * n
        return time.time() - start

    seconds(1000)
    assert seconds(40_000) < 12 * max(seconds(10_000), 1)
