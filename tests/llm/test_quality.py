import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm import quality


def by_definition(trusted, text):
    """Perplexity of a text of another document, from the recursive definition."""
    def cuts(counts):
        seen = [sum(n == k for n in counts.values()) for k in range(5)]
        if not all(seen[1:]):
            return [0, 0.5, 1.0, 1.5]
        y = seen[1] / (seen[1] + 2 * seen[2])
        return [0, *(min(max(k - (k + 1) * y * seen[k + 1] / seen[k], 0.1), k) for k in (1, 2, 3))]

    def pairs_of(text):
        return list(zip(["", *text.split()], [*text.split(), ""]))

    pairs = Counter(p for t in trusted for p in pairs_of(t))
    kinds = Counter(b for _, b in pairs)
    of_pairs, of_words = cuts(pairs), cuts(kinds)

    def word(w):
        spare = sum(of_words[min(n, 3)] for n in kinds.values()) / len(pairs)
        return max(kinds[w] - of_words[min(kinds[w], 3)], 0) / len(pairs) + spare / (len(kinds) + 1)

    def probability(a, b):
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return word(b)
        held = pairs[a, b] - of_pairs[min(pairs[a, b], 3)] if pairs[a, b] > 1 else 0
        return (held + sum(of_pairs[min(n, 3)] if n > 1 else 1 for n in after) * word(b)) / sum(after)

    return -sum(math.log(probability(*p)) for p in pairs_of(text))


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_probabilities_follow_the_recursive_definition(spark, monkeypatch, common):
    monkeypatch.setattr(quality, "COMMON", common)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnopq", range(1, 18), k=rng.randint(1, 30))) for _ in range(40)] + ["a zz zz b"]
    docs = spark.createDataFrame([(i, "en", 7, i < 25, t) for i, t in enumerate(texts)],
                                 "id long, lang string, code long, trusted boolean, text string")
    got = {r.id: r.surprise for r in quality._surprise(docs, quality.train(docs.where("trusted"))).collect()}
    for i in range(25, 41):
        assert got[i] == pytest.approx(by_definition(texts[:25], texts[i]), rel=1e-5)


def test_words_of_scripts_without_spaces():
    texts = ["It's 2 Größen.", "", "ไทย 中文!", "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    assert np.diff(quality.words(data, bounds, 0, 4)[1]).tolist() == [6, 0, 6, 1]


def test_junk_of_usual_letters_is_told_apart(spark):
    """Made-up Russian and English: the junk has the same letters and word lengths."""
    rng, docs = random.Random(3), []
    for lang, letters in (("ru", "абвгдежзиклмнопрст"), ("en", "abcdefghijklmnopqr")):
        known = ["".join(rng.choices(letters, k=6)) for _ in range(200)]
        for i in range(150):
            other = ["".join(rng.choices(letters, k=6)) for _ in range(80)]
            docs.append((len(docs), lang, " ".join(other if i >= 120 else rng.choices(known, k=80)), i))
    df = spark.createDataFrame(docs, "doc_id long, lang string, text string, i long")
    rated = quality.text_quality(df, df.where("i < 100").select(F.col("doc_id").alias("id"))).collect()
    assert {r.doc_id for r in rated if not r.kept} == {d[0] for d in docs if d[3] >= 120}


def test_every_language_has_its_own_model(spark):
    """Made-up words in 40 languages; the junk of each is good text of the next one."""
    rng, docs = random.Random(9), []
    known = [["".join(rng.choices("abcdefghijklmnopqr", k=6)) for _ in range(30)] for _ in range(40)]
    for lang in range(40):
        docs += [(len(docs) + i, f"l{lang}", " ".join(rng.choices(known[(lang + (i == 11)) % 40], k=60)), i) for i in range(12)]
    df = spark.createDataFrame(docs, "doc_id long, lang string, text string, i long")
    rated = quality.text_quality(df, df.where("i < 10").select(F.col("doc_id").alias("id"))).collect()
    assert {r.doc_id for r in rated if not r.kept} == {d[0] for d in docs if d[3] == 11}


def test_held_out_documents_are_told_apart(spark):
    """Invented prose against the same words with signs and capitals."""
    rng = random.Random(6)
    docs, good = [], {}
    for i in range(600):
        lang = rng.choice(["en", "de", None])
        parts = ["th", "er", "on", "an"] if lang == "en" else ["sch", "ei", "ung", "be"]
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 300))]
        good[i] = rng.random() < 0.8
        docs.append((i, lang, " ".join(words) if good[i] else " ".join(w.upper() + "%%$" for w in words), "x"))
    docs += [(1000, "en", None, "x"), (1001, "xx", "", "x"), (None, "en", "theron an", "x")]
    df = spark.createDataFrame(docs, "doc_id long, lang string, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(300) if good[i]], "id long")
    rated = quality.text_quality(df, trusted).collect()
    assert len(rated) == len(docs) and all(math.isfinite(r.perplexity) for r in rated)
    held_out = [r for r in rated if r.doc_id is not None and 300 <= r.doc_id < 600]
    verdicts = defaultdict(Counter)
    for r in held_out:
        verdicts[good[r.doc_id]][r.kept] += 1
    assert verdicts[True][True] >= 0.97 * sum(verdicts[True].values()) and not verdicts[False][True]
    assert all(r.kept for r in rated if r.doc_id is None or r.doc_id >= 1000)
    kept = quality.keep_good_documents(df, trusted)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in rated)


def test_without_trusted_documents_or_rows(spark):
    df = spark.createDataFrame([(1, "en", "some text")], "doc_id long, lang string, text string")
    none = spark.createDataFrame([], "id long")
    assert [r.kept for r in quality.text_quality(df, none).collect()] == [True]
    assert quality.text_quality(df.limit(0), none).collect() == []


def test_texts_stay_where_they_are_when_trust_is_looked_up(spark, monkeypatch):
    docs = spark.createDataFrame([(i if i % 7 else None, f"text {i}") for i in range(300)], "id long, text string")
    trusted = spark.range(0, 1000, 3)

    def check():
        got = quality._with_trust(docs, trusted).collect()
        assert sorted(r.text for r in got) == sorted(f"text {i}" for i in range(300))
        assert {r.text for r in got if r.trusted} == {f"text {i}" for i in range(300) if i % 7 and i % 3 == 0}

    check()
    # A bitmap that takes everything for a member: the exact step decides.
    monkeypatch.setattr(quality, "likely_members", lambda rows, keys, key: rows.withColumn("likely", F.lit(True)))
    check()


def test_pairs_travel_in_one_list_for_each_first_word():
    rows = pa.RecordBatch.from_arrays([pa.array([7] * 50), pa.array(["a b a c a b"] * 50)], ["code", "text"])
    found = [row for batch in quality._count(iter([rows])) for row in batch.to_pylist()]
    assert sorted(sorted(r["n"]) for r in found) == [[50], [50], [50, 50], [50, 100]]
