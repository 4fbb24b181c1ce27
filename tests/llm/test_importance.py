import hashlib
import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import xxhash
from rows import SCHEMA, made_up_docs

from pricewright.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(docs, target):
    """The draw by plain counting and sorting."""
    source, aim = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    rows = []
    for i, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + 10000) / ((source[b] + 1) * (aim.total() + 10000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[4], r[0]) for r in rows if r[1] >= 20)
    rank = {i: k for k, (_, i) in enumerate(able[:len(able) * 25 // 100], 1)}
    return sorted((i, n, weight, score, rank.get(i, 0)) for i, _, n, weight, score in rows)


def test_draw_equals_plain_counting(spark, monkeypatch):
    docs = [(r[0], r[1]) for r in made_up_docs(400)] + [(4000, "Ab! " + "é" * 90 + " " + "é" * 90 + "\x7fab")]
    target = [t for _, t in docs[::9]]
    df = spark.createDataFrame([(*d, None, None, None, "x", 1) for d in docs], SCHEMA)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    want = expected(docs, target)
    for size in (importance.WORDS_AT_ONCE, 50):
        monkeypatch.setattr(importance, "WORDS_AT_ONCE", size)
        got = importance.draw_documents(df, aim)
        assert sorted((*r[:4], r[4] or 0) for r in got.collect()) == want
    assert sum(r[4] > 0 for r in want) > 50


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20), (2, None)], "doc_id long, text string")
    got = importance.draw_documents(df, df.select("text"), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3] and {r.n_features for r in got} == {0, 79}
    assert importance.draw_documents(df.limit(0), df).collect() == []
    assert {r["rank"] for r in importance.draw_documents(df, df.limit(0), percent=0).collect()} == {None}


def test_hashes_equal_those_of_the_library():
    rng = np.random.default_rng(8)
    text = rng.bytes(2000)
    starts, size = rng.integers(0, 1900, 500), np.arange(500) % 70
    lanes = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    got = importance.xxhash64(text, lanes, starts, size)
    assert got.tolist() == [xxhash.xxh64_intdigest(text[a:a + n]) for a, n in zip(starts, size)]


def test_table_tells_entries_apart_whose_keys_clash(monkeypatch):
    monkeypatch.setattr(importance, "xxhash64", lambda text, lanes, starts, size: size.astype(np.uint64) % np.uint64(2))
    rng = np.random.default_rng(6)
    text = bytes(rng.choice(list(b"ab"), 3000))
    starts = rng.integers(0, 2800, 700)
    ends = starts + rng.choice([1, 2, 3, 8, 9, 64, 65, 100], 700)
    table = importance.intern(text, starts, ends)
    entry = {}
    for slot, a, b in zip(table.slots.tolist(), starts, ends):
        assert entry.setdefault(slot, text[a:b]) == text[a:b]
    assert len(set(entry.values())) == len(entry)
    assert {entry[s]: n for s, n in enumerate(table.counts.tolist()) if n} == Counter(text[a:b] for a, b in zip(starts, ends))
