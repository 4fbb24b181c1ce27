import re
import string

import numpy as np
import pyarrow as pa

from pricewright.llm import near_dedup, tokens
from rows import SCHEMA, made_up_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def expected(docs):
    """Components by comparing every pair."""
    sets, first = {d[0]: shingles(d[1]) for d in docs}, {d[0]: d[0] for d in docs}

    def root(i):
        return i if first[i] == i else root(first[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                first[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    docs = made_up_docs(250)
    base = " ".join(f"w{i}" for i in range(80)).split(" ")
    rng = np.random.default_rng(1)
    for i in range(60):  # a family of made-up near copies
        words = list(base)
        for k in rng.integers(0, 80, rng.integers(0, 4)):
            words[k] = f"x{rng.integers(9999)}"
        docs.append((1000 + i, " ".join(words), None, None, None, None, None))
    for block in (256, 16):
        monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
        got = near_dedup.near_copies(spark.createDataFrame(docs, SCHEMA)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(docs) and len(got) == len(docs)


def test_ids_of_all_sizes(spark):
    ids = [-2 ** 63, -1, 0, 2 ** 62, 2 ** 62 + 1, 2 ** 63 - 1]
    df = spark.createDataFrame([(i, f"{i % 2} b c d e f g") for i in ids] + [(None, "1 b c d e f g")], "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_dedup.near_copies(df).collect()}
    assert got == {i: (-1 if i % 2 else -2 ** 63, i in (-1, -2 ** 63)) for i in ids} | {None: (-1, False)}


def test_rows_without_number_and_empty_tables(spark):
    text = "one two three four five six"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None), (5, "")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_dedup.near_copies(df).collect())
    assert got == [("4", "4", True), ("4", "4", True), ("5", "5", True), ("None", "4", False), ("None", "None", True)]
    assert near_dedup.near_copies(df.limit(0)).collect() == []


def test_word_hashes_find_the_words_of_each_row():
    texts = ["a  B\tc", None, "", " x", "y ", "日本 ü", "c", "a", "a b"] * 3
    data, bounds = tokens.text_buffer(pa.array(texts)[2:])
    seen = {}
    for first, last in tokens.row_chunks(bounds, 8):
        hashes, cuts = tokens.word_hashes(data, bounds, first, last)
        for row in range(last - first):
            words = WORD.findall((texts[2 + first + row] or "").translate(LOWER))
            assert cuts[row + 1] - cuts[row] == len(words)
            for word, value in zip(words, hashes[cuts[row]:cuts[row + 1]].tolist()):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen) == 7


def test_likelihood_estimate_is_close():
    rng = np.random.default_rng(2)
    for share in (0.5, 0.75, 0.9):
        common = rng.integers(0, 1 << 63, int(2000 * share), np.uint64)
        a, b = (np.unique(np.concatenate([common, rng.integers(0, 1 << 63, 2000 - len(common), np.uint64)])) for _ in "ab")
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        est = near_dedup.likely_similarity(near_dedup.registers(a)[None], near_dedup.registers(b)[None],
                                           np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(est - true) < 0.15
