import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewright.llm import packing
from rows import SCHEMA, made_up_docs


def test_pieces_join_to_the_documents_and_fill_sequences(spark):
    docs = made_up_docs(300) + [(900, "a<|endoftext|>b  \n\n  it's 12", None, None, None, None, None)]
    rows = packing.pack_documents(spark.createDataFrame(docs, SCHEMA).repartition(7)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in docs:
        ids = np.array([*tokenizer.encode(doc[1] or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(pieces[doc[0]], key=lambda r: r.piece), 0
        for n, r in enumerate(own):
            assert (r.piece, r.start) == (n, at) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert n == 0 or r.length == 1024
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_very_long_white_space_is_encoded():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_000 + "b", "a " + "\n" * 60_000 + " b" * 30_000):
        got = packing.token_ids(text, os.environ["TOKENIZER_DIR"])
        assert got.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=13, max_size=13))
def test_plans_use_every_piece_once_and_never_overfill(counts):
    counts = np.array([0, *counts[1:]])
    used = np.zeros_like(counts)
    for lengths, times in packing.packing_plan(counts):
        assert sum(lengths) <= 12 and times > 0
        np.add.at(used, lengths, times)
    assert (used == counts).all()
