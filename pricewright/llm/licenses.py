"""Licence notices in documents, found by a trained paragraph classifier.

Paragraphs (lines, and wrapped lines joined) are sparse sets of one-, two- and three-word hashes. A
logistic regression for each licence family is trained on notices made from
templates and on paragraphs of the collection itself, which stand for "no
licence". Held-out paragraphs calibrate how sure a family must be; below that a
paragraph is no notice. The family with the best odds is confirmed if the paragraph has most
words of one of its templates and the words that tell its licence apart; else it is unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import tokens
from pricewright.llm.common import read_table

SLOTS = 1 << 16  # hashed features of a family's weights

#: Usual short notices of licence families, from the public texts of the licences.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "Released under the BSD 3-Clause License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a "
            "copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "epl": ["This program is made available under the terms of the Eclipse Public License 2.0."],
    "isc": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Names and SPDX identifiers of the families, as they stand in headers and short statements.
NAMES = {
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0"], "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause"],
    "cc-by": ["Creative Commons Attribution 4.0", "CC-BY-4.0"], "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0", "CC-BY-NC-4.0"],
    "gpl": ["GNU General Public License", "GPL v2", "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only"], "mit": ["MIT License", "MIT License (MIT)", "MIT"],
    "mpl": ["Mozilla Public License", "MPL-2.0"], "agpl": ["GNU Affero General Public License", "AGPL v3", "AGPL-3.0-or-later", "AGPL-3.0-only"],
    "lgpl": ["GNU Lesser General Public License", "LGPL v3", "LGPL-3.0-or-later", "LGPL-2.1-only"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0", "CC-BY-SA-4.0"], "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0", "CC-BY-ND-4.0"],
    "cc-by-nc-sa": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "CC-BY-NC-SA-4.0"],
    "cc-by-nc-nd": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "CC-BY-NC-ND-4.0"], "cc0": ["CC0 1.0 Universal", "CC0-1.0"],
    "epl": ["Eclipse Public License", "EPL-2.0"], "isc": ["ISC License", "ISC"], "unlicense": ["The Unlicense", "Unlicense"],
}
#: Statements in which such names stand.
FRAMES = ["{}", "SPDX-License-Identifier: {}", "The {}", "License: {}", "Released under the {}.", "Distributed under the {}", "Licensed under the terms of the {}"]
#: Words that tell licences apart: a notice must have those of its template and no others.
TELLING = [re.compile(p, re.I) for p in (
    r"\bapache\b", r"\bbsd\b", r"(?-i:\bMIT\b)", r"\bisc\b", r"\bmozilla\b|\bmpl\b", r"\beclipse\b|\bepl\b", r"\bgnu\b|\b[al]?gpl(?:v\d)?\b",
    r"\baffero\b|\bagpl(?:v\d)?\b", r"\blesser\b|\blibrary general\b|\blgpl(?:v\d)?\b", r"\bunlicense\b", r"\bfree documentation\b", r"\bcc0\b",
    r"\bcreative commons\b|\bcc[ -]by\b", r"\bnon-?commercial\b|\bby-nc\b", r"\bshare-?alike\b|\bby-(?:nc-)?sa\b",
    r"\bno-?deriv\w*|\bby-(?:nc-)?nd\b")]
FAMILIES = sorted(TEMPLATES)


def _plain_words(texts: pa.Array) -> pa.Array:
    """Texts without punctuation, so that a name reads the same in brackets or before a full stop."""
    return pc.replace_substring_regex(texts, r"[^\pL\pM\pN]+", " ")


def features(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all paragraphs and the paragraph of each."""
    data, bounds = tokens.text_buffer(_plain_words(paragraphs))
    slots, rows = [], []
    for first, last in tokens.row_chunks(bounds):
        words = tokens.word_hashes(data, bounds, first, last)
        for size in (1, 2, 3):
            runs, cuts = tokens.windows(*words, size)
            slots.append((runs % np.uint64(SLOTS)).astype(np.int64))
            rows.append(first + np.repeat(np.arange(last - first), np.diff(cuts)))
    return np.concatenate(slots or [np.zeros(0, np.int64)]), np.concatenate(rows or [np.zeros(0, np.int64)])


def scores(slots: np.ndarray, rows: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Log odds of every family (columns) for ``n`` paragraphs, from the mean weight of their features."""
    length = np.maximum(np.bincount(rows, minlength=n), 1) ** 0.5
    return np.stack([np.bincount(rows, w[slots], n) / length for w in weights[:, :-1]], 1) + weights[:, -1]


def _notices(rng: np.random.Generator, each: int) -> tuple[list[str], list[int]]:
    """Notices of every family: half from templates, varied by dropping words, half names in frames."""
    texts, labels = [], []
    for label, family in enumerate(FAMILIES):
        for i in range(each):
            if i % 2:
                text = FRAMES[i // 2 % len(FRAMES)].format(NAMES[family][rng.integers(len(NAMES[family]))])
            else:
                words = TEMPLATES[family][i // 2 % len(TEMPLATES[family])].split()
                text = " ".join(w for w in words if rng.random() > 0.05 * (i // 2 % 3))
            texts.append(text)
            labels.append(label)
    return texts, labels


def train(plain: list[str], each: int = 200, passes: int = 12, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights of all families and the calibrated least log odds.

    ``plain`` are paragraphs of the collection; those with words that only notices
    have count as unlabelled and are left out."""
    rng = np.random.default_rng(seed)
    plain = [p for p in plain if p.strip() and not any(w in p.lower() for w in ("licen", "permi", "public domain"))
             and not any(_telling(p))]
    texts, labels = _notices(rng, each)
    texts, labels = texts + plain, np.array(labels + [len(FAMILIES)] * len(plain))
    held_out = rng.random(len(texts)) < 0.25
    slots, rows = features(pa.array(texts, pa.string()))
    slots, rows = slots[np.argsort(rows, kind="stable")], np.sort(rows)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    weights, squares = np.zeros((len(FAMILIES) + 1, SLOTS + 1)), np.full((len(FAMILIES) + 1, SLOTS + 1), 1e-6)
    examples = np.flatnonzero(~held_out)
    targets = np.column_stack([labels[:, None] == np.arange(len(FAMILIES)), labels < len(FAMILIES)])  # the last: any notice
    for _ in range(passes):  # steps over 128 paragraphs, with a rate for each weight
        for part in np.array_split(rng.permutation(examples), len(examples) // 128 + 1):
            counts = np.diff(cuts)[part]
            own = np.repeat(np.arange(len(part)), counts)
            seen = slots[np.arange(len(own)) + np.repeat(cuts[part] - np.cumsum(counts) + counts, counts)]
            error = 1 / (1 + np.exp(-scores(seen, own, len(part), weights))) - targets[part]
            shares = error / np.maximum(counts, 1)[:, None] ** 0.5
            used, place = np.unique(seen, return_inverse=True)
            gradient = np.stack([np.append(np.bincount(place, shares[own, f], len(used)), error[:, f].sum())
                                 for f in range(len(weights))])
            used = np.append(used, SLOTS)
            gradient += 1e-3 * weights[:, used]
            squares[:, used] += gradient ** 2
            weights[:, used] -= 0.3 * gradient / np.sqrt(squares[:, used])
    wrong = scores(slots, rows, len(texts), weights)[held_out & (labels == len(FAMILIES))].max(1)
    return weights.astype(np.float32), float(max(0.0, np.quantile(wrong, 0.999) if len(wrong) else 0.0))


def _word_sets(texts: list[str]) -> list[set[int]]:
    data, bounds = tokens.text_buffer(_plain_words(pa.array(texts, pa.string())))
    return [set(tokens.word_hashes(data, bounds, i, i + 1)[0].tolist()) for i in range(len(texts))]


def _telling(text: str) -> list[bool]:
    return [bool(p.search(text)) for p in TELLING]


def _paragraphs(text: str) -> Iterator[tuple[int, int, str]]:
    """First line, last line and text of every line and of every stretch of wrapped lines joined."""
    lines = text.split("\n")
    yield from ((n, n, line) for n, line in enumerate(lines))
    first = 0
    for n, line in enumerate(lines):
        if not (40 <= len(line) <= 120 and n + 1 < len(lines) and lines[n + 1].strip()):
            if n > first:
                yield first, n, " ".join(lines[first:n + 1])
            first = n + 1


def _scan(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, float], overlap: float) -> Iterator[pa.RecordBatch]:
    weights, least = model
    templates = {f: [(words, _telling(t)) for t, words in zip(texts, _word_sets(texts))]
                 for f in FAMILIES for texts in [TEMPLATES[f] + NAMES[f]]}
    for batch in tokens.small(batches, 1):
        ids, out = batch.column(0).to_pylist(), []
        lines = [(i, *p) for i, t in enumerate(batch.column(1).to_pylist()) for p in _paragraphs(t or "")]
        odds = scores(*features(pa.array([x[3] for x in lines], pa.string())), len(lines), weights)
        for at in np.flatnonzero(odds.max(1) > least).tolist():
            row, number, end, line = lines[at]
            words, telling = _word_sets([line])[0], _telling(line)
            family = FAMILIES[int(odds[at, :-1].argmax())]
            shares = [(len(t & words) / len(t), told == telling) for t, told in templates[family]]
            share = max((x for x, same in shares if same and x >= overlap), default=None)
            if share is None:
                family, share = "unknown", max(len(t & words) / len(t) for f in FAMILIES for t, _ in templates[f][:len(TEMPLATES[f])])
            if share >= overlap / 2:
                out.append((ids[row], number, family, float(odds[at].max()), share, line, row, end))
        out = _best(out)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, (
            pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()))],
            ["id", "line", "family", "log_odds", "template_share", "text"])


def _best(found: list[tuple]) -> list[tuple]:
    """One notice for each line: a named family goes before an unknown one, then a
    single line that has a name, or else the joined lines."""
    taken, kept = set(), []
    for x in sorted(found, key=lambda x: (x[2] == "unknown", (x[7] - x[1]) * (-1 if x[2] == "unknown" else 1))):
        places = {(x[6], n) for n in range(x[1], x[7] + 1)}
        if taken.isdisjoint(places):
            taken |= places
            kept.append(x)
    return [x[:6] for x in sorted(kept, key=lambda x: (x[6], x[1]))]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 500,
                    sample_lines: int = 5000, overlap: float = 0.6) -> DataFrame:
    """Paragraphs of every document that read like a licence notice.

    Up to ``sample_lines`` paragraphs of ``sample_docs`` documents serve as examples of
    other text (those with the smallest hashes). Returns one row per notice: ``id_col``, line
    (from 0), family, log_odds, template_share and text. The family is "unknown"
    where the text has less than ``overlap`` of the words of every template of the family that the
    classifier names; with less than half of that for all families it is no notice. Repeated rows
    have their notices each. Null and empty texts have no notices; other columns are ignored; an empty table gives an empty result."""
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = docs.where("text is not null").orderBy(F.xxhash64("id", "text")).limit(sample_docs)
    lines = sample.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    plain = [r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(sample_lines).collect()]
    model = docs.sparkSession.sparkContext.broadcast(train(plain))
    return docs.mapInArrow(lambda it: _scan(it, model.value, overlap),
                           "id long, line int, family string, log_odds double, template_share double, text string"
                           ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return license_notices(read_table(spark, sf_dir, "documents"))
