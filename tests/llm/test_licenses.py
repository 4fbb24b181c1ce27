import random
from collections import Counter

import pyarrow as pa

from pricewright.llm import licenses
from rows import SCHEMA, made_up_docs


def test_held_out_notices_are_found(spark):
    """Notices with other words around them than in training, among invented prose."""
    rng, docs, true = random.Random(8), made_up_docs(300), {}
    for i in range(140):
        family = licenses.FAMILIES[i % len(licenses.FAMILIES)]
        notice = rng.choice(licenses.TEMPLATES[family])
        true[1000 + i] = family
        docs.append((1000 + i, f"some words\n{notice} zq{i} files\nmore words", None, None, None, None, None))
    found = licenses.license_notices(spark.createDataFrame(docs, SCHEMA)).collect()
    right = Counter(r.line == 1 and true.get(r.doc_id) == r.family for r in found)
    assert right[True] >= 0.95 * len(true) and right[False] <= 0.03 * len(true)
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_licences_and_wrapped_lines(spark):
    texts = {"lgpl": "This work is licensed under the GNU Lesser General Public License, version 3.",
             "cc-by-sa": "Licensed under CC BY-SA 4.0.",
             "unknown": "This work is licensed under the GNU Free Documentation License, version 3.",
             "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
                    "that the following conditions\nare met:"}
    docs = made_up_docs(300) + [(1000 + i, f"some words\n{t}\n\nmore", *[None] * 5) for i, t in enumerate(texts.values())]
    found = licenses.license_notices(spark.createDataFrame(docs, SCHEMA)).where("doc_id >= 1000").collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1000 + i, 1, f) for i, f in enumerate(texts)]


HEADERS = {"SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "Apache License": "apache", "The MIT License (MIT)": "mit",
           "GNU GENERAL PUBLIC LICENSE": "gpl", "distributed under the GPL v2": "gpl", "// SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
           "Copyright 2020 A. Author. Licensed under the Mozilla Public License 2.0.": "mpl", "# License: BSD-3-Clause": "bsd"}


def named(docs, weights=None):
    """Family of each text by the scan itself, among German and other prose."""
    plain = [d[1] for d in made_up_docs(300) if d[1]] + ["Er kommt mit dem Hund und mit der Katze."] * 20
    trained, least = licenses.train([line for text in plain for line in text.split("\n")])
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(len(docs)), pa.int64()), "text": pa.array(docs, pa.string())})
    found = licenses._scan([batch], (weights(trained) if weights else trained, least), 0.6)
    return {docs[r["id"]]: r["family"] for b in found for r in b.to_pylist()}


def test_headers_are_named():
    other = ["Wir gehen mit den Kindern ins Kino.", "The apache helicopter landed.", "Gruss mit Kuss", "", "general public"]
    assert named([*HEADERS, *other]) == HEADERS


def test_the_classifier_names_the_family():
    a, b = (licenses.FAMILIES.index(f) for f in ("mit", "apache"))

    def swapped(weights):
        weights = weights.copy()
        weights[[a, b]] = weights[[b, a]]
        return weights

    got = named(list(HEADERS), swapped)
    assert all((got.get(t) == f) == (f not in ("mit", "apache")) for t, f in HEADERS.items())
