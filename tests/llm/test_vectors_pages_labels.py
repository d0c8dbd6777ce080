"""Nearest vectors, web archives, toxicity scores and licences."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from heatgrid.llm import licenses, queries
from heatgrid.llm.licenses import scan_licences
from heatgrid.llm.nearest_vectors import _search, nearest_vectors
from heatgrid.llm.toxicity import fit_toxicity, score_toxicity
from heatgrid.llm.web_archives import read_archives, write_archives
from heatgrid.session import run_folder


def test_nearest_vectors_find_nine_of_ten(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 32))
    vectors[500:900] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(9_000, None), (9_001, [0.0] * 32), (9_002, [float("nan")] * 32), (9_003, [1.0, None] * 16), (9_004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3_000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(3_000), -score.round(9)))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and q not in [r[1] for r in own]
        assert np.allclose([r[2] for r in own], score[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 60
    own = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0]
    assert own == [500, 501, 502, 503, 504]
    assert not nearest_vectors(table.limit(0), table).collect()
    alone = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()  # most lists have no query
    assert [r.vec_id for r in alone] == own


def test_lists_read_later_give_only_vectors_that_can_be_among_the_best():
    filed = pd.DataFrame({"ids": [np.array([k]) for k in range(50)], "vector": [np.array([1.0, k]) for k in range(50)]})
    asked = pd.DataFrame({"id": [90, 91], "vector": [np.array([1.0, 0.0])] * 2, "least": [0.7, -2.0]})
    found = _search(asked, filed, 5)
    assert [[int(i[0]) for i in rows["ids"]] for _, rows in found.groupby("query_id")] == [[0, 1], [0, 1, 2, 3, 4, 5]]


def test_archives_give_back_every_page(spark):
    long = "".join(f"<p>{k} ü</p>\r\n\r\nWARC/1.1\r\n" for k in range(9_000))
    pages = [(5, "http://a.example/x y\n", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b.example", None), (10, "u", ""),
             (11, "v", long), (12, "w", long), (13, "x", "0\r\n\r\n")]
    folder = run_folder(spark, "test-warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in read_archives(spark, folder).collect()}
    first = {5: 3, 10: 9, 12: 11}
    assert len(found) == len(pages)
    for page, url, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert (row.url, row.payload_bytes, row.refers_to) == (url, len(payload), first.get(page))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("revisit" if page in first else "response")
        assert row.payload == (None if page in first else payload)


def test_held_out_toxicity(spark):
    # Made-up texts: toxic ones hold an insult or a word that begins like an invented slur.
    rng = np.random.default_rng(2)
    rows = []
    for k in range(1_500):
        words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(40)]
        if k % 5 == 0:
            words[7] = "idiot" if k % 2 else "zorgl" + words[7]
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.where("doc_id < 1000").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    right = sum((scores[k] >= 0.5) == bool(t) for k, _, t in rows if k >= 1_000)
    assert right >= 0.97 * 500
    odd = score_toxicity(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)
    assert fit_toxicity(table, table.limit(0)).bias < 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code\nno notice"),
             (3, "a/b/COPYING.txt", "text\nApache License, Version 2.0, January 2004"), (4, "a/y.py", None),
             (5, "z/w.py", "# Licensed under the Apache License, Version 2.0."), (6, "z/v.py", ""), (7, None, "plain"),
             (8, "a/b/own.py", "ISC License"), (8, "a/b/own.py", "ISC License"), (9, "a/b.py", "our driving licence office is closed")]
    found = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert len(found) == len(files)
    assert {r.doc_id: (r.licence, r.origin) for r in found} == {
        1: ("MIT", "notice"), 2: ("Apache-2.0", "directory"), 3: ("Apache-2.0", "notice"), 4: ("MIT", "directory"),
        5: ("Apache-2.0", "notice"), 6: (None, None), 7: (None, None), 8: ("ISC", "notice"), 9: ("MIT", "directory")}


def test_licences_are_found_in_headers_and_whole_texts(spark):
    texts = Path(licenses.__file__).with_name("licence_texts")
    wrapped = ("# Tool is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public\n"
               "# License as published by the Free Software Foundation, either\n# version 3 of the License, or (at your option) any\n"
               "# later version.\nimport os\n")
    own = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0", wrapped: "GPL-3.0-or-later",
           "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": "MIT OR Apache-2.0",
           "Licensed under the terms of our own contract.": "unknown", "no notice": "GPL-3.0-only"}
    own |= {"Copyright (c) 2020 A. Author\n\n" + p.read_text().replace(" the ", "\n * the "): p.stem for p in texts.glob("*.txt")}
    files = [(k, f"a/b/{k}.c", text) for k, text in enumerate(own)] + [(-1, "a/LICENSE", (texts / "GPL-3.0-only.txt").read_text())]
    files += [(-2, "a/c/LICENSE", "Ask us first."), (-3, "a/c/x.c", "plain")]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == dict(enumerate(own.values())) | {-1: "GPL-3.0-only", -2: "unknown", -3: "unknown"}


@pytest.mark.parametrize("query", ["document_token_counts", "packed_documents", "near_duplicate_documents", "repeated_lines",
                                   "nearest_embeddings", "archived_pages", "toxic_documents", "contaminated_documents",
                                   "documents_without_repeats"])
def test_empty_tables(spark, sf0001, query, monkeypatch):
    whole = queries.table
    monkeypatch.setattr(queries, "table", lambda *a: whole(*a).limit(0))
    assert getattr(queries, query)(spark, sf0001).count() == 0
