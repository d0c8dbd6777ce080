"""Repeated strings against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from heatgrid.llm.repeated_text import remove_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    uses = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if uses[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    passage, other = noise(500), noise(230)
    texts = [noise(300) + passage + noise(90), passage[100:420] + noise(400), noise(250) + other + noise(10) + other,
             noise(1000), noise(700), None, "", "short", "x" * 450, "ab" * 300, passage + other, passage + other,
             passage[:199] + noise(50), noise(40) + passage[200:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(rows).collect()}
    assert [found[k] for k in range(len(texts))] == brute_force(texts, 200)
