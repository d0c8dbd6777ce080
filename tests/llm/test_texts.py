"""Token counts, packing, near duplicates, repeated lines and contamination against plain versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from heatgrid.llm import near_duplicates
from heatgrid.llm.contamination import benchmark_occurrences
from heatgrid.llm.line_repeats import line_classes, without_repeated_lines
from heatgrid.llm.near_duplicates import near_duplicate_classes
from heatgrid.llm.packing import pack_documents
from heatgrid.llm.queries import vocabulary
from heatgrid.llm.token_counts import count_tokens

ODD = ["  a b  c\n d \n", "<|endoftext|> x <|endoftext|>y", "\x1c x \x1f y\x85 z", "", None, " ", "a" * 30_000,
       " " * 3_000 + "x", "it's 'll  don't \t tab", "ab  c " * 20_000, "é ñ ß 漢字 🙂"]


def texts_of(folder):
    return duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()


def encoded(text):
    return Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_token_counts_are_those_of_the_library(spark, sf0001):
    rows = texts_of(sf0001)[:100] + [(-k - 1, t) for k, t in enumerate(ODD)]
    library = Tokenizer.from_file(vocabulary())
    want = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in rows}
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary()).collect()
    assert {r.doc_id: r.n_tokens for r in found} == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_packing_covers_every_id_once(spark, sf0001):
    rows = texts_of(sf0001) + [(-1, None), (-2, ""), (-3, "twice"), (-4, "long " * 3_000)]
    library = Tokenizer.from_file(vocabulary())
    ids = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for k, t in rows}
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary()).collect()
    sequences, covered = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id].append((p.start, p.length))
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
    for parts, total in [(v, None) for v in sequences.values()] + [(covered[k], len(v)) for k, v in ids.items()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at <= 1024 if total is None else at == total
    assert sum(map(len, ids.values())) > 0.97 * 1024 * len(sequences)


def shingled(text):
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def classes_by_brute_force(items, alike):
    """Least id of each connected class over all pairs."""
    leader = {k: k for k in items}

    def find(k):
        while leader[k] != k:
            k = leader[k]
        return k

    keys = list(items)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if find(a) != find(b) and alike(items[a], items[b]):
                low, high = sorted((find(a), find(b)))
                leader[high] = low
    return {k: find(k) for k in items}


def test_near_duplicates_match_all_pairs(spark, sf0001):
    rng = random.Random(5)
    rows = dict(texts_of(sf0001))
    base = rows[min(k for k, t in rows.items() if t and len(t) > 2_000)].split(" ")
    for k in range(30):  # made-up copies with ever more changed words
        copy = list(base)
        for _ in range(k // 3):
            copy[rng.randrange(len(copy))] = f"changed{k}"
        rows[10_000 + k] = " ".join(copy)
    rows |= {20_000: None, 20_001: "", 20_002: "***", 20_003: "two words", 20_004: "Two  words!"}
    sets = {k: shingled(t) for k, t in rows.items()}
    want = classes_by_brute_force(sets, lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b))
    table = spark.createDataFrame([(k, t, "x") for k, t in rows.items()], "doc_id long, text string, node string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()} == want


def test_links_are_counted_over_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"word{k}" for k in range(200)]
    rows = {0: " ".join(base), 900: " ".join(base), 901: None, 902: "alone here", 903: " ".join(base[::-1]), 904: " ".join([*base[::-1], "end"])}
    for k in range(1, 90):  # made-up copies, alike to some others only
        copy = list(base)
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = f"changed{k}"
        rows[k] = " ".join([*copy, f"copy{k}"])
    sets = {k: shingled(t) for k, t in rows.items()}
    different = {t: sets[k] for k, t in rows.items() if t}
    want = {k: sum(len(sets[k] & o) >= 0.8 * len(sets[k] | o) for t, o in different.items() if t != rows[k]) if rows[k] else 0
            for k in rows}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for block in (256, 20):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        assert {r.doc_id: r.n_links for r in near_duplicate_classes(table).collect()} == want


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    one, two, three = ("".join(f"{name}{k} " for k in range(50)) for name in ("one", "two", "three"))
    rows = [(None, one), (None, two), (5, two + "end"), (7, three), (7, three), (7, "same id, other text"), (None, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[2:4], *rows[5:]]))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_line_classes_match_all_pairs(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(22, 45))).strip() for _ in range(40)]
    for line in lines[:25]:
        for _ in range(3):
            copy = list(line)
            for _ in range(rng.randrange(1, 4)):
                k = rng.randrange(len(copy))
                copy[k:k + 1] = rng.choice([[], ["x"], [copy[k], "y"]])
            lines.append("".join(copy).strip())
    lines += ["short", "shore", "short", lines[0]]
    rows = [(k, "\n".join(lines[k::10]) + "\n") for k in range(10)] + [(90, None), (91, ""), (92, "\n\n")]
    placed = {(k, n): line for k, text in rows if text for n, line in enumerate(text.split("\n")) if line}
    want = classes_by_brute_force(placed, lambda a, b: a == b or (min(len(a), len(b)) >= 20 and edits(a, b) <= 2))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_classes(table).where("class_id is not null").collect()
    assert {(r.doc_id, r.line_no) for r in found if r.is_first} == {k for k, first in want.items() if k == first}
    by_class = defaultdict(set)
    for r in found:
        by_class[r.class_id].add(want[r.doc_id, r.line_no])
    assert all(len(v) == 1 for v in by_class.values()) and len(by_class) == len(set(want.values()))
    kept = {r.doc_id: r.text for r in without_repeated_lines(table).collect()}
    for k, text in rows:
        assert kept[k] == (None if text is None else "\n".join(
            line for n, line in enumerate(text.split("\n")) if not line or want[k, n] == (k, n)))


def test_contamination_finds_edited_passages_only(spark, sf0001):
    rng = random.Random(9)
    items = duckdb.sql(f"SELECT item_id, text FROM '{sf0001}/benchmark.parquet'").fetchall()
    clean = [t for _, t in texts_of(sf0001) if t and not any(i in t for _, i in items)][:60]
    rows, want = [], set()
    for k, text in enumerate(clean):
        item, passage = items[k % len(items)]
        if k % 2:
            copy = list(passage.upper() if k % 4 == 1 else passage)
            for _ in range(int(len(passage) * 0.05)):
                copy[rng.randrange(len(copy))] = "#"
            at = rng.randrange(len(text))
            text = text[:at] + "".join(copy) + text[at:]
            want.add((k, item))
        rows.append((k, text))
    rows += [(1_000, None), (1_001, ""), (1_002, items[0][1][:40])]
    found = benchmark_occurrences(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame([*items, (-1, None), (-2, "tiny")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
