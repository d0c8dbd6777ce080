"""Token alignment, URL filters and spelling variants against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heatgrid.llm import url_filters
from heatgrid.llm.queries import URL_RULES, vocabulary
from heatgrid.llm.spelling_variants import near_words, spelling_variants, text_words
from heatgrid.llm.token_alignment import align_tokens, common_ends, weigh_links
from heatgrid.llm.url_filters import judge_urls

PIECES = "piece_bpe_32k.model"


def texts_of(folder):
    return duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()


def plain_alignment(rows):
    """Groups and links of each text, token by token."""
    a = Tokenizer.from_file(vocabulary())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary(PIECES))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    found = {}
    for doc, text in rows:
        found[doc] = ("", [], 0, 0)
        if not text:
            continue
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        tokens = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]]
        if any(b"".join(side) != b" " + text.encode() for side in tokens):
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in tokens]
        groups, links, start = [], [], [0, 0]
        where = [{end: k for k, end in enumerate(side)} for side in ends]
        for end in sorted(where[0].keys() & where[1].keys()):
            at = [where[0][end], where[1][end]]
            groups.append("|".join(",".join(map(str, ids[s][start[s]:at[s] + 1])) for s in (0, 1)))
            links.append((ids[0][at[0]], ids[1][at[1]]))
            start = [at[0] + 1, at[1] + 1]
        found[doc] = (";".join(groups), links, len(ids[0]), len(ids[1]))
    return found


def test_alignment_equals_a_token_by_token_one(spark, sf0001):
    # The added texts are made up: odd spaces, special strings, and a character that one tokenizer changes.
    odd = ["  a b  c\n d \n", "<|endoftext|> x </s> <unk>", "", None, "a" * 5_000, " " * 3_000 + "x", "\u00e9 \u6f22\u5b57 \U0001f642 \u2581 x", "long text " * 20_000,
           "\u00e9 \u6f22\u5b57 \U0001f642\u200b\x00x", "twice", "twice"]
    rows = texts_of(sf0001)[:120] + [(-k - 1, t) for k, t in enumerate(odd)]
    want = plain_alignment(rows)
    counts = Counter(link for _, links, _, _ in want.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int").repartition(3)
    aligned = align_tokens(frame, vocabulary(), vocabulary(PIECES))
    weights = {r.row: r for r in weigh_links(aligned).collect()}
    found = aligned.collect()
    assert len(found) == len(rows)
    for r in found:
        groups, links, n_a, n_b = want[r.doc_id]
        assert (r.groups, r.n_a, r.n_b, r.n_groups) == (groups, n_a, n_b, len(links)), r.doc_id
        if not links:
            assert r.row not in weights
            continue
        w = weights[r.row]
        assert (w.n_links, w.n_best, w.count_sum) == (len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_common_ends_are_the_intersection():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 50, 4_000):
        for spread in (2, 5, 40):
            end = size * spread
            a, b = (np.unique(np.append(rng.integers(0, end + 1, size), [0, end])) for _ in range(2))
            i, j = common_ends(a, b)
            assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
    assert [x.tolist() for x in common_ends(np.array([0]), np.array([0]))] == [[0], [0]]


def test_alignment_of_no_texts(spark):
    empty = align_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary(), vocabulary(PIECES))
    assert empty.count() == weigh_links(empty).count() == 0


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        at = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:at]), rest[at:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_urls_are_judged_by_their_longest_rule(spark, sf0001):
    urls = duckdb.sql(f"SELECT page_id, url FROM '{sf0001}/pages.parquet'").fetchall()
    # Made-up URLs with odd forms.
    odd = [None, "", "example.net/en/", "http://", "HTTP://Example.NET/en/x", "http://net", "http://net/", "http://notexample.net/en/", "x://a.org?/fr/",
           "x://a.org/fr/#y", "http://a.net:80/", "http://\u00c4.Net/\n/", "http://example.com/de", "http://b.example.com/de/?q", "a://b://c.net/", "http://org./fr/"]
    urls += [(-k - 1, u) for k, u in enumerate(odd)] + [(-1, "http://x.net/"), (None, "http://x.net/")]
    rng = random.Random(3)
    hosts = [".".join(rng.choices("abcd", k=rng.randint(1, 3))) for _ in range(600)]
    many = [(h, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 3))), rng.choice(["block", "allow"])) for h in hosts]
    urls += [(k, f"http://{'.'.join(rng.choices('abcd', k=4))}/{''.join(rng.choices('ab/', k=5))}") for k in range(10**9, 10**9 + 3_000)]
    pages = spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, verdict string").repartition(4)
    for rules, at_once in ((URL_RULES, 1_000), (URL_RULES + many + many[:5], 1_000), (URL_RULES + many, 250)):
        frame = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
        found = judge_urls(pages, frame, rules_at_once=at_once).collect()
        want = Counter((i, *plain_verdict(u, rules)) for i, u in urls)
        assert Counter(tuple(r) for r in found) == want


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_needs_several_levels_and_is_exact(spark, tmp_path):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    keys = keys.select("key", *url_filters.key_hashes(F.col("key")))
    levels = url_filters.build_cascade(keys.where("key % 3 = 0"), keys, 20_000, str(tmp_path / "levels"))
    rows = keys.toPandas()
    answer = url_filters.listed(levels, *(rows[c].to_numpy().view(np.uint64) for c in "ab"))
    assert len(levels) > 3 and (answer == (rows.key.astype(int) % 3 == 0)).all()


def plain_variants(words, min_letters=6, min_uses=5, ratio=5):
    uses = {w: n for w, n in Counter(words).items() if n >= min_uses and len(w) >= min_letters}
    near = {w: set() for w in uses}
    patterns = {}
    for w in uses:
        for k in range(len(w)):
            patterns.setdefault((w[:k], w[k + 1:]), set()).add(w)  # a letter replaced
            if (shorter := w[:k] + w[k + 1:]) in uses:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in patterns.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-uses[x], x), default=None)
        form[w] = best if best and uses[best] >= ratio * uses[w] else None
    found = set()
    for w, n in uses.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n, len(near[w]), uses.get(form[w])))
    return found


def test_spelling_variants_equal_all_pairs(spark, sf0001):
    rng = random.Random(7)
    words = [w for r in text_words(spark.read.parquet(f"{sf0001}/documents.parquet")).collect() for w in [r.word]]
    # Made-up words: chains of misspellings, anagrams, repeated letters and letters of several bytes.
    for base in ("\u00e9l\u00e8vesque", "aaaaaaaa", "strasse\u00df", "listening", "abcdef"):
        for step in range(4):
            words += [base] * 6 ** (4 - step)
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "x", "\u00fc", "ab"[step % 2] + base[at]]) + base[at + 1:]
    words += ["silentingl", "enlistings"] * 9
    frame = spark.createDataFrame([(w, 0) for w in [*words, None]], "word string, n int")
    found = [tuple(r) for r in spelling_variants(frame).collect()]
    want = plain_variants(words)
    assert any(form and root != form for _, form, root, *_ in want)
    assert len(found) == len(want) and set(found) == want


def test_signatures_of_few_stored_words_are_not_broadcast(spark, tmp_path):
    """Made-up words; each has dozens of signatures, which the size of the stored file does not show."""
    spark.createDataFrame([("summer", 9), ("sumer", 5), ("winter", 7)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [sorted((r.a, r.b)) for r in pairs.collect()] == [["sumer", "summer"]]


def test_words_of_texts(spark):
    rows = [(1, "Don't \u00c9t\u00e9 STRASSE x9y"), (1, "Don't"), (2, None), (3, ""), (None, "a")]
    found = [tuple(r) for r in text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found == [(1, "don"), (1, "t"), (1, "\u00c9t\u00e9"), (1, "strasse"), (1, "x"), (1, "y"), (1, "don"), (1, "t"), (None, "a")]
    assert spelling_variants(text_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
