"""Pack documents into training sequences next to lexically close documents.

Texts are encoded once and their ids staged.  The ids are also the terms of a
BM25 index, so the term statistics of the whole corpus fit in one array of the
vocabulary's size.  Documents are dealt in order of a sketch of their ids, so
that texts with common passages are neighbours, and each run of a few million
ids is one shard of the index: a document opens a window, the unused documents
that its rarest terms retrieve fill it, and what does not fit opens the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.llm.text_kernels import mixed
from heatgrid.llm.token_counts import encoded, encoder
from heatgrid.session import run_folder, ship_package

SHARD_IDS = 2_000_000
QUERY_TERMS = 16  # a seed's highest weighted terms are its query
NEIGHBOURS = 12  # retrieved at a time; a window that is still open asks again
K1, B = 1.2, 0.75  # the usual BM25 constants


def _id_type(path: str) -> str:
    return "<u2" if encoder(path).size <= 1 << 16 else "<u4"


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    kind = _id_type(path)
    for batch in batches:
        raw, sketch = [], []
        for ids in encoded(batch.column(1), path):
            ids = np.append(ids, np.uint32(end_id))
            wide = ids.astype(np.uint64)
            runs = wide[:-2] * np.uint64(1 << 34) + wide[1:-1] * np.uint64(1 << 17) + wide[2:] if len(ids) > 2 else wide
            sketch.append(int(mixed(runs).min() >> np.uint64(1)))
            raw.append(ids.astype(kind).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketch, pa.int64()), pa.array(raw, pa.binary())],
                                         names=["id", "sketch", "ids"])


def _term_counts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Documents of this task by term; term -1 counts documents, -2 ids."""
    kind, size = _id_type(path), encoder(path).size
    seen, total, length = np.zeros(size, np.int64), 0, 0
    for batch in batches:
        for raw in batch.column(0):
            ids = np.frombuffer(raw.as_py(), kind)
            seen[np.unique(ids)] += 1
            total, length = total + 1, length + len(ids)
    terms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [-1, -2])), pa.array(np.append(seen[terms], [total, length]))],
                                     names=["term", "n"])


class Shard:
    """A BM25 index of some documents that hands out each of them once."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        terms, docs, weights, self._queries = [], [], [], []
        for k, ids in enumerate(texts):
            own, count = np.unique(ids, return_counts=True)
            weight = idf[own] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(ids) / mean_length))
            self._queries.append(own[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])
            terms.append(own)
            docs.append(np.full(len(own), k))
            weights.append(weight)
        terms = np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        self._docs, self._weights = np.concatenate(docs)[order], np.concatenate(weights)[order]
        self._start = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(texts), bool)
        self._next = 0

    def neighbours(self, seed: int) -> list[int]:
        """Unused documents that share terms with the seed, best first."""
        spans = [slice(self._start[t], self._start[t + 1]) for t in self._queries[seed]]
        score = np.bincount(np.concatenate([self._docs[s] for s in spans]),
                            np.concatenate([self._weights[s] for s in spans]), len(self.unused)) * self.unused
        best = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if len(score) > NEIGHBOURS else np.arange(len(score))
        return [int(k) for k in best[np.lexsort((best, -score[best]))] if score[k] > 0]

    def following(self) -> int | None:
        """The first unused document in order."""
        while self._next < len(self.unused) and not self.unused[self._next]:
            self._next += 1
        return self._next if self._next < len(self.unused) else None


def fill_windows(texts: list[np.ndarray], idf: np.ndarray, mean_length: float,
                 window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all texts once."""
    shard = Shard(texts, idf, mean_length)
    sequence, offset, seed, queue = 0, 0, None, []
    while True:
        if offset and seed is not None:
            queue = [k for k in queue if shard.unused[k]] or shard.neighbours(seed)
        doc = queue.pop(0) if offset and queue else shard.following()
        if doc is None:
            return
        shard.unused[doc] = False
        if not offset:
            seed, queue = doc, []
        start = 0
        while start < len(texts[doc]):
            length = min(window - offset, len(texts[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, seed, queue = sequence + 1, 0, doc, []


def _pack(batches: Iterator[pa.RecordBatch], path: str, statistics, window: int) -> Iterator[pa.RecordBatch]:
    kind, (idf, mean_length) = _id_type(path), statistics.value
    first = TaskContext.get().partitionId() << 33
    keys, texts, held = [], [], 0

    def packed() -> pa.RecordBatch:
        nonlocal first
        pieces = list(fill_windows(texts, idf, mean_length, window))
        doc, start, length, sequence, offset = np.array(pieces, np.int64).T
        crc = [zlib.crc32(texts[d][s:s + n].astype("<u4").tobytes()) for d, s, n, _, _ in pieces]
        out = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(keys).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
             pa.array(np.array([len(t) for t in texts], np.int64)[doc]), pa.array(first + sequence), pa.array(offset)],
            names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        first += int(sequence[-1]) + 1
        return out

    for batch in batches:
        for k, raw in enumerate(batch.column(1)):
            keys.append(batch.column(0).slice(k, 1))
            texts.append(np.frombuffer(raw.as_py(), kind))
            held += len(texts[-1])
            if held >= SHARD_IDS:
                yield packed()
                keys, texts, held = [], [], 0
    if texts:
        yield packed()


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of ``window`` ids.

    A document is its text's ids and ``end_id``.  Every id lies in exactly one
    piece; sequences are full but for the last of each shard.  Null and empty
    texts are one ``end_id``; repeated rows are packed as often as they occur;
    an empty table gives no pieces.  ``ids_crc32`` is the checksum of a piece's
    ids as little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = dict(rows.dtypes)["id"]
    folder = run_folder(spark, "packing")
    texts = staged(rows.mapInArrow(partial(_encode, path=tokenizer, end_id=end_id), f"id {key}, sketch long, ids binary"), folder)
    # At most one row for each id of the vocabulary comes back.
    counts = dict(map(tuple, texts.select("ids").mapInArrow(partial(_term_counts, path=tokenizer), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect()))
    n, length = counts.pop(-1, 0), counts.pop(-2, 0)
    seen = np.zeros(encoder(tokenizer).size)
    seen[list(counts)] = list(counts.values())
    idf = np.log1p((n - seen + 0.5) / (seen + 0.5))
    statistics = spark.sparkContext.broadcast((idf, length / max(n, 1)))
    dealt = texts.repartitionByRange("sketch", "id").sortWithinPartitions("sketch", "id").select("id", "ids")
    return dealt.mapInArrow(
        partial(_pack, path=tokenizer, statistics=statistics, window=window),
        f"id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)
