"""Benchmark passages inside documents, found despite small edits.

An occurrence of an item with few edits still shares many of its q-grams, all
near one diagonal of the item-by-document matrix (the q-gram lemma).  Shared
q-grams are counted in overlapping diagonal bands; bands with too few for the
edit budget are dropped, and the rest is verified by a banded alignment.  The
items are a query set that runs against all documents in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.text_kernels import byte_slices, mixed
from heatgrid.session import ship_package

Q = 10  # bytes of a q-gram
EDIT_RATE = 0.08  # edits allowed for each byte of an item
BLOCK_BYTES = 4 << 20  # benchmark text that is sent to the workers at once
_TABLE = np.uint64((1 << 22) - 1)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each start."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return mixed(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8:])

HITS_AT_ONCE = 1 << 20  # pairs of places in a text and an item that are in memory at once


class Items:
    """The q-gram index of one block of benchmark items (lower-case bytes)."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids, self.texts = ids, texts
        length = np.array([len(t) for t in texts])
        self.edits = np.minimum((length * EDIT_RATE).astype(int), (length - Q) // Q)
        self.least = length - Q + 1 - Q * self.edits
        grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(int(_TABLE) + 1, bool)
        self.known[self.grams & _TABLE] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (row, item, start of band) of bands that may hold an occurrence."""
        grams = _grams(data)
        at = np.flatnonzero(self.known[grams & _TABLE])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[slot] == grams[at]
        at, slot = at[hit], slot[hit]
        # All places of an occurrence lie within ``reach``, so each is whole in one of the overlapping windows.
        reach = 2 * (max(map(len, self.texts)) + 2 * int(self.edits.max()) + 1)
        sums, low, found = np.cumsum(self.count[slot]), 0, []
        while low < len(at):
            high = max(np.searchsorted(sums, sums[low] + HITS_AT_ONCE), np.searchsorted(at, at[low] + 2 * reach))
            found.append(self._bands(at[low:high], slot[low:high], offsets))
            low = len(at) if high >= len(at) else max(low + 1, int(np.searchsorted(at, at[high] - reach)))
        return np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)

    def _bands(self, at: np.ndarray, slot: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs of neighbouring bands that share enough grams with an item; a place of the item counts once in each."""
        n = self.count[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, item = np.repeat(at, n), self.item[entry]
        row = np.searchsorted(offsets, at, "right") - 1
        longest = max(map(len, self.texts))
        cell = (at - self.place[entry] + longest) // (2 * self.edits[item] + 1)
        # Each hit counts in its band joined with the next one and with the one before.
        key = ((row * len(self.texts) + item) << 32) + cell + 1
        key, entry = np.concatenate([key, key - 1]), np.concatenate([entry, entry])
        order = np.lexsort((entry, key))
        key, entry = key[order], entry[order]
        key = key[np.append(True, (key[1:] != key[:-1]) | (entry[1:] != entry[:-1]))[:len(key)]]
        key, shared = np.unique(key, return_counts=True)
        pair, cell = key >> 32, (key & 0xFFFFFFFF) - 1
        item = pair % len(self.texts)
        keep = shared >= self.least[item]
        return np.stack([pair // len(self.texts), item, cell * (2 * self.edits[item] + 1) - longest], 1)[keep]


def banded_edits(item: bytes, text: bytes, width: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of ``text``, and where that part ends.

    The part starts within the first ``width`` bytes, and only alignments near
    the diagonals from there are looked at.
    """
    found = text.find(item)
    if found >= 0:
        return 0, found + len(item)
    slack = width // 2 + 1
    steps = np.arange(width + 2 * slack)
    padded = np.zeros(len(item) + len(steps) + slack, np.int64) - 1
    data = np.frombuffer(text, np.uint8)[:len(padded) - slack]
    padded[slack:slack + len(data)] = data
    costs = np.zeros(len(steps), np.int64)
    for k, byte in enumerate(item):
        costs = np.minimum(costs + (padded[k:k + len(steps)] != byte), np.append(costs[1:], len(item)) + 1)
        costs = np.minimum.accumulate(costs - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), min(max(best + len(item) - slack, 0), len(text))


def _occurrences(batches: Iterator[pa.RecordBatch], items) -> Iterator[pa.RecordBatch]:
    items = items.value
    for batch in batches:
        rows, found, ends, edits = [], [], [], []
        for row, data, offsets in byte_slices(batch.column(1)):
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for k, item, start in items.regions(data, offsets).tolist():
                width, text = 4 * int(items.edits[item]) + 2, items.texts[item]
                begin = max(start - int(items.edits[item]), int(offsets[k]))
                region = data[begin:min(start + width + len(text) + int(items.edits[item]), int(offsets[k + 1]))].tobytes()
                cost, end = banded_edits(text, region, width + int(items.edits[item]))
                if cost <= items.edits[item]:
                    best[k, item] = min(best.get((k, item), (cost + 1, 0)), (cost, begin + end - int(offsets[k])))
            for (k, item), (cost, end) in best.items():
                rows.append(row + k)
                found.append(items.ids[item])
                ends.append(end)
                edits.append(cost)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()),
                                          pa.array(ends, pa.int64()), pa.array(edits, pa.int64())],
                                         names=["id", "item_id", "end_byte", "edits"])


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        raw = pc.utf8_lower(pa.scalar(text)).as_py().encode()
        if len(raw) >= Q:
            ids.append(item)
            texts.append(raw)
            size += len(raw)
        if size >= BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def benchmark_occurrences(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits.

    Case doesn't count; up to 8 edits are allowed for 100 bytes of an item.
    One row for each document row and item: the occurrence with fewest edits,
    and the byte of the lower-case text where it ends.  Null and empty texts
    hold nothing; items that are null or under 10 bytes are left out; repeated
    items and repeated documents give repeated rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, item_id long, end_byte long, edits long"
    lower = rows.withColumn("text", F.lower("text"))
    found = [lower.mapInArrow(partial(_occurrences, items=spark.sparkContext.broadcast(block)), schema)
             for block in _blocks(benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text"))]
    return reduce(DataFrame.union, found, spark.createDataFrame([], schema)).withColumnRenamed("id", id_column)
