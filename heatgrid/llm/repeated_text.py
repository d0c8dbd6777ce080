"""Remove long byte strings that occur more than once in a corpus.

A string of 200 bytes is found wherever it starts, so neither documents nor
repeats need to line up.  Every window of that length is represented by its
anchor, the 32-byte gram in it with the least hash: equal windows have equal
anchors.  Windows in a row with one anchor form a run, about one for 85 bytes.
Runs whose anchor occurs once hold nothing repeated; runs with equal text are
repeated as a whole.  The rest, the edges of repeated passages, are cut into
blocks of 16 windows at fixed distances from the anchor and compared alike, by
the bytes that all windows of a block share; what is still mixed is compared
window by window.  All comparisons are shuffled by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.llm.staging import matching, staged
from heatgrid.llm.text_kernels import RangeHash, byte_slices, mixed
from heatgrid.session import run_folder, ship_package

GRAM = 32
BLOCK = 16
SLICE_BYTES = 1 << 20  # of texts whose windows are in memory at once
RUN = "node long, anchor long, run long, start long, n long, place long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: node, anchor, hash of the run's text, first window, windows, the anchor's place."""
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column(1), SLICE_BYTES):
            if len(data) < length:
                continue
            text = RangeHash(data)
            grams = text.grams(GRAM)
            bits = np.uint64(len(data).bit_length())
            # Ties go to the leftmost gram, wherever the window lies.
            places = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
            anchor = (sliding_least(places, length - GRAM + 1) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
            edge = np.zeros(len(anchor) + 1, np.int64)
            fits = np.diff(offsets) >= length
            np.add.at(edge, offsets[:-1][fits], 1)
            np.add.at(edge, offsets[1:][fits] - length + 1, -1)
            inside = np.cumsum(edge)[:-1] > 0
            fresh = np.zeros(len(anchor), bool)
            fresh[offsets[:-1][fits]] = True
            fresh[1:] |= (anchor[1:] != anchor[:-1])
            begin = np.flatnonzero(fresh & inside)
            if not len(begin):
                continue
            of = np.searchsorted(offsets, begin, "right") - 1
            end = np.minimum(np.append(begin[1:], len(data)), offsets[of + 1] - length + 1)
            place = anchor[begin]
            run = mixed(text(begin, end - 1 + length) + (place - begin).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of + row)), pa.array(grams[place].view(np.int64)), pa.array(run.view(np.int64)),
                 pa.array(begin - offsets[of]), pa.array(end - begin), pa.array(place - offsets[of])],
                names=["node", "anchor", "run", "start", "n", "place"])


def _listed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Node and bytes of each text, with the start, number of windows and anchor's place of the runs listed beside it."""
    for batch in batches:
        for node, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            yield node, np.frombuffer(text.as_py().encode(), np.uint8), [runs.values.field(k).to_numpy() for k in range(3)]


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The listed runs as blocks, in the form of runs: the bytes that a block's windows share stand for its anchor."""
    for node, data, (start, n, place) in _listed_runs(batches):
        nearest, farthest = (place - start - n + 1) // BLOCK, (place - start) // BLOCK
        of = np.repeat(np.arange(len(start)), farthest - nearest + 1)
        number = np.arange(len(of)) - np.searchsorted(of, of) + nearest[of]
        last = place[of] - number * BLOCK
        low, high = np.maximum(start[of], last - BLOCK + 1), np.minimum(start[of] + n[of] - 1, last)
        text, salt = RangeHash(data), number.astype(np.uint64)
        shared = mixed(text(last, last - BLOCK + 1 + length) + salt)
        whole = mixed(text(low, high + length) + (last - low).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(of), node)), *(pa.array(h.view(np.int64)) for h in (shared, whole)), pa.array(low), pa.array(high - low + 1), pa.array(last)],
            names=["node", "anchor", "run", "start", "n", "place"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash of each single window of the listed runs."""
    for node, data, (first, n, _) in _listed_runs(batches):
        start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), node)), pa.array(start),
                                          pa.array(RangeHash(data)(start, start + length).view(np.int64))],
                                         names=["node", "start", "hash"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and touching spans listed for each text."""
    stride = 1 << 40  # more than any text's length, so that spans of different texts never touch
    for batch in batches:
        spans, row = batch.column(1).flatten(), pc.list_parent_indices(batch.column(1)).to_numpy() * stride
        start, end = (spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) + row for k in (0, 1))
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[:len(start)])
        last = np.append(first[1:], len(start))[:len(first)] - 1
        sides = [pa.array(side % stride, pa.int32()) for side in (start[first], reach[last])]
        ends = np.searchsorted(start[first] // stride, np.arange(len(batch) + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, names=["start", "end"]))],
            names=["node", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans beside a text out of its bytes."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, own in zip(batch.column(1), batch.column(2), strict=True):
            data, at, pieces = memoryview((text.as_py() or "").encode()), 0, []
            own = own.as_py() or []
            for span in own:
                pieces.append(data[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*pieces, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each text's bytes without those covered by a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in the same text or
    another; strings never cross texts, and all are judged on the input.  The
    result has the remaining bytes (``kept``, which may cut a character), their
    SHA-256, and the number and spans of removed bytes.  Null texts count as
    empty; repeated rows are repeats of each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "repeated-text")
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("node"), F.col(text_column).alias("text"))
    long = rows.where(F.octet_length("text") >= length).select("node", "text")

    def compared(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Runs that are repeated as a whole, and the texts with their runs that may be in part."""
        runs = staged(runs, f"{folder}/{name}")
        texts = staged(runs.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("node", "start", "n", "place")).alias("one")),
                       f"{folder}/{name}-texts")
        whole = runs.join(texts.where("copies > 1").select("anchor", "run"), ["anchor", "run"], "left_semi")
        # One run of each text is enough to compare with runs that have no copy.
        edges = texts.groupBy("anchor").agg(F.count("*").alias("texts"), F.min("copies").alias("least")).where("texts > 1 and least = 1")
        mixed_runs = staged(texts.join(edges, "anchor", "left_semi").select("one.*").groupBy("node")
                            .agg(F.collect_list(F.struct("start", "n", "place")).alias("runs")), f"{folder}/{name}-mixed")
        one_text = matching(long, mixed_runs, "node").groupBy("node").agg(F.first("text").alias("text"))
        return whole, one_text.join(mixed_runs, "node")

    runs = long.mapInArrow(partial(_runs, length=length), RUN)
    # Counted before rows are shuffled, so a passage in a third of all texts doesn't fill one task.
    anchors = staged(runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1"), f"{folder}/anchors")
    whole, rest = compared(matching(runs, anchors, "anchor"), "runs")
    blocks, rest = compared(rest.mapInArrow(partial(_blocks, length=length), RUN), "blocks")
    whole = whole.union(blocks)
    windows = rest.mapInArrow(partial(_windows, length=length), "node long, start long, hash long")
    single = windows.withColumn("uses", F.count("*").over(Window.partitionBy("hash"))).where("uses > 1")

    spans = (whole.select("node", F.col("start").cast("int").alias("start"), (F.col("start") + F.col("n") - 1 + length).cast("int").alias("end"))
             .union(single.select("node", F.col("start").cast("int"), (F.col("start") + length).cast("int")))
             .groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    spans = staged(spans.mapInArrow(_merged, "node long, spans array<struct<start:int,end:int>>"), f"{folder}/spans")
    kind = dict(spans.dtypes)["spans"]
    touched = matching(rows, spans, "node").join(spans, "node").select("id", "text", "spans")
    others = (matching(rows, spans, "node", "left_anti")
              .select("id", "text", F.lit(None).cast(kind).alias("spans")))
    return (touched.union(others)
            .mapInArrow(_cut, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("id", id_column))
