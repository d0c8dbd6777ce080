"""Align the tokens that two tokenizers give for the same texts.

Both token sequences cover the same bytes, so they can be cut wherever a token
of each ends at one byte.  The cuts of all texts of a batch are found by divide
and conquer: near the middle of an interval a common end is located by bisecting
each side for the other's ends, and both halves are cut in turn; an interval
without a common end inside is a group.  Tokens that end together are linked,
and links are weighed by how often the corpus holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.llm.staging import BROADCAST_KEYS, staged
from heatgrid.llm.text_kernels import byte_slices
from heatgrid.llm.token_counts import Encoder, byte_of_character
from heatgrid.session import run_folder, ship_package

SLICE_BYTES = 1 << 20  # of texts that are aligned at once


class Vocabulary:
    """The bytes of each id's token, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """All bytes of a sequence of ids."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self._starts[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class ByteLevel(Encoder):
    """A byte-level BPE file; strings of special tokens in texts are ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        self._special = ()
        byte_of = byte_of_character()
        tokens = [b""] * self.size
        for token, i in self._tokenizer.get_vocab(with_added_tokens=True).items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.vocabulary = Vocabulary(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.ids(" " + text) for text in texts]


class Pieces:
    """A sentencepiece model, which puts a space before a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        self.vocabulary = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self._model.id_to_piece, ids), strict=True)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteLevel | Pieces:
    """One tokenizer per file and worker process: sentencepiece for .model files, else byte-level BPE."""
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


def _common_end(a: np.ndarray, b: np.ndarray, i: np.ndarray, up: bool) -> tuple[np.ndarray, np.ndarray]:
    """The nearest common end from each ``a[i]`` on, upwards or downwards: its places in a and b."""
    side, back = ("left", 0) if up else ("right", 1)
    i, j = i.copy(), np.searchsorted(b, a[i], side) - back
    apart = np.flatnonzero(b[j] != a[i])
    while len(apart):
        i[apart] = np.searchsorted(a, b[j[apart]], side) - back
        j[apart] = np.searchsorted(b, a[i[apart]], side) - back
        apart = apart[b[j[apart]] != a[i[apart]]]
    return i, j


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all values that both ascending arrays hold; their first and last values must agree.

    All intervals of one depth are halved together.
    """
    low, high = np.array([[0], [0]]), np.array([[len(a) - 1], [len(b) - 1]])
    found = [low, high] if len(a) > 1 else [low]
    while True:
        inside = (high - low > 1).all(0)  # an interval of one token on either side is a group
        low, high = low[:, inside], high[:, inside]
        if not low.size:
            break
        middle = (low[0] + high[0]) // 2
        cut = np.stack(_common_end(a, b, middle, up=True))
        none = np.flatnonzero(cut[0] == high[0])
        cut[:, none] = np.stack(_common_end(a, b, middle[none], up=False))
        cuts = cut[0] > low[0]
        low, high, cut = low[:, cuts], high[:, cuts], cut[:, cuts]
        found.append(cut)
        low, high = np.concatenate([low, cut], 1), np.concatenate([cut, high], 1)
    places = np.concatenate(found, 1)
    return tuple(places[:, np.argsort(places[0])])


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings, each up to one of ``ends``, joined into one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), separator)


def _aligned(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    """Per text: numbers of tokens and groups, the groups, and its links with their numbers of uses."""
    sides = [tokenizer(first), tokenizer(second)]
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column(2), SLICE_BYTES):
            texts = batch.column(2).slice(row, len(offsets) - 1)
            yield _aligned_slice(batch.slice(row, len(offsets) - 1), texts.to_pylist(), data, offsets, sides)


def _aligned_slice(batch: pa.RecordBatch, texts: list[str | None], data: np.ndarray, offsets: np.ndarray,
                   sides: list[ByteLevel | Pieces]) -> pa.RecordBatch:
    rows = np.flatnonzero(np.diff(offsets))
    encoded = [side.encode([texts[k] for k in rows]) for side in sides]
    covered = []
    for place, k in enumerate(rows):
        want = np.concatenate(([32], data[offsets[k]:offsets[k + 1]]))
        covered.append(all(np.array_equal(side.vocabulary.joined(ids[place]), want) for side, ids in zip(sides, encoded, strict=True)))
    rows = rows[np.array(covered, bool)]
    encoded = [[own for own, fine in zip(ids, covered, strict=True) if fine] for ids in encoded]

    counts = [np.array([len(own) for own in ids], np.int64) for ids in encoded]
    ids = [np.concatenate([*own, np.zeros(0, np.int64)]).astype(np.int64) for own in encoded]
    cuts = common_ends(*(np.concatenate(([0], np.cumsum(side.vocabulary.sizes[own]))) for side, own in zip(sides, ids, strict=True)))
    groups = pc.binary_join_element_wise(*(_joined(pa.array(own).cast(pa.string()), cut, ",") for own, cut in zip(ids, cuts, strict=True)), "|")
    text_ends = np.searchsorted(cuts[0], np.concatenate(([0], np.cumsum(counts[0]))))

    links = ids[0][cuts[0][1:] - 1] << 32 | ids[1][cuts[1][1:] - 1]
    of = np.repeat(np.arange(len(rows)), np.diff(text_ends))
    order = np.lexsort((links, of))
    links, of = links[order], of[order]
    fresh = np.flatnonzero(np.concatenate(([True], (links[1:] != links[:-1]) | (of[1:] != of[:-1])))[:len(links)])
    uses = np.diff(np.append(fresh, len(links)))
    link_ends = np.searchsorted(of[fresh], np.arange(len(rows) + 1))
    linked = pa.StructArray.from_arrays([pa.array(links[fresh]), pa.array(uses)], names=["link", "uses"])

    place = np.full(len(texts), -1)
    place[rows] = np.arange(len(rows))
    take = pa.array(place, mask=place < 0)

    def spread(values: pa.Array, empty: object) -> pa.Array:
        values = values.take(take)
        return values if empty is None else pc.fill_null(values, empty)

    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), *(spread(pa.array(n), 0) for n in (*counts, np.diff(text_ends))),
         spread(_joined(groups, text_ends, ";"), ""),
         spread(pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), linked), None)],
        names=["row", "id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(documents: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token groups of every text under two tokenizers, whose files are ``first`` and ``second``.

    A text is encoded with a space before it and without special tokens.  The
    result has the id, a ``row`` key, the numbers of tokens (``n_a``, ``n_b``)
    and groups (``n_groups``), the ``groups`` as text (``a1,a2|b1;a3|b2,b3``,
    ids in order), and the distinct ``links``: first id * 2**32 + second id,
    with their ``uses`` in the text.  Null and empty texts, and those that a
    tokenizer changes, have no tokens: zeros, an empty text and null links.
    Repeated rows are aligned each; other columns are left out.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    aligned = rows.mapInArrow(partial(_aligned, first=first, second=second),
                              f"row long, id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<link:long,uses:long>>")
    return staged(aligned, f"{run_folder(spark, 'token-alignment')}/texts").withColumnRenamed("id", id_column)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports the links of every text that has any: by ``row``, three sums.

    A pair of ids counts as often as the corpus links it.  ``n_links`` is the
    text's number of links, ``n_best`` those whose pair is the most frequent of
    its second id (ties included), ``count_sum`` the sum of their pairs' counts.
    """
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.*")
    pairs = links.groupBy("link").agg(F.sum("uses").alias("n"))
    # The first vocabulary bounds the pairs of a second id.
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    pairs = staged(pairs.select("link", "n", (F.col("n") == most).alias("best")), f"{run_folder(aligned.sparkSession, 'token-links')}/pairs")
    weighed = links.join(F.broadcast(pairs) if pairs.count() <= BROADCAST_KEYS else pairs, "link")
    return weighed.groupBy("row").agg(F.sum("uses").alias("n_links"), F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("uses") * F.col("n")).alias("count_sum"))
