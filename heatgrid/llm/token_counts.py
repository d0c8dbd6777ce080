"""Token counts of whole texts with a byte-level BPE vocabulary.

Arrow batches of texts go to Python workers and only lengths come back.  A
batch is worked off in slices of a few megabytes, and long texts are cut before
spaces that follow a visible character: the vocabulary's split pattern never
crosses such a point, so the pieces' ids, one after another, are exactly the
text's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.text_kernels import byte_slices
from heatgrid.session import ship_package

# Characters of a text that are encoded at once, if it has a safe cut.
PIECE_CHARS = 50_000
# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) ")
# Runs on which the fast encoder needs quadratic time or a deep stack.
_LONG_RUN = re.compile(r"\s{400}|\S{4000}")


def byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """The ids a vocabulary file gives for texts, without added tokens.

    The file's vocabulary lists its merges in order of rank, so ``tiktoken``,
    several times faster on texts with many rare words, gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        byte_of = byte_of_character()
        added = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if token not in added}
        self._special = tuple(added)
        self.size = max([*ranks.values(), *added.values()]) + 1
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def _piece(self, text: str) -> np.ndarray:
        if any(s in text for s in self._special) or _LONG_RUN.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        pieces, start = [], 0
        while len(text) - start > PIECE_CHARS:
            cut = _CUT.search(text, start + PIECE_CHARS)
            if not cut:
                break
            pieces.append(self._piece(text[start:cut.start()]))
            start = cut.start()
        pieces.append(self._piece(text[start:]))
        return np.concatenate(pieces) if len(pieces) > 1 else pieces[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and worker process."""
    return Encoder(path)


def encoded(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Ids of each text of a column; a few megabytes of texts are held at once."""
    encode = encoder(path).ids
    for row, _, offsets in byte_slices(texts):
        for text in texts.slice(row, len(offsets) - 1).to_pylist():
            yield encode(text or "")


def _lengths(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(ids) for ids in encoded(batch.column(2), path)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                         names=["id", "n_bytes", "n_tokens"])


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library that
    every executor can read.  Strings of special tokens inside a text are
    handled as the library does by default.  Null texts count as empty, with
    no tokens; each input row gives one row, repeated or not; other columns
    are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"),
                            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                            F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    counted = rows.mapInArrow(partial(_lengths, path=tokenizer), f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
