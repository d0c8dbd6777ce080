"""Judge URLs by lists of blocked and allowed hosts and paths.

Every URL has a few keys: its host or a parent domain, followed by the start of
its path.  A cascade of Bloom filters holds the listed keys.  Its first level
encodes the list, the next one those keys of the whole corpus that the first
takes for listed by mistake, the next one the listed keys that the second
mistakes, and so on until no mistake is left.  For every key of the corpus the
cascade then answers exactly, so URLs are judged where they lie, without a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.llm.text_kernels import mixed
from heatgrid.session import run_folder, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITMAP_BITS = 32_768  # of one aggregated bitmap
# Rules in the filters of one pass over the URLs; at under 64 bits each they take under 160 MB.
RULES_AT_ONCE = 20_000_000


class Level(NamedTuple):
    """One Bloom filter: its number in the cascade, size in bits, hashes per key, and bits."""

    depth: int
    size: int
    hashes: int
    bits: np.ndarray | None = None

    def positions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits of each key, one row per key; levels use independent hashes."""
        salt = np.uint64(2 * self.depth + 1) * np.uint64(0x9E3779B97F4A7C15)
        start, step = mixed(a ^ salt), mixed(b + salt)
        return (start[:, None] + np.arange(self.hashes, dtype=np.uint64) * step[:, None]) % np.uint64(self.size)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.positions(a, b)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(1)


def listed(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which keys the cascade holds.  A key is decided by the first level that lacks it."""
    answer = np.zeros(len(a), bool)
    left = np.arange(len(a))
    for level in levels:
        hit = level.holds(a[left], b[left])
        answer[left] = hit if level.depth % 2 == 0 else ~hit
        left = left[hit]
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _first_hash(key: Column) -> Column:
    return F.xxhash64(key)


def _second_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def key_hashes(key: Column) -> list[Column]:
    """Two 64-bit hashes, from which every level derives its own."""
    return [_first_hash(key).alias("a"), _second_hash(key).alias("b")]


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)


def _filled(keys: DataFrame, level: Level) -> Level:
    """The level with the bits of all ``keys`` set; bitmaps are merged before and after the shuffle."""
    @F.arrow_udf("array<long>")
    def positions(a: pa.Array, b: pa.Array) -> pa.Array:
        at = level.positions(_unsigned(a), _unsigned(b))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, at.size + 1, level.hashes), pa.int32()), pa.array(at.ravel().view(np.int64)))

    at = keys.select(F.explode(positions("a", "b")).alias("at"))
    maps = (at.groupBy(F.floor(F.col("at") / BITMAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bits")).collect())
    bits = np.zeros((level.size // BITMAP_BITS + 1) * BITMAP_BITS // 8, np.uint8)
    for row in maps:
        start = row.part * BITMAP_BITS // 8
        bits[start:start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return level._replace(bits=bits[:level.size // 8 + 1])


def _taken_for_listed(keys: DataFrame, level: Level) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def holds(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(shared.value.holds(_unsigned(a), _unsigned(b)))

    return keys.where(holds("a", "b"))


def build_cascade(keys: DataFrame, universe: DataFrame, universe_size: int, folder: str) -> list[Level]:
    """Filters that tell ``keys`` from all other keys of ``universe`` (both: key, a, b).

    Only keys of the universe that the first level takes for listed are
    shuffled, about as many as are listed.  The first level's error rate makes
    the cascade smallest; later ones err on half of the keys.
    """
    inside = staged(keys.distinct(), f"{folder}/0")
    n = inside.count()
    levels: list[Level] = []
    outside, rate = universe, min(0.5, n / (math.sqrt(2) * max(1, universe_size)))
    while n:
        level = Level(len(levels), max(64, math.ceil(n * math.log2(1 / rate) / math.log(2))), max(1, round(math.log2(1 / rate))))
        levels.append(_filled(inside, level))
        mistaken = _taken_for_listed(outside, levels[-1]).distinct()
        if level.depth == 0:
            mistaken = mistaken.join(inside, "key", "left_anti")
        mistaken = staged(mistaken, f"{folder}/{len(levels)}")
        inside, outside, rate, n = mistaken, inside, 0.5, mistaken.count()
    return levels


def _first_listed(levels: list[Level], keys: DataFrame) -> object:
    """A function that gives the place (from 1) of the first listed key in a list of keys, else null."""
    shared = keys.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf("int")
    def first(a: pa.Array, b: pa.Array) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        hits = np.flatnonzero(listed(shared.value, _unsigned(a.flatten()), _unsigned(b.flatten())))
        of = np.searchsorted(ends, hits, "right") - 1
        rows, at = np.unique(of, return_index=True)
        place = np.zeros(len(ends) - 1, np.int32)
        place[rows] = hits[at] - ends[rows] + 1
        return pa.array(place, mask=place == 0)

    return first


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules_at_once: int = RULES_AT_ONCE) -> DataFrame:
    """The verdict on every URL: id, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("block" or "allow").  A
    rule fits URLs of its host and all subdomains whose path starts with the
    rule's.  The longest fitting rule decides (of equals, the one with the
    longer host; a rule listed with both verdicts blocks); URLs that none fits
    are allowed, with a null rule.  Null URLs and those without ``://`` have an
    empty host and path.  Rules with a null host, path or verdict are ignored;
    repeated pages are judged each; other columns are left out.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "url-filters")
    rules = staged(rules.where("host is not null and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").distinct(), f"{folder}/rules")
    # Keys have as many labels and path characters as some rule has; there are few such shapes, however long the list.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = []
    for shape in shapes:
        domain, start = F.substring_index("host", ".", -shape.labels), F.substring("path", 1, shape.chars)
        keys.append(F.struct((F.length(domain) + F.length(start)).alias("size"), F.length(domain).alias("host_size"),
                             F.concat(domain, start).alias("key")))
    urls = parts.withColumn("keys", F.transform(F.sort_array(F.array_distinct(F.array(*keys)), asc=False), lambda k: k.key))
    universe = urls.select(F.explode("keys").alias("key")).select("key", *key_hashes(F.col("key")))
    universe_size = universe.agg(F.approx_count_distinct("a")).first()[0]
    key = F.concat("host", "path")
    passes = math.ceil(rules.count() / rules_at_once)
    judged = urls.select("*", *[F.lit(None).cast("int").alias(v) for v in ("block", "allow")])
    for turn in range(passes):
        own = rules.where(F.pmod(F.xxhash64(key), F.lit(passes)) == turn)
        for verdict in ("block", "allow"):
            levels = build_cascade(own.where(F.col("verdict") == verdict).select(key.alias("key"), *key_hashes(key)),
                                   universe, universe_size, f"{folder}/{verdict}-{turn}")
            first = _first_listed(levels, pages)
            judged = judged.withColumn(verdict, F.least(verdict, first(F.transform("keys", _first_hash), F.transform("keys", _second_hash))))
        if turn < passes - 1:  # one pass's filters are in memory at a time
            judged = staged(judged, f"{folder}/judged-{turn}")
    blocked = F.col("block").isNotNull() & (F.col("block") <= F.coalesce("allow", "block"))
    return judged.select(id_column, "host", "path", F.get("keys", F.least("block", "allow") - 1).alias("rule"),
                         F.when(blocked, "block").otherwise("allow").alias("verdict"))
