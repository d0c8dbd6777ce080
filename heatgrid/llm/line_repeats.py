"""Repeated and nearly repeated lines across a corpus, by edit distance.

A line is cut into one segment more than the edits allowed, so two lines
within that distance share a segment, at a place that the edits can have
shifted only so far.  Every line files its segments by length and place and
probes the substrings where a shorter or equally long partner could have them.
Only 64-bit keys of segments are compared at first; the lines of the few keys
that different lines share are then read again and verified with Spark's banded
edit distance.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.links import components
from heatgrid.llm.staging import matching, staged
from heatgrid.session import run_folder

SHORTEST = 20  # characters; shorter lines repeat only if they are equal


def _places(edits: int) -> list[tuple[int, int, int]]:
    """(shorter, segment, shift) of a line's keys; the first ``edits + 1`` file its own segments.

    ``shorter`` is how much shorter than the line its partner is.  A segment's
    shift is bounded by the edits before it and by those after it.
    """
    filed = [(0, i, 0) for i in range(edits + 1)]
    probed = [(shorter, i, shift) for shorter in range(edits + 1) for i in range(edits + 1)
              for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1)]
    return filed + [place for place in probed if place not in filed]


def _key(edits: int, shorter: int, segment: int, shift: int) -> Column:
    """Hash of the substring of ``line`` (``n`` characters) at such a place; the last segments are the longer ones."""
    size, parts = F.col("n") - shorter, edits + 1
    short, longer = F.floor(size / parts).cast("int"), size % parts
    start = segment * short + F.greatest(F.lit(0), longer + (segment - parts)) + (shift + 1)
    width = short + (longer + segment >= parts).cast("int")
    return F.xxhash64(size, F.lit(segment), F.substring("line", start, width))


def lines_of(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line with its document: id, doc (a hash of id and text), line_no, line, hash.

    Lines end at line feeds; white space around them does not count.
    """
    return (documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("doc"),
                             F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
            .withColumn("line", F.trim("line", F.lit(" \t\n\x0b\f\r")))
            .withColumn("hash", F.when(F.col("line") != "", F.xxhash64("line"))))


def similar_lines(lines: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (a, b) of hashes of different lines within ``edits`` edits."""
    spark = lines.sparkSession
    folder = run_folder(spark, "lines")
    long = lines.where(F.length("line") >= SHORTEST).select("hash", "line")
    keys = F.array(*[_key(edits, *place) for place in _places(edits)])
    keyed = (staged(long.withColumn("n", F.length("line")).select("hash", keys.alias("keys")), f"{folder}/keys")
             .select("hash", F.posexplode("keys").alias("place", "key")))
    shared = staged(keyed.groupBy("key").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
                    .where("least != most").select("key"), f"{folder}/shared")
    found = staged(matching(keyed, shared, "key").distinct(), f"{folder}/found")
    needed = staged(found.select("hash").distinct(), f"{folder}/needed")
    texts = matching(long, needed, "hash").groupBy("hash").agg(F.first("line").alias("line"))
    found = staged(found.join(texts, "hash"), f"{folder}/candidates")
    filed = found.where(F.col("place") <= edits).select("key", F.col("hash").alias("a"), F.col("line").alias("line_a"))
    probes = found.select("key", F.col("hash").alias("b"), F.col("line").alias("line_b"))
    alike = (F.col("a") != F.col("b")) & (F.levenshtein("line_a", "line_b", edits) >= 0)
    pairs = filed.join(probes, (filed.key == probes.key) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return staged(pairs.distinct(), f"{folder}/links")


def line_classes(documents: DataFrame, edits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of every line, its links, and whether it is the first of its class.

    Lines are linked if they are within ``edits`` edits of each other; a class
    is all that links connect.  Lines under 20 characters are alike only if
    equal.  The first line has the least document id, then line number.  Blank
    lines have no class and are always first; null texts have no lines.  Rows
    repeated in full count as one document; a null id comes first.
    """
    lines = lines_of(documents, id_column, text_column)
    links = similar_lines(lines, edits)
    counts = links.select(F.explode(F.array("a", "b")).alias("hash")).groupBy("hash").agg(F.count("*").alias("n_links"))
    classes = components(links).join(counts.withColumnRenamed("hash", "node"), "node")
    rows = staged(lines.select("id", "doc", "line_no", "hash"), run_folder(lines.sparkSession, "line-places"))
    placed = (rows.join(classes.withColumnRenamed("node", "hash"), "hash", "left")
              .withColumn("class_id", F.coalesce("component", "hash")))
    first = (placed.where("class_id is not null").groupBy("class_id")
             .agg(F.min(F.struct(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "doc", "line_no")).alias("first")))
    return (placed.join(first, "class_id", "left")
            .select("id", "doc", "line_no", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("class_id").isNull() | ((F.col("first.doc") == F.col("doc")) & (F.col("first.line_no") == F.col("line_no"))))
                    .alias("is_first"))
            .withColumnRenamed("id", id_column))


def without_repeated_lines(documents: DataFrame, edits: int = 2, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier line.

    All rows and columns stay; a text whose lines all occur earlier becomes
    empty, and a null text stays null.
    """
    gone = (line_classes(documents, edits, id_column, text_column).where("not is_first")
            .groupBy("doc").agg(F.collect_set("line_no").alias("gone")))
    rows = documents.select(F.xxhash64(id_column, text_column).alias("doc"), F.col(text_column).alias("text"), F.struct("*").alias("row"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept)
    return (rows.join(gone, "doc", "left")
            .select(*[(text if c == text_column else F.col("row").getField(c)).alias(c) for c in documents.columns]))
