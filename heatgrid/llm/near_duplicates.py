"""Near-duplicate documents by Jaccard similarity of their word n-grams.

A MinHash LSH forest proposes the pairs.  Each text gets a signature for every
tree; texts that share a prefix of it lie in one branch.  Long prefixes come
first, as they hold little but near copies, and are then shortened to the
longest length at which the trees together find the wanted share of the pairs
at the threshold.  At either length a branch is compared with one member, the
hub, that shares most branches with others, and what proves alike becomes one
class.  At last, all pairs of a branch are compared whose texts are still in
different classes, unless their sketches rule the pair out.  A text's sketch
keeps, for 1,024 cells, whether an odd number of its shingles falls in each; two
texts differ in at least as many shingles as their sketches in cells, so no pair
at the threshold is lost.  A pair counts only if the exact
similarity of its whole texts reaches the threshold.  Links are counted over
all pairs of different texts of a class, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.links import components
from heatgrid.llm.staging import matching, staged
from heatgrid.llm.text_kernels import byte_slices, mixed, shingles
from heatgrid.session import run_folder, ship_package

TREES = 16
LONGEST = 6
SKETCH_WORDS = 16  # of 64 cells each
BLOCK = 256  # texts of a class that are compared with another such block at once
CELLS = 1 << 22  # entries of a block's matrix of texts and shingles


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """Longest signature prefix that ``trees`` trees need for ``recall`` of such pairs."""
    found = [n for n in range(1, LONGEST + 1) if 1 - (1 - similarity ** n) ** trees >= recall]
    return max(found, default=1)


def _lists(columns: Sequence[np.ndarray]) -> pa.Array:
    """One list per row from equally long columns."""
    flat = np.stack(columns, 1).ravel().view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(columns)), pa.int32()), pa.array(flat))


def _signatures(batches: Iterator[pa.RecordBatch], shortest: int, words: int) -> Iterator[pa.RecordBatch]:
    """Per text with words, the hashes of its signatures' shortest and longest prefixes, its number of shingles and sketch."""
    factors = mixed(np.arange(1, TREES * LONGEST + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column(1)):
            grams, of = shingles(data, offsets, words)
            if not len(grams):
                continue
            order = np.lexsort((grams, of))
            grams, of = grams[order], of[order]
            fresh = np.append(True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1]))
            grams, of = grams[fresh], of[fresh]
            rows, first, sizes = np.unique(of, return_index=True, return_counts=True)
            trees = []
            for tree in range(TREES):
                prefix, at = np.full(len(rows), tree, np.uint64), {}
                for k in range(LONGEST):
                    least = np.minimum.reduceat(grams * factors[tree * LONGEST + k], first)
                    prefix = at[k + 1] = mixed(prefix * np.uint64(31) + least)
                trees.append((at[shortest], at[LONGEST]))
            cell, bit = grams >> np.uint64(60), np.uint64(1) << (grams >> np.uint64(54) & np.uint64(63))
            sketch = [np.bitwise_xor.reduceat(np.where(cell == k, bit, np.uint64(0)), first) for k in range(SKETCH_WORDS)]
            short, long = zip(*trees, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + row)), _lists(short), _lists(long), pa.array(sizes), _lists(sketch)],
                                             names=["node", "short", "long", "size", "sketch"])


def _similarities(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Exact similarity of each pair of texts."""
    for batch in batches:
        cache: dict[int, np.ndarray] = {}

        def own(side: int, batch=batch, cache=cache) -> list[np.ndarray]:
            out = []
            for node, text in zip(batch.column(side).to_pylist(), batch.column(side + 2), strict=True):
                if node not in cache:
                    data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                    cache[node] = np.unique(shingles(data, np.array([0, len(data)]), words)[0])
                out.append(cache[node])
            return out

        found = []
        for a, b in zip(own(0), own(1), strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / max(1, len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                         names=["a", "b", "similarity"])


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the sets ``a`` has in common with each of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    both = np.zeros((len(a), len(b)))
    width = max(1, CELLS // max(len(a), len(b)))
    for at in range(0, len(shared), width):
        part, sides = shared[at:at + width], []
        for sets in (a, b):
            side = np.zeros((len(sets), len(part)), np.float32)
            for k, own in enumerate(sets):
                own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
                column = np.searchsorted(part, own)
                side[k, column[part[column] == own]] = 1
            sides.append(side)
        both += sides[0] @ sides[1].T
    return both


def _block_links(group: pa.Table, similarity: float, words: int) -> pa.Table:
    """Links of each text of one pair of blocks to texts of the other; a block may be paired with itself."""
    nodes, sides = group.column("node").to_numpy(), group.column("block").to_numpy()
    sets = [np.zeros(0, np.uint64)] * len(nodes)
    for row, data, offsets in byte_slices(group.column("text")):
        grams, of = shingles(data, offsets, words)
        ends = np.searchsorted(of, np.arange(len(offsets)))
        for k in range(len(offsets) - 1):
            sets[row + k] = np.unique(grams[ends[k]:ends[k + 1]])
    first = np.flatnonzero(sides == sides.min())
    second = np.flatnonzero(sides != sides.min())
    alone = not len(second)
    second = first if alone else second
    a, b = [sets[k] for k in first], [sets[k] for k in second]
    both = _common(a, b)
    size_a, size_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    alike = both / np.maximum(1, size_a[:, None] + size_b[None, :] - both) >= similarity
    if alone:
        np.fill_diagonal(alike, False)
    counts = np.zeros(len(nodes), np.int64)
    counts[first] = alike.sum(1)
    if not alone:
        counts[second] = alike.sum(0)
    return pa.table({"node": nodes, "n": counts})


def _link_counts(rows: DataFrame, classes: DataFrame, similarity: float, words: int, folder: str) -> DataFrame:
    """Number of links of every text that has any: node, n_links.

    A class is dealt into blocks of about ``BLOCK`` texts, and each pair of
    blocks is a group of its own, so no task grows with the class.
    """
    sizes = classes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    members = staged(classes.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")),
                     f"{folder}/members")
    larger = members.where("n > 2")
    texts = staged(matching(rows.select("node", "text"), larger, "node").groupBy("node").agg(F.first("text").alias("text")),
                   f"{folder}/member-texts")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (larger.join(texts, "node").select("component", "node", "text", "block", other.alias("other"))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def links(group: pa.Table) -> pa.Table:
        return _block_links(group, similarity, words)

    found = (paired.select("component", "low", "high", "node", "block", "text").groupBy("component", "low", "high")
             .applyInArrow(links, "node long, n long"))
    return (found.union(members.where("n = 2").select("node", F.lit(1).cast("long")))
            .groupBy("node").agg(F.sum("n").alias("n_links")))


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999,
                           id_column: str = "doc_id", text_column: str = "text", count_links: bool = True) -> DataFrame:
    """Class and number of links of every document.

    Two texts are linked if the sets of their runs of ``words`` words, in lower
    case, have at least this Jaccard similarity; a class is all that links
    connect, named by its least id.  ``n_links`` counts all links to different
    texts of the class, and is left out without ``count_links``; equal texts are one text.  Null texts,
    and texts without a word, are alone in their class.  Repeated rows give
    repeated rows; rows without an id keep a null class if they are alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    text = F.lower(F.col(text_column))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))

    signatures = staged(
        rows.select("node", "text")
        .mapInArrow(partial(_signatures, shortest=prefix_length(similarity, recall), words=words),
                    "node long, short array<long>, long array<long>, size long, sketch array<long>").dropDuplicates(["node"]), f"{folder}/signatures")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/{name}")
        needed = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), f"{folder}/{name}-nodes")
        texts = staged(matching(rows.select("node", "text"), needed, "node").groupBy("node").agg(F.first("text").alias("text")),
                       f"{folder}/{name}-texts")
        joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        found = joined.select("a", "b", "text_a", "text_b").mapInArrow(partial(_similarities, words=words), "a long, b long, similarity double")
        return staged(found.where(F.col("similarity") >= similarity), f"{folder}/{name}-links")

    links = None
    for length in ("long", "short"):
        branches = signatures.select("node", F.explode(length).alias("branch"))
        crowded = branches.groupBy("branch").agg(F.count("*").alias("n")).where("n > 1")
        members = staged(branches.join(crowded, "branch"), f"{folder}/{length}")
        if links is None:
            members = members.withColumn("class", F.col("node"))
        else:
            members = members.join(components(links), "node", "left").withColumn("class", F.coalesce("component", "node"))
        weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
        hubs = (members.join(weights, "node").groupBy("branch")
                .agg(F.max_by(F.struct("node", "class"), F.struct("weight", "node")).alias("hub")))
        pairs = members.join(hubs, "branch").where("class != hub.class").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        found = verified(pairs, f"{length}-hubs")
        links = found if links is None else links.union(found)

    # What hubs left apart: a branch's largest class is not compared with itself.
    members = (members.select("node", "branch").join(components(links), "node", "left")
               .select("node", "branch", F.coalesce("component", "node").alias("class")))
    main = (members.groupBy("branch", "class").agg(F.count("*").alias("n")).groupBy("branch")
            .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1"))
    apart = staged(members.join(main.drop("classes"), "branch"), f"{folder}/apart")
    apart = apart.join(signatures.select("node", "size", "sketch"), "node")
    others = apart.where("class != main").select("branch", *[F.col(c).alias(f"{c}_a") for c in ("node", "class", "size", "sketch")])
    differ = sum((F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("sketch_a", F.lit(k)))) for k in range(SKETCH_WORDS)), F.lit(0))
    # Of s shingles in all, two texts at the threshold differ in at most s * (1 - similarity) / (1 + similarity).
    possible = differ * (1 + similarity) <= (F.col("size") + F.col("size_a")) * (1 - similarity) + 1e-6
    pairs = (others.join(apart, "branch").where(F.expr("class != class_a and (class = main or node_a < node)") & possible)
             .select(F.col("node_a").alias("a"), F.col("node").alias("b")))
    links = links.union(verified(pairs, "rest"))

    classes = components(links)
    if count_links:
        classes = classes.join(_link_counts(rows, classes, similarity, words, folder), "node", "left")
    alone = F.col("text").isNull() | ~F.col("text").rlike(r"[a-z0-9\x{80}-\x{10ffff}]")
    placed = (rows.select("id", F.when(~alone, F.col("node")).alias("node"))
              .join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    named = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("class_id"))
    n_links = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    return (placed.join(named, "component", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), *n_links))
