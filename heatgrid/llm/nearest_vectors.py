"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector is filed under its
nearest centroids, so that those near a boundary lie on both sides of it, and a
list longer than its share is dealt into several.  Centroids are found through
a neighbour graph in memory.  A query reads only the lists whose centroid is
not much farther than the nearest one, and its candidates are scored exactly.
The nearest lists are read first; of the others only vectors are kept that are
no farther than the best of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.llm.staging import staged
from heatgrid.session import run_folder, ship_package

SAMPLE = 20_000  # vectors that centroids are fitted on
CENTROIDS = 4_096  # at most; with as many dimensions as the vectors have, they go to every task
LIST_VECTORS = 2_000  # longer lists are dealt into parts
COPIES = 4  # lists that a vector is filed under
REACH = 1.35  # a query reads lists up to this many times as far as the nearest
FIRST = 4  # lists that a query reads first


class Centroids:
    """Unit centroids and the graph of each one's nearest others."""

    def __init__(self, sample: np.ndarray, count: int, turns: int = 8, degree: int = 24):
        centres = sample[np.random.default_rng(5).choice(len(sample), count, replace=False)]
        for _ in range(turns):
            own = (sample @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, sample)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
        self.centres = centres.astype(np.float32)
        self.near = np.argsort(-(self.centres @ self.centres.T), 1)[:, :degree]
        self.entries = np.unique(np.linspace(0, count - 1, min(count, 32)).astype(int))

    def nearest(self, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` nearest centroids of each vector and their distances, by graph search.

        The search widens from the best entries to the neighbours of the best
        ``n`` found so far, until these don't change for any vector.
        """
        rows = np.arange(len(vectors))[:, None]
        score = np.full((len(vectors), len(self.centres)), -np.inf, np.float32)
        score[:, self.entries] = vectors @ self.centres[self.entries].T
        n = min(n, len(self.centres))
        best = None
        while True:
            top = np.sort(np.argpartition(-score, n - 1, 1)[:, :n], 1)
            if best is not None and np.array_equal(top, best):
                break
            best = top
            for k in range(n):
                around = self.near[top[:, k]]
                new = score[rows, around] == -np.inf
                row, col = np.nonzero(new)
                at = around[row, col]
                score[row, at] = np.einsum("ij,ij->i", vectors[row], self.centres[at])
        own = np.take_along_axis(score, best, 1)
        order = np.argsort(-own, 1, kind="stable")
        found = np.take_along_axis(own, order, 1)
        return np.take_along_axis(best, order, 1), np.sqrt(np.maximum(2 - 2 * found, 0))


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in column.to_pylist()])
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _filed(batches: Iterator[pa.RecordBatch], centroids, lists: int, reach: float) -> Iterator[pa.RecordBatch]:
    """The lists of each vector, nearest first: up to ``lists``, within ``reach`` times the nearest's distance."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            near, distance = centroids.value.nearest(_unit(batch.column(1)), lists)
            row, k = np.nonzero(distance <= reach * distance[:, :1] + 1e-6)
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(near[row, k], pa.int32()), pa.array(k, pa.int32())],
                                             names=[*batch.schema.names, "list", "place"])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision, the same for the same pair anywhere."""
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's best ``k + 1`` different vectors of one part of a list, and equals of the last.

    Vectors below the query's ``least`` cosine are left out.
    """
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "ids": np.empty(0, object), "score": []})
    asked, filed = np.stack(queries["vector"]).astype(float), np.stack(vectors["vector"]).astype(float)
    unit = filed / np.linalg.norm(filed, axis=1, keepdims=True)
    out = []
    for at in range(0, len(asked), 256):
        rough = asked[at:at + 256] / np.linalg.norm(asked[at:at + 256], axis=1, keepdims=True) @ unit.T
        last = np.partition(rough, max(rough.shape[1] - k - 1, 0), 1)[:, max(rough.shape[1] - k - 1, 0)]
        last = np.maximum(last, queries["least"].to_numpy()[at:at + 256])
        row, col = np.nonzero(rough >= last[:, None] - 1e-9)
        out.append(pd.DataFrame({"query_id": queries["id"].to_numpy()[at + row], "ids": vectors["ids"].to_numpy()[col],
                                 "score": cosines(asked[at + row], filed[col])}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, the query itself left out.

    Both tables have an id and a vector.  Ties go to the smaller id; a query
    with fewer candidates gets them all.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without an id or
    with another length than most vectors have.  Equal vectors are filed once
    with their ``k + 1`` smallest ids, which is all that a result can show.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "vectors")

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))

    by_vector = Window.partitionBy("vector").orderBy("id")
    clean = usable(vectors).distinct()
    lengths = clean.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not lengths:
        return empty
    distinct = staged(clean.where(F.size("vector") == lengths[0]).withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), f"{folder}/distinct")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(SAMPLE).select("vector").toArrow().column(0)
    centroids = Centroids(_unit(sample), int(min(max(total // 50, 1), CENTROIDS, max(len(sample) // 20, 1))))
    sent = spark.sparkContext.broadcast(centroids)

    filed = staged(distinct.select("ids", "vector").mapInArrow(partial(_filed, centroids=sent, lists=COPIES, reach=REACH),
                                                               "ids array<long>, vector array<double>, list int, place int").drop("place"), f"{folder}/lists")
    # At most one row for each centroid.
    parts = F.broadcast(filed.groupBy("list").agg(F.ceil(F.count("*") / LIST_VECTORS).cast("int").alias("parts")))
    filed = filed.join(parts, "list").select("ids", "vector", "list", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"))
    wanted = usable(queries).where(F.size("vector") == lengths[0]).dropDuplicates(["id"])
    lists = max(8, round(0.2 * len(centroids.centres)))
    asked = staged(wanted.mapInArrow(partial(_filed, centroids=sent, lists=lists, reach=REACH),
                                     "id long, vector array<double>, list int, place int"), f"{folder}/asked")

    def search(asked: DataFrame) -> DataFrame:
        each = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "place")
        return (each.groupBy("list", "part").cogroup(filed.groupBy("list", "part"))
                .applyInPandas(partial(_search, k=k), "query_id long, ids array<long>, score double"))

    first = staged(search(asked.where(F.col("place") < FIRST).withColumn("least", F.lit(-2.0))).distinct(), f"{folder}/first")
    # One of the k + 1 different vectors may be the query's own.
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"))))
    least = ranked.where(F.col("rank") == k + 1).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = asked.where(F.col("place") >= FIRST).join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(-2.0)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(search(others)).distinct().select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
