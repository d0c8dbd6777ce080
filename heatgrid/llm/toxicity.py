"""Toxicity scores of whole texts, learned by weak supervision.

Voters say "this text may be toxic": some look up short insult lists, most are
word beginnings and words that a bounded sample of labelled texts shows to be
typical of toxic ones.  A generative label model estimates how often each voter
fires for either class and how voters go together, so that ten spellings of one
insult don't count as ten proofs.  Its posterior labels train a linear
classifier over the voters, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from heatgrid.llm.staging import staged
from heatgrid.llm.text_kernels import RangeHash, byte_slices, mixed, words
from heatgrid.session import run_folder, ship_package

# Plain insults in English, German, French and Spanish.
INSULTS = """clown disgusting dumb fool garbage idiot imbecile loser moron pathetic scum stupid trash worthless
abschaum arschloch dumm idiotisch trottel versager widerlich
abruti connard crétin débile minable ordure raclure
asqueroso basura estúpido idiota imbécil inútil patético""".split()

SAMPLE = 20_000  # labelled texts that voters and classifier are fitted on, at most
VOTERS = 500
LABEL_ACCURACY = 0.98
TYPICAL = 2.0  # log of how much more frequent a voter's pattern is in toxic texts, at least
BEGINNINGS = (4, 5, 6, 7, 8, 9, 10)  # bytes


def _patterns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of a slice, and their rows."""
    start, end, row = words(data, offsets)
    text = RangeHash(data)
    hashes, rows = [text(start, end)], [row]
    for length in BEGINNINGS:
        long = end - start > length
        hashes.append(mixed(text(start[long], start[long] + length) + np.uint64(length)))
        rows.append(row[long])
    return np.concatenate(hashes), np.concatenate(rows)


def word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(RangeHash(data)(np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct patterns of each text, as (id, toxic, patterns)."""
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column(2)):
            hashes, rows = _patterns(data, offsets)
            lists = [np.unique(hashes[rows == k]).view(np.int64) for k in range(len(offsets) - 1)]
            part = batch.slice(row, len(lists))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(lists, pa.list_(pa.int64()))],
                                             names=["id", "toxic", "patterns"])


def label_model(votes: np.ndarray, labels: np.ndarray, turns: int = 5) -> np.ndarray:
    """Posterior probability of toxicity of each text, given all votes.

    The labels start the estimate and then vote like one more voter, right in
    ``LABEL_ACCURACY`` of all cases.  Each turn estimates the voters' rates in
    both classes, and their correlations within a class; a voter's evidence is
    divided by the number of voters that it goes along with.
    """
    posterior = labels.astype(np.float64)
    prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
    for _ in range(turns):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        rate_1 = (posterior @ votes + 0.5) / (toxic + 1)
        rate_0 = ((1 - posterior) @ votes + 0.5) / (clean + 1)
        rest = votes - (posterior[:, None] * rate_1 + (1 - posterior)[:, None] * rate_0).astype(np.float32)
        common = rest.T @ rest
        spread = np.sqrt(np.maximum(common.diagonal(), 1e-9))
        alike = np.clip(common / spread[:, None] / spread, 0, 1)
        np.fill_diagonal(alike, 1)
        share = 1 / np.where(alike > 0.1, alike, 0).sum(1)
        # A voter that doesn't fire abstains, which says nothing.
        evidence = votes @ (share * np.log(rate_1 / rate_0))
        given = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
        posterior = 1 / (1 + np.exp(-np.clip(given + np.log(prior / (1 - prior)) + evidence, -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, turns: int = 400, decay: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels (adaptive gradient steps)."""
    weights, bias = np.zeros(votes.shape[1]), -2.0
    size_w, size_b = np.full(votes.shape[1], 1e-6), 1e-6
    for _ in range(turns):
        error = 1 / (1 + np.exp(-np.clip(votes @ weights + bias, -30, 30))) - target
        step = error @ votes + decay * weights
        size_w, size_b = size_w + step * step, size_b + error.sum() ** 2
        weights, bias = weights - 0.3 * step / np.sqrt(size_w), bias - 0.3 * error.sum() / np.sqrt(size_b)
    return weights, float(bias)


class Model:
    """Patterns with their weights; plain data, so that it travels to workers."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(patterns)
        self.patterns, self.weights, self.bias = patterns[order], weights[order], bias
        self.known = np.zeros(1 << 20, bool)
        self.known[patterns.view(np.uint64) & np.uint64((1 << 20) - 1)] = True

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for row, data, offsets in byte_slices(texts):
            hashes, rows = _patterns(data, offsets)
            maybe = self.known[hashes & np.uint64((1 << 20) - 1)]
            hashes, rows = hashes[maybe].view(np.int64), rows[maybe]
            at = np.minimum(np.searchsorted(self.patterns, hashes), max(len(self.patterns) - 1, 0))
            hit = self.patterns[at] == hashes if len(self.patterns) else np.zeros(len(hashes), bool)
            seen = np.unique(rows[hit] * len(self.patterns) + at[hit]) if len(self.patterns) else np.zeros(0, np.int64)
            n = max(len(self.patterns), 1)
            out[row:row + len(offsets) - 1] += np.bincount(seen // n, self.weights[seen % n] if len(seen) else None, len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> Model:
    """Fit voters, label model and classifier on at most 20,000 labelled texts.

    The sample is the same for the same ids.  Labels other than 0 and 1, and
    labels of unknown documents, are left out.  Without labels of both classes
    only the insult lists vote.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "toxicity")
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    texts = documents.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    kind = dict(texts.dtypes)["id"]
    sample = staged(texts.join(F.broadcast(chosen), "id").select("id", "toxic", "text")
                    .mapInArrow(_seen, f"id {kind}, toxic int, patterns array<long>"), folder)
    size = dict(sample.groupBy("toxic").count().collect())
    lexicon = np.array([word_hash(w) for w in INSULTS])
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return Model(lexicon, np.full(len(lexicon), 4.0), -2.0)

    by_class = (sample.select("toxic", F.explode("patterns").alias("pattern")).groupBy("pattern")
                .agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0")))
    odds = F.log((F.col("n1") + 0.5) / (toxic + 1)) - F.log((F.col("n0") + 0.5) / (clean + 1))
    typical = (by_class.where(F.col("n1") >= max(3, 0.02 * toxic)).withColumn("odds", odds).where(F.col("odds") > TYPICAL)
               .orderBy(F.desc("odds"), "pattern").limit(VOTERS).select("pattern"))
    voters = np.unique(np.concatenate([lexicon, np.array([r[0] for r in typical.collect()], np.int64)]))
    allowed = spark.createDataFrame([(int(v),) for v in voters], "pattern long")
    fired = (sample.select("id", F.explode("patterns").alias("pattern")).join(F.broadcast(allowed), "pattern")
             .groupBy("id").agg(F.collect_list("pattern").alias("fired")))
    rows = sample.select("id", "toxic").join(fired, "id", "left").select("toxic", "fired").collect()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for k, (_, own) in enumerate(rows):
        votes[k, np.searchsorted(voters, own or [])] = 1
    posterior = label_model(votes, np.array([r[0] for r in rows]))
    return Model(voters, *linear_classifier(votes, posterior))


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.value.scores(batch.column(batch.num_columns - 1)))],
                                         names=[*batch.schema.names[:-1], "score"])


def score_toxicity(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score of every text from 0 to 1; only the text is read.

    Null and empty texts get the score of a text without any vote; repeated
    rows give repeated rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    sent = spark.sparkContext.broadcast(model)
    schema = StructType([rows.schema["id"], StructField("score", DoubleType())])
    return (rows.mapInArrow(partial(_score, model=sent), schema)
            .withColumnRenamed("id", id_column))
