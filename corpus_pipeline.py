"""Clean a document corpus for training: five stages from raw documents to packed sequences.

Each stage works on everything that the one before it kept; all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.contamination import benchmark_occurrences
from heatgrid.llm.line_repeats import without_repeated_lines
from heatgrid.llm.near_duplicates import near_duplicate_classes
from heatgrid.llm.packing import pack_documents
from heatgrid.llm.queries import held_out, table, vocabulary
from heatgrid.llm.staging import staged
from heatgrid.llm.toxicity import fit_toxicity, score_toxicity
from heatgrid.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at least 0.5."""
    model = fit_toxicity(docs.select("doc_id", "text"), table(spark, sf_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model, id_column="row")
    return scored.where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of the corpus; every document stays."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the least id.

    Ids may be repeated or missing; a document with an id is kept before one without.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), run_folder(spark, "numbered"))
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "key")
    classes = near_duplicate_classes(rows.select(order.alias("order"), "row.text"), id_column="order", count_links=False)
    kept = classes.where("order.key = class_id.key").select("order.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; each row is judged by its own text, whatever its id."""
    rows = docs.select(F.xxhash64("text").alias("key"), F.struct("*").alias("row"))
    found = benchmark_occurrences(rows.select("key", "row.text"), table(spark, sf_dir, "benchmark"), id_column="key")
    return rows.join(found.select("key").distinct(), "key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
