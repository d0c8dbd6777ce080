"""The operators over a folder of stored tables, each with its production parameters.

Every function takes ``(spark, data_dir)``, reads whole tables and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.contamination import benchmark_occurrences
from heatgrid.llm.line_repeats import line_classes
from heatgrid.llm.near_duplicates import near_duplicate_classes
from heatgrid.llm.nearest_vectors import nearest_vectors
from heatgrid.llm.packing import pack_documents
from heatgrid.llm.repeated_text import remove_repeats
from heatgrid.llm.token_alignment import align_tokens, weigh_links
from heatgrid.llm.token_counts import count_tokens
from heatgrid.llm.toxicity import fit_toxicity, score_toxicity
from heatgrid.llm.url_filters import judge_urls
from heatgrid.llm.web_archives import read_archives, write_archives
from heatgrid.session import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Hosts and paths that the page query blocks or allows.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, by default the byte-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a 512-token window."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 1,024-token training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate texts of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every line of every document, and which lines come first."""
    return line_classes(table(spark, data_dir, "documents")).drop("doc")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder = run_folder(spark, "warc")
    write_archives(table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that aren't held out."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out()))
    return (score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document."""
    return benchmark_occurrences(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece vocabulary line up in every document."""
    aligned = align_tokens(table(spark, data_dir, "documents"), vocabulary(), vocabulary("piece_bpe_32k.model"))
    texts = aligned.select("doc_id", "row", "n_a", "n_b", "n_groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return texts.join(weigh_links(aligned), "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules block, and by which rule."""
    return judge_urls(table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
