"""The pipeline and each of its stages on odd rows: missing and repeated ids, and extra columns of any name."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from heatgrid.llm.contamination import benchmark_occurrences

EXTRA = ["row", "key", "_gone", "two words", "a.b", "doc", "gone", "score"]


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    """Stored documents, then repeated rows, rows without an id or text, and extra columns."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    nameless = docs.limit(20).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(docs.limit(10)).union(nameless).union(docs.limit(3).withColumn("text", F.lit(None).cast("string")))
    return docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in EXTRA]).persist()


@pytest.mark.parametrize(("name", "stage"), P.STAGES[:-1])
def test_stages_keep_all_columns(spark, sf0001, documents, name, stage):
    kept = stage(spark, documents, sf0001)
    assert kept.columns == documents.columns
    rows = kept.select("doc_id", *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(EXTRA)]).collect()
    assert all(tuple(r)[1:] == tuple(r.doc_id is not None and f"{c}{r.doc_id}" or None for c in EXTRA) for r in rows)
    assert len(rows) == documents.count() if name == "line_dedup" else 0 < len(rows) <= documents.count()
    assert stage(spark, documents.limit(0), sf0001).count() == 0


def test_contaminated_rows_go_by_their_own_text(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 50").first().text
    rows = [(None, f"so {item} it"), (None, "clean"), (1, "clean"), (1, item), (2, None)]
    kept = P.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf0001)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], rows[2], rows[4]]))


def test_long_runs_of_spaces_need_little_memory(spark):
    # Made-up code items with indented lines, whose grams of spaces fit everywhere in the texts.
    items = [(k, "\n".join(f"{' ' * 12}value_{k}_{n} = call({n * k})" for n in range(4))) for k in range(200)]
    texts = [(1, " " * 6_000), (2, " " * 2_000 + items[7][1] + " " * 2_000), (3, "x")]
    found = benchmark_occurrences(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert (2, 7) in {(r.doc_id, r.item_id) for r in found.collect()} and not found.where("doc_id != 2").count()


def test_all_stages_run(spark, sf0001, tmp_path, documents):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    documents.select(*[F.col(f"`{c}`") for c in documents.columns if "." not in c and " " not in c]).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = P.run(spark, str(tmp_path))
    assert pieces.count() > 50 and {"doc_id", "sequence_id", "offset"} <= set(pieces.columns)
