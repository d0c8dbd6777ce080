"""Landing envelope of raw sensor payloads.

Every payload keeps its arrival data (``seq``, ``received_at``,
``file_source``) so a replay of the landing data reproduces the same
readings.  Parsing happens once, to VARIANT, in a narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_values as J

ENVELOPE_COLUMNS = ["seq", "received_at", "raw_payload", "file_source"]


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON payload files as the landing envelope, one row per line.

    ``received_at`` is the file's modification time and ``file_source`` its
    path.  A line keeps its ``seq`` however often and with whichever other
    files its file is read.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("value").alias("raw_payload"),
                     F.col("_metadata.file_path").alias("file_source")))
    return with_file_seq(lines)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landing files of posted payloads as the landing envelope.

    A file holds one JSON object per record, with its ``received_at`` and the
    posted text whole in ``raw_payload``, so texts may hold line breaks.
    """
    records = (spark.read.schema("received_at timestamp, raw_payload string")
               .option("recursiveFileLookup", "true").json(path)
               .select("received_at", "raw_payload", F.col("_metadata.file_path").alias("file_source")))
    return with_file_seq(records, ["received_at"])


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_upload_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read upload files that lie in a folder each, as the landing envelope.

    A folder is named ``file_source=`` and the path under which the file was
    uploaded, escaped as Spark does it, so any path comes back exactly.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))  # not one for each folder
    try:
        files = spark.read.schema("value string, file_source string").option("lineSep", "\n").text(path)
    finally:
        spark.conf.set(_LISTING_TASKS, before)
    lines = files.select(F.col("_metadata.file_modification_time").alias("received_at"),
                         F.col("value").alias("raw_payload"),
                         F.coalesce("file_source", F.lit("")).alias("file_source"))
    return with_file_seq(lines)


def stream_payload_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream new NDJSON payload files under ``path``, one row per line.

    Each file is read once (the file source records it in the checkpoint).
    Rows carry ``received_at`` (file time), ``raw_payload`` and
    ``file_source``; ``with_file_seq`` identifies them inside each micro-batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(path).select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("raw_payload"),
        F.col("_metadata.file_path").alias("file_source"))


def with_file_seq(lines: DataFrame, own: list[str] | None = None) -> DataFrame:
    """Give each line of each file a lasting ``seq``.

    It is a 64-bit hash of the file, the text, the record's ``own`` columns if
    any, and a running number among lines of the file that are equal in these.
    Equal lines are interchangeable, so no order of lines or layout of tasks
    matters.  They are counted and dealt out again: a line repeated without
    end is one row until then.
    """
    same = ["file_source", "raw_payload", *(own or [])]
    copies = lines.groupBy(*same).agg(F.count("*").alias("copies"), *([] if own else [F.max("received_at").alias("received_at")]))
    numbered = copies.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return numbered.select(F.xxhash64(*same, "copy").alias("seq"), "received_at", "raw_payload", "file_source")


def payload_shape(v: Column) -> Column:
    """'nested', 'flat_timed' or 'flat' for a parsed JSON object, else null."""
    nested = (J.is_object(v, "$.hardware") | J.is_object(v, "$.telemetry")
              | J.is_object(v, "$.tenant"))
    timed = J.json_type(v, "$.timestamp").isNotNull()
    return (F.when(~J.is_object(v), F.lit(None).cast("string"))
            .when(nested, F.lit("nested"))
            .when(timed, F.lit("flat_timed"))
            .otherwise(F.lit("flat")))


def landing_envelope(payloads: DataFrame) -> DataFrame:
    """The envelope with a parsed flag and the payload shape.

    ``is_json`` is true only for JSON objects with no repeated key at any
    level; empty text, non-objects and truncated text are false.
    """
    v = J.parse("raw_payload")
    return payloads.select(
        "seq", "received_at", "raw_payload", "file_source",
        F.coalesce(J.is_object(v), F.lit(False)).alias("is_json"),
        payload_shape(v).alias("shape"))
