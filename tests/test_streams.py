"""Streams equal their batch forms across restarts and late data.  Inputs are
the sf0.001 tables split by the test into several files (made up ordering:
the newest readings arrive first, so older readings come late)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid import tables as T
from heatgrid.sources import storage


def _split(spark, src_dir, name, dest_dir, parts, order):
    df = T.read_table(spark, src_dir, name)
    tagged = df.select(F.ntile(parts).over(Window.orderBy(*order)).alias("_part"), "*")
    for p in range(1, parts + 1):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(os.path.join(dest_dir, f"{name}.parquet"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_a_small_batch_writes_only_what_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_EVERY", 3)
    path, want = str(tmp_path / "state"), {}
    for batch in range(8):
        changed = {k: f"{batch}" if k % 2 else None for k in ([*range(500)] if not batch else [batch, batch * 40, 1_000 + batch])}
        rows = spark.createDataFrame([*changed.items()], "k long, v string")
        for _ in range(2):  # the second time as after a restart
            storage.write_changes(rows, path, batch, ["k"])
        want |= changed
        assert spark.read.parquet(f"{path}/batch={batch}").count() == len(changed)
        assert dict(map(tuple, storage.read_changes(spark, path, ["k"]).collect())) == want
    assert storage.list_partitions(spark, f"{path}-all", "batch") == ["2", "5"]
