"""Licences of files: from their own notices, else from the nearest directory.

A file that grants rights is compared with whole standard headers and licence
texts: the share of a text's runs of three words, by TF-IDF weight, that the
file holds anywhere, however its lines are wrapped.  A single line that names a
licence is compared with short standard notices by the cosine of sparse TF-IDF
vectors, weighted by all notices found.  An SPDX identifier is taken as it is.
A licence file speaks for its directory; a file without a notice of its own
takes the licence of the nearest directory above it that has one.  Everything
runs in DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.session import run_folder

CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Standard notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0-only", "GNU General Public License version 2"),
    ("GPL-3.0-only", "GNU General Public License version 3"),
    ("LGPL-2.1-only", "GNU Lesser General Public License version 2.1"),
    ("LGPL-3.0-only", "GNU Lesser General Public License version 3"),
    ("AGPL-3.0-only", "GNU Affero General Public License version 3"),
    *((f"CC-{kind}-{v}", text) for kind, name in CC_KINDS.items() for v in CC_VERSIONS
      for text in (f"Licensed under CC {kind} {v}", f"Creative Commons {name} {v} International License")),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal public domain dedication"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
_GNU = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version")
# Standard headers of source files; whole licences are in the folder licence_texts.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("GPL-2.0-only", "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                     "License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0-or-later", _GNU.format("General Public License", 2)),
    ("GPL-3.0-or-later", _GNU.format("General Public License", 3)),
    ("LGPL-2.0-or-later", _GNU.format("Library General Public License", 2)),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", 3)),
    *((f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International {end}") for kind, name in CC_KINDS.items()
      for end in ("License", "Public License")),
]
NAMES_LICENCE = r"(?i)\blicen[cs]ed?\b|\bspdx\b|\bpublic domain\b"
# Wording that grants rights, also where a comment's lines wrap.
GRANTS_RIGHTS = (r"(?i)\blicen[cs]ed\W+under\b|\bspdx-license-identifier\b|\bredistribution\W+and\W+use\b"
                 r"|\bpermission\W+(is\W+hereby\W+granted|to\W+use)\b"
                 r"|\b(released|distributed|terms\W+of)\b[^.]{0,80}\blicen[cs]e\b")
SPDX_TAG = r"(?i:spdx-license-identifier):\s*\(?([A-Za-z0-9.+-]+(?:\s+(?:AND|OR|WITH)\s+[A-Za-z0-9.+-]+)*)"
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def _terms(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Terms of each row with their counts."""
    return df.select(*keys, F.explode(_words(text)).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))


def notice_scores(notices: DataFrame) -> DataFrame:
    """The best standard notice of each distinct notice text: notice, licence, score.

    Ties go to the first identifier in alphabetical order.
    """
    spark = notices.sparkSession
    distinct = notices.groupBy("notice").agg(F.count("*").alias("copies"))
    terms = _terms(distinct, "notice", "notice", "copies")
    total = notices.count()
    rarity = terms.groupBy("term").agg(F.sum("copies").alias("df")).select("term", F.log((total + 1) / (F.col("df") + 1)).alias("r"))
    weight = F.col("n") * (1 + F.coalesce("r", F.log(F.lit(total + 1.0))))

    def weighted(of: DataFrame, key: str) -> DataFrame:
        vectors = of.join(rarity, "term", "left").withColumn("w", weight)
        norms = vectors.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return vectors.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias(f"w_{key}"))

    standard = spark.createDataFrame([(k, *x) for k, x in enumerate(NOTICES)], "template int, licence string, text string")
    cosine = (weighted(terms, "notice").join(weighted(_terms(standard, "text", "template"), "template"), "term")
              .groupBy("notice", "template").agg(F.sum(F.col("w_notice") * F.col("w_template")).alias("score")))
    best = (cosine.join(standard, "template").groupBy("notice", "licence").agg(F.max("score").alias("score"))
            .groupBy("notice").agg(F.max("score").alias("score"), F.collect_list(F.struct("licence", "score")).alias("all")))
    tied = F.filter("all", lambda x: x["score"] == F.col("score"))
    return best.select("notice", F.array_min(F.transform(tied, lambda x: x["licence"])).alias("licence"), "score")


def _runs(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Distinct runs of three words of each row, hashed."""
    words = df.select(*keys, _words(text).alias("words")).where("size(words) >= 3")
    runs = F.expr("transform(sequence(0, size(words) - 3), k -> xxhash64(words[k], words[k + 1], words[k + 2]))")
    return words.select(*keys, F.explode(F.array_distinct(runs)).alias("run"))


def text_scores(texts: DataFrame) -> DataFrame:
    """Standard headers and licences in each text (``file``, ``text``): file, licence, held, score.

    ``score`` is the share of the standard text that the file holds and
    ``held`` the weight of that share, which is larger for longer texts.
    """
    full = [(path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
    standard = texts.sparkSession.createDataFrame([(k, *x) for k, x in enumerate(full + HEADERS)], "template int, licence string, text string")
    runs = _runs(standard, "text", "template", "licence")
    rarity = runs.groupBy("run").agg((1 + F.log(F.lit(len(full + HEADERS)) / F.count("*"))).alias("w"))
    weighted = runs.join(rarity, "run")
    whole = weighted.groupBy("template").agg(F.sum("w").alias("whole"))
    return (_runs(texts, "text", "file").join(F.broadcast(weighted.join(whole, "template")), "run")
            .groupBy("file", "template", "licence", "whole").agg(F.round(F.sum("w"), 6).alias("held"))
            .select("file", "licence", "held", F.least(F.lit(1.0), F.col("held") / F.col("whole")).alias("score")))


def scan_licences(files: DataFrame, least_score: float = 0.5, path_column: str = "path", text_column: str = "text",
                  id_column: str = "doc_id", least_share: float = 0.8) -> DataFrame:
    """Licence of every file, its score and its origin (``notice``, ``directory`` or null).

    The whole text is read.  An SPDX identifier comes first, then the longest
    standard header or licence of which the file holds at least
    ``least_share``, then the best line with at least ``least_score``; ties go
    to the first identifier in alphabetical order.  A file that grants rights
    in words not recognised, or a licence file of that kind, is ``unknown``
    without a score and inherits nothing.  Null and empty texts have no notice;
    files without a path take part with their own notices only.  Repeated rows
    give repeated rows.  With several licence files in a directory the best
    score counts.
    """
    spark = files.sparkSession
    folder = run_folder(spark, "licences")
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    licence_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)) & F.col("text").rlike(r"\w")
    grants = F.coalesce(F.col("text").rlike(GRANTS_RIGHTS) | licence_file, F.lit(False))
    rows = staged(rows.withColumn("grants", grants)
                  .select("id", "path", "grants", F.when(F.col("grants") | F.col("text").rlike(NAMES_LICENCE), F.col("text")).alias("text"))
                  .withColumn("file", F.monotonically_increasing_id()), folder)
    texts = rows.where("text is not null").select("file", "text")
    lines = texts.select("file", F.explode(F.split("text", "\n")).alias("notice")).where(F.col("notice").rlike(NAMES_LICENCE))

    def candidates(df: DataFrame, order: int, held: Column, score: Column) -> DataFrame:
        return df.select("file", F.struct(F.lit(order).alias("order"), (-held).alias("held"), (-score).alias("lack"), "licence").alias("found"))

    one = F.lit(1.0)
    tagged = texts.select("file", F.regexp_extract("text", SPDX_TAG, 1).alias("licence")).where("licence != ''")
    worded = text_scores(texts).where(F.col("score") >= least_share)
    named = lines.join(notice_scores(lines.select("notice")).where(F.col("score") >= least_score), "notice")
    own = (candidates(tagged, 0, one, one).union(candidates(worded, 1, F.col("held"), F.col("score")))
           .union(candidates(named, 2, one, F.col("score"))).groupBy("file").agg(F.min("found").alias("found"))
           .select("file", F.struct((-F.col("found.lack")).alias("score"), F.col("found.licence").alias("licence")).alias("own")))
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    unknown = F.when(F.col("grants"), F.struct(F.lit(None).cast("double").alias("score"), F.lit(UNKNOWN).alias("licence")))
    rows = (rows.select("file", "id", "path", "grants", directory.alias("directory")).join(own, "file", "left")
            .withColumn("own", F.coalesce("own", unknown)))

    # Directories are few beside files: nearest licences are found once for each.
    stated = (rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
              .groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("stated")))
    depth = F.size(F.split("directory", "/"))
    ancestors = F.transform(F.sequence(F.lit(0), depth), lambda n: F.array_join(F.slice(F.split("directory", "/"), 1, n), "/"))
    nearest = (rows.where("directory is not null").select("directory").distinct()
               .select("directory", F.explode(F.array_distinct(ancestors)).alias("above")).join(stated, "above")
               .groupBy("directory").agg(F.max_by("stated", F.length("above")).alias("inherited")))
    found = F.coalesce("own", "inherited")
    return (rows.join(nearest, "directory", "left")
            .select(F.col("id").alias(id_column), F.col("path").alias(path_column), found["licence"].alias("licence"),
                    found["score"].alias("score"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("origin")))
