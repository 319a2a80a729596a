"""Licences of files, from what the files say and where they lie.

Whole licence files, header comments, and paragraphs and lines that speak of a licence
are compared with full licence texts and usual notices by the cosine of their TF-IDF
vectors. A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file. DataFrame operations only.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full licence texts, named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
       "as published by the Free Software Foundation{} This program is distributed in the hope that it will be useful, "
       "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
       "PURPOSE. See the GNU {} for more details. You should have received a copy of the GNU {} along with this program.")
GNU_NAMES = (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
             ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
             ("AGPL-3.0", "Affero General Public License", "3"))
#: Notices by SPDX identifier, as they stand in file headers.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
     "for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
     "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((f"{key}-or-later", notice) for key, name, version in GNU_NAMES for whole in (
        GNU.format(name, f", either version {version} of the License, or (at your option) any later version.", name, name),)
      for notice in (whole, whole[:whole.index(" This program is distributed")])),
    *((f"{key}-only", notice) for key, name, version in GNU_NAMES for whole in (
        GNU.format(name, f", version {version} of the License.", name, name),)
      for notice in (whole, whole[:whole.index(" This program is distributed")])),
)
#: Lines worth comparing, and files that speak for their directory.
SPEAKS = r"(?i)licen[cs]e|copyright|permission is hereby|redistribution and use"
#: such as LICENSE, COPYING.LESSER or LICENSE-MIT.txt; a program of that name doesn't.
LICENCE_FILE = (r"(?i)(^|/)(licen[cs]es?|copying|notice)([-.][^/]*)?"
                r"(?<!\.(py|js|ts|go|rs|rb|sh|cs|java|c|h|cc|cpp|hpp|php|sql|css|json|toml|xml|ya?ml))$")
#: A comment with an end at the top of a file, and lines that are comments by their first characters.
TOP_COMMENT = r"(?s)\A(?:#![^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|\{-.*?-\})"
COMMENT_LINE = r"^\s*(#|//|--|;|%|'|!|\*|dnl\b|(?i:rem)\b|$)"


def licence_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts: ``licence``, ``notice``."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame([*NOTICES, *texts], "licence string, notice string")


def term_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """How often each word stands in ``text``: ``key``, ``term``, ``count``."""
    words = F.transform(F.split(F.lower(text), r"[^a-z0-9.\-]+"), lambda w: F.rtrim(w, F.lit(".")))
    return (texts.select(key, F.explode(F.filter(words, lambda w: w.rlike("[a-z0-9]"))).alias("term"))
            .groupBy(key, "term").count())


def notice_matches(passages: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """The notice most like each of ``passages`` (``id``, ``passage``): ``id``, ``licence``, ``similarity``.

    Words that fewer notices hold weigh more. A licence with a version only counts if
    the passage names that version. Of equally similar licences, the first by name is taken.
    """
    notices = notices.dropna().distinct().withColumn("notice_id", F.struct("licence", F.xxhash64("notice").alias("text")))
    known = term_counts(notices, "notice_id", "notice")
    rarity = F.log((F.col("total") + 1) / (F.coalesce("holders", F.lit(0)) + 1)) + 1
    total = notices.agg(F.count("*").alias("total"))
    holders = known.groupBy("term").agg(F.count("*").alias("holders"))
    known = known.join(holders, "term").join(F.broadcast(total)).withColumn("y", F.col("count") * rarity)
    spoken = (term_counts(passages, "id", "passage").join(F.broadcast(holders), "term", "left").join(F.broadcast(total))
              .select("id", "term", (F.col("count") * rarity).alias("x")))
    norms = spoken.groupBy("id").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("x_norm"))
    known_norms = known.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("y_norm"))
    version = F.regexp_extract("notice_id.licence", r"-([0-9]+\.[0-9]+)", 1)
    named = (version == "") | F.col("term").isin(version, F.regexp_replace(version, r"\.0$", ""))
    known = known.select("notice_id", "term", "y", named.alias("named"))
    dots = (spoken.join(F.broadcast(known), "term").groupBy("id", "notice_id")
            .agg(F.sum(F.col("x") * F.col("y")).alias("dot"), F.max("named").alias("named")).filter("named"))
    cosine = F.round(F.col("dot") / F.col("x_norm") / F.col("y_norm"), 6).alias("similarity")
    return (dots.join(norms, "id").join(F.broadcast(known_norms), "notice_id")
            .select("id", F.col("notice_id.licence"), cosine)
            .filter(F.col("similarity") >= least).groupBy("id")
            .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best"))
            .select("id", "best.licence", (-F.col("best.far")).alias("similarity")))


def speaking_passages() -> Column:
    """What of ``text`` may be a notice, the widest first: ``rank``, ``passage``."""
    lines = F.split("text", r"\R")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True)
    top = F.regexp_extract("text", TOP_COMMENT, 1)
    top = F.when(top != "", top).otherwise(
        F.array_join(F.when(code > 0, F.slice(lines, F.lit(1), (code - 1).cast("int"))).otherwise(lines), "\n"))
    parts = [F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")), F.array(top),
             F.split("text", r"\R[\s#*/;%-]*\R"), lines]
    ranked = [F.transform(F.filter(F.coalesce(part, F.array().cast("array<string>")), lambda p: p.rlike(SPEAKS)),
                          lambda p, rank=rank: F.struct(F.lit(rank).alias("rank"), F.trim(p).alias("passage")))
              for rank, part in enumerate(parts)]
    return F.array_distinct(F.concat(*ranked))


def scan_licences(files: DataFrame, notices: DataFrame | None = None, least: float = 0.6) -> DataFrame:
    """Add ``licence``, ``similarity`` and ``licence_from`` to ``files`` (``path``, ``text``).

    ``licence_from`` is the file's own path if its text, header, or a paragraph or line
    of it is at least ``least`` similar to a notice; the widest of these decides. Or else it is the nearest directory above it with a
    licence file that is; all three are null if there is none. Columns of these names
    are replaced, ``text`` is left out, all rows and other columns stay. Null texts
    say nothing, and a null path has no directory.
    """
    notices = licence_notices(files.sparkSession) if notices is None else notices
    files = files.drop("licence", "similarity", "licence_from")
    kept = [c for c in files.columns if c != "text"]
    # Files of equal text are looked at once. Silent ones match nothing; keys of their own keep them apart.
    speaks = F.col("text").rlike(SPEAKS)
    alike = F.concat(F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)).cast("string"), F.sha2("text", 256))
    files = files.withColumn("_key", F.when(speaks, alike).otherwise(F.col("path")))
    passages = (files.filter(speaks).select("_key", F.explode(speaking_passages()).alias("_said"))
                .select("_key", "_said.*", F.unhex(F.substring(F.sha2("_said.passage", 256), 1, 32)).alias("id")))
    # Dealt by id alone, so that counting a passage's words and comparing them needs no other shuffle.
    matches = notice_matches(passages.select("id", "passage").dropDuplicates(["id"]), notices, least)
    said = (passages.select("_key", "rank", "id").distinct().join(matches, "id").groupBy("_key")
            .agg(F.min(F.struct("rank", (-F.col("similarity")).alias("far"), "licence")).alias("_own")))
    files = files.join(said, "_key", "left").drop("text", "_key")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    folders = (files.filter(F.col("path").rlike(LICENCE_FILE) & F.col("_own").isNotNull())
               .groupBy(folder.alias("_folder")).agg(F.min("_own").alias("_given")))
    parts = F.split(folder.alias("folder"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.filter("_own IS NULL AND path IS NOT NULL").select(folder.alias("_home"), above.alias("_above"))
                 .distinct().select("_home", F.explode("_above").alias("_folder")).join(folders, "_folder")
                 .groupBy("_home").agg(F.max(F.struct(F.length("_folder").alias("depth"), "_folder", "_given"))
                                       .alias("_near")))
    files = files.withColumn("_home", folder).join(inherited, "_home", "left")
    best = F.coalesce("_own", "_near._given")
    return files.select(*kept, best["licence"].alias("licence"), (-best["far"]).alias("similarity"),
                        F.when(F.col("_own").isNotNull(), F.col("path")).otherwise(F.col("_near._folder"))
                        .alias("licence_from"))
