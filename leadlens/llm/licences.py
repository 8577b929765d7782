"""Licences of files: from their own text, or from the nearest folder above that has a licence file.

Whole licence files, file headers and short notices are compared with licence texts, headers and notices by
the cosine of sparse TF-IDF vectors. A file's own notice counts first. Other files take the licence of the
nearest ancestor folder with a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from leadlens.llm.tables import written

#: Short notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
]

#: The file header that the GNU licences ask for.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public "
    "License for more details. You should have received a copy of the GNU {kind} Public License along with this program. "
    "If not, see <https://www.gnu.org/licenses/>."
)
#: Standard file headers. Shorter licences stand in headers as a whole.
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format(kind="General", version="2")),
    ("GPL-3.0", GNU_HEADER.format(kind="General", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(kind="Lesser General", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(kind="Lesser General", version="3")),
    ("AGPL-3.0", GNU_HEADER.format(kind="Affero General", version="3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
NOTICE = r"(?i)licen[cs]|permission|redistribut|copyright"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-]\w+)?$"
#: Who holds the rights, and since when, differs from file to file.
HOLDER = r"(?im)^[^\p{L}\p{N}\n]*copyright\b.*(\d{4}|<year>).*$"


def licence_texts() -> list[tuple[str, str]]:
    """(licence, whole text) of the licences in ``licence_texts/``."""
    found = sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found if f.name.endswith(".txt")]


def _terms(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, HOLDER, "")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _statements(text: str) -> Column:
    """Runs of neighbouring paragraphs that each speak of rights, such as a file header.

    Lines without letters or digits part the paragraphs, also within comments.
    """
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)"), lambda p: p.rlike(r"[\p{L}\p{N}]"))
    marked = F.transform(paragraphs, lambda p: F.when(p.rlike(NOTICE), p).otherwise("\x01"))
    return F.filter(F.split(F.array_join(marked, "\n"), "\x01"), lambda run: run.rlike(NOTICE))


def _sentences(text: str) -> Column:
    """The sentences that speak of rights, each within one line."""
    return F.filter(F.split(text, r"\n|(?<=[.;!?])\s+(?=\p{Lu})"), lambda s: s.rlike(NOTICE))


def _templates(spark: SparkSession) -> DataFrame:
    """(template, licence, terms): notices, headers, whole licence texts, and how these texts begin."""
    texts = licence_texts()
    rows = [(k, name, text, False) for k, (name, text) in enumerate([*NOTICES, *HEADERS, *texts])]
    rows += [(len(rows) + k, name, text, True) for k, (name, text) in enumerate(texts)]
    table = spark.createDataFrame(rows, "template int, licence string, text string, opening boolean")
    text = F.when(F.col("opening"), F.get(_statements("text"), F.lit(0))).otherwise(F.col("text"))
    return table.select("template", "licence", _terms(text).alias("terms"))


def _vectors(rows: DataFrame, key: list[str], idf: DataFrame) -> DataFrame:
    """(key, term, weight): unit TF-IDF vectors of the rows' ``terms``."""
    counts = rows.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("n"))
    weighted = counts.join(idf, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(W.partitionBy(*key)))
    return weighted.select(*key, "term", (F.col("weight") / norm).alias("weight"))


def own_licences(files: DataFrame, min_cosine: float = 0.8) -> DataFrame:
    """(path, licence, cosine): the licence of each file that states one.

    Compared are its sentences and runs of paragraphs that speak of rights, and licence files as a whole. The longest
    passage that is close to a template decides, by its closest template.
    """
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    whole = F.when(named, F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = F.array_distinct(F.concat(_sentences("text"), _statements("text"), whole))
    speaking = files.where(F.col("path").isNotNull() & F.col("text").rlike(NOTICE))
    # Equal passages are compared once, however many files have them.
    notices = speaking.select("path", F.explode(passages).alias("passage")).select("path", F.xxhash64("passage").alias("notice_id"), "passage")
    notices = written(notices, "licence-notices")
    terms = notices.groupBy("notice_id").agg(F.first("passage").alias("passage"), F.count("*").alias("files"))
    terms = written(terms.select("notice_id", "files", _terms("passage").alias("terms")), "licence-terms")
    total = terms.agg(F.sum("files").alias("total"))
    idf = terms.select("files", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.sum("files").alias("n"))
    idf = idf.join(total).select("term", (1 + F.log((F.col("total") + 1) / (F.col("n") + 1))).alias("idf"))  # one row of totals
    idf = written(idf, "licence-idf")
    templates = written(_templates(files.sparkSession), "licence-templates")
    ours = _vectors(terms, ["notice_id"], idf)
    theirs = written(_vectors(templates, ["template"], idf).withColumnRenamed("weight", "other"), "template-vectors")
    match = ours.join(theirs, "term").groupBy("notice_id", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
    match = match.where(F.col("cosine") >= min_cosine).join(templates.select("template", "licence"), "template")
    best = match.groupBy("notice_id").agg(F.max(F.struct("cosine", -F.col("template"), "licence")).alias("best"))
    found = notices.select("path", "notice_id", F.length("passage").alias("length")).join(written(best, "notice-licences"), "notice_id")
    return found.groupBy("path").agg(F.max(F.struct("length", "best"))["best"].alias("best")).select("path", "best.licence", "best.cosine")


def scan_licences(files: DataFrame, min_cosine: float = 0.8) -> DataFrame:
    """The licence of every file: path, doc_id, licence, cosine, and origin: own, folder or none.

    ``files`` has path, with ``/`` between folders, doc_id and text. Whole texts are read, however long. Of several
    notices the longest counts, and of equally close templates the one listed first. ``folder`` is the ancestor whose
    licence file decides.

    Files with a null text may inherit. Files with a null path have no folder and no licence. Repeated rows
    come back as often. A folder with several licence files takes the closest match.
    """
    own = written(own_licences(files, min_cosine), "own-licences")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    named = own.where(F.element_at(parts, -1).rlike(LICENCE_FILE))
    folders = named.select(folder.alias("folder"), F.struct("cosine", "licence").alias("match")).groupBy("folder")
    folders = written(folders.agg(F.max("match")["licence"].alias("inherited")), "folder-licences")
    # Each folder looks for its nearest licensed ancestor once, whatever the number of its files.
    depth = F.size(F.split("home", "/"))
    homes = files.where("path is not null").select(folder.alias("home")).distinct()
    above = F.transform(F.sequence(F.lit(0), depth), lambda k: F.array_join(F.slice(F.split("home", "/"), 1, k), "/"))
    ancestors = homes.select("home", F.posexplode(above).alias("level", "folder")).join(folders, "folder")
    nearest = ancestors.groupBy("home").agg(F.max(F.struct("level", "folder", "inherited")).alias("near"))
    nearest = written(nearest.select("home", "near.folder", "near.inherited"), "nearest-licences")
    rows = files.select("path", "doc_id").withColumn("home", folder).join(own, "path", "left").join(nearest, "home", "left")
    origin = F.when(F.col("licence").isNotNull(), "own").when(F.col("inherited").isNotNull(), "folder").otherwise("none")
    return rows.select("path", "doc_id", F.coalesce("licence", "inherited").alias("licence"), "cosine", origin.alias("origin"), F.when(origin == "folder", F.col("folder")).alias("folder"))
