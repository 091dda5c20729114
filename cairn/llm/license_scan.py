"""Find the licence of every file, from its own notice or from a licence file above it.

Whole licence files, whole headers and their paragraphs are compared with full licence texts
and headers by the cosine of sparse TF-IDF vectors, single clauses with short notices, and
SPDX lines are read as they are.  Files without a notice inherit from the licence file in the
nearest directory above them.  All steps are built-in Spark expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.frames import need, stored

#: Licences that are often named by their SPDX identifier or a form of it.
NAMED = ("MIT", "ISC", "Unlicense", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
#: Usual notices of common licences, by SPDX identifier.
NOTICES = (
    *((name, form.format(name)) for name in NAMED for form in ("License {}", "This project is licensed under the terms of the {} License")),
    ("GPL-2.0", "License GPLv2"),
    ("GPL-3.0", "License GPLv3"),
    ("BSD-3-Clause", "governed by a BSD-style license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)

GNU_GRANT = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} General Public License "
             "as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version. ")
GNU_REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details. "
            "You should have received a copy of the GNU {0} General Public License along with this program.")
GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3"))
#: Whole headers and their granting paragraphs; full licence texts lie in the folder ``licenses``.
HEADERS = (
    *((name, part.format(kind, version)) for name, kind, version in GNU for part in (GNU_GRANT, GNU_GRANT + GNU_REST)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
                   "express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)

#: Only texts with one of these can be a notice.
TELLING = r"(?i)licen[cs]e|permission is|redistribut|public domain|spdx|free software"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"
#: A heading that names no licence, and the line breaks and underlining before the line that does.
HEADING = r"(?im)^([ \t#*/=]*licen[cs]e[ \t#*:=]*)\r?\n(?:[ \t=-]*\r?\n)*+"
#: Where one clause of a line ends and the next begins.
CLAUSE_ENDS = r"(?<=[.;!?])\s+|\s+[-\u2013\u2014]+\s+|[()|]|/\*|\*/"
#: Clauses that say which licence does not hold.
DENIAL = r"(?i)\b(not|never|no longer|isn.t|nor)\b.{0,60}\b(under|licen[cs]ed|released)\b"
LEAST_SIMILARITY = 0.6
#: What a word that no notice has weighs, as a share of the weight of the rarest ones.
UNKNOWN_WORD = 0.9
#: The least similarity for whole files, headers and paragraphs, which hold names and years besides.
LEAST_WHOLE = 0.7
SPDX = r"(?i:SPDX-License-Identifier):\s*([(]*[A-Za-z0-9][\w.+-]*[)]*(?: +(?:AND|OR|WITH) +[(]*[A-Za-z0-9][\w.+-]*[)]*)*)"
#: What opens or closes a comment line.
COMMENT = r"^\s*(#|//|/?\*|;|--|%|<!--)"


def words_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def whole_templates() -> list[tuple[str, str]]:
    """Headers and full licence texts.  The Affero text follows the general one but for its name and one section."""
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in package_files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    affero = re.sub(r"(?i)(GNU)\s+(General)", r"\1 Affero \2", dict(full)["GPL-3.0"])
    return [*HEADERS, *sorted(full), ("AGPL-3.0", affero)]


def best_matches(units: DataFrame, templates: Sequence[tuple[str, str]], least: float, unknown: float = 1.0, versions: bool = False) -> DataFrame:
    """The best template of each ``unit`` of a ``path``: ``path``, ``rank``, ``similarity`` and ``license``.

    Words weigh by how few licences have them, so words of every licence hardly count; words of no
    template weigh ``unknown`` times as much as the rarest.  With ``versions``, a unit without the
    numbers of a template is not like it at all.  The time grows linearly with the length of a unit.
    """
    texts = [Counter(words_of(t)) for _, t in templates]
    holders = defaultdict(set)
    for (name, _), text in zip(templates, texts):
        for word in text:
            holders[word].add(name)
    names = len({name for name, _ in templates})
    idf = {w: math.log((1 + names) / len(h)) for w, h in holders.items()}
    lengths = [math.sqrt(sum((n * idf[w]) ** 2 for w, n in t.items())) for t in texts]
    rows = [(w, v, [t[w] * v * v / length for t, length in zip(texts, lengths)]) for w, v in idf.items()]
    weights = F.broadcast(units.sparkSession.createDataFrame(rows, "word string, idf double, dots array<double>"))
    words = units.select("path", "rank", F.xxhash64("unit").alias("id"), F.explode(F.split(F.lower("unit"), "[^a-z0-9]+")).alias("word")) \
        .where("word <> ''").groupBy("path", "rank", "id", "word").agg(F.count("*").alias("n"))
    square = F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(unknown * math.log(1 + names))), F.lit(2)))
    numbers = F.collect_set(F.when(F.col("idf").isNotNull() & F.col("word").rlike("^[0-9]+$"), F.col("word")))
    sums = words.join(weights, "word", "left").groupBy("path", "rank", "id").agg(
        square.alias("square"), *([numbers.alias("numbers")] if versions else []), *(F.sum(F.col("n") * F.col("dots")[i]).alias(f"dot_{i}") for i in range(len(texts))))
    scores = []
    for i, ((name, _), text) in enumerate(zip(templates, texts)):
        cosine = F.coalesce(f"dot_{i}", F.lit(0.0)) / F.sqrt("square")
        for number in sorted(w for w in text if versions and w.isdigit()):
            cosine = F.when(F.array_contains("numbers", number), cosine).otherwise(0.0)
        scores.append(F.struct(cosine.alias("similarity"), F.lit(name).alias("license")))
    return sums.select("path", "rank", F.array_max(F.array(*scores)).alias("best")).where(F.col("best.similarity") >= least).select("path", "rank", "best.*")


def notices(files: DataFrame, path: str, text: str) -> DataFrame:
    """The notice of each path that has one: ``path``, ``license`` and ``similarity``.

    An SPDX line counts first, then the whole licence file or header, then a paragraph, then a clause.
    A clause that denies a licence, as in "not released under", names none.
    """
    telling = files.where(F.col(text).rlike(TELLING)).select(F.col(path).alias("path"), F.split(text, "\r?\n").alias("lines"), F.col(text).alias("text"))
    lines = telling.select("path", F.explode("lines").alias("line")).where(F.col("line").rlike(TELLING))
    named = lines.select("path", F.lit(4).alias("rank"), F.lit(1.0).alias("similarity"), F.regexp_extract("line", SPDX, 1).alias("license")).where("license <> ''")
    clauses = telling.select("path", F.explode(F.split(F.regexp_replace("text", HEADING, "$1 "), "\r?\n")).alias("line")).where(F.col("line").rlike(TELLING)) \
        .select("path", F.lit(1).alias("rank"), F.explode(F.split("line", CLAUSE_ENDS)).alias("unit"))
    single = best_matches(clauses.where(F.col("unit").rlike(TELLING) & ~F.col("unit").rlike(DENIAL)), NOTICES, LEAST_SIMILARITY, UNKNOWN_WORD, versions=True)

    code = F.array_position(F.transform("lines", lambda line: ~(line.rlike(COMMENT) | (F.trim(line) == ""))), True)
    header = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE) | (code == 0), F.col("lines")).otherwise(F.slice("lines", 1, F.greatest(code - 1, F.lit(0)).cast("int")))
    parted = F.concat(header, F.array(F.lit("")), F.slice("lines", F.size(header) + 1, F.size("lines")))
    bare = F.array_join(F.transform(parted, lambda line: F.regexp_replace(line, r"^[\s#/*;%<!-]+|\s+$", "")), "\n")
    units = F.concat(F.array(F.struct(F.lit(3).alias("rank"), F.array_join(header, "\n").alias("unit"))),
                     F.transform(F.split(bare, "\n\n+"), lambda part: F.struct(F.lit(2).alias("rank"), part.alias("unit"))))
    whole = best_matches(telling.select("path", F.explode(units).alias("u")).select("path", "u.*").where(F.col("unit").rlike(TELLING)), whole_templates(), LEAST_WHOLE)
    found = named.unionByName(whole).unionByName(single)
    return found.groupBy("path").agg(F.max(F.struct("rank", "similarity", "license")).alias("best")).select("path", "best.license", "best.similarity")


def parent(path: Column) -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without its text, with ``license``, ``found_in`` (notice, directory or none),
    ``similarity`` and ``license_path`` (the file that names the licence).

    A notice in the file itself counts first.  Otherwise the nearest directory above that has a
    licence file decides; of several there, the one with the clearest notice, then the first by
    path.  A NULL path inherits nothing and a NULL text has no notice.  Every row is kept, and
    rows with the same path are the same file.
    """
    need(files, path, text)
    own = stored(notices(files, path, text), "license_notices")
    places = own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)) \
        .groupBy(parent(F.col("path")).alias("above")) \
        .agg(F.min_by(F.struct("license", "similarity", F.col("path").alias("license_path")), F.struct(-F.col("similarity"), "path")).alias("given"))
    folders = files.where(F.col(path).isNotNull()).select(parent(F.col(path)).alias("folder")).distinct()
    steps = F.split("folder", "/")
    upward = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.concat_ws("/", F.slice(steps, 1, n)))
    nearest = folders.select("folder", F.explode(F.array_distinct(upward)).alias("above")).join(places, "above") \
        .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    kept = [c for c in files.columns if c.lower() not in {text.lower(), "license", "found_in", "similarity", "license_path"}]
    rows = files.select(*(F.col(f"`{c}`") for c in kept), parent(F.col(path)).alias("__folder"), F.col(path).alias("__path"))
    joined = rows.join(own.select(F.col("path").alias("__own"), F.struct("license", "similarity", F.col("path").alias("license_path")).alias("__notice")),
                       F.col("__path") == F.col("__own"), "left").join(nearest, F.col("__folder") == F.col("folder"), "left")
    found = F.coalesce("__notice", "given")
    how = F.when(F.col("__notice").isNotNull(), "notice").when(F.col("given").isNotNull(), "directory").otherwise("none")
    return joined.select(*(F.col(f"`{c}`") for c in kept), found["license"].alias("license"), how.alias("found_in"),
                         found["similarity"].alias("similarity"), found["license_path"].alias("license_path"))
