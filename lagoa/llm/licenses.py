"""Licences of files, from their own notices or from their folders.

Lines, paragraphs and the leading comment of a file, and licence files as a whole,
are compared with the usual notices and full licence texts by the cosine of sparse
TF-IDF vectors.  Word weights come from these templates, so a file's licence does
not depend on the other files.  A file without a notice of its own takes the
licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder

MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
#: What every notice has somewhere.
_STEM = r"(?i)licen[sc]|public domain|permission|redistribut|creative commons|\bcc[ -]?(by|0)\b|\b[al]?gpl"
#: A paragraph that puts its file under some terms, and one that only points to a licence file.
_STATES = (
    r"(?i)\blicen[sc]ed\s+(\w+\s+){0,3}(under|by|for|to)\b|\blicen[sc]e\s*:\s*\w|\bpermission\s+(\w+\s+){0,3}granted\b"
    r"|\b(released|distributed|published|available|governed|subject|provided)\s+(\w+\s+){0,3}(under|by|to|into)\b.{0,80}\b(licen[sc]e|public\s+domain|cc|[al]?gpl)"
)
_POINTS = r"\b(LICEN[SC]E|COPYING)\b(\.\w+)?|(?i)\blicen[sc]e\s+file\b"
_TAG = r"SPDX-License-Identifier:\s*(\(?[\w.+-]+\)?(?: (?:AND|OR|WITH) \(?[\w.+-]+\)?)*)"
#: Lines that name a holder only; they differ from file to file.
_HOLDER = r"(?im)^(?!.*licen[sc]).*(copyright|\(c\)|©).*\d{4}.*$"
_COMMENT_LINE = r"^\s*($|#|//|/?\*|--|;|%|dnl\b|rem\b|\.\.)"
_COMMENT_BLOCK = r'\A(?:\s*#![^\n]*)?\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?""")'


def _usual_notices() -> list[tuple[str | None, str]]:
    """Notices by SPDX identifier; None where the wording leaves the version open."""
    names: list[tuple[str | None, str]] = [
        ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0"), ("MIT", "the MIT License"), ("MIT", "MIT"),
        ("ISC", "the ISC License"), ("0BSD", "the Zero-Clause BSD License"), ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-2-Clause", "the Simplified BSD License"), ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the New BSD License"),
        ("BSD-3-Clause", "a BSD style license"), ("Zlib", "the zlib License"), ("BSL-1.0", "the Boost Software License, Version 1.0"),
        ("Unlicense", "the Unlicense"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    ]
    for name, short, versions in [("Mozilla", "MPL", ("1.1", "2.0")), ("Eclipse", "EPL", ("1.0", "2.0"))]:
        for v in versions:
            names += [(f"{short}-{v}", f"the {name} Public License, version {v}"), (f"{short}-{v}", f"{short} {v}")]
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        long = parts.replace("BY", "Attribution").replace("SA", "ShareAlike").replace("NC", "NonCommercial").replace("ND", "NoDerivatives")
        names += [(None, f"CC {parts}"), (None, f"the Creative Commons {long} License")]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = "International" if v == "4.0" else "Unported" if v == "3.0" else "Generic"
            names += [(f"CC-{parts}-{v}", f"CC {parts} {v}"), (f"CC-{parts}-{v}", f"the Creative Commons {long} {v} {scope} License")]
    notices: list[tuple[str | None, str]] = []
    for kind, short, versions in [("", "GPL", ("1", "2", "3")), ("Lesser ", "LGPL", ("2.1", "3")), ("Affero ", "AGPL", ("3",))]:
        gnu = f"the GNU {kind}General Public License"
        names += [(None, gnu), (None, f"the {short}")]
        for v in versions:
            full = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            names += [(f"{full}-only", x) for x in (f"{gnu}, version {v}", f"{gnu} v{v}.0", f"{short} {v}.0", f"{short}v{v}", f"the {short} version {v}")]
            names.append((f"{full}-or-later", f"{gnu}, version {v} or later"))
            start = f"This program is free software; you can redistribute it and/or modify it under the terms of {gnu} as published by the Free Software Foundation; "
            hope = (
                " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY"
                f" or FITNESS FOR A PARTICULAR PURPOSE. See {gnu} for more details. You should have received a copy of {gnu} along with this program"
            )
            site = ". If not, see <https://www.gnu.org/licenses/>."
            post = "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
            for end, which in [("only", f"version {v} of the License."), ("or-later", f"either version {v} of the License, or (at your option) any later version.")]:
                notices += [(f"{full}-{end}", start + which + rest) for rest in ("", hope + site, hope + post)]
    notices += [(spdx, f"{verb} under {name}") for spdx, name in names for verb in ("Licensed", "Released", "Distributed", "This work is licensed", "This software is licensed")]
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    return notices + [
        ("Apache-2.0", apache),
        ("Apache-2.0", apache + " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
         ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
         " See the License for the specific language governing permissions and limitations under the License."),
        ("BSD-3-Clause", "Use of this source code is governed by a BSD style license"),
        ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
        ("MIT", "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree."),
        ("MPL-2.0", "This source code is subject to the terms of the Mozilla Public License, version 2.0"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,"
         " You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"
         " https://www.eclipse.org/legal/epl-2.0/"),
        ("EPL-2.0", "Eclipse Public License - v 2.0"),
        ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ]


NOTICES = _usual_notices()


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier, as far as telling them apart needs."""
    return [(p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _vectors(templates: list[tuple[str | None, str]]) -> tuple[list[tuple[str, float, list[tuple[int, float]]]], float]:
    """Each word with its weight and its share in the templates that have it, and
    the weight of a word that none has."""
    counts = [Counter(re.findall("[a-z0-9]+", re.sub(_HOLDER, "", text).lower())) for _, text in templates]
    having = Counter(w for c in counts for w in c)
    weight = {w: math.log((len(templates) + 1) / (n + 1)) + 1 for w, n in having.items()}
    shares = defaultdict(list)
    for number, count in enumerate(counts):
        vector = {w: (1 + math.log(n)) * weight[w] for w, n in count.items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        for w, x in vector.items():
            shares[w].append((number, x / norm))
    return [(w, weight[w], shares[w]) for w in sorted(weight)], math.log(len(templates) + 1) + 1


def _passages(name: Column) -> Column:
    """What is compared of a text: ``passage``, and whether it ``states`` terms even
    if it resembles no template."""
    text = F.regexp_replace("text", "\r\n?", "\n")
    lines = F.split(text, "\n")
    bare = F.regexp_replace(text, _HOLDER, "")
    code = F.array_position(F.transform(lines, lambda x: x.rlike("(?i)" + _COMMENT_LINE)), False)
    comment = F.array_join(F.slice(lines, F.lit(1), F.when(code == 0, F.size(lines)).otherwise(code.cast("int") - 1)), "\n")
    comments = F.array(*[F.regexp_replace(c, _HOLDER, "") for c in (comment, F.regexp_extract(text, _COMMENT_BLOCK, 0))])
    whole = F.when(name.rlike(LICENSE_FILE), F.array(bare)).otherwise(F.array().cast("array<string>"))

    def marked(values: Column, states) -> Column:
        return F.transform(F.filter(values, lambda x: x.rlike(_STEM)), lambda x: F.struct(x.alias("passage"), states(x).alias("states")))

    paragraphs = F.split(bare, r"\n[^\p{L}\p{N}\n]*\n")
    return F.concat(
        marked(F.concat(lines, comments), lambda x: F.lit(False)),
        marked(paragraphs, lambda x: x.rlike(_STATES) & ~x.rlike(_POINTS)),
        marked(whole, lambda x: F.lit(True)),
    )


def own_licenses(files: DataFrame, templates: list[tuple[str | None, str]], min_cosine: float) -> DataFrame:
    """``path``, ``own_license`` and ``cosine`` of each file with a notice: the one
    that any of its passages resembles most, of equal ones the first by name.  An
    SPDX tag counts as it stands.  Terms that resemble no template give nulls.  Who
    holds the rights is no notice."""
    spark = files.sparkSession
    words, rarest = _vectors(templates)
    table = F.broadcast(spark.createDataFrame(words, "word string, weight double, shares array<struct<template int, share double>>"))
    names = F.broadcast(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(templates)], "template int, license string"))
    found = files.filter(F.col("text").rlike(_STEM)).select("path", F.explode(_passages(F.element_at(F.split("path", "/"), -1))).alias("p"))
    found = found.select("path", "p.*").select("*", F.md5("passage").alias("id"), F.regexp_extract("passage", _TAG, 1).alias("tag"))
    found = save(found, work_folder(spark, "licenses"), "passages")
    # Notices repeat from file to file; each is compared once.
    different = found.select("id", "passage").dropDuplicates(["id"])
    counted = different.select("id", F.explode(F.split(F.lower("passage"), "[^a-z0-9]+")).alias("word")).filter("word != ''").groupBy("id", "word").count()
    value = (1 + F.log("count")) * F.coalesce("weight", F.lit(rarest))
    weighed = counted.join(table, "word", "left").select("id", value.alias("value"), "shares")
    # Template -1 sums up the passage's own length.
    itself = F.array(F.struct(F.lit(-1).alias("template"), F.col("value").alias("share")))
    sums = weighed.select("id", "value", F.explode(F.concat(itself, F.coalesce("shares", F.array()))).alias("s"))
    sums = sums.groupBy("id", F.col("s.template").alias("template")).agg(F.sum(F.col("value") * F.col("s.share")).alias("total")).join(names, "template", "left")
    likest = F.min(F.when(F.col("template") >= 0, F.struct((-F.round("total", 9)).alias("minus"), "license")))
    best = sums.groupBy("id").agg(likest.alias("likest"), F.sqrt(F.max(F.when(F.col("template") < 0, F.col("total")))).alias("length"))
    best = best.select("id", F.round(F.col("likest.minus") / F.col("length"), 6).alias("minus"), "likest.license").filter(F.col("minus") <= -min_cosine)

    def result(minus: Column, license: Column) -> Column:
        return F.struct(minus.alias("minus"), license.alias("license"))

    settled = F.when(F.col("tag") != "", result(F.lit(-1.0), F.col("tag"))).when(F.col("minus").isNotNull(), result(F.col("minus"), F.col("license")))
    settled = settled.when(F.col("states"), result(F.lit(0.0), F.lit(None).cast("string")))
    own = found.select("path", "id", "tag", "states").join(best, "id", "left").select("path", settled.alias("settled"))
    own = own.filter("settled is not null").groupBy("path").agg(F.min("settled").alias("settled"))
    license = F.col("settled.license")
    return own.select("path", license.alias("own_license"), F.when(license.isNotNull(), -F.col("settled.minus")).alias("cosine"))


def scan_licenses(files: DataFrame, notices: list[tuple[str | None, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` (``path`` with ``/`` between folders, ``text``, ...) without the
    text, with ``license``, ``cosine`` (null if inherited) and ``license_from``: the
    file itself, or the folder whose licence file settles it.  ``notices`` replace
    the usual notices and licence texts.

    A file that nothing settles has nulls there, and so has one without a path.  A
    file or folder with terms that resemble no template has no ``license``, and
    inherits none, but has ``license_from``.  Of several licence files in a folder
    the one that resembles its template most counts.  Paths should not repeat; rows
    with equal paths count as one file.  Columns of these names in ``files`` are
    replaced.
    """
    files = files.drop("license", "cosine", "license_from")
    templates = NOTICES + license_texts() if notices is None else notices
    own = own_licenses(files.filter("path is not null and text is not null"), templates, min_cosine)
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    licensed = own.filter(F.element_at(parts, -1).rlike(LICENSE_FILE)).groupBy(folder.alias("above"))
    likest = F.min(F.struct(-F.coalesce("cosine", F.lit(0.0)), "own_license"))
    licensed = licensed.agg(likest.getField("own_license").alias("folder_license"))
    # Folders, not files, look for a licence above them.
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.select("folder", "depth", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/").alias("above"))
    nearest = above.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "folder_license")).alias("near"))
    listed = files.drop("text").withColumn("_folder", folder)
    own = own.withColumnsRenamed({"path": "_path", "own_license": "_own"})
    nearest = nearest.withColumnsRenamed({"folder": "_of", "near": "_near"})
    joined = listed.join(own, F.col("path") == F.col("_path"), "left").join(nearest, F.col("_folder") == F.col("_of"), "left")
    itself = F.col("_path").isNotNull()
    return joined.select(
        *[listed[c] for c in files.columns if c != "text"],
        F.when(itself, F.col("_own")).otherwise(F.col("_near.folder_license")).alias("license"),
        "cosine",
        F.when(itself, F.col("path")).otherwise(F.col("_near.above")).alias("license_from"),
    )
