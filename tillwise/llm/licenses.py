"""Licences of source files, with DataFrame operations only.

Whole licence files, the comment at the start of a file and single lines that
mention a licence are compared with templates by the cosine of their TF-IDF
vectors.  A file without a licence of its own takes that of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder

#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
#: Lines that can be a licence notice.
NOTICE_LINE = r"(?i)licen[sc]e|copyright|spdx|public domain|all rights reserved"

#: Paragraphs of a header that can be part of a licence.
NOTICE_PARAGRAPH = NOTICE_LINE + r"|warrant|permission|redistribut|free software"
#: Lines that name the owner, which differ from file to file.
OWNER_LINE = r"(?im)^.*copyright\s+(\(c\)|©|\d{4}).*$|^\W*all rights reserved\W*$"
#: A comment between two marks at the start of a file, and lines that are a comment each.
COMMENT = r"(?s)^\s*(?:/\*|<!--|\(\*|\{-|\"\"\"|''\')(.*?)(?:\*/|-->|\*\)|-\}|\"\"\"|''\')"
COMMENT_LINE = r"^\s*($|#|//|;|--|%|\*|!|dnl\b|rem\b|REM\b|\.\\\")"
COMMENT_MARKS = r"(?m)^[ \t]*(?:[#/;%*!]+|--+|dnl\b|(?i:rem)\b|\.\\\")[ \t]?"
#: Folder of full licence texts, named by SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"

#: Usual short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International Public License",
                  "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License",
                     "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.",
                 "SPDX-License-Identifier: LGPL-2.1"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                 "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
}


#: Headers that the licences themselves recommend for source files.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation; {version}.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this {work}{address}"""
GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
             "AGPL": "GNU Affero General Public License"}
GNU_ADDRESSES = (". If not, see <https://www.gnu.org/licenses/>.", "; if not, write to the Free Software Foundation, Inc., "
                 "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")


def _headers() -> list[tuple[str, str]]:
    """Usual file headers; those of the GNU licences with each of their usual wordings."""
    return [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER)] + [
        (f"{short}-{number}", GNU_HEADER.format(work=work, name=GNU_NAMES[short], version=version, address=address))
        for short, number in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
        for said in [number.removesuffix(".0")]
        for version in (f"either version {said} of the License, or (at your option) any later version", f"version {said} of the License")
        for work in ("program", "library") for address in GNU_ADDRESSES]


def license_templates(spark: SparkSession) -> DataFrame:
    """Short notices, file headers and full licence texts as a template table (``license``, ``text``)."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts] + _headers()
    rows += [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(rows, "license string, text string").withColumn("text", F.regexp_replace("text", OWNER_LINE, ""))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _directory(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _header(text: Column) -> Column:
    """The paragraphs about a licence in the comment at the start of a file; empty if there is none."""
    lines = F.split(F.regexp_replace(text, r"^#!.*", ""), "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True).cast("int")
    leading = F.array_join(F.when(code > 0, F.slice(lines, 1, F.greatest(code - 1, F.lit(0)))).otherwise(lines), "\n")
    enclosed = F.regexp_extract(text, COMMENT, 1)
    plain = F.regexp_replace(F.when(enclosed != "", enclosed).otherwise(leading), COMMENT_MARKS, "")
    paragraphs = F.split(F.regexp_replace(plain, OWNER_LINE, ""), r"\n\s*\n")
    return F.array_join(F.filter(paragraphs, lambda p: p.rlike(NOTICE_PARAGRAPH)), "\n")


def match_licenses(texts: DataFrame, templates: DataFrame, least_score: float = 0.7) -> DataFrame:
    """The most similar template of each distinct ``text``: ``digest`` (the text's SHA-256), ``license``, ``score``.

    Only texts with a cosine of ``least_score`` or more are returned; ties go to
    the licence that comes first by name.
    """
    known = (templates.where("license is not null and text is not null")
             .select("license", F.sha2("text", 256).alias("template"), F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("license", "template", "term").agg(F.count(F.lit(1)).alias("tf")))
    total = known.select("license", "template").distinct().agg(F.count(F.lit(1)).alias("total"))
    idf = (known.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(total)  # one row
           .select("term", (1 + F.log((1 + F.col("total")) / (1 + F.col("df")))).alias("idf")))
    weighted = known.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("license", "template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    vectors = (weighted.join(norms, ["license", "template"])
               .select("license", "template", "term", (F.col("w") * F.col("idf") / F.col("norm")).alias("weight")))
    counts = (texts.select(F.sha2("text", 256).alias("digest"), "text").dropDuplicates(["digest"])
              .select("digest", F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("digest", "term").agg(F.count(F.lit(1)).alias("tf")))
    unseen = 1 + F.log(1 + F.col("total"))  # weight of a term that no template has
    # templates do not grow with the files, so their terms fit in every task
    sizes = (counts.join(F.broadcast(idf), "term", "left").crossJoin(F.broadcast(total))
             .groupBy("digest").agg(F.sqrt(F.sum((F.col("tf") * F.coalesce("idf", unseen)) ** 2)).alias("size")))
    scored = (counts.join(F.broadcast(vectors), "term").groupBy("digest", "license", "template")
              .agg(F.sum(F.col("tf") * F.col("weight")).alias("dot")).join(sizes, "digest")
              .withColumn("score", F.round(F.col("dot") / F.col("size"), 6)).where(F.col("score") >= least_score))
    best = scored.groupBy("digest").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best"))
    return best.select("digest", "best.license", (-F.col("best.s")).alias("score"))


def scan_licenses(files: DataFrame, templates: DataFrame, least_score: float = 0.7) -> DataFrame:
    """Find the licence of every file from ``path`` and the whole ``text``.

    Returns one row per distinct path: ``path``, ``license``, ``score`` and
    ``origin``: ``own`` (a notice in the file), ``directory`` (the licence file of
    the nearest directory above) or ``none`` (license and score are null).  The
    whole text of a licence file counts before a file's header, and that before
    single lines; of several lines the most similar one counts, then the first by licence name.
    Null paths are left out, null texts have no notice.  Other columns are ignored.
    """
    files = files.where("path is not null").select("path", "text")
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.regexp_replace("text", OWNER_LINE, ""))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE_LINE)), F.trim)
    found = F.concat(F.array(F.struct(F.lit(0).alias("kind"), whole.alias("text")),
                             F.struct(F.lit(1).alias("kind"), _header(F.col("text")).alias("text"))),
                     F.transform(F.array_distinct(lines), lambda line: F.struct(F.lit(2).alias("kind"), line.alias("text"))))
    work = WorkFolder(files.sparkSession, "licenses")
    notices = work.save(files.where("text is not null").select("path", F.explode(found).alias("n")).select("path", "n.*")
                        .where("text != ''"), "notices")
    # stored first, so that Spark knows its size when it picks the join
    known = work.save(match_licenses(notices, templates, least_score), "known")
    matched = notices.select("path", "kind", F.sha2("text", 256).alias("digest")).join(known, "digest")
    own = (matched.groupBy("path").agg(F.min(F.struct("kind", (-F.col("score")).alias("s"), "license")).alias("own"))
           .select("path", F.col("own.license").alias("license"), (-F.col("own.s")).alias("score")))
    stated = (own.where(F.col("path").rlike(LICENSE_FILE)).select(_directory(F.col("path")).alias("above"), "license", "score")
              .groupBy("above").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("stated")))
    paths = files.select("path").distinct().withColumn("directory", _directory(F.col("path")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (paths.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
                 .join(stated, "above").groupBy("directory").agg(F.max_by("stated", F.length("above")).alias("stated")))
    return (paths.join(own, "path", "left").join(inherited, "directory", "left")
            .select("path", F.coalesce("license", "stated.license").alias("license"),
                    F.coalesce("score", -F.col("stated.s")).alias("score"),
                    F.when(F.col("license").isNotNull(), "own").when(F.col("stated").isNotNull(), "directory")
                    .otherwise("none").alias("origin")))
