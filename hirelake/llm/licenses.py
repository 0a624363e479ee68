"""Licences of files: from notices in their text, else from the nearest licence file above them.

Licence files, comments, paragraphs, sentences and lines are compared with known
licence texts, standard headers and notices by the cosine of TF-IDF vectors. A word's weight
falls with the number of known texts that hold it; words outside all of them weigh as much as the
rarest, so a notice within other talk scores low. A known text that stands word for word
inside a longer one is a full match, and an SPDX line states its licence itself. A file
without a notice takes the licence of the closest directory above it that holds a
licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import materialize

MIN_COSINE = 0.7
#: Base names of licence files, in lower case and without extension.
LICENSE_FILES = ("license", "licence", "copying", "unlicense")

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_GNU_REST = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should "
             "have received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>.")
#: Kinds of Creative Commons licences by the last part of their identifiers.
_CC_KINDS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
       "this Creative Commons {0} 4.0 International Public License (\"Public License\"). To the extent this Public License may "
       "be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms "
       "and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from "
       "making the Licensed Material available under these terms and conditions.")


def _gnu(kind: str, license: str, version: str) -> list[str]:
    return [text.format(kind, license, version) for text in (_GNU, _GNU + _GNU_REST)]


#: Sentences and headers by which a file commonly states each licence, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3",
                 *_gnu("program", "Affero General Public License", "3")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "Released under the BSD License"],
    **{f"CC-{code}-4.0": [f"Licensed under CC {code} 4.0",
                          f"Licensed under the Creative Commons {kind} 4.0 International License", _CC.format(kind)]
       for code, kind in _CC_KINDS.items()},
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                *_gnu("program", "General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 3", *_gnu("program", "General Public License", "3")],
    "LGPL-2.1": _gnu("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 *_gnu("library", "Lesser General Public License", "3")],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}

_TERM = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: What every notice speaks of; passages that don't are not compared.
_SUBJECT = r"(?i)licen[cs]|permission|permitted|redistribut|public domain|\bCC[ -](?:BY|0)"
_COMMENT = r"(?s)(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\")"
_SENTENCE_END = r"(?<=[.!?])[\s*#/;%-]+(?=[A-Z\"(])"
_SPDX = r"(?i)SPDX-License-Identifier:\s*(\(*[a-z0-9][\w.+:-]*\)*(?:\s+(?:AND|OR|WITH)\s+\(*[a-z0-9][\w.+:-]*\)*)*)"


@cache
def _full_texts() -> dict[str, str]:
    folder = resources.files("hirelake.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def known_texts() -> dict[str, list[str]]:
    """Notices, headers and full texts of each licence."""
    full = _full_texts()
    return {name: NOTICES.get(name, []) + ([full[name]] if name in full else []) for name in sorted({*NOTICES, *full})}


def _is_license_file() -> Column:
    return F.regexp_replace(F.lower(F.element_at(F.split("path", "/"), -1)), r"\..*$", "").isin(*LICENSE_FILES)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({_TERM})"), F.lit(1))


def matched_notices(files: DataFrame, notices: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """For each ``path`` of ``files`` (path, text) with a notice: its best licence and cosine."""
    known = [(name, re.findall(_TERM, text.lower())) for name, texts in sorted((notices or known_texts()).items())
             for text in texts]
    held = Counter(word for _, words in known for word in set(words))
    weight = {word: (math.log((len(known) + 1) / (n + 1)) + 1) ** 2 for word, n in held.items()}
    most = (math.log(len(known) + 1) + 1) ** 2
    match = lambda cosine, size, name: F.struct(
        F.round(cosine, 9).alias("cosine"), F.lit(size).alias("size"), F.lit(name).alias("license"))

    files = files.where(F.col("text").rlike(_SUBJECT))
    text = F.concat(F.lit(" "), F.array_join(_words(F.col("text")), " "), F.lit(" "))
    spdx = F.regexp_extract("text", _SPDX, 1)
    stated = files.select("path", text.alias("words"), spdx.alias("spdx")).select("path", F.array_max(F.array(
        F.when(F.col("spdx") != "", match(F.lit(1.0), 2**31 - 1, F.col("spdx"))),
        *(F.when(F.contains("words", F.lit(f" {' '.join(words)} ")), match(F.lit(1.0), len(words), name))
          for name, words in known))).alias("match"))

    paragraphs = F.split("text", r"\n[ \t\r]*\n")
    passages = F.concat(
        F.split("text", "\n"), paragraphs, F.flatten(F.transform(paragraphs, lambda p: F.split(p, _SENTENCE_END))),
        F.regexp_extract_all("text", F.lit(_COMMENT), F.lit(1)), F.when(_is_license_file(), F.array("text")).otherwise(F.array()))
    passages = files.select("path", F.explode(F.array_distinct(passages)).alias("passage")).where(
        F.col("passage").rlike(_SUBJECT)).select("path", F.array_distinct(_words(F.col("passage"))).alias("words"))
    passages = materialize(passages.withColumn("id", F.monotonically_increasing_id()), "passages")
    # Which known texts hold a word, 62 of them in a number.
    rows = [{"word": word, "weight": w, "held": [sum(1 << k for k, (_, words) in enumerate(known[at : at + 62]) if word in words)
                                                 for at in range(0, len(known), 62)]} for word, w in sorted(weight.items())]
    vocabulary = files.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<word string, weight double, held array<bigint>>>")))
    shared = [F.sum(F.when(F.col("held")[k // 62].bitwiseAND(F.lit(1 << k % 62)) != 0, F.col("weight")).otherwise(0.0)).alias(f"shared{k}")
              for k in range(len(known))]
    sums = passages.select("id", "path", F.size("words").alias("n"), F.explode("words").alias("word")).join(
        F.broadcast(vocabulary), "word").groupBy("id", "path", "n").agg(
        (F.sum("weight") + most * (F.col("n") - F.count("*"))).alias("norm"), *shared)
    compared = sums.select("path", F.array_max(F.array(*(
        match(F.col(f"shared{k}") / F.sqrt(F.col("norm") * sum(weight[w] for w in set(words))), len(words), name)
        for k, (name, words) in enumerate(known)))).alias("match"))
    return stated.union(compared).groupBy("path").agg(F.max("match").alias("match")).where(
        F.col("match.cosine") >= min_cosine).select("path", "match.cosine", "match.license")


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``found_in`` of every different path of ``files`` (path, text).

    ``found_in`` is the path whose text holds the notice: the file itself, or the licence file of
    the nearest directory above. Where nothing is found all three are null. A null text has no
    notice; rows with a null path are left out; several texts under one path count as one file.
    ``notices`` has the known texts of each licence (``known_texts`` if none are given). An SPDX line
    counts before all else; of equally good notices the longest wins, then the last licence by name; of several licence files in one
    directory the one with the best notice. An empty table gives an empty table.
    """
    files = files.select("path", "text").where("path IS NOT NULL")
    own = materialize(matched_notices(files, notices, min_cosine), "notices")
    parts = F.split("path", "/")
    folder = lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
    folders = own.where(_is_license_file()).groupBy(folder(F.size(parts) - 1).alias("folder")).agg(
        F.max(F.struct("cosine", "license", F.col("path").alias("found_in"))).alias("given"))
    paths = files.select("path").distinct().join(own, "path", "left")
    above = paths.where("license IS NULL").select(
        "path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth")).withColumn("folder", folder(F.col("depth")))
    nearest = above.join(folders, "folder").groupBy("path").agg(F.max(F.struct("depth", "given")).alias("nearest"))
    given = F.col("nearest.given")
    return paths.join(nearest, "path", "left").select(
        "path", F.coalesce("license", given["license"]).alias("license"), F.coalesce("cosine", given["cosine"]).alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(given["found_in"]).alias("found_in"))
