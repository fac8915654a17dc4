"""Finds licence notices in texts, with built-in Spark functions only.

A notice may be a whole text, a paragraph, a line, or stand anywhere inside
one. Passages, normalised to lower-case words, are compared with licence
templates by the Dice coefficient over word pairs. Two sets of word pairs can
only be similar if their sizes are close and they share one of the template's
telling pairs. Both bounds spare most comparisons without losing a match, and
the telling pairs of a text show where a notice inside it would begin.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Notices by licence identifier: short statements, and each paragraph of the customary full notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "MIT",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "BSD-2-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    (
        "BSD-2-Clause",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
        "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
        "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    ("All-Rights-Reserved", "All rights reserved."),
)

#: Licences whose paragraphs all stand in a longer one too, which one more clause tells apart.
CONTAINED_IN = {"BSD-2-Clause": "BSD-3-Clause"}

_LONG_WORD = 6


def word_pairs(text: str) -> list[str]:
    """Pairs of neighbouring words of a normalised text, in order."""
    words = re.findall("[a-z0-9]+", text.lower())
    return list(map(" ".join, zip(words, words[1:], strict=False)))


def version_pairs(pairs: list[str]) -> list[str]:
    """The word pairs that state a template's version, such as ``version 3`` or ``4 0``."""
    named = [p for p in pairs if re.fullmatch("version [0-9]+", p)]
    return named or [p for p in pairs if re.fullmatch("[0-9]+ [0-9]+", p)]


def telling_pairs(pairs: list[str], least: float) -> list[str]:
    """Word pairs of which any text with a Dice coefficient of ``least`` or more holds at least one.

    Such a text shares so many pairs that it cannot miss all of a few. Those
    with the longest words are the rarest.
    """
    smallest = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    shared = math.ceil(least * (len(pairs) + smallest) / 2 - 1e-9)
    return sorted(pairs, key=lambda p: (-max(map(len, p.split())), p))[: len(pairs) - shared + 1]


def _may_match(pairs: set[str]):
    """A cheap test that every text with one of ``pairs`` passes: a long word of
    the pair is looked up alone, a pair of short words as a whole."""
    longest = {p: max(p.split(), key=len) for p in pairs}
    words = sorted({w for w in longest.values() if len(w) >= _LONG_WORD})
    short = sorted(p.replace(" ", "[^a-z0-9]+") for p, w in longest.items() if len(w) < _LONG_WORD)

    def test(text: Column) -> Column:
        tests = [F.lower(text).contains(word) for word in words]
        if short:
            tests.append(F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(short)})(?![a-z0-9])"))
        return reduce(or_, tests)

    return test


def _pairs_of(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    nexts = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(nexts)), nexts, lambda a, b: F.concat_ws(" ", a, b))


def _windows(pairs: Column, places: dict[str, set[tuple[int, int]]]) -> Column:
    """Stretches of ``pairs`` as long as a template, laid so that one of its telling pairs is in place.

    ``places`` has, for each telling pair, its positions in templates and their lengths.
    """
    known = F.create_map(
        *(
            x
            for pair, found in sorted(places.items())
            for x in (F.lit(pair), F.array(*(F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for at, n in sorted(found))))
        )
    )
    telling = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(*places), F.struct(i.alias("i"), p.alias("pair")))), F.isnotnull)
    spans = F.transform(
        telling,
        lambda t: F.transform(known[t["pair"]], lambda x: F.struct((t["i"] - x["at"]).alias("start"), x["n"].alias("n"))),
    )
    # Places before the first pair or after the last are null.
    return F.transform(
        F.array_distinct(F.flatten(spans)),
        lambda s: F.array_compact(F.transform(F.sequence(s["start"], s["start"] + s["n"] - 1), lambda i: F.get(pairs, i))),
    )


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, least: float = 0.8
) -> DataFrame:
    """The licence notices of each whole text.

    Returns one row per document and licence: ``doc_id``, ``license``, ``dice`` (of its
    closest passage, at least ``least``) and ``passages``, how many lines, paragraphs or whole texts match;
    0 if a notice only stands inside longer ones. Each passage counts for its closest licence only,
    and for none whose version it does not state. Paragraphs that two licences share
    count for the longer one if the document holds its additional clause.
    Texts without a notice, null and empty ones included, have no row. Rows
    with the same id, or none, are reported together. Other columns are not read.
    """
    known, places = [], {}
    for name, text in templates:
        if run := word_pairs(text):
            pairs = list(dict.fromkeys(run))
            known.append((name, pairs, len(pairs)))
            telling = set(telling_pairs(pairs, least))
            for at, pair in enumerate(run):
                if pair in telling:
                    places.setdefault(pair, set()).add((at, len(run)))
    may_match = _may_match(set(places))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(may_match(F.col("text")))
    passages = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")))
    # One row per text still; exploding keeps the pairs from being computed anew for each use. The whole text comes first.
    rows = rows.select("doc_id", F.explode(F.array(F.transform(F.filter(passages, may_match), _pairs_of))).alias("runs"))
    runs = F.concat("runs", _windows(F.col("runs")[0], places))
    pairs = rows.select("doc_id", F.size("runs").alias("whole"), F.posexplode(F.transform(runs, F.array_distinct)).alias("at", "pairs"))
    pairs = pairs.select("doc_id", (F.col("at") < F.col("whole")).alias("is_whole"), "pairs", F.size("pairs").alias("n"))
    scores = []
    for name, wanted, size in known:
        fits = F.col("n").between(size * least / (2 - least), size * (2 - least) / least)
        dice = 2 * F.size(F.array_intersect("pairs", F.array(*map(F.lit, wanted)))) / (F.col("n") + size)
        for version in version_pairs(wanted):
            fits &= F.array_contains("pairs", version)
        scores.append(F.when(fits, F.struct(dice.alias("dice"), F.lit(name).alias("license"))))
    best = pairs.select("doc_id", "is_whole", F.array_max(F.array_compact(F.array(*scores))).alias("best")).where(F.col("best.dice") >= least)
    found = best.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        F.max("best.dice").alias("dice"), F.count_if("is_whole").alias("passages")
    )
    # A document has at most one row per licence here.
    licenses = F.collect_set("license").over(Window.partitionBy("doc_id"))
    found = found.withColumn("licenses", licenses)
    name = F.col("license")
    for part, whole in CONTAINED_IN.items():
        name = F.when((F.col("license") == part) & F.array_contains("licenses", whole), whole).otherwise(name)
    return found.groupBy("doc_id", name.alias("license")).agg(F.max("dice").alias("dice"), F.sum("passages").alias("passages"))
