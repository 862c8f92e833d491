"""License notices in documents: rare word runs propose a template, an alignment measures how much of it is there."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import ALNUM, LOWER, grams, text_blocks

_GNU = (
    ("GPL-2.0", "program", "GNU General", "2"), ("GPL-3.0", "program", "GNU General", "3"), ("AGPL-3.0", "program", "GNU Affero General", "3"),
    ("LGPL-2.1", "library", "GNU Lesser General", "2.1"), ("LGPL-3.0", "library", "GNU Lesser General", "3"),
)
_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_COMMONS_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Short and long notices of common licenses.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    *((name, f"This work is licensed under the {kind} Public License, version {version}.") for name, _, kind, version in _GNU),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, work, kind, version in _GNU),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short, _ in _COMMONS for version, _ in _COMMONS_VERSIONS),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {scope} License.") for short, long in _COMMONS for version, scope in _COMMONS_VERSIONS),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("0BSD", _ISC + "."),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
)
#: Words that tell licenses and their variants apart: a notice has just those of its template, in the same order.
TELLING = "mit apache mozilla gnu general lesser affero cc cc0 commons nc sa nd noncommercial sharealike noderivatives neither"
#: Numbers do so too where the template has a version; elsewhere they number the conditions.
VERSION_NUMBERS = "0 1 2 3 4 5"
#: Words of a fingerprint, and of how many neighbouring ones the smallest is kept.
RUN, NEIGHBOURS = 3, 2
#: Words that a notice may have more or less than its template up to any place.
BAND = 8


class TemplateIndex(NamedTuple):
    """Names and word hashes of the templates; sorted fingerprints with the template and word each comes from."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray
    telling: list[np.ndarray]


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word of a single text."""
    (_, block), = text_blocks(pa.array([text]))
    block = block.folded(LOWER)
    rows, starts, ends = block.runs(ALNUM[block.data])
    return rows, block.hashes(starts, ends)


def index_templates(templates: Sequence[tuple[str, str]]) -> TemplateIndex:
    """Keep the smallest of each two neighbouring word runs of a template as its fingerprints."""
    words, found, telling = [], [], []
    names, numbers = _words(TELLING)[1], _words(VERSION_NUMBERS)[1]
    for number, (_, text) in enumerate(templates):
        rows, hashes = _words(text)
        words.append(hashes)
        telling.append(np.concatenate((names, numbers)) if np.isin(hashes, numbers).any() else names)
        place, prints = grams(rows, words[-1], RUN)
        for first in range(max(1, len(prints) - NEIGHBOURS + 1)):
            best = first + int(prints[first : first + NEIGHBOURS].argmin())
            found.append((int(prints[best]), number, int(place[best])))
    found = sorted(set(found))
    return TemplateIndex(
        [name for name, _ in templates], words,
        np.array([f[0] for f in found], np.uint64), np.array([f[1] for f in found]), np.array([f[2] for f in found]), telling,
    )


def align(template: np.ndarray, text: np.ndarray, at: int) -> tuple[float, int, int]:
    """Align a template with the words of a text around the place where it seems to begin.

    Returns the share of the template's words that the best stretch has in order,
    and the first word and end of that stretch. A missing, added or other word
    costs half of what a matching one is worth.
    """
    width = 2 * BAND + 1
    row = [(0.0, 0, -1)] * width
    best = (0.0, 0, 0, 0)
    for i, word in enumerate(template.tolist()):
        new = []
        for k in range(width):
            j = at + i + k - BAND
            score, hits, begin = row[k]
            if 0 <= j < len(text) and text[j] == word:
                cell = (score + 1, hits + 1, j if begin < 0 else begin)
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
            else:
                cell = (score - 0.5, hits, begin)
            for other in (row[k + 1] if k + 1 < width else None, new[k - 1] if k else None):
                if other and other[0] - 0.5 > cell[0]:
                    cell = (other[0] - 0.5, other[1], other[2])
            new.append(cell if cell[0] > 0 else (0.0, 0, -1))
        row = new
    return best[1] / len(template), best[2], best[3]


def _tells_same(template: np.ndarray, stretch: np.ndarray, telling: np.ndarray) -> bool:
    """Whether a stretch of text has the same telling words as the template."""
    return np.array_equal(template[np.isin(template, telling)], stretch[np.isin(stretch, telling)])


def _best(found: list[tuple[float, dict]]) -> list[dict]:
    """Of notices that overlap, the one with the most words of its template; in order of place."""
    kept: list[dict] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1]["coverage"], f[1]["first"])):
        if all(notice["end"] <= k["first"] or k["end"] <= notice["first"] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda k: k["first"])


def _scan(batches: Iterator[pa.RecordBatch], index: TemplateIndex, least: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        notices: list[list[tuple[float, dict]]] = [[] for _ in range(batch.num_rows)]
        for offset, block in text_blocks(batch.column(1)):
            block = block.folded(LOWER)
            rows, starts, ends = block.runs(ALNUM[block.data])
            hashes = block.hashes(starts, ends)
            place, runs = grams(rows, hashes, RUN)
            low, high = np.searchsorted(index.prints, runs), np.searchsorted(index.prints, runs, "right")
            begins = np.searchsorted(rows, np.arange(len(block) + 1))
            last: dict[tuple[int, int], int] = {}
            tried: set[tuple[int, int, int]] = set()
            for hit in np.flatnonzero(high > low).tolist():
                row = int(rows[place[hit]])
                for entry in range(low[hit], high[hit]):
                    template = int(index.template[entry])
                    at = int(place[hit] - begins[row] - index.place[entry])
                    if abs(at - last.get((row, template), -BAND - 1)) <= BAND:
                        continue  # the notice that was found before
                    if (row, template, at) in tried:
                        continue
                    tried.add((row, template, at))
                    text = hashes[begins[row] : begins[row + 1]]
                    coverage, first, end = align(index.words[template], text, at)
                    if coverage >= least and _tells_same(index.words[template], text[first:end], index.telling[template]):
                        last[row, template] = at
                        notice = {"license": index.names[template], "coverage": coverage, "first": first, "end": end}
                        notices[offset + row].append((coverage * len(index.words[template]), notice))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_best(found) for found in notices], kind)], ["doc_id", "notices"])


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Find license notices: one row (doc_id, notices) per row of `docs`.

    A notice has the license's name, the share of a template's words that it
    covers (`least` or more), and its first word and end. Words consist of digits,
    letters and characters beyond ASCII, with A to Z in lower case. A template may
    match several times, but notices never overlap; null and empty texts have no notices. Rows that lack or
    repeat a doc_id are treated like any other, and other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_templates(templates))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, index.value, least),
        "doc_id long, notices array<struct<license:string,coverage:double,first:long,end:long>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, how well they match and where."""
    found = find_licenses(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.array_max("notices.coverage").alias("coverage"),
        F.array_join(F.transform("notices", lambda n: F.concat_ws(":", n["license"], n["first"], n["end"])), ",").alias("spans"),
    )
