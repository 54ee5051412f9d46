"""Licence notices in texts, found by their likeness to templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.inputs import table

#: Licences by SPDX identifier, and the ways in which notices name them.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This program is free software: you can redistribute it and/or modify it under the terms of {}."]
#: Permission texts that are given in full instead of a name.
PERMISSIONS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_HEADER_END = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See {0} for more details. You should have received a copy of {0} along with "
    "this program. If not, see <https://www.gnu.org/licenses/>."
)
#: What the licences ask to put at the head of each file.
HEADERS = {
    (name, header.format(form, version) + end.format(form))
    for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0")
    for form, version in [NAMES[name][0].split(", version ")]
    for header, end in [(GNU_HEADER, ""), (GNU_HEADER, GNU_HEADER_END)]
} | {
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
        "or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
#: The licences themselves.
TEXTS = {name: resources.files("flowmart.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8") for name in NAMES}
WORD = re.compile(r"\w+")
VERSION = re.compile(r"\d+(?:\.\d+)*")
SENTENCE_END = re.compile(r"[.!?](?=\s)|\n\s*\n")
LIKENESS = 0.8
#: Words after which a number is the licence's version.
BEFORE_VERSION = {"version", "v", *(word for forms in NAMES.values() for form in forms for word in WORD.findall(form.lower()) if word not in ("a", "the") and not word.isdigit())}


def bigrams(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:]))


def normalised(text: str) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORD.findall(text.lower())


TEMPLATES = sorted(
    {(name, bigrams(normalised(notice.format(form)))) for name, forms in NAMES.items() for form in forms for notice in NOTICES}
    | {(name, bigrams(normalised(text))) for name, text in [*PERMISSIONS.items(), *HEADERS, *TEXTS.items()]},
    key=lambda t: (t[0], sorted(t[1])),
)
SIZES = np.array([len(pairs) for _, pairs in TEMPLATES])
#: Each bigram of a template, and the row of ``MEMBERS`` that tells which templates have it.
KNOWN = {pair: row for row, pair in enumerate(sorted(set().union(*(pairs for _, pairs in TEMPLATES))))}
MEMBERS = np.array([[pair in pairs for _, pairs in TEMPLATES] for pair in KNOWN])
#: Templates that don't name their licence, and those whose wording tells the version.
UNNAMED = {bigrams(normalised(text)) for text in [*PERMISSIONS.values(), *(TEXTS[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"))]}
WHOLE = {bigrams(normalised(text)) for text in TEXTS.values()}


def name_pattern(forms: list[str]) -> re.Pattern:
    """Finds a licence's name without its version, unless more terms follow that make it another licence."""
    stems = [re.split(r" \d\.\d| License|,", form)[0].removeprefix("the ").removeprefix("a ") for form in forms]
    return re.compile(rf"\b(?:{'|'.join(r'\W+'.join(WORD.findall(stem)) for stem in stems)})\b(?!\W+(?:nc|nd|sa|noncommercial|noderiv\w*|sharealike)\b)", re.IGNORECASE)


NAMED = {name: name_pattern(forms) for name, forms in NAMES.items()}


def alike_windows(before: np.ndarray, after: np.ndarray, hit: np.ndarray, size: int) -> list[tuple[float, int, int, int]]:
    """``(dice, first, last, shared)`` of the windows of bigrams that are most like a template, without overlaps.

    ``before`` and ``after`` hold the places where each bigram of the text stands
    the last time before and the next time, ``hit`` whether the template of
    ``size`` bigrams has it.  A hit next to a window never lowers its coefficient,
    so windows start with a run of hits; and a run that comes again as a whole
    within the window adds nothing, so windows end before that.
    """
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    if not len(edges):
        return []
    most = size * (2 - LIKENESS) / LIKENESS
    ends = np.maximum.reduceat(np.where(hit, after, 0), edges[::2])
    found = []
    for run in np.flatnonzero(ends - edges[::2] >= size * size / most - 1e-9).tolist():
        first, stop, end = int(edges[2 * run]), int(edges[2 * run + 1]), int(ends[run])
        length = 2 * size + stop - first
        while True:
            new = before[first : min(end, first + length)] < first
            distinct = np.cumsum(new)
            if first + length >= end or distinct[-1] > most:
                break
            length *= 2
        shared = np.cumsum(new & hit[first : first + len(new)])
        dice = 2 * shared / (distinct + size)
        best = int(dice.argmax())
        if dice[best] >= LIKENESS:
            last = first + best
            last = int(edges[np.searchsorted(edges, last, "right")]) - 1  # hits that follow are repeated ones
            found.append((float(dice[best]), first, last, int(shared[best])))
    return apart(sorted(found, key=lambda f: (-f[0], f[1])))


def apart(windows: list[tuple]) -> list[tuple]:
    """The windows that overlap none before them in the list."""
    kept: list[tuple] = []
    for window in windows:
        if all(window[2] < other[1] or other[2] < window[1] for other in kept):
            kept.append(window)
    return kept


def stated_version(text: str, words: list[re.Match], first: int, last: int) -> str | None:
    """The first version named from the word ``first`` to the end of the sentence that holds ``last``, without closing zeros."""
    over = SENTENCE_END.search(text, words[last].end())
    end = over.start() if over else len(text)
    for at in range(first, len(words)):
        if words[at].start() >= end:
            return None
        number = VERSION.match(text, words[at].start() + (words[at][0][0] in "vV"))
        if number and (words[at][0][0] in "vV" or at and words[at - 1][0].lower() in BEFORE_VERSION):
            return number[0].removesuffix(".0")
    return None


def names_it(template: int, text: str, words: list[re.Match], first: int, last: int) -> bool:
    """Whether a notice holds the name of the template's licence, if the template does, and no other version."""
    name, pairs = TEMPLATES[template]
    if pairs in UNNAMED:
        return True
    if not NAMED[name].search(text, words[first].start(), words[last].end() + 20):
        return False
    own = VERSION.search(name)
    return own is None or pairs in WHOLE or stated_version(text, words, first, last) in (None, own[0].removesuffix(".0"))


def licence_notices(text: str | None) -> list[tuple[str, float, int, int, str]]:
    """``(licence, dice, first_line, last_line, text)`` of each notice of a whole text, in order.

    A notice is a run of words, anywhere in the text, whose bigrams have a Dice
    coefficient of ``LIKENESS`` or more with a template.  Of overlapping runs the one
    that shares most with its template counts, weighted by the
    coefficient's square.  A notice
    that names a version is one of that version only; one without a version counts
    as the lowest listed.  Lines are numbered from 1.
    """
    text = text or ""
    plain = normalised(text)
    pairs = list(zip(plain, plain[1:]))
    known = [KNOWN[pair] for pair in KNOWN.keys() & set(pairs)]
    # A window can only reach the coefficient with this part of the template in it.
    likely = np.flatnonzero(MEMBERS[known].sum(0) >= SIZES * LIKENESS / (2 - LIKENESS) - 1e-9)
    if not len(likely):
        return []
    words = list(WORD.finditer(text))
    before, after, seen = np.full(len(pairs), -1), np.full(len(pairs), len(pairs)), {}
    for at, pair in enumerate(pairs):
        if pair in seen:
            before[at] = seen[pair]
            after[seen[pair]] = at
        seen[pair] = at
    rows = np.array([KNOWN.get(pair, -1) for pair in pairs])
    runs = []
    for template in likely.tolist():
        name = TEMPLATES[template][0]
        for dice, first, last, shared in alike_windows(before, after, MEMBERS[rows, template] & (rows >= 0), int(SIZES[template])):
            if names_it(template, text, words, first, last + 1):
                runs.append((-(dice**2) * shared, first, last + 1, name, dice))
    found = []
    for _, first, last, name, dice in sorted(apart(sorted(runs)), key=lambda run: run[1]):
        start, end = words[first].start(), words[last].end()
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        found.append((name, dice, text.count("\n", 0, start) + 1, text.count("\n", 0, end) + 1, text[start:end]))
    return found


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["licence", "dice", "first_line", "last_line", "notice"]
    types = [pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
    for batch in batches:
        found = [(i, *notice) for i, text in enumerate(batch["text"]) for notice in licence_notices(text.as_py())]
        rows = pa.array([f[0] for f in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"].take(rows), *(pa.array([f[n] for f in found], t) for n, t in enumerate(types, 1))], ["id", *names])


def scan_licences(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, licence, dice, first_line, last_line, notice)``, one row per notice found.

    Texts without a notice, null and empty ones give no row; repeated rows repeat theirs.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_scanned, f"id {kind}, licence string, dice double, first_line int, last_line int, notice string").withColumnRenamed("id", id)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(table(spark, folder, "documents"))
