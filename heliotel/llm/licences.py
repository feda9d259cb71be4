"""Licence notices in documents, found by the Dice coefficient over word bigrams.

Templates are short notices, the headers of source files and whole licence texts. Windows as long as a
template, up to the length at which Dice can still reach the threshold, slide over all words of a text
(A-Z lower-cased, letters and digits), across lines. A window is only compared where enough of the
template's bigrams lie close together. Short notices are also compared with each line as a whole, which
finds them cut short. Of overlapping finds the one that shares most bigrams with its template stays.

Null and empty texts hold no notice. Of equally similar templates the first by name is reported.
"""

from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W

#: Common notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: What source files say at their top.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
} | {f"{short}-{version}": f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
        as published by the Free Software Foundation; either version {version.removesuffix(".0")} of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
     for short, name, versions in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                   ("AGPL", "Affero General Public License", ("3.0",))) for version in versions}
DICE = 0.8
#: Templates of up to so many bigrams are also compared with whole lines.
SHORT = 20
_LETTERS = np.array([not (c >= 128 or 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122) for c in range(256)])
_LINE_END = np.isin(np.arange(256), [10])
_NOTICES = "array<struct<licence: string, dice: double, start: int, end: int>>"


def _bigrams(text: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray]:
    found = W.split_words(*W.text_bytes(text), gap=_LETTERS, lower=True)
    return found, *W.window_keys(found.key, found.first, 2)


class Template(NamedTuple):
    name: str
    keys: np.ndarray
    length: int


def standard_templates() -> list[tuple[str, str]]:
    """Short notices, headers and whole licence texts, each with its SPDX identifier."""
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files(__package__) / "licence_texts").iterdir()]
    return [*TEMPLATES.items(), *HEADERS.items(), *whole]


def compile_templates(templates: list[tuple[str, str]]) -> list[Template]:
    keys = [(name, _bigrams(pa.array([text]))[1]) for name, text in sorted(templates)]
    return [Template(name, np.unique(k), len(k)) for name, k in keys if len(k)]


def _windows(keys: np.ndarray, last: np.ndarray, held: np.ndarray, template: Template, dice: float) -> list[tuple[int, int, int, float]]:
    """(first bigram, last bigram, shared, dice) of the best windows; ``held`` are the places of the template's bigrams, ``last`` ends each one's text."""
    size, most = len(template.keys), int(template.length * (2 - dice) / dice)
    need = max(1, int(np.ceil(size * dice / (2 - dice) - 1e-9)))
    if len(held) < need:
        return []
    start, reach = held[:len(held) - need + 1], held[need - 1:]
    out, best, done = [], None, -1
    for low in start[(reach < start + most) & (reach < last[:len(start)])]:
        if best and low >= best[0] + template.length:
            out, done, best = [*out, best], best[1], None
        if low <= done:
            continue
        part = keys[low:min(low + most, last[np.searchsorted(held, low)])]
        new = np.zeros(len(part), bool)
        new[np.unique(part, return_index=True)[1]] = True
        mine = np.isin(part, template.keys)
        shared, kinds = np.cumsum(new & mine), np.cumsum(new)
        score = 2 * shared / (kinds + size)
        score[:min(template.length, len(part)) - 1] = 0
        at = int(score.argmax())
        if score[at] >= dice and (best is None or score[at] > best[3]):
            best = (int(low), int(low + np.flatnonzero(mine[:at + 1])[-1]), int(shared[at]), float(score[at]))
    return [*out, best] if best else out


def _lines(data: np.ndarray, at: np.ndarray, found: W.Words, keys: np.ndarray, first_word: np.ndarray, templates: list[Template], dice: float):
    """(first bigram, last bigram, shared, dice, name) of each line that is a short notice as a whole."""
    templates = [t for t in templates if len(t.keys) <= SHORT]
    if not len(keys) or not templates:
        return
    start, end = W.spans(data, at, _LINE_END)
    low = np.searchsorted(found.start[first_word], start)
    high = np.searchsorted(found.end[first_word + 1], end, "right")
    hits = np.concatenate([[0], np.cumsum(np.isin(keys, np.concatenate([t.keys for t in templates])))])
    sizes = [len(t.keys) for t in templates]
    for k in np.flatnonzero((high > low) & (hits[np.maximum(high, low)] > hits[low]) & (high - low >= min(sizes) * dice / (2 - dice))):
        mine = np.unique(keys[low[k]:high[k]])
        for t in templates:
            if dice * len(mine) <= (2 - dice) * len(t.keys) and dice * len(t.keys) <= (2 - dice) * len(mine):
                shared = len(np.intersect1d(mine, t.keys, True))
                if 2 * shared >= dice * (len(mine) + len(t.keys)):
                    yield int(low[k]), int(high[k] - 1), shared, 2 * shared / (len(mine) + len(t.keys)), t.name


def _notices(text: pa.Array, templates: list[Template], dice: float) -> list[list[dict]]:
    data, at = W.text_bytes(text)
    found, keys, first_word = _bigrams(text)
    owner = np.searchsorted(found.first, first_word, "right") - 1
    last = np.searchsorted(owner, owner, "right")
    known = np.flatnonzero(np.isin(keys, np.concatenate([t.keys for t in templates]))) if templates else np.empty(0, np.int64)
    finds = list(_lines(data, at, found, keys, first_word, templates, dice))
    for t in templates:
        held = known[np.isin(keys[known], t.keys)]
        finds += [(*x, t.name) for x in _windows(keys, last[held], held, t, dice)]
    out, taken = [[] for _ in range(len(text))], np.zeros(len(keys), bool)
    for low, high, _, score, name in sorted(finds, key=lambda f: (-f[2], -f[3], f[4], f[0])):
        if taken[low:high + 1].any():
            continue
        taken[low:high + 1] = True
        begin, stop = at[owner[low]], at[owner[low] + 1]
        start, end = found.start[first_word[low]], found.end[first_word[high] + 1]
        while end < stop and not W.BLANK[data[end]]:
            end += 1
        span = [len(data[begin:x].tobytes().decode()) for x in (start, end)]
        out[owner[low]].append({"licence": name, "dice": score, "start": span[0], "end": span[1]})
    return [sorted(x, key=lambda n: n["start"]) for x in out]


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, dice: float = DICE) -> DataFrame:
    """``docs`` with ``notices``: licence, similarity and span (code points) of each. Without ``templates`` the standard ones apply."""
    compiled = compile_templates(standard_templates() if templates is None else list(templates.items()))
    schema = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(_NOTICES)
    def notices(text: pa.Array) -> pa.Array:
        return pa.array([x for a, b in W.parts(text) for x in _notices(text[a:b], compiled, dice)], schema)

    return docs.withColumn("notices", notices(F.col("text").cast("string")))


def licence_report(docs: DataFrame) -> DataFrame:
    """Licences named in each document, with the notices found."""
    return find_notices(docs.select("doc_id", "text")).selectExpr(
        "doc_id", "array_sort(array_distinct(notices.licence)) licences", "array_max(notices.dice) dice", "notices")
