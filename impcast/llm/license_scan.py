"""Find licence notices in documents and report how much of each one is there.

Short templates are indexed by their longest words, one more than a match may
lack; longer ones by all their three-word shingles. A document that has an
indexed word or shingle is a candidate at the places where it stands; there its
words are aligned with the template's inside a narrow band, which allows for a
few changed, added or missing words. Punctuation around words doesn't count. Of
notices found in the same place, the one with the most words there is reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.text import mix, pieces, prefix_sums, read_documents, span_hashes, words

SHINGLE = 3

#: Words up to which a template is indexed by single words.
SHORT = 12

#: Words by which an alignment may drift from the place of the shared shingle.
BAND = 4

#: Share of a template's words that makes a match.
LEAST_COVERAGE = 0.8

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_END = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_END = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
    "THE SOFTWARE."
)
_ISC_END = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)


def _gnu(name: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any later "
        f"version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )


#: Notices as they stand in public texts, by SPDX name where there is one. "-text" and
#: "BSD" and "ISC" alone are openings; "-whole" is all of a licence.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD": _BSD_START,
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "reserved": "All rights reserved.",
    "BSD-2-Clause-whole": _BSD_START + _BSD_CLAUSES + _BSD_END,
    "BSD-3-Clause-whole": _BSD_START + _BSD_CLAUSES + _BSD_NAMES + _BSD_END,
    "Apache-2.0-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."
    ),
    "GPL-2.0-or-later": _gnu("General Public License", "2"),
    "GPL-3.0-or-later": _gnu("General Public License", "3"),
    "AGPL-3.0-or-later": _gnu("Affero General Public License", "3"),
    "LGPL-2.1-or-later": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0-or-later": _gnu("Lesser General Public License", "3", "library"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
} | {
    f"CC-{code}-4.0-notice": f"This work is licensed under a Creative Commons {name} 4.0 International License."
    for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
} | {f"CC-{code}-4.0": f"Licensed under CC {code} 4.0." for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")}
TEMPLATES |= {"MIT-whole": TEMPLATES["MIT-text"] + _MIT_END, "ISC-whole": TEMPLATES["ISC"] + _ISC_END}

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


def _shingles(hashes: np.ndarray) -> np.ndarray:
    joined = hashes[: max(0, len(hashes) - SHINGLE + 1)]
    for k in range(1, SHINGLE):
        joined = mix(joined * np.uint64(31) + hashes[k : k + len(joined)])
    return joined


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for first, data, offsets in pieces(texts):
        starts, ends, rows = words(data, offsets)
        # Words compare from their first to their last byte that isn't punctuation; those without any go.
        inner = np.flatnonzero(~_PUNCTUATION[data])
        low, high = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
        kept = low < high
        starts, ends, rows = starts[kept], ends[kept], rows[kept]
        if len(starts):
            hashes = span_hashes(prefix_sums(data), inner[low[kept]], inner[high[kept] - 1] + 1)
            yield first, rows, hashes, starts - offsets[rows], ends - offsets[rows]


def build_index(
    templates: dict[str, str], least: float = LEAST_COVERAGE
) -> tuple[dict[str, np.ndarray], dict[int, list[tuple[str, int]]]]:
    """Word hashes of each template, and the places of its indexed words or shingles."""
    known, index = {}, defaultdict(list)
    for name, text in templates.items():
        [(_, _, hashes, starts, ends)] = _word_hashes(pa.array([text]))
        known[name] = hashes
        keys, chosen = _shingles(hashes), range(len(hashes) - SHINGLE + 1)
        if len(hashes) <= SHORT:
            may_lack = int(len(hashes) * (1 - least) + 1e-9)
            keys, chosen = hashes, np.argsort(starts - ends, kind="stable")[: may_lack + 1]
        for at in chosen:
            index[int(keys[at])].append((name, int(at)))
    return known, dict(index)


def align(template: np.ndarray, text: np.ndarray, at: int) -> tuple[int, int, int]:
    """Most template words found in order, and the first and last text word of
    such an alignment; word i of the template stands within BAND of ``at + i``."""
    none = (0, -1, -1)
    row = {j: none for j in range(at - BAND - 1, at + BAND + 1)}
    for i, word in enumerate(template):
        new = {at + i - BAND - 1: row.get(at + i - BAND - 1, none)}
        for j in range(at + i - BAND, at + i + BAND + 1):
            best = max(row.get(j, none), new[j - 1], key=lambda x: (x[0], x[1]))
            if 0 <= j < len(text) and text[j] == word:
                n, first, _ = row.get(j - 1, none)
                best = max(best, (n + 1, j if first < 0 else first, j), key=lambda x: (x[0], x[1]))
            new[j] = best
        row = new
    return max(row.values(), key=lambda x: (x[0], x[1]))


def _scan(batches: Iterator[pa.RecordBatch], templates: dict[str, str], least: float) -> Iterator[pa.RecordBatch]:
    known, index = build_index(templates, least)
    keys = np.array(sorted(index), np.uint64)
    for batch in batches:
        found = []
        for first, rows, hashes, starts, ends in _word_hashes(batch["text"]):
            places = defaultdict(set)
            for values in (hashes, _shingles(hashes)):
                near = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
                for at in np.flatnonzero(keys[near] == values):
                    for name, offset in index[int(values[at])]:
                        places[int(rows[at]), name].add(int(at) - offset)
            matches = defaultdict(list)
            for (row, name), diagonals in places.items():
                a, b = np.searchsorted(rows, [row, row + 1])
                end = -1
                for at in sorted(diagonals):
                    if at - a + len(known[name]) <= end:
                        continue
                    n, i, j = align(known[name], hashes[a:b], at - a)
                    if i > end and n >= least * len(known[name]):
                        matches[row].append((n, n / len(known[name]), name, int(a + i), int(a + j)))
                        end = j
            for row, of_row in sorted(matches.items()):
                taken = []
                for n, share, name, i, j in sorted(of_row, key=lambda x: (-x[0], -x[1], x[2])):
                    if all(j < a or b < i for a, b in taken):
                        taken.append((i, j))
                        found.append((first + row, name, share, int(starts[i]), int(ends[j])))
        rows, names, shares, starts, ends = zip(*found) if found else ((),) * 5
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(rows), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
             pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
            ["doc_id", "license", "coverage", "start", "end"],
        )


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, least_coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage`` (share of
    the template's words), ``start`` and ``end`` as byte offsets of the text.

    Case of A-Z, white space and punctuation around words don't matter. Null and empty texts have no notice; repeated rows repeat theirs.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(
        partial(_scan, templates=templates, least=least_coverage),
        "doc_id long, license string, coverage double, start long, end long",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_documents(spark, folder))
