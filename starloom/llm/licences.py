"""Scan of documents for licence notices by the Dice coefficient over word bigrams.

Text and templates are compared in lower case without punctuation. Each line and
each paragraph of a document is a passage, and so is every run of words, across lines too,
that starts and ends with a bigram of a template. Two sets of bigrams can only be alike
enough if their sizes are, so a passage meets only templates of about its size, and
only if they share a bigram at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import SpanHashes, Words, pieces, split_words, text_buffers, windows

# Common notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
]
# ASCII bytes other than letters, digits and line feeds become blanks; capitals become small.
_PLAIN = np.array([x if x > 127 or chr(x).isalnum() or x == 10 else 32 for x in bytes(range(256)).lower()], np.uint8)


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = _PLAIN[data]
    starts, ends, first = split_words(data, offsets)
    return Words(0, data, offsets, starts, ends, first, SpanHashes(data).of(starts, ends))


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of every line and of every paragraph of several lines."""
    breaks = np.flatnonzero(words.data == 10)
    blank = breaks[np.searchsorted(words.starts, breaks) == np.searchsorted(words.starts, np.concatenate(([0], breaks[:-1])))] if len(breaks) else breaks
    found = []
    for cuts in (breaks, blank):
        edges = np.searchsorted(words.starts, np.union1d(words.offsets, cuts))
        found.append(np.column_stack((edges[:-1], edges[1:])))
    found = np.unique(np.concatenate(found), axis=0)
    return found[found[:, 1] > found[:, 0]].T


def _runs(bigrams: np.ndarray, texts: np.ndarray, some: np.ndarray, template: set[int], least: float) -> Iterator[tuple[int, int, float]]:
    """First and last bigram (exclusive) and Dice coefficient of the best run from each start that may be alike enough.

    ``some`` are the places of bigrams that any template holds, ``texts`` the text of each bigram.
    """
    if not template:
        return
    some = some[np.isin(bigrams[some], np.array(list(template), np.uint64))]
    most = int(len(template) * (2 - least) / least)
    ends = np.minimum(some + most, np.searchsorted(texts, texts[some], "right"))
    enough = np.searchsorted(some, ends) - np.arange(len(some)) >= len(template) * least / (2 - least)
    for start, end in zip(some[enough].tolist(), ends[enough].tolist()):
        own, shared, best = set(), 0, (start, 0.0)
        for at, bigram in enumerate(bigrams[start:end].tolist(), start + 1):
            if bigram not in own:
                own.add(bigram)
                shared += bigram in template
                best = max(best, (at, 2 * shared / (len(own) + len(template))), key=lambda x: x[1])
        if best[1] >= least:
            yield start, *best


def find_licences(docs: DataFrame, key: str, text: str, templates: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Per document: key, licence and dice of its best match, and matches (name, dice, passage), one for each licence.

    A match has a Dice coefficient of ``least`` or more; ties go to the template
    listed first. Documents without one, null texts included, have null and no matches.
    """
    wanted = []
    for name, template in templates:
        words = _plain_words(*text_buffers(pa.array([template])))
        wanted.append((name, set(windows(words, 2)[0].tolist())))
    known = np.unique(np.array([x for _, own in wanted for x in own], np.uint64))
    most = max(len(own) for _, own in wanted) * (2 - least) / least

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for a, b in pieces(np.diff(offsets), 4 << 20):
                yield _scan(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], batch["key"].slice(a, b - a))

    def _scan(data: np.ndarray, offsets: np.ndarray, keys: pa.Array) -> pa.RecordBatch:
        words = _plain_words(data, offsets)
        found: list[dict[str, tuple[float, str]]] = [{} for _ in range(len(offsets) - 1)]
        bigrams, at = windows(words, 2)
        shared = np.concatenate(([0], np.cumsum(np.isin(bigrams, known))))
        starts, ends = _passages(words)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, ends - 1)
        some = (shared[last] > shared[first]) & (last - first <= 4 * most)
        for x, y, p, q in zip(first[some].tolist(), last[some].tolist(), starts[some].tolist(), ends[some].tolist()):
            own = set(bigrams[x:y].tolist())
            for name, template in wanted:
                if 2 * min(len(own), len(template)) < least * (len(own) + len(template)):
                    continue
                dice = 2 * len(own & template) / (len(own) + len(template))
                matches = found[int(np.searchsorted(offsets, words.starts[p], "right")) - 1]
                if dice >= max(least, matches.get(name, (0,))[0] + 1e-12):
                    matches[name] = (dice, data[words.starts[p] : words.ends[q - 1]].tobytes().decode())
        places, texts = np.flatnonzero(np.diff(shared)), words.texts[at]
        for name, template in wanted:
            for x, y, dice in _runs(bigrams, texts, places, template, least):
                matches = found[int(texts[x])]
                if dice > matches.get(name, (0,))[0] + 1e-12:
                    matches[name] = (dice, data[words.starts[at[x]] : words.ends[at[y - 1] + 1]].tobytes().decode())
        order = {name: i for i, (name, _) in enumerate(wanted)}
        rows = [sorted(({"name": n, "dice": d, "passage": t} for n, (d, t) in x.items()), key=lambda m: (-m["dice"], order[m["name"]])) for x in found]
        kind = pa.list_(pa.struct([("name", pa.string()), ("dice", pa.float64()), ("passage", pa.string())]))
        best = [x[0] if x else {"name": None, "dice": None} for x in rows]
        return pa.RecordBatch.from_arrays(
            [keys, pa.array([x["name"] for x in best], pa.string()), pa.array([x["dice"] for x in best], pa.float64()), pa.array(rows, kind)],
            ["key", "licence", "dice", "matches"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "key bigint, licence string, dice double, matches array<struct<name:string,dice:double,passage:string>>")


def licensed_documents(spark, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text").withColumnRenamed("key", "doc_id")
