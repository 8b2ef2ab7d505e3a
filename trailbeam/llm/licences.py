"""Find licence notices in texts by their word bigrams.

A passage is like a licence template if the Dice coefficient of their word bigrams is high; a bigram counts as often as
both have it, as long texts repeat many. The coefficient bounds how
far the two may differ in size, so templates that are too long for a text, or of which it has too few bigrams, are
passed over before any passage is compared. Templates are short notices, the usual file headers and whole licence texts.
SPDX lines name their licence themselves and need no template.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect, insort
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Usual wording of short licence notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
]

# Usual headers of source files.
HEADERS = [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        " applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]

GNU_LICENCES = [
    ("AGPL-3.0", "program", "Affero General", "3"),
    ("GPL-1.0", "program", "General", "1"),
    ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "library", "Lesser General", "3"),
]

WORD = re.compile(r"[^\W_]+")
SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.:+-]*\)*"
SPDX_LINE = re.compile(
    rf"(?<![^\W_])SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)", re.IGNORECASE
)


def _gnu_headers() -> Iterator[tuple[str, str]]:
    """The grant alone and with the paragraphs on warranty and copies, for any later version and for one version only."""
    for name, work, kind, version in GNU_LICENCES:
        licence = f"GNU {kind} Public License"
        grant = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {licence}"
        rest = (
            f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
            f" implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {licence} for more details."
            f" You should have received a copy of the {licence} along with this {work}"
        )
        for terms in (
            f"as published by the Free Software Foundation; either version {version} of the License, or (at your option)"
            " any later version.",
            f"version {version} as published by the Free Software Foundation.",
        ):
            yield name, f"{grant} {terms}"
            yield name, f"{grant} {terms} {rest}"


def _whole_texts() -> Iterator[tuple[str, str]]:
    """Licence texts, and their terms alone where a preamble or instructions stand around them."""
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        yield name, text
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            yield name, terms[max(0, terms.find("TERMS AND CONDITIONS")) :]


def standard_templates() -> list[tuple[str, str]]:
    """Short notices, file headers and whole texts, by SPDX identifier."""
    return [*NOTICES, *HEADERS, *_gnu_headers(), *_whole_texts()]


class LicenceScanner:
    """Compares texts with templates; ``least`` is the Dice coefficient from which a passage counts."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.names = [name for name, _ in templates]
        bigrams = [Counter(self._bigrams(text.lower())) for _, text in templates]
        self.numbers = {bigram: number for number, bigram in enumerate(sorted(set().union(*bigrams)))}
        self.times = np.zeros((len(templates), len(self.numbers)), np.int32)
        for row, found in zip(self.times, bigrams, strict=True):
            row[[self.numbers[bigram] for bigram in found]] = list(found.values())
        self.sizes = self.times.sum(1)
        self.smallest = np.ceil(self.sizes * least / (2 - least) - 1e-9).astype(int)
        self.largest = np.floor(self.sizes * (2 - least) / least + 1e-9).astype(int)

    @staticmethod
    def _bigrams(text: str) -> Iterator[tuple[str, str]]:
        words = WORD.findall(text)
        return zip(words, words[1:], strict=False)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(licence, dice, first word, last word)`` of the likest passages, without overlaps, in text order.

        Of equally like passages, that of the longer template stays.
        """
        kept = list(_spdx_lines(text or ""))
        taken = [(first, last) for _, _, first, last in kept]
        number_of = self.numbers.get
        known = [
            (place, number)
            for place, bigram in enumerate(self._bigrams((text or "").lower()))
            if (number := number_of(bigram)) is not None
        ]
        if not known:
            return kept
        places, numbers = np.array(known).T
        present, counts = np.unique(numbers, return_counts=True)
        shared = np.minimum(self.times[:, present], counts).sum(1)
        passages = {
            int(template): _Passages(places, numbers, self.times[template], int(self.largest[template]), self.least)
            for template in np.flatnonzero((shared >= self.smallest) & (self.sizes > 0))
        }
        waiting = []
        for template, found in passages.items():
            for first in found.starts(int(self.smallest[template])):
                if best := found.best(first):
                    waiting.append((-best[0], -found.size, int(found.at[first]), best[1], self.names[template], template, first))
        heapq.heapify(waiting)
        while waiting:
            minus, size, start, end, name, template, first = heapq.heappop(waiting)
            after = bisect(taken, (start, float("inf")))
            if after and taken[after - 1][1] >= start:
                continue
            if after < len(taken) and taken[after][0] <= end + 1:
                if best := passages[template].best(first, taken[after][0] - 1):
                    heapq.heappush(waiting, (-best[0], size, start, best[1], name, template, first))
                continue
            insort(taken, (start, end + 1))
            kept.append((name, -minus, start, end + 1))
        return sorted(kept, key=lambda match: match[2])


class _Passages:
    """Passages between the places ``at`` which a text shares bigrams with one template."""

    def __init__(self, places: np.ndarray, numbers: np.ndarray, times: np.ndarray, largest: int, least: float):
        held = times[numbers] > 0
        self.at, numbers = places[held], numbers[held]
        self.size, self.largest, self.least = int(times.sum()), largest, least
        # Where the same bigram was as many times ago as the template has it: from there on, one more does not count.
        order = np.argsort(numbers, kind="stable")
        ago = np.arange(len(order)) - times[numbers[order]]
        again = (ago >= 0) & (numbers[order[ago]] == numbers[order])
        self.before = np.full(len(order), -1)
        self.before[order[again]] = order[ago[again]]

    def starts(self, smallest: int) -> list[int]:
        """Where enough shared bigrams follow within the largest size."""
        return np.flatnonzero(self.at[smallest - 1 :] - self.at[: len(self.at) - smallest + 1] < self.largest).tolist()

    def best(self, first: int, stop: int | None = None) -> tuple[float, int] | None:
        """Dice coefficient and end of the likest passage from there, with its last bigram before ``stop``."""
        start = self.at[first]
        limit = start + self.largest if stop is None else min(start + self.largest, stop)
        ends = self.at[first : np.searchsorted(self.at, limit)]
        if not len(ends):
            return None
        shared = np.cumsum(self.before[first : first + len(ends)] < first)
        dice = 2 * shared / (self.size + ends - start + 1)
        best = int(dice.argmax())
        return (float(dice[best]), int(ends[best])) if dice[best] >= self.least else None


def _spdx_lines(text: str) -> Iterator[tuple[str, float, int, int]]:
    """``SPDX-License-Identifier`` lines with the licence expression that they give."""
    words, done = 0, 0
    for match in SPDX_LINE.finditer(text):
        words += len(WORD.findall(text[done : match.start()].lower()))
        first, done = words, match.end()
        words += len(WORD.findall(match[0].lower()))
        name = " ".join(match[1].split()).rstrip(".:-")
        yield name if name.count("(") == name.count(")") else name.strip("()"), 1.0, first, words - 1


def scan_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per notice found: ``doc_id, licence, dice, first_word, last_word`` (word places from 0).

    Case, punctuation and white space do not count. Where notices overlap, the likest stays. Null, empty and one-word
    texts have none. A template of one word has no bigram and is never found. SPDX lines are found with any templates.
    """
    shared = documents.sparkSession.sparkContext.broadcast(LicenceScanner(templates or standard_templates(), least))

    @pandas_udf("array<string>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([["\t".join(map(str, match)) for match in shared.value.scan(text)] for text in texts])

    part = F.split("match", "\t")
    return documents.select("doc_id", F.explode(scan("text")).alias("match")).select(
        "doc_id",
        part[0].alias("licence"),
        part[1].cast("double").alias("dice"),
        part[2].cast("int").alias("first_word"),
        part[3].cast("int").alias("last_word"),
    )
