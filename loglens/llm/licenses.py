"""Find license notices with templates that mark optional and replaceable wording.

A template is plain text with three kinds of markup: ``[[...]]`` encloses wording
that may be missing, ``{{...|...}}`` wants one of several wordings, and
``<<name:N>>`` stands for one to N words of any kind (a year, a holder). Each template is compiled into an automaton over
words; a text matches where the automaton accepts, that is, where all mandatory
wording occurs exactly and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.common import id_and_text, words


def _published(name: str) -> str:
    return files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def _gpl_header(version: int) -> str:
    return (
        "This <<program:8>> is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        f"Public License as published by the Free Software Foundation; [[either ]]version {version}[[.0]] of the License"
        "[[, or (at your option) any later version]]. [[This ]]<<program:8>> is distributed in the hope that "
        "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE. See the GNU General Public License for more details."
    )


#: Notices, standard headers and whole license texts by label. Mandatory wording is
#: that of the published ones; a label that names a version wants it in the text.
TEMPLATES: dict[str, str] = {
    "apache-2.0": "Licensed under the Apache License[[, Version]] 2.0[[ (the License)]]",
    "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the License); you may not use {{this file|this work|this "
    "software|these files}} except in compliance with the License. You may obtain a copy of the License at "
    "{{http|https}}://www.apache.org/licenses/LICENSE-2.0[[.txt]][[.html]] Unless required by applicable law or agreed to in "
    "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
    "KIND, either express or implied. See the License for the specific language governing permissions and limitations under "
    "the License.",
    "apache-2.0-text": _published("apache-2.0"),
    "mit-notice": "[[Released]][[ Licensed]] under the [[terms of the ]]MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
    "permission notice [[(including the next paragraph) ]]shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<holders:20>> BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
    "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "gpl-notice": "[[This work is ]]licensed under the [[terms of the ]]GNU General Public License"
    "[[ as published by the Free Software Foundation]][[, version <<version:1>>]][[ or later]]",
    "gpl-2.0-header": _gpl_header(2),
    "gpl-3.0-header": _gpl_header(3),
    "gpl-2.0-text": _published("gpl-2.0"),
    "gpl-3.0-text": _published("gpl-3.0"),
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: [[1. ]]Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. [[2. ]]Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. [[[[3. ]]{{Neither the name of <<holder:20>> nor the names of {{its|their|his|any}} contributors may be used|"
    "The name of <<holder:20>> may not be used}} to endorse or promote products derived from this software without specific "
    "prior written permission. ]]THIS SOFTWARE IS PROVIDED BY <<holders:20>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL <<holders:20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.",
    "cc-notice": "Licensed under [[the terms of ]][[{{the|a}} ]]{{{{CC|Creative Commons}} BY[[-NC]][[-{{SA|ND}}]]|Creative Commons Attribution"
    "[[-{{NonCommercial|Non-Commercial}}]][[-{{ShareAlike|Share Alike|NoDerivatives|NoDerivs|No Derivative Works}}]]}} "
    "{{1.0|2.0|2.5|3.0|4.0}}[[ {{International|Unported|Generic}}]][[ {{License|Licence}}]]",
    "copyright": "Copyright [[(c) ]]<<year and holder:8>> All rights reserved",
}

#: Short phrases that name a license wherever they stand.
PHRASES: dict[str, str] = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_ANY = None
_NEVER = b""  # no word is empty
_MARKUP = re.compile(r"\[\[|\]\]|\{\{|\}\}|\||<<[^<>]*:\d+>>|(?:(?!\[\[|\]\]|\{\{|\}\}|<<)[^|])+")


class Automaton:
    """A non-deterministic automaton over words with one chain of steps.

    Step ``i`` leads from state ``i`` to ``i + 1`` on its word (or on any word);
    ``skips[i]`` holds the states that are reachable from ``i`` without a word.
    """

    def __init__(self, template: str) -> None:
        self.steps: list[bytes | None] = []
        skip: dict[int, set[int]] = {}
        opened: list[int] = []
        choices: list[tuple[int, list[int]]] = []
        for piece in _MARKUP.findall(template):
            if piece == "[[":
                opened.append(len(self.steps))
            elif piece == "]]":
                skip.setdefault(opened.pop(), set()).add(len(self.steps))
            elif piece == "{{":
                choices.append((len(self.steps), []))
            elif piece == "|":
                start, ends = choices[-1]
                ends.append(len(self.steps))
                self.steps.append(_NEVER)
                skip.setdefault(start, set()).add(len(self.steps))
            elif piece == "}}":
                for end in choices.pop()[1]:
                    skip.setdefault(end, set()).add(len(self.steps))
            elif piece.startswith("<<"):
                most = int(piece[:-2].rpartition(":")[2])
                first = len(self.steps)
                self.steps += [_ANY] * most
                for i in range(first + 1, first + most):
                    skip.setdefault(i, set()).add(first + most)
            else:
                self.steps += words(piece)
        self.end = len(self.steps)
        self.skips = [self._closure(i, skip) for i in range(self.end + 1)]
        self.starts = {self.steps[i] for i in self.skips[0] if i < self.end}
        if _ANY in self.starts or self.end in self.skips[0]:
            raise ValueError("a template has to begin with wording that it names")

    @staticmethod
    def _closure(state: int, skip: Mapping[int, set[int]]) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for following in skip.get(todo.pop(), ()):
                if following not in seen:
                    seen.add(following)
                    todo.append(following)
        return frozenset(seen)

    def match(self, text: list[bytes], at: int) -> tuple[int, float]:
        """The end of the longest match from ``at`` (0: none) and how far it got, 0 to 1."""
        states, found, furthest = self.skips[0], 0, 0
        for i in range(at, len(text)):
            reached = {j + 1 for j in states if j < self.end and self.steps[j] in (_ANY, text[i])}
            if not reached:
                break
            states = frozenset().union(*(self.skips[j] for j in reached))
            furthest = max(furthest, *reached)
            if self.end in states:
                found = i + 1
        return found, 1.0 if found else furthest / (self.end + 1)


def _phrase_places(text: list[bytes], phrases: Mapping[tuple[bytes, ...], str], at: int) -> Iterator[str]:
    for phrase, label in phrases.items():
        if text[at] == phrase[0] and tuple(text[at : at + len(phrase)]) == phrase:
            yield label


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document with its license phrases and matching templates.

    ``n_words``; ``phrases`` as an array of (label, first word); ``notices`` as an
    array of (label, first word, number of words); ``score``, the largest part of
    any template that the text spells out in order, 1 for a whole match. Words
    are lower-cased runs of ASCII letters, digits and non-ASCII characters. A
    missing or empty text has no words, no labels and score 0.
    """
    automata = {label: Automaton(template) for label, template in templates.items()}
    by_words = {tuple(words(phrase)): label for phrase, label in phrases.items()}
    first = frozenset().union(*(a.starts for a in automata.values()), (p[0] for p in by_words))
    schema = (
        "doc_id bigint, n_words bigint, phrases array<struct<label:string,word:bigint>>, "
        "notices array<struct<label:string,word:bigint,n_words:bigint>>, score double"
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = words(text.as_py())
                named, notices, score, ends = [], [], 0.0, dict.fromkeys(automata, 0)
                for at in [i for i, word in enumerate(found) if word in first]:
                    named += [{"label": label, "word": at} for label in _phrase_places(found, by_words, at)]
                    for label, automaton in automata.items():
                        if at >= ends[label] and found[at] in automaton.starts:
                            end, part = automaton.match(found, at)
                            score = max(score, part)
                            if end:
                                ends[label] = end
                                notices.append({"label": label, "word": at, "n_words": end - at})
                rows.append((doc_id, len(found), named, notices, score))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)

    return id_and_text(docs, id_column, text_column).mapInArrow(scan, schema)


_NAMES = ["doc_id", "n_words", "phrases", "notices", "score"]
_PLACE = [("label", pa.string()), ("word", pa.int64())]
_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.list_(pa.struct(_PLACE)),
    pa.list_(pa.struct([*_PLACE, ("n_words", pa.int64())])),
    pa.float64(),
]
