"""Licence texts and phrases in documents.

Templates use a small mark-up: ``[[...]]`` is wording that may be left out,
``{{n}}`` stands for up to ``n`` words of any kind (names, years). A template
becomes an automaton over words; a text is accepted where all mandatory
words stand in order with nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrase and label; each place where the words stand consecutively counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Closing words of the MIT licence and the Unlicense. Who is not liable can be replaced.
NO_WARRANTY = ("the software is provided as is without warranty of any kind express or implied including but not limited to "
               "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
               "{{12}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
               "arising from out of or in connection with the software or the use or other dealings in the software")

# Label and template of licence grants, notices, headers and whole texts.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2.0 [[the license]]",
    "gpl-notice": "licensed under the [[terms of the]] gnu [[lesser]] general public license [[as published by the "
                  "free software foundation]] [[either]] version {{1}} [[of the license or at your option any later version]]",
    "cc-by-grant": "licensed under [[a]] [[the]] [[creative commons]] cc by [[nc]] [[sa]] [[nd]] {{1}} 0 [[international]] [[license]]",
    "mit-grant": "[[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files the software to deal in the software without restriction including "
                "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                "the following conditions the above copyright notice and this permission notice [[including the next "
                "paragraph]] shall be included in all copies or substantial portions of the software " + NO_WARRANTY,
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided "
                "that the following conditions are met [[1]] redistributions of source code must retain the above "
                "copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary "
                "form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
                "the documentation and or other materials provided with the distribution [[3 neither the name of {{12}} "
                "nor the names of its contributors may be used to endorse or promote products derived from this software "
                "without specific prior written permission]] this software is provided by {{12}} as is and any express or "
                "implied warranties including but not limited to the implied warranties of merchantability and fitness for a "
                "particular purpose are disclaimed in no event shall {{12}} be liable for any direct indirect incidental "
                "special exemplary or consequential damages including but not limited to procurement of substitute goods or "
                "services loss of use data or profits or business interruption however caused and on any theory of liability "
                "whether in contract strict liability or tort including negligence or otherwise arising in any way out of "
                "the use of this software even if advised of the possibility of such damage",
    "isc-text": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
                "the software is provided as is and {{12}} disclaims all warranties with regard to this software including "
                "all implied warranties of merchantability and fitness in no event shall {{12}} be liable for any special "
                "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
                "profits whether in an action of contract negligence or other tortious action arising out of or in "
                "connection with the use or performance of this software",
    "zlib-text": "this software is provided as is without any express or implied warranty in no event will {{12}} be held "
                 "liable for any damages arising from the use of this software permission is granted to anyone to use this "
                 "software for any purpose including commercial applications and to alter it and redistribute it freely "
                 "subject to the following restrictions [[1]] the origin of this software must not be misrepresented you must "
                 "not claim that you wrote the original software if you use this software in a product an acknowledgment in "
                 "the product documentation would be appreciated but is not required [[2]] altered source versions must be "
                 "plainly marked as such and must not be misrepresented as being the original software [[3]] this notice may "
                 "not be removed or altered from any source distribution",
    "unlicense-text": "this is free and unencumbered software released into the public domain anyone is free to copy modify "
                      "publish use compile sell or distribute this software either in source code form or as a compiled "
                      "binary for any purpose commercial or non commercial and by any means in jurisdictions that recognize "
                      "copyright laws the author or authors of this software dedicate any and all copyright interest in the "
                      "software to the public domain we make this dedication for the benefit of the public at large and to "
                      "the detriment of our heirs and successors we intend this dedication to be an overt act of "
                      "relinquishment in perpetuity of all present and future rights to this software under copyright law "
                      + NO_WARRANTY,
    "apache-2.0-header": "licensed under the apache license version 2.0 the license you may not use this file except in "
                         "compliance with the license you may obtain a copy of the license at {{1}} www apache org licenses "
                         "license 2.0 unless required by applicable law or agreed to in writing software distributed under "
                         "the license is distributed on an as is basis without warranties or conditions of any kind either "
                         "express or implied see the license for the specific language governing permissions and limitations "
                         "under the license",
    "gpl-header": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation either version {{1}} of the license or at your "
                  "option any later version this program is distributed in the hope that it will be useful but without any "
                  "warranty without even the implied warranty of merchantability or fitness for a particular purpose see the "
                  "gnu general public license for more details",
    "mpl-2.0-header": "this source code form is subject to the terms of the mozilla public license v 2.0 if a copy of the mpl "
                      "was not distributed with this file you can obtain one at {{1}} [[www]] mozilla org mpl 2.0",
}


def folded(text: str) -> str:
    """``text`` with A-Z in lower case; other letters stay."""
    return text.encode().lower().decode()


def words_of(text: str) -> list[str]:
    """Runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z only."""
    return WORD.findall(folded(text))


class Automaton:
    """Word automaton of one template.

    ``steps``: per state, word to next state; ``any``: states that also take
    any word; ``skips``: per state, states reached without a word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[str, int]] = [{}]
        self.any: dict[int, int] = {}
        self.skips: dict[int, list[int]] = {}
        opened = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\[\]{}\s]+", template):
            here = len(self.steps) - 1
            if part == "[[":
                opened.append(here)
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif part.startswith("{{"):
                for k in range(int(part[2:-2])):
                    self.steps.append({})
                    self.any[here + k] = here + k + 1
                for k in range(int(part[2:-2])):
                    self.skips.setdefault(here + k, []).append(len(self.steps) - 1)
            else:
                for word in words_of(part):
                    self.steps[-1][word] = len(self.steps)
                    self.steps.append({})
        self.final = len(self.steps) - 1
        self.starts = frozenset(w for s in self.reached({0}) for w in self.steps[s])

    def reached(self, states: set[int]) -> set[int]:
        """``states`` and all that follow without a word."""
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def match(self, words: list[str], at: int) -> int:
        """End of the longest accepted run of words from ``at``, or -1."""
        states, end = self.reached({0}), -1
        for k in range(at, len(words) + 1):
            if self.final in states:
                end = k
            if k == len(words) or not states:
                break
            moved = {self.steps[s][words[k]] for s in states if words[k] in self.steps[s]}
            moved.update(self.any[s] for s in states if s in self.any)
            states = self.reached(moved)
        return end


def scanner(phrases: dict[str, str], templates: dict[str, str]):
    """A function of a text: its words, phrase places and accepted spans."""
    automata = {label: Automaton(t) for label, t in templates.items()}
    starts: dict[str, list[str]] = {}
    for label, a in automata.items():
        for word in a.starts:
            starts.setdefault(word, []).append(label)
    first = {}
    for phrase, label in phrases.items():
        first.setdefault(phrase.split()[0], []).append((phrase.split(), label))
    begins = {*starts, *first}

    def scan(text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str]]]:
        words = words_of(text)
        places, spans = [], []
        for k in [k for k, word in enumerate(words) if word in begins]:
            for phrase, label in first.get(words[k], ()):
                if words[k:k + len(phrase)] == phrase:
                    places.append((k, label))
            for label in starts.get(words[k], ()):
                if (end := automata[label].match(words, k)) > k:
                    spans.append((k, end, label))
        return len(words), places, spans

    return scan


SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("label", pa.string())])
COLUMNS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(SPAN))])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence labels of each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrase places; ``labels`` adds the accepted templates, and ``spans`` says
    where these stand, in words. ``score`` is 1 for a text with an accepted
    template, 0.5 for one with phrases only, else 0. NULL and empty texts have
    no words, empty label lists and score 0. Repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(phrases, templates)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, places, spans = scan(text.as_py() or "")
                base = {label for _, label in places}
                rows.append({
                    "doc_id": doc, "n_words": n, "n_base": len(places),
                    "first_word": places[0][0] if places else None, "last_word": places[-1][0] if places else None,
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s[2] for s in spans})),
                    "score": 1.0 if spans else 0.5 if places else 0.0,
                    "spans": [{"begin": a, "end": b, "label": label} for a, b, label in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=COLUMNS)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, from_arrow_schema(COLUMNS))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and templates in all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("spans")
