"""Finding licences in texts by templates with optional and replaceable regions.

In a template, ``[...]`` marks words that may be missing and ``<n>`` a region of
up to ``n`` free words; all other words are mandatory.  A template becomes a
token automaton, which accepts a place in a text only where every mandatory word
stands in order.  Plain licence names are found beside it, wherever they stand.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.byte_text import text_bytes, word_starts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})

NAMES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

# Licence names in notices such as "licensed under the ...".
NOTICES = {
    "mit": ("mit license", "expat license", "mit expat license"),
    "apache": ("apache license", "apache software license", "apache <1> 0 license", "apache <1> license"),
    "gpl": ("gnu general public license", "general public license", "gnu gpl", "gpl", "gplv2", "gplv3"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl", "lgplv2", "lgplv3"),
    "agpl": ("gnu affero general public license", "gnu agpl", "agpl", "agplv3"),
    "mpl": ("mozilla public license", "mpl"),
    "bsd": ("bsd license", "bsd <1> clause license", "<1> clause bsd license", "new bsd license", "modified bsd license",
            "simplified bsd license", "revised bsd license", "bsd style license"),
    "isc": ("isc license",),
    "cc0": ("cc0", "creative commons zero", "creative commons cc0"),
}

# Further terms of the Creative Commons licences, as initials and in words.
ATTRIBUTION = {
    "cc-by": ("",),
    "cc-by-sa": ("sa", "sharealike", "share alike"),
    "cc-by-nd": ("nd", "noderivatives", "noderivs", "no derivatives"),
    "cc-by-nc": ("nc", "noncommercial", "non commercial"),
    "cc-by-nc-sa": ("nc sa", "noncommercial sharealike", "non commercial share alike"),
    "cc-by-nc-nd": ("nc nd", "noncommercial noderivatives", "noncommercial noderivs", "non commercial no derivatives"),
}
for _label, _terms in ATTRIBUTION.items():
    NOTICES[_label] = tuple(f"{name} {terms} {end}" for terms in _terms for name in ("cc by", "creative commons attribution")
                            for end in ("<1> 0", "<1> 5", "[international] [public] license"))

FREE_SOFTWARE = "free software you can redistribute it and or modify it under the terms of the gnu "

# Whole licence texts, and notices of their own wording.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "[and [or] associated documentation [files]] [the <2>] to deal in the <2> without restriction including without "
        "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the <2> and to "
        "permit persons to whom the <2> is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of "
        "the <2> the <2> is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and <2> in no event shall <12> be liable for any claim "
        "damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection "
        "with the <2> or the use or other dealings in the",
    ),
    "isc": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
        "is and <16> disclaims all warranties with regard to this software including all implied warranties of merchantability "
        "and fitness in no event shall <16> be liable for any special direct indirect or consequential damages or any damages "
        "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
        "action arising out of or in connection with the use or performance of this software",
    ),
    "gpl": (FREE_SOFTWARE + "general public license",),
    "lgpl": (FREE_SOFTWARE + "lesser general public license", FREE_SOFTWARE + "library general public license"),
    "agpl": (FREE_SOFTWARE + "affero general public license",),
    "mpl": ("subject to the terms of the mozilla public license",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met <1> redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer <1> redistributions in binary form must reproduce the above copyright notice "
        "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
        "distribution [<1> all advertising materials mentioning features or use of this software must display the following "
        "acknowledgement this product includes software developed by <16>] [<1> neither the name of <16> nor the names of "
        "[its] [the] [any] contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission] [<1> the name of <16> may not be used to endorse or promote products derived from "
        "this software without specific prior written permission] this software is provided by <16> as is and any express or "
        "implied warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed in no event shall <16> be liable for any direct indirect incidental special "
        "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of "
        "use data or profits or business interruption however caused and on any theory of liability whether in contract "
        "strict liability or tort including negligence or otherwise arising in any way out of the use of this software even "
        "if advised of the possibility of such damage",
    ),
}

# Licences too long to stand here; their terms are files beside this module.
FILES = {"apache": ("apache-2.0",), "gpl": ("gpl-2", "gpl-3"), "lgpl": ("lgpl-2.1", "lgpl-3"), "mpl": ("mpl-2.0",), "cc0": ("cc0-1.0",)}


def templates() -> Iterator[tuple[str, str]]:
    """All templates with their labels."""
    for label, wordings in TEMPLATES.items():
        yield from ((label, wording) for wording in wordings)
    for label, names in NOTICES.items():
        for name in names:
            yield from ((label, f"{verb} under [the] [a] [terms of the] {name}") for verb in ("licensed", "released", "distributed"))
    for label, files in FILES.items():
        for file in files:
            text = pkgutil.get_data("gridform.llm", f"licenses/{file}.txt").decode()
            yield label, " ".join(WORD.findall(text.translate(LOWER)))


class TemplateAutomaton:
    """Accepts token sequences that follow a template."""

    def __init__(self, template: str):
        #: For each state the words that lead on (None: any word) with the next state.
        self.steps: list[list[tuple[str | None, int]]] = [[]]
        self.free: list[set[int]] = [set()]  # states reached without a word
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|<\d+>|[^\s\[\]]+", template):
            at = len(self.steps) - 1
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.free[opened.pop()].add(at)
            elif part[0] == "<":
                last = at + int(part[1:-1])
                for _ in range(at, last):
                    self.free[-1].add(last)
                    self._step(None)
            else:
                self._step(part)
        self.first = {word for state in self._reach({0}) for word, _ in self.steps[state]}

    def _step(self, word: str | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.free.append(set())

    def _reach(self, states: set[int]) -> set[int]:
        reached, new = set(), set(states)
        while new:
            reached |= new
            new = {to for state in new for to in self.free[state]} - reached
        return reached

    def accepts_from(self, words: list[str], start: int) -> bool:
        """Whether the template's wording begins at ``words[start]``."""
        states = self._reach({0})
        for word in words[start:] if len(words) - start < 64 else (words[i] for i in range(start, len(words))):
            if len(self.steps) - 1 in states or not states:
                break
            states = self._reach({to for state in states for wanted, to in self.steps[state] if wanted in (None, word)})
        return len(self.steps) - 1 in states


@lru_cache(maxsize=1)
def automata() -> dict[str, list[tuple[str, TemplateAutomaton]]]:
    """The templates' automata by the mandatory word that each begins with."""
    table: dict[str, list[tuple[str, TemplateAutomaton]]] = {}
    for label, template in templates():
        automaton = TemplateAutomaton(template)
        for word in automaton.first:
            table.setdefault(word, []).append((label, automaton))
    return table


def find_licenses(text: str) -> tuple[list[tuple[int, str]], set[str]]:
    """Places and labels of the licence names in a text, and the labels of the
    templates that it follows somewhere."""
    words = WORD.findall(text.translate(LOWER))
    places = [(i, label) for i in range(len(words)) for name, label in NAMES.items()
              if words[i] == name[0] and tuple(words[i : i + len(name)]) == name]
    table = automata()
    followed = {label for i, word in enumerate(words) if word in table
                for label, automaton in table[word] if automaton.accepts_from(words, i)}
    return places, followed


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")
HINT = re.compile(r"licen[sc]e|released|distribut|permission", re.IGNORECASE)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: word count, places of licence names and labels.

    ``score`` is 1 where a template is followed, one half where only a name
    stands, else 0.  Null and empty texts have no words and no labels.  Repeated
    rows are scanned once each.  Needs ``doc_id`` and ``text``; other columns are
    ignored.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            before = np.concatenate([[0], np.cumsum(word_starts(data, offsets, IN_WORD))])
            rows = []
            for doc_id, text, n_words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             np.diff(before[offsets]).tolist()):
                # Every name and template holds one of these words.
                places, followed = find_licenses(text) if text and HINT.search(text) else ([], set())
                base = {label for _, label in places}
                rows.append((doc_id, n_words, len(places), places[0][0] if places else None,
                             places[-1][0] if places else None, ",".join(sorted(base)),
                             ",".join(sorted(base | followed)), 1.0 if followed else 0.5 if base else 0.0))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCHEMA)
