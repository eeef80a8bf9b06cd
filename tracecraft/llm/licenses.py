"""License detection by template markup, compiled into automata over words.

A template is wording in plain words with two kinds of markup: ``[words]`` may be
left out, and ``{n}`` stands for up to ``n`` words of any kind, such as a name or
a year. A text is accepted at a place where all other words stand exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}

#: Phrases that name a license by themselves: (label, wording).
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

NO_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the"
    " warranties of merchantability fitness for a particular purpose and noninfringement"
)
ISC_GRANT = (
    "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"
)
ISC_DISCLAIMER = (
    "the software is provided as is and {8} disclaims all warranties with regard to this software including all implied"
    " warranties of merchantability and fitness in no event shall {8} be liable for any special direct indirect or"
    " consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of"
    " contract negligence or other tortious action arising out of or in connection with the use or performance of this software"
)

#: Wording of common license texts, from the grant to the end, and of notices: (label, template).
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " [and associated documentation files] [the software] to deal in the software without restriction including"
            " without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
            " software and to permit persons to whom the software is furnished to do so subject to the following conditions"
            " the above copyright notice and this permission notice [including the next paragraph] shall be included in all"
            f" copies or substantial portions of the software {NO_WARRANTY} in no event shall {{8}} be liable for any claim"
            " damages or other liability whether in an action of contract tort or otherwise arising from out of or in"
            " connection with the software or the use or other dealings in the software"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license]"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("mit", "spdx license identifier mit"),
    ("mit-0", "spdx license identifier mit 0"),
    ("bsd", "spdx license identifier bsd"),
    ("0bsd", "spdx license identifier 0bsd"),
    ("isc", "spdx license identifier isc"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("gpl", "spdx license identifier gpl"),
    ("gpl", "spdx license identifier lgpl"),
    ("gpl", "spdx license identifier agpl"),
    ("gpl", "gnu gpl v2"), ("gpl", "gnu gpl [version] 2"),
    ("gpl", "gnu gpl v3"), ("gpl", "gnu gpl [version] 3"),
    ("cc-by", "cc by 4 0"), ("cc-by", "cc by 3 0"), ("cc-by", "cc by 2 5"), ("cc-by", "cc by 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the"
            " following conditions are met [1] redistributions of source code must retain the above copyright notice this list"
            " of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright"
            " notice this list of conditions and the following disclaimer in the documentation and or other materials provided"
            " with the distribution [3] [neither the name of {12} nor the names of its contributors may be used to endorse or"
            " promote products derived from this software without specific prior written permission] this software is provided"
            " by {8} as is and any express or implied warranties including but not limited to the implied warranties of"
            " merchantability and fitness for a particular purpose are disclaimed in no event shall {8} be liable for any"
            " direct indirect incidental special exemplary or consequential damages including but not limited to procurement of"
            " substitute goods or services loss of use data or profits or business interruption however caused and on any theory"
            " of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out"
            " of the use of this software even if advised of the possibility of such damage"),
    ("gpl", "under the terms of the gnu [lesser] [affero] general public license as published by"
            " the free software foundation"),
    ("gpl", "licensed under [the terms of] the gnu [lesser] [affero] general public license"
            " [version] [v] [1] [2] [3] [v1] [v2] [v3] [0] [1] [or later] [or any later version]"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("isc", f"{ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies"
            f" {ISC_DISCLAIMER}"),
    ("0bsd", f"{ISC_GRANT} {ISC_DISCLAIMER}"),
    ("curl", f"{ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies"
             f" {NO_WARRANTY} of third party rights in no event shall {{8}} be liable for any claim damages or other liability"
             " whether in an action of contract tort or otherwise arising from out of or in connection with the software or the"
             " use or other dealings in the software except as contained in this notice the name of a copyright holder shall"
             " not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior"
             " written authorization of the copyright holder"),
    ("cc-by", "licensed under [a] [the] creative commons attribution"
            " [1] [2] [3] [4] [0] [5] [international] [unported] [generic] license"),
)


class Automaton:
    """Accepts a template's wording; states are numbered by place and several can hold at once."""

    def __init__(self, template: str):
        self.words: list[dict[str, int]] = [{}]
        self.any: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        start = None
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.words) - 1
            if token == "[":
                start = here
            elif token == "]":
                self.skips[start].append(here)
            elif token[0] == "{":
                for place in range(here, here + int(token[1:-1])):
                    self.any[place] = self._state()
                for state in range(here, len(self.words) - 1):
                    self.skips[state].append(len(self.words) - 1)
            else:
                self.words[here][token] = self._state()
        self.last = len(self.words) - 1
        self.first = {w for s in self._closed({0}) for w in self.words[s]}
        if self.last in self._closed({0}) or any(self.any[s] is not None for s in self._closed({0})):
            raise ValueError(f"a template needs a word that may not be left out before any region: {template!r}")

    def _state(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        """``states`` and all that are reached by leaving something out."""
        found, new = set(states), list(states)
        while new:
            more = [s for s in self.skips[new.pop()] if s not in found]
            found.update(more)
            new += more
        return found

    def match(self, words: list[str], at: int) -> int | None:
        """The end of the longest accepted wording that starts at ``at``, else None."""
        states, end = self._closed({0}), None
        for i in range(at, len(words)):
            after = {self.words[s].get(words[i]) for s in states} | {self.any[s] for s in states}
            states = self._closed(after - {None})
            if self.last in states:
                end = i + 1
            if not states or states == {self.last}:
                break
        return end


class Scanner:
    """All templates at once; a place is tried only if its word can begin a template."""

    def __init__(self, phrases: Iterable[tuple[str, str]], templates: Iterable[tuple[str, str]]):
        self.rules = [(label, Automaton(t), True) for label, t in phrases]
        self.rules += [(label, Automaton(t), False) for label, t in templates]
        self.starts: dict[str, list[int]] = {}
        for i, (_, automaton, _) in enumerate(self.rules):
            for word in automaton.first:
                self.starts.setdefault(word, []).append(i)

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, str, bool]]]:
        """The number of words, and ``(start, end, label, is a phrase)`` of each accepted place.

        Of templates that match from one word on, only the longest count: ``MIT-0`` isn't ``MIT``.
        """
        text = text or ""
        words = WORD.findall(text.lower() if text.isascii() else text.translate(UPPER))
        found = []
        for at in [i for i, word in enumerate(words) if word in self.starts]:
            here = [(at, end, label, phrase) for label, automaton, phrase in (self.rules[i] for i in self.starts[words[at]])
                    if (end := automaton.match(words, at))]
            longest = max((end for _, end, _, phrase in here if not phrase), default=0)
            found += [place for place in here if place[3] or place[1] == longest]
        return len(words), found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Iterable[tuple[str, str]] = PHRASES,
                  templates: Iterable[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(id, n_words, places)`` per row: every place of a license wording in the whole text.

    A place is ``(start, end, label, phrase)`` in words from zero, ``phrase`` telling
    the plain phrases from the templates. A-Z are lower-cased before words are
    taken. Null and empty texts have no words and no places. Rows are read one by
    one, so repeated rows give repeated results.
    """
    scanner = Scanner(phrases, templates)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column(1)]
            places = [[dict(zip(("start", "end", "label", "phrase"), p)) for p in places] for _, places in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(places, kind)],
                ["id", "n_words", "places"],
            )

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(
        run, "id long, n_words long, places array<struct<start: long, end: long, label: string, phrase: boolean>>"
    )


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many license phrases it holds, where, and the labels found.

    ``score`` is the share of the document's words that license wording covers at
    most, counting each place by itself: 0 without any, 1 for a text that is
    nothing else.
    """
    base = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    covered = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return scan_licenses(docs, id_col, text_col).select(
        F.col("id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.least(F.lit(1.0), covered / F.col("n_words"))).otherwise(0.0).alias("score"),
    )
