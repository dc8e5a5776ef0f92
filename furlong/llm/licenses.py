"""License detection with template markup.

License texts differ in places that don't matter: an optional heading, the
name of the copyright holder. Templates mark those places the way SPDX
templates do. ``<<beginOptional>> ... <<endOptional>>`` may be missing, and
``<<var;words=N>>`` stands for up to N words of any kind. Each template is
compiled into an automaton over words. It accepts a text where all mandatory
words follow one another exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.text import Words, blocks, documents
from furlong.session import ship_package

# Phrases that name a license: (label, template).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# License notices and texts with their optional and replaceable regions.
TEMPLATES = [
    ("gpl-3", "gnu general public license <<beginOptional>>as published by the free software foundation<<endOptional>> "
              "<<beginOptional>>either<<endOptional>> version 3"),
    ("gpl-2", "gnu general public license <<beginOptional>>as published by the free software foundation<<endOptional>> "
              "<<beginOptional>>either<<endOptional>> version 2"),
    ("cc-by-nc", "creative commons attribution noncommercial <<beginOptional>>4 0<<endOptional>> "
                 "<<beginOptional>>international<<endOptional>> license"),
    ("cc-by", "creative commons attribution <<beginOptional>>4 0<<endOptional>> <<beginOptional>>international<<endOptional>> license"),
    ("isc", "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose "
            "with or without fee is hereby granted provided that the above copyright notice and this permission notice "
            "appear in all copies"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
            "permit persons to whom the software is furnished to do so subject to the following conditions the above "
            "copyright notice and this permission notice <<beginOptional>>including the next paragraph<<endOptional>> "
            "shall be included in all copies or substantial portions of the software the software is provided as is "
            "without warranty of any kind express or implied including but not limited to the warranties of "
            "merchantability fitness for a particular purpose and noninfringement in no event shall <<var;words=12>> be "
            "liable for any claim damages or other liability"),
    ("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted provided that "
              "the following conditions are met <<beginOptional>>1<<endOptional>> redistributions of source code must "
              "retain the above copyright notice this list of conditions and the following disclaimer "
              "<<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above copyright notice "
              "this list of conditions and the following disclaimer in the documentation and or other materials provided "
              "with the distribution <<beginOptional>>3<<endOptional>> neither the name of <<var;words=12>> nor the names "
              "of its contributors may be used to endorse or promote products derived from this software without specific "
              "prior written permission"),
]
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>|([^\s<]+)")


class TemplateAutomaton:
    """A template as states 0..n; ``steps`` leave a state by a word (None: any), ``skips`` without one."""

    def __init__(self, markup: str):
        self.steps: list[str | None] = []
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for tag, words, word in _MARKUP.findall(markup):
            if word:
                self.steps.append(word)
            elif tag == "beginOptional":
                opened.append(len(self.steps))
            elif tag == "endOptional":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
            else:
                here, after = len(self.steps), len(self.steps) + int(words)
                self.steps += [None] * int(words)
                for state in range(here, after):
                    self.skips.setdefault(state, []).append(after)
        if opened or len(self.steps) < 2 or None in self.steps[:2] or {0, 1} & set(self.skips):
            raise ValueError("a template closes its optional regions and begins with two mandatory words")

    def _settle(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for target in self.skips.get(waiting.pop(), ()):
                if target not in states:
                    states.add(target)
                    waiting.append(target)
        return states

    def match(self, word_at, start: int, end: int) -> int | None:
        """Where the shortest match that begins at word ``start`` ends; no word from ``end`` on is read."""
        states, here = self._settle({0}), start
        while len(self.steps) not in states:
            if here == end or not states:
                return None
            word = word_at(here)
            states = self._settle({s + 1 for s in states if self.steps[s] is None or self.steps[s] == word})
            here += 1
        return here


class LicenseScanner:
    """All templates, found by their first two words."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.automata = [(label, TemplateAutomaton(markup), base)
                         for base, group in ((True, phrases), (False, templates)) for label, markup in group]
        self.openings: dict[tuple[str, str], list] = {}
        for entry in self.automata:
            self.openings.setdefault(tuple(entry[1].steps[:2]), []).append(entry)
        firsts = Words([" ".join(pair).encode() for pair in self.openings]).hashes
        self.first = np.zeros(1 << 16, dtype=bool)
        self.second = np.zeros(1 << 16, dtype=bool)
        self.first[(firsts[0::2] >> np.uint64(48)).astype(np.int64)] = True
        self.second[(firsts[1::2] >> np.uint64(48)).astype(np.int64)] = True

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, list[tuple[int, int, str, bool]]]]:
        """Word counts of the texts, and by text its matches (first word, end, label, whether a phrase)."""
        words = Words(texts)
        data = words.data
        short = (words.hashes >> np.uint64(48)).astype(np.int64)
        likely = np.flatnonzero(self.first[short[:-1]] & self.second[short[1:]])
        word_at = lambda i: data[words.starts[i]:words.ends[i]].tobytes().decode("utf-8", "replace")
        found: dict[int, list] = {}
        for at in likely.tolist():
            text = int(words.doc[at])
            for label, automaton, base in self.openings.get((word_at(at), word_at(at + 1)), ()):
                end = automaton.match(word_at, at, int(words.first[text + 1]))
                if end is not None:
                    start = int(words.first[text])
                    found.setdefault(text, []).append((at - start, end - start, label, base))
        return words.counts, found


def _joined(labels) -> str:
    return ",".join(sorted(set(labels)))


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """License labels of every document, from its whole text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. ``n_base`` counts the places of license phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start. ``labels`` adds what
    the license templates find. ``score`` is the share of the text's words
    that lie in a match. A null or empty text has no words and no labels.
    Repeated rows each get their own answer; other columns are ignored.
    """
    scanner = scanner or LicenseScanner()

    def scan(batches):
        for part, texts in blocks(batches, "text"):
            counts, found = scanner.scan(texts)
            rows = []
            for i in range(len(texts)):
                matches = found.get(i, [])
                places = [m[0] for m in matches if m[3]]
                covered = {w for first, end, _, _ in matches for w in range(first, end)}
                rows.append((len(places), min(places, default=None), max(places, default=None),
                             _joined(m[2] for m in matches if m[3]), _joined(m[2] for m in matches),
                             len(covered) / max(1, int(counts[i]))))
            n, first, last, base, labels, score = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(n, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(last, pa.int64()), pa.array(base, pa.string()), pa.array(labels, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named or quoted in every document."""
    return scan_licenses(documents(spark, tables_dir))
