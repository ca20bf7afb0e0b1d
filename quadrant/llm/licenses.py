"""Finds licence notices by base phrases and by templates whose fixed wording
must match word for word.

A template is plain words with three kinds of markup: ``[...]`` may be missing,
of ``(... | ...)`` one part must stand, and ``{n}`` stands for up to ``n`` words of
any kind (a name, a year).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.words import PLAIN, Piece, Rolling, pieces

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and template of common notices.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
           "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice "
           "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
           "distribution [[3] neither the name of {9} nor the names of its contributors may be used to endorse or promote products "
           "derived from this software without specific prior written permission] this software is provided by {9} as is and any "
           "express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a "
           "particular purpose are disclaimed in no event shall {9} be liable for any direct indirect incidental special exemplary "
           "or consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
           "profits or business interruption however caused and on any theory of liability whether in contract strict liability or "
           "tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
           "possibility of such damage",
    "cc-by-4.0": "licensed under [a] [the] ( creative commons attribution | cc by ) 4 0 [international] [license]",
    "cc-by-nc-4.0": "licensed under [a] [the] ( creative commons attribution noncommercial | cc by nc ) 4 0 [international] [license]",
    "gpl-3.0": "licensed under [the] [terms of the] [gnu] general public license version 3 [or later]",
    "mit": "[released] [licensed] under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files the software to deal in the software without restriction including without limitation the "
                "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
                "and this permission notice shall be included in all copies or substantial portions of the software the software is "
                "provided as is without warranty of any kind express or implied including but not limited to the warranties of "
                "merchantability fitness for a particular purpose and noninfringement in no event shall ( the authors or copyright "
                "holders | {9} ) be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
                "arising from out of or in connection with the software or the use or other dealings in the software",
    "reserved": "[copyright {6}] all rights reserved",
}


@dataclass
class Automaton:
    """States of a template; ``steps`` maps a word to the state after it,
    ``skips`` lists states reachable without a word, ``wild`` by any word."""

    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    wild: list[int | None] = field(default_factory=lambda: [None])
    fixed: list[str] = field(default_factory=list)

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        self.wild.append(None)
        return len(self.steps) - 1

    @classmethod
    def of(cls, template: str) -> Automaton:
        self, at, opened = cls(), 0, []
        ends: list[list[int]] = []  # of the parts of each open choice
        for token in template.replace("[", " [ ").replace("]", " ] ").split():
            if token == "[":
                opened.append(at)
            elif token == "]":
                self.skips[opened.pop()].append(at)
            elif token == "(":
                opened.append(at)
                ends.append([])
            elif token == "|":
                ends[-1].append(at)
                at = opened[-1]
            elif token == ")":
                opened.pop()
                after = self._state()
                for end in [*ends.pop(), at]:
                    self.skips[end].append(after)
                at = after
            elif token[0] == "{":
                begin = at
                for _ in range(int(token[1:-1])):
                    self.wild[at] = after = self._state()
                    at = after
                for state in range(begin, at):
                    self.skips[state].append(at)
            else:
                self.steps[at][token] = after = self._state()
                at = after
                if not opened:
                    self.fixed.append(token)
        return self

    def _reach(self, states: set[int]) -> set[int]:
        todo, out = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in out:
                    out.add(state)
                    todo.append(state)
        return out

    def match(self, words: list[str], start: int) -> int | None:
        """Where the longest match from ``start`` ends, if there is one."""
        states, end = self._reach({0}), None
        for i in range(start, len(words) + 1):
            if len(self.steps) - 1 in states and i > start:
                end = i
            if i == len(words) or not states:
                break
            after = {self.steps[s][words[i]] for s in states if words[i] in self.steps[s]}
            states = self._reach(after | {self.wild[s] for s in states if self.wild[s] is not None})
        return end

    def begins(self) -> set[str]:
        return {word for state in self._reach({0}) for word in self.steps[state]}


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return Rolling(data)(np.r_[0, ends[:-1]], ends)


def scan_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of
    the phrases), ``first_word`` and ``last_word`` (their least and greatest
    start, from 0; null without any), ``base_labels`` and ``labels`` (sorted
    arrays; the latter with the templates' labels too) and ``score``: 1 if a
    template matches, a half if only phrases do, else 0.
    """
    automata = {label: Automaton.of(template) for label, template in templates.items()}
    rows_of_phrases = [(_hashes(p.split()), label) for p, label in phrases.items()]
    # A document that lacks a template's longest fixed word can't match it.
    rare = {label: _hashes([max(a.fixed, key=len)])[0] for label, a in automata.items()}

    def labelled(piece: Piece) -> tuple:
        start, end, first = piece.spans(PLAIN)
        words = Rolling(piece.data)(start, end)
        doc = np.repeat(np.arange(piece.n), np.diff(first))
        places, base, more = [], [set() for _ in range(piece.n)], [set() for _ in range(piece.n)]
        for phrase, label in rows_of_phrases:
            n = len(words) - len(phrase) + 1
            if n <= 0:
                continue
            hit = doc[:n] == doc[len(phrase) - 1:]
            for i, h in enumerate(phrase):
                hit &= words[i:n + i] == h
            places.append(np.flatnonzero(hit))
            for d in np.unique(doc[places[-1]]):
                base[d].add(label)
        for label, h in rare.items():
            for d in np.unique(doc[words == h]):
                own = [piece.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[first[d]:first[d + 1]], end[first[d]:first[d + 1]])]
                begins = automata[label].begins()
                if any(w in begins and automata[label].match(own, i) for i, w in enumerate(own)):
                    more[d].add(label)
        at = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
        count = np.bincount(doc[at], minlength=piece.n)
        upto = np.cumsum(count)
        some, safe = count > 0, np.r_[at - first[doc[at]], 0]
        low, high = safe[np.minimum(upto - count, len(at))], safe[np.maximum(upto - 1, 0)]
        return (np.diff(first), count, pa.array(low, mask=~some), pa.array(high, mask=~some), [sorted(b) for b in base],
                [sorted(b | m) for b, m in zip(base, more)], [1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, more)])

    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.list_(pa.string())
        for batch in batches:
            for piece in pieces(batch.column("text")):
                *numbers, base, labels, score = labelled(piece.lower())
                yield pa.record_batch([batch.column("id").slice(piece.rows.start, piece.n), *numbers, pa.array(base, strings),
                                       pa.array(labels, strings), pa.array(score)], names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
              "labels array<string>, score double")
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)
            .withColumnRenamed("id", doc_id))
