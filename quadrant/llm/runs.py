"""Stretches of a text that repeat themselves at once: a line pasted ten times
in a row, a generator caught in a loop.

A run of period q is a stretch in which words q apart are equal, as long as it
can be.  Runs are found with a suffix automaton.  Its states, linked to their
longest proper suffixes, form a tree; a state remembers where its strings ended
last.  Each word of the text visits the path from its prefix's state to the
root.  The path falls into segments that remember the same earlier place, and
the deepest state of a segment tells how many words the two places have in
common.  Where these are at least as many as the words between the places, a
square ends here, and the last one of its period is the end of a run.

Before that, a cheap test over whole batches leaves out all words that cannot lie
in a run: past its first q words, every word of a run stands in the q words before
it, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.words import SPACED, Piece, Rolling, pieces

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state, and the state of every prefix."""
    length, link, to, prefix = [0], [-1], [{}], []
    last = 0
    for w in words:
        new, at = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        to.append({})
        while at >= 0 and w not in to[at]:
            to[at][w] = new
            at = link[at]
        if at >= 0:
            target = to[at][w]
            if length[target] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                to.append(to[target].copy())
                link[target] = copy
                while at >= 0 and to[at].get(w) == target:
                    to[at][w] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
        prefix.append(new)
    return length, link, prefix


def _heavy_tops(length: list[int], link: list[int]) -> list[int]:
    """The uppermost state of the heavy path that each state lies on, so that
    every path to the root crosses few heavy paths."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for s in reversed(order[1:]):
        up = link[s]
        size[up] += size[s]
        if heavy[up] < 0 or size[s] > size[heavy[up]]:
            heavy[up] = s
    top = list(range(len(link)))
    for s in order:
        if heavy[s] >= 0:
            top[heavy[s]] = top[s]
    return top


def runs_of(words: list[int], power: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words`` that has
    ``shortest`` words and ``power`` periods at least, by start and period."""
    length, link, prefix = _automaton(words)
    top = _heavy_tops(length, link)
    # Of each heavy path, the depths down to which places were remembered, and
    # these places, the latest and shallowest last.
    depths: list[list[int]] = [[] for _ in link]
    places: list[list[int]] = [[] for _ in link]
    found, n = [], len(words)
    for i, state in enumerate(prefix):
        seen = -1
        while state >= 0:
            head, depth = top[state], length[state]
            below, when = depths[head], places[head]
            # A place whose segment goes on from the path below has been met.
            latest = when[-1] if when else -1
            while below:
                common, j = below[-1], when[-1]
                if j != seen:
                    gap = i - j
                    shared = common if common < depth else depth
                    if (shared >= (power - 1) * gap and shared + gap >= shortest
                            and (i + 1 == n or words[i + 1] != words[i + 1 - gap])):
                        found.append((i + 1 - shared - gap, shared + gap, gap))
                if common <= depth:
                    below.pop()
                    when.pop()
                if common >= depth:
                    break
            below.append(depth)
            when.append(i)
            seen, state = latest, link[head]
    return sorted(found, key=lambda r: (r[0], r[2]))


def _candidates(word: np.ndarray, first: np.ndarray, power: int, shortest: int) -> list[tuple[int, int]]:
    """Stretches of words outside which no run lies.  ``first``: where each
    document's words begin, as from ``Piece.spans``."""
    n, doc = len(word), np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((word, doc))
    again = (word[order][1:] == word[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    back = np.full(n, n + 1)
    back[order[1:][again]] = np.diff(order)[again]
    change, period = np.zeros(n + 1, np.int64), 1
    while period * power <= 2 * np.diff(first).max(initial=0):
        near = np.r_[False, back <= period, False]
        start, end = np.flatnonzero(near[1:] & ~near[:-1]), np.flatnonzero(near[:-1] & ~near[1:])
        # For periods above half of this one, which have had their turn.
        least = period // 2 + 1
        long = end - start >= max((power - 1) * least, shortest - period)
        start, end = start[long], end[long]
        np.add.at(change, np.maximum(start - period, first[:-1][doc[start]]), 1)
        np.add.at(change, end, -1)
        period *= 2
    inside = np.r_[False, np.cumsum(change) > 0]
    return list(zip(np.flatnonzero(inside[1:] & ~inside[:-1]).tolist(), np.flatnonzero(inside[:-1] & ~inside[1:]).tolist()))


def _runs_in(piece: Piece, power: int, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each document of ``piece``, and its text without repeats."""
    start, end, first = piece.spans(SPACED)
    word = np.unique(Rolling(piece.data)(start, end), return_inverse=True)[1]
    found, drop = [np.zeros((0, 3), np.int64)], np.zeros(len(word) + 1, np.int64)
    for a, b in _candidates(word, first, power, shortest):
        # Two documents never share a run, but stretches of both may touch.
        cuts = [a, *first[(first > a) & (first < b)].tolist(), b]
        for a, b in zip(cuts, cuts[1:]):
            runs = np.array(runs_of(word[a:b].tolist(), power, shortest), np.int64).reshape(-1, 3) + [a, 0, 0]
            found.append(runs)
            np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
            np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    runs = np.concatenate(found)
    doc = np.searchsorted(first, runs[:, 0], "right") - 1
    fields = [pa.array(c) for c in (runs - np.stack([first[doc], 0 * doc, 0 * doc], axis=1)).T.copy()]
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(piece.n + 1)), pa.int32()),
                                     pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    kept = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
    owner = np.searchsorted(first, kept, "right") - 1
    blank = end[kept[:-1]][owner[1:] == owner[:-1]]
    edge = np.zeros(len(piece.data) + 1, np.int8)
    edge[start[kept]] += 1
    edge[end[kept]] -= 1
    data, stays = piece.data.copy(), np.cumsum(edge[:-1]) > 0
    data[blank], stays[blank] = 32, True
    offsets = np.r_[0, np.cumsum(stays)][piece.bounds].astype(np.int32)
    return lists, pa.StringArray.from_buffers(piece.n, pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def collapse_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", power: int = 4, shortest: int = 6) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``runs`` of at least
    ``power`` periods and ``shortest`` words, and ``collapsed``, the text in which
    only the first period of each run is left, its words one blank apart.

    Words are what stands between ASCII white space; runs count them from 0 and
    come by start, then period.  Runs may overlap.  Texts that are null or have no
    words have no runs and collapse to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                yield pa.record_batch([batch.column("id").slice(piece.rows.start, piece.n), *_runs_in(piece, power, shortest)],
                                      names=["id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", doc_id))
