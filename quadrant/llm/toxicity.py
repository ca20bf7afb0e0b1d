"""Tags toxic words with a linear-chain conditional random field of two states
and scores documents by their surest tag.

Only documents are labelled.  Words that many toxic documents share and other
documents lack stand for the reason, which labels the tokens to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.samples import labelled_texts
from quadrant.llm.words import PLAIN, Piece, Rolling, pieces

#: Longer pieces hold more documents that advance together, word by word.
_PIECE_BYTES = 4 << 20


@dataclass
class Field:
    """Weights of the known ``words`` (sorted hashes) and of all others for the
    toxic state, and of the steps from state to state."""

    words: np.ndarray
    weights: np.ndarray
    other: float
    steps: np.ndarray

    def evidence(self, words: np.ndarray) -> np.ndarray:
        """How much more each word fits the toxic state, as a factor."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.exp(np.where(self.words[at] == words, self.weights[at], 0.0) + self.other)


def odds(evidence: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state for the words of several
    texts; their product are the marginal odds.  ``first``: where texts begin."""
    t = np.exp(steps)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # texts longer than each place
    forward, backward = evidence.copy(), np.ones(len(evidence))
    for i, n in enumerate(alive[1:], 1):
        at = begin[:n] + i
        before = forward[at - 1]
        forward[at] *= (t[0, 1] + before * t[1, 1]) / (t[0, 0] + before * t[1, 0])
    last = begin + sizes - 1
    for i, n in enumerate(alive[1:], 1):
        at = last[:n] - i
        after = evidence[at + 1] * backward[at + 1]
        backward[at] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
    return forward, backward


def _words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    piece = piece.lower()
    start, end, first = piece.spans(PLAIN)
    return Rolling(piece.data)(start, end), start, end, first


def _telling(words: np.ndarray, toxic: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Words most of whose documents are toxic, and more of them than chance
    would give any word.  However few documents a language has, its words count."""
    pairs = np.unique(np.stack([words, doc.astype(np.uint64)]), axis=1)
    word, at, count = np.unique(pairs[0], return_inverse=True, return_counts=True)
    bad = np.bincount(at, toxic[pairs[1].astype(np.int64)], len(word))
    usual, share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6), np.clip(bad / count, 1e-9, 1 - 1e-9)
    # Chernoff bound on so large a share by chance, for all words together.
    surprise = count * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
    return word[(share > max(0.5, usual)) & (surprise > np.log(20 * len(word)))]


def fit_field(texts: pa.Array, toxic: np.ndarray, *, around: int = 8, rounds: int = 60, rate: float = 0.5, penalty: float = 1e-4) -> Field:
    """Maximises the likelihood of the tokens' labels, by gradient steps."""
    parts = [(w, f + 0, p.rows) for p in pieces(texts) for w, _, _, f in [_words(p)]]
    words = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.uint64)
    doc = np.concatenate([np.repeat(np.arange(r.start, r.stop), np.diff(f)) for _, f, r in parts]) if parts else np.zeros(0, np.int64)
    tags = np.isin(words, _telling(words, toxic, doc)) & (toxic[doc] > 0) if len(words) else np.zeros(0, bool)
    if not tags.any():
        return Field(np.zeros(1, np.uint64), np.zeros(1), -9.0, np.zeros((2, 2)))
    # Learn from the surroundings of tagged words and from as many other places.
    rng = np.random.default_rng(5)
    centre = np.r_[np.flatnonzero(tags), rng.integers(0, len(words), 2 * tags.sum() + 1000)]
    place = centre[:, None] + np.arange(-around, around + 1)
    inside = (place >= 0) & (place < len(words))
    place = np.clip(place, 0, len(words) - 1)
    whole = (inside & (doc[place] == doc[centre][:, None])).all(axis=1)
    place = place[whole] if whole.any() else place
    y = tags[place].ravel().astype(float)
    known, index = np.unique(words[place], return_inverse=True)
    index = index.ravel()
    width = place.shape[1]
    first = np.arange(0, len(index) + 1, width)
    field = Field(known, np.zeros(len(known)), 0.0, np.zeros((2, 2)))
    seen = [np.full(len(known), 1e-8), np.full(1, 1e-8), np.full((2, 2), 1e-8)]
    pairs = np.flatnonzero(np.arange(len(index)) % width)  # tokens with one before
    for _ in range(rounds):
        e = np.exp(np.clip(field.weights[index] + field.other, -15, 15))
        forward, backward = odds(e, first, field.steps)
        p = forward * backward / (1 + forward * backward)
        t, before, after = np.exp(field.steps), forward[pairs - 1], e[pairs] * backward[pairs]
        joint = np.stack([t[0, 0] + 0 * before, t[0, 1] * after, t[1, 0] * before, t[1, 1] * before * after])
        joint = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        true = np.bincount((2 * y[pairs - 1] + y[pairs]).astype(int), minlength=4).reshape(2, 2)
        slopes = [np.bincount(index, y - p, len(known)) - penalty * len(y) * field.weights / len(known),
                  np.array([(y - p).sum()]), true - joint]
        for s, g in zip(seen, slopes):
            s += g * g
        step = [rate * g / np.sqrt(s) for g, s in zip(slopes, seen)]
        field.weights = field.weights + step[0]
        field.other += float(step[1][0])
        field.steps = np.clip(field.steps + step[2], -8, 8)
    return field


def tag_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 most_labelled: int = 5_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (the surest word's
    probability to be toxic, 0 without words) and ``spans``, the start and end
    byte of every word that is toxic rather than not.

    The field is fitted on up to ``most_labelled`` of the ``labels``; where
    these show no telling word, nothing is toxic.
    """
    sample = labelled_texts(docs, labels, key=doc_id, text=text, label=label, most=most_labelled)
    rows = sample.groupBy("text").agg(F.max("label").alias("label")).orderBy("text").toArrow()  # copies would count twice
    field = fit_field(rows["text"], rows["label"].to_numpy().astype(float))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), _PIECE_BYTES):
                words, start, end, first = _words(piece)
                forward, backward = odds(field.evidence(words), first, field.steps)
                p = 1 - 1 / (1 + forward * backward)
                has = np.diff(first) > 0
                score = np.zeros(piece.n)
                if has.any():
                    score[has] = np.maximum.reduceat(p, first[:-1][has])
                bad = np.flatnonzero(p >= 0.5)
                base = piece.bounds[np.searchsorted(first, bad, "right") - 1]
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, first), pa.int32()),
                                                 pa.StructArray.from_arrays([pa.array(start[bad] - base), pa.array(end[bad] - base)], ["start", "end"]))
                yield pa.record_batch([batch.column("id").slice(piece.rows.start, piece.n), score, spans], names=["id", "score", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(tag, f"id {kind}, score double, spans array<struct<start: long, end: long>>").withColumnRenamed("id", doc_id))
