"""Predicts the language of texts with a string kernel.

Two texts are as similar as the share of one- to three-byte strings that both
contain.  Ridge regression, one against the rest, on the similarities to a few
landmark texts (Nystroem) gives each language's score, so a batch is scored by
two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.samples import labelled_texts
from quadrant.llm.words import Piece, pieces

#: Bins of the strings' hashes.
STRINGS = 1 << 13

UNKNOWN = "und"

_LETTER = np.isin(np.arange(256), list(range(97, 123)))


def presence(piece: Piece) -> np.ndarray:
    """Which strings of one to three bytes each document has, lower-cased."""
    piece = piece.lower()
    data, last = piece.data.astype(np.uint32), piece.bounds[1:]
    row = np.repeat(np.arange(piece.n) * STRINGS, np.diff(piece.bounds))
    out = np.zeros(piece.n * STRINGS, np.float32)
    code = data + np.uint32(1)
    for n in range(3):
        if n:
            code = code[:-1] * np.uint32(0x9E3779B1) + data[n:] + np.uint32(1) if len(code) > 1 else code[:0]
        ok = np.ones(len(code), bool)
        for back in range(1, n + 1):
            cut = last - back
            ok[cut[(cut >= 0) & (cut < len(ok))]] = False
        out[(row[:len(code)] + ((code * np.uint32(0x85EBCA6B)) >> np.uint32(19)))[ok]] = 1
    return out.reshape(piece.n, STRINGS)


@dataclass
class Kernel:
    """``landmarks`` are presence rows of unit length, ``weights`` their part in
    each language's score."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def similarity(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.landmarks.T) / np.sqrt(np.maximum(x.sum(axis=1), 1))[:, None]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """One row per text, adding up to 1 over the languages."""
        s = np.exp(8 * (self.similarity(x) @ self.weights))
        return s / s.sum(axis=1, keepdims=True)


def fit_kernel(texts: pa.Array, languages: np.ndarray, *, landmarks: int = 64, penalty: float = 0.1) -> Kernel:
    known = sorted(set(languages.tolist()))
    # Landmarks take turns among the languages.
    turn = np.argsort(np.concatenate([np.arange((languages == k).sum()) for k in known])[np.argsort(np.argsort(languages, kind="stable"))], kind="stable") if known else []
    chosen = set(np.asarray(turn[:landmarks], int).tolist())
    rows = [presence(p)[[i - p.rows.start for i in range(p.rows.start, p.rows.stop) if i in chosen]] for p in pieces(texts)]
    marks = np.concatenate(rows) if rows else np.zeros((0, STRINGS), np.float32)
    kernel = Kernel(known, marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1)), np.zeros((len(marks), len(known)), np.float32))
    if known:
        k = np.concatenate([kernel.similarity(presence(p)) for p in pieces(texts)]).astype(float)
        y = np.where(languages[:, None] == np.array(known), 1.0, 0.0)
        own = (kernel.landmarks @ kernel.landmarks.T).astype(float)
        kernel.weights = np.linalg.lstsq(k.T @ k + penalty * own + 1e-6 * np.eye(len(own)), k.T @ y, rcond=None)[0].astype(np.float32)
    return kernel


def _without_letter(piece: Piece) -> np.ndarray:
    own = piece.lower()
    none = np.diff(np.r_[0, np.cumsum(_LETTER[own.data])][own.bounds]) == 0
    for i in np.flatnonzero(none):
        none[i] = not any(c.isalpha() for c in piece.data[piece.bounds[i]:piece.bounds[i + 1]].tobytes().decode("utf-8", "ignore"))
    return none


def predict_language(docs: DataFrame, labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "lang",
                     most_labelled: int = 2_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``.

    ``labelled`` has ids and languages of documents to learn from, of which up
    to ``most_labelled`` are used.  Texts without a letter are ``und`` with
    score 1; without any label all others are ``und`` too, with score 0.
    """
    rows = labelled_texts(docs, labelled, key=doc_id, text=text, label=label, most=most_labelled).toArrow()
    kernel = fit_kernel(rows["text"], np.array(rows["label"].to_pylist(), dtype=object).astype(str))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*kernel.languages, UNKNOWN])
        for batch in batches:
            for piece in pieces(batch.column("text")):
                best, score = np.full(piece.n, len(names) - 1), np.zeros(piece.n)
                if kernel.languages:
                    scores = kernel.scores(presence(piece))
                    best, score = scores.argmax(axis=1), scores.max(axis=1).astype(float)
                none = _without_letter(piece)
                best[none], score[none] = len(names) - 1, 1.0
                yield pa.record_batch([batch.column("id").slice(piece.rows.start, piece.n), pa.array(names[best].tolist(), pa.string()), score],
                                      names=["id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id))
