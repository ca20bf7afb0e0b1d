"""Quality rules for documents: fixed base rules, then gradient-boosted trees
over statistics of the text.

More symbols, repeats or capitals can never raise a document's quality,
whatever the training sample says: the trees are monotonic in these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.samples import labelled_texts
from quadrant.llm.trees import Trees, fit_trees
from quadrant.llm.words import SPACED, Piece, Rolling, pieces, shingles

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Shares and means that the trees see, with the direction in which quality may go.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_lines": -1, "repeat_words": -1, "capitals": -1,
            "digits": 0, "marks_per_word": 0, "shouts_per_word": -1, "words_per_line": 0}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = {"capitals": (65, 90), "small": (97, 122), "digits": (48, 57)}


def _repeated(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry whether its key occurs twice or more in its row, and
    whether it is a later one of these."""
    order = np.lexsort((key, row))
    same = (key[order][1:] == key[order][:-1]) & (row[order][1:] == row[order][:-1])
    later, any_ = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def text_counts(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The base counts and the trees' features, a row per document."""
    data, bounds, n = piece.data, piece.bounds, piece.n
    start, end, first = piece.spans(SPACED)
    within = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][bounds])
    rolling = Rolling(data)
    n_words = np.diff(first)

    runs, doc = shingles(rolling(start, end), first, 3)
    full = n_words[doc] >= 3
    runs, doc = runs[full], doc[full]
    at = np.flatnonzero(np.arange(len(start)) + 2 < np.repeat(first[1:], n_words))
    hit = np.zeros(len(start) + 2, bool)
    found = at[_repeated(runs, doc)[0]]
    for i in range(3):
        hit[found + i] = True

    breaks = np.flatnonzero(data == 10)
    line = np.unique(np.r_[bounds[:-1], breaks + 1])
    line = line[line < len(data)]
    line_doc = np.searchsorted(bounds, line, "right") - 1
    line_end = np.minimum(np.r_[line[1:], len(data)], bounds[line_doc + 1])
    line_end -= (line_end > line) & (data[line_end - 1] == 10)
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line)
    line, line_end, line_doc = line[worded], line_end[worded], line_doc[worded]
    n_lines = np.bincount(line_doc, minlength=n)

    counts = np.stack([
        n_words, within(SPACED[data] & ((data & 0xC0) != 0x80)), within(_SYMBOLS[data]),
        np.bincount(line_doc[_repeated(rolling(line, line_end), line_doc)[1]], minlength=n),
        np.diff(np.r_[0, np.cumsum(hit[:len(start)])][first])], axis=1)
    some = np.maximum(n_words, 1)
    kind = {k: within((data >= a) & (data <= b)) for k, (a, b) in _CLASSES.items()}
    features = np.stack([
        np.log1p(n_words), counts[:, 1] / some, counts[:, 2] / some, counts[:, 3] / np.maximum(n_lines, 1), counts[:, 4] / some,
        kind["capitals"] / np.maximum(kind["capitals"] + kind["small"], 1), kind["digits"] / np.maximum(counts[:, 1], 1),
        within((data == 46) | (data == 44)) / some, within(data == 33) / some, n_words / np.maximum(n_lines, 1)], axis=1)
    return counts.astype(np.int64), features


def fit_quality(sample: DataFrame) -> Trees:
    """Trees for the probability that a text is good; ``sample`` has ``text`` and
    ``label`` (1: good)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                rows = batch.slice(piece.rows.start, piece.n)
                yield pa.record_batch([*text_counts(piece)[1].T.copy(), rows.column("label").cast(pa.float64())], names=[*FEATURES, "label"])

    rows = sample.mapInArrow(features, ", ".join(f"{f} double" for f in [*FEATURES, "label"])).toPandas().to_numpy(float)
    return fit_trees(rows[:, :-1], rows[:, -1], monotone={i: d for i, d in enumerate(FEATURES.values()) if d})


def judge_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  most_labelled: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the base counts, ``base_failed``,
    ``quality`` (probability) and ``kept``.

    The base rules reject texts of fewer than 50 words and those in which more
    than half of the words lie in repeated runs of three.  The trees are fitted
    on up to ``most_labelled`` labelled documents; without labels of both kinds
    they reject nothing.
    """
    model = fit_quality(labelled_texts(docs, labels, key=doc_id, text=text, label=label, most=most_labelled))
    constant = not model.value.any()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                counts, features = text_counts(piece)
                failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
                good = model.probability(features)
                yield pa.record_batch([batch.column("id").slice(piece.rows.start, piece.n), *counts.T.copy(), failed, good,
                                       ~failed & (constant | (good >= 0.5))], names=["id", *COUNTS, "base_failed", "quality", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, quality double, kept boolean"
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(score, schema)
            .withColumnRenamed("id", doc_id))
