"""Removes every byte that lies in a string of a given length which also
starts earlier in the corpus.

1. Equal strings contain equal anchors: the least-hashed short substring of
   each.  Neighbouring strings with one anchor form a segment, so a document
   yields one row per ~40 bytes.  Rows meet by anchor; a segment equal to an
   earlier one repeats as a whole.  Under the most frequent anchors, copies are
   recognised before rows move, and the others meet by content.
2. Where an anchor stands in different segments, their texts are joined and
   put in suffix order.  Breadth-first backward extension on the
   Burrows-Wheeler transform finds common prefixes by increasing length and
   stops at the given length: what is left undivided is a repeated string.
3. Anchors with more segments than fit one such text are split by string.

Positions are ordered by document id, then start.  Ids are integers; null comes
first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.words import Rolling, bytes_of, pieces
from quadrant.runtime import scratch_path

#: Bytes of an anchor.
ANCHOR = 24

#: Bytes of text that are put in suffix order at once.
SORTED_BYTES = 1 << 20

#: How many frequent anchors are dealt out by content, and how often one of them
#: stands in some piece of text.  Neither changes the result.
FREQUENT, OFTEN = 1_000, 8

#: How a segment finds its likes: by anchor, by content, or it is known to repeat.
BY_ANCHOR, BY_CONTENT, KNOWN = range(3)


def _slide(h: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` entries."""
    span = 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - (width - span)], h[width - span:]) if span < width else h


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, document, first and number of the strings of
    ``length`` bytes, for every run of them that has one anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    rolling = Rolling(data)
    hashes = rolling.each(ANCHOR)
    anchor = _slide(hashes, length - ANCHOR + 1)
    inside = np.ones(n + 2, bool)
    inside[[0, -1]] = False
    for b in bounds[1:-1]:
        inside[max(0, b - length + 1) + 1:b + 1] = False
    changes = np.ones(n + 1, bool)
    changes[1:-1] = (anchor[1:] != anchor[:-1]) | (hashes[:n - 1] == anchor[:-1])  # a lesser one came, or it went
    start = np.flatnonzero(inside[1:-1] & (changes[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (changes[1:] | ~inside[2:]))
    doc = np.searchsorted(bounds, start, "right") - 1
    return anchor[start], rolling(start, last + length), doc, start - bounds[doc], last - start + 1


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """A number for every start in ``text`` (read as a ring), equal for equal
    strings of ``length`` bytes; numbers follow the suffix order.
    """
    n = len(text)
    order, head = _suffix_order(text, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1].astype(np.int64)  # the transform
    step = place[order - 1]                    # where a suffix goes when that byte is put before it
    divided = np.ones(n + 1, bool)
    divided[1:n] = head[1:] != head[:-1]       # common prefix below 8
    ends = np.flatnonzero(divided[1:]) + 1
    begins = np.r_[0, ends[:-1]]
    seven = np.ones(len(ends), bool)
    seven[:-1] = (head[ends[:-1]] >> np.uint64(8)) == (head[ends[:-1] - 1] >> np.uint64(8))
    begins, ends = begins[seven], ends[seven]
    for _ in range(8, length):
        sizes = ends - begins
        if not len(sizes):
            break
        interval = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(interval)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
        key = interval * 256 + before[at]
        by = np.argsort(key, kind="stable")
        key, to = key[by], step[at[by]]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        begins, ends = np.minimum.reduceat(to, first), np.maximum.reduceat(to, first) + 1
        new = ~divided[ends]
        begins, ends = begins[new], ends[new]
        divided[ends] = True
    number = np.empty(n, np.int64)
    number[order] = np.cumsum(divided[:n])
    return number


def _suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts ordered by their first ``length`` bytes, and the first 8 bytes of each."""
    n = len(text)
    ring = np.resize(text, n + 8).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | ring[i:i + n]
    key, known = head, 8
    while True:
        order = np.argsort(key, kind="stable")
        if known >= length:
            return order, head[order]
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]]).astype(np.uint64)
        ahead = min(known, length - known)
        key = (rank << np.uint64(32)) | np.roll(rank, -ahead)
        known += ahead


def _often(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors that a piece of text has often."""
    for batch in batches:
        for piece in pieces(batch.column("text")):
            anchor, n = np.unique(segments(piece.data, piece.bounds, length)[0], return_counts=True)
            yield pa.record_batch([anchor[n >= OFTEN].view(np.int64), n[n >= OFTEN]], names=["anchor", "n"])


def frequent_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Up to ``FREQUENT`` anchors that would crowd one task."""
    counts = texts.select("text").mapInArrow(lambda b: _often(b, length), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([r["anchor"] for r in counts.orderBy(F.desc("n"), "anchor").limit(FREQUENT).collect()], np.int64)


def _cut(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for piece in pieces(batch.column("text")):
            anchor, content, doc, start, n = segments(piece.data, piece.bounds, length)
            rows = np.stack([anchor.view(np.int64), content.view(np.int64), docs[piece.rows][doc], start * length + n - 1])
            meets = np.full(len(doc), BY_ANCHOR)
            crowd = np.flatnonzero(np.isin(rows[0], frequent))
            crowd = crowd[np.lexsort(rows[::-1, crowd])]
            meets[crowd] = BY_CONTENT
            same = rows[:, crowd[1:]] == rows[:, crowd[:-1]]
            # Copies of one row stay together: which is earlier is not known of them.
            first = np.maximum.accumulate(np.where(np.r_[True, ~(same[0] & same[1])][:len(crowd)], np.arange(len(crowd)), 0))
            meets[crowd[(rows[2:, crowd] != rows[2:, crowd[first]]).any(axis=0)]] = KNOWN
            yield pa.record_batch([*rows, meets], names=["anchor", "content", "doc", "place", "meets"])


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From segments in the order meets, anchor, content, document, place: those
    equal to an earlier one, and, where an anchor has several contents or is
    frequent, the first segment of each (``open``)."""
    last, held = np.zeros((5, 0), np.int64), None

    def rows(picked: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
        start = picked[3] // length
        return pa.record_batch([picked[0], picked[2], start, start + picked[3] % length + length, is_open],
                               names=["anchor", "doc", "start", "end", "open"])

    for batch in batches:
        now = np.stack([c.to_numpy() for c in batch.columns])
        known = now[4] == KNOWN
        if known.any():
            yield rows(now[:, known], np.zeros(known.sum(), bool))
            now = now[:, ~known]
        if not now.size:
            continue
        same = now == np.concatenate([last if last.size else ~now[:, :1], now[:, :-1]], axis=1)
        last = now[:, -1:]
        same_content = same[0] & same[1]
        heads = np.flatnonzero(~same_content)
        is_open = np.zeros(now.shape[1], bool)
        if len(heads):
            fresh = ~same[0][heads]  # the first content of its anchor
            if held is not None and not fresh[0]:
                yield rows(held, np.ones(1, bool))
            is_open[heads] = ~fresh | np.r_[~fresh[1:], False] | (now[4][heads] == BY_CONTENT)
            held = now[:, heads[-1:]] if fresh[-1] and not is_open[heads[-1]] else None
        chosen = is_open | (same_content & ~(same[2] & same[3]))  # a repeated row is no earlier one
        if chosen.any():
            yield rows(now[:, chosen], is_open[chosen])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's listed segments."""
    for batch in batches:
        data, offsets = bytes_of(batch.column("text"))
        wanted = batch.column("segments")
        doc = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
        anchor, start, end = (c.to_numpy() for c in wanted.flatten().flatten())
        for i in range(0, len(doc), 10_000):
            at = slice(i, i + 10_000)
            base = offsets[doc[at]]
            texts = [data[a:b].tobytes() for a, b in zip(base + start[at], base + end[at])]
            yield pa.record_batch([anchor[at], batch.column("doc").to_numpy()[doc[at]], start[at], texts],
                                  names=["anchor", "doc", "start", "text"])


def _strings(rows: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """All bytes of the rows, and where each string of ``length`` begins, its
    row, its document and its start there."""
    text, offsets = bytes_of(rows["text"])
    text, offsets = text[offsets[0]:offsets[-1]], offsets - offsets[0]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(np.arange(len(text)) + length <= offsets[1:][row])
    row = row[at]
    return text, at, row, rows["doc"].to_numpy()[row], rows["start"].to_numpy()[row] + at - offsets[row]


def _expand(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of strings that an earlier segment has too; segments come in the
    order anchor, document, start."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        again = np.r_[False, pc.equal(rows["text"][1:], rows["text"][:-1]).to_numpy()].astype(bool)
        for name in ("anchor", "doc", "start"):
            again[1:] &= np.diff(rows[name].to_numpy()) == 0
        rows = rows.filter(pa.array(~again))  # a repeated row is no earlier one
        text, at, row, doc, start = _strings(rows, length)
        number = repeated_strings(text, length)[at]
        later = np.ones(len(at), bool)
        later[np.unique(number, return_index=True)[1]] = False
        row, doc, start = row[later], doc[later], start[later]
        edge = np.flatnonzero(np.r_[True, (np.diff(start) > length) | (np.diff(row) > 0)][:len(start)])
        last = np.r_[edge[1:], len(start)][:len(edge)] - 1
        return pa.record_batch([doc[edge], start[edge], start[last] + length], names=["doc", "start", "end"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        if held.nbytes > SORTED_BYTES:
            cut = np.flatnonzero(np.diff(held["anchor"].to_numpy()))
            if len(cut):
                yield solve(held.slice(0, cut[-1] + 1))
                held = held.slice(cut[-1] + 1)
    if held is not None and held.num_rows:
        yield solve(held)


def _every_string(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, at, _, doc, start = _strings(pa.Table.from_batches([batch]), length)
        rolling = Rolling(text)
        yield pa.record_batch([rolling(at, at + length).view(np.int64), doc, start], names=["string", "doc", "start"])


def repeated_spans(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   most_segments: int = 5_000) -> DataFrame:
    """``doc`` (null as the least integer) and ``spans`` (start, end in bytes)
    that lie in strings of ``length`` bytes with an earlier start.  Spans may
    overlap; documents without any are left out."""
    spark = docs.sparkSession
    texts = docs.select(id_key(F.col(doc_id)).alias("doc"), F.col(text).alias("text"))
    frequent = frequent_anchors(texts, length)
    cut = texts.mapInArrow(lambda b: _cut(b, length, frequent), "anchor long, content long, doc long, place long, meets long")
    meeting = F.when(F.col("meets") == BY_ANCHOR, F.col("anchor")).when(F.col("meets") == BY_CONTENT, F.col("content")).otherwise(F.xxhash64("doc", "place"))
    settled = (cut.repartition(meeting).sortWithinPartitions("meets", "anchor", "content", "doc", "place")
               .select("anchor", "content", "doc", "place", "meets")
               .mapInArrow(lambda b: _settle(b, length), "anchor long, doc long, start long, end long, open boolean"))
    path = scratch_path(spark, "repeats")
    settled.write.parquet(f"{path}/settled")
    settled = spark.read.parquet(f"{path}/settled")

    wanted = settled.where("open").groupBy("doc").agg(F.collect_set(F.struct("anchor", "start", "end")).alias("segments"))
    (texts.join(wanted, "doc").mapInArrow(_texts, "anchor long, doc long, start long, text binary")
     .write.parquet(f"{path}/segments"))
    segments_ = spark.read.parquet(f"{path}/segments")
    crowded = segments_.groupBy("anchor").count().where(F.col("count") > most_segments).select("anchor")
    # The largest crowds are told apart without moving them; there are at most as many as frequent anchors.
    large = F.col("anchor").isin([r["anchor"] for r in crowded.where(F.col("anchor").isin(frequent.tolist())).collect()])
    others = segments_.where(~large)
    few = others.join(crowded, "anchor", "left_anti")
    many = segments_.where(large).unionByName(others.join(crowded, "anchor", "left_semi"))
    found = (few.repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
             .mapInArrow(lambda b: _expand(b, length), "doc long, start long, end long"))
    strings = many.mapInArrow(lambda b: _every_string(b, length), "string long, doc long, start long")
    first = (strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("string", "first"))
    split = (strings.join(first, "string").where(F.struct("doc", "start") > F.col("first"))
             .select("doc", "start", (F.col("start") + length).alias("end")))
    return (settled.where("not open").select("doc", "start", "end").union(found).union(split)
            .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def id_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytes_of(batch.column("text"))
        spans = batch.column("spans")
        sizes = np.nan_to_num(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
        start, end = (c.to_numpy() for c in spans.flatten().flatten())
        upto = np.cumsum(sizes)
        counts, kept = np.zeros((3, len(sizes)), np.int64), []
        for i in range(len(sizes)):
            own = data[offsets[i]:offsets[i + 1]]
            n = counts[0, i] = len(own)
            if sizes[i]:
                at = slice(upto[i] - sizes[i], upto[i])
                depth = np.zeros(n + 1, np.int64)
                np.add.at(depth, np.minimum(start[at], n), 1)
                np.add.at(depth, np.minimum(end[at], n), -1)
                gone = np.cumsum(depth)[:n] > 0
                counts[1, i] = gone.sum()
                counts[2, i] = (gone & ~np.r_[False, gone[:-1]]).sum()
                own = own[~gone]
            kept.append(own.tobytes())
        yield pa.record_batch([batch.column("id"), *counts, pa.array(kept, pa.binary()), batch.column("more")],
                              names=["id", "n_bytes", "n_removed", "n_spans", "kept", "more"])


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100, keep: Sequence[str] = (),
                   **options) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept`` (the other bytes; a cut may fall
    inside a character) and the columns named in ``keep``.

    Texts shorter than ``length`` bytes keep everything.  Rows equal in id and
    text are one document and no repeat of each other.  Where rows share an id
    but not the text, what is marked in one is removed from both.
    """
    spans = repeated_spans(docs, doc_id=doc_id, text=text, length=length, **options)
    kind = docs.schema[doc_id].dataType.simpleString()
    more = F.struct(F.lit(0).alias("none"), *keep).alias("more")
    rows = docs.select(F.col(doc_id).alias("id"), id_key(F.col(doc_id)).alias("doc"), F.col(text).alias("text"), more)
    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, more {rows.schema['more'].dataType.simpleString()}"
    return (rows.join(spans, "doc", "left").select("id", "text", "spans", "more").mapInArrow(_remove, schema)
            .select(F.col("id").alias(doc_id), "n_bytes", "n_removed", "n_spans", "kept", *[F.col("more")[c].alias(c) for c in keep]))
