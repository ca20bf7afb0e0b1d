"""Which tokens of two vocabularies stand for each other.

Both vocabularies cut the same text.  Where tokens of both end at the same byte,
the text falls into groups, and the tokens of a group are linked.  How many
documents of a corpus link two tokens tells how well they fit.

:func:`align_tokens` aligns each document.  Neither vocabulary joins a word with a
blank after it, so a text falls into stretches that can be cut on their own, and
each distinct stretch of a partition is aligned once.

:func:`score_links` counts documents with inverted bitmaps.  Documents are
numbered within blocks; every linked pair has, per block, compressed bitmaps of
its documents: one for each binary digit of the number of links.  The union of a
pair's bitmaps counts its documents, and the bitmaps lead the counts back to the
documents that they came from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quadrant.llm.bytepairs import PIECE_CHARS, SPACE, Encoder, Remembered, Vocabulary, sections
from quadrant.llm.words import pieces
from quadrant.runtime import scratch_path

#: Bits that the id of a token may have.
ID_BITS = 21

#: Documents in a block, and the bytes of their bitmap.  Shorter lists of
#: documents are kept as numbers of two bytes.
BLOCK = 8192
BITMAP = BLOCK // 8

#: Distinct stretches of text that are remembered within a partition.
REMEMBERED = 400_000

LINKS = "array<struct<a: int, b: int, times: int>>"


def read_pieces(path: str | None = None) -> bytes:
    """A piece vocabulary as its file has it, by default ``piece_bpe_32k.model``
    in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for."""
    out = []
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if "▁" in piece.lstrip("▁"):
            raise ValueError(f"the piece {piece} goes on after the end of a word")
        out.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return out


def _stretches(counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The numbers from ``start`` on, ``counts`` of them, one after another."""
    end = np.cumsum(counts)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - (end - counts), counts)


class Aligner:
    """Aligns texts of one partition and remembers the stretches it has met."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        self.kinds, self.encoder = vocabulary.kinds, Encoder(vocabulary, specials=False)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.piece_bytes = _piece_bytes(self.pieces)
        self.blank = [self.pieces.piece_to_id("▁")]
        self.size_a, self.size_b = (np.array(list(map(len, t))) for t in (vocabulary.tokens, self.piece_bytes))
        self._forget()

    def _forget(self) -> None:
        self.known, self.groups = Remembered(), []
        self.counts = np.zeros((0, 5), np.int64)
        self.link_end, self.links = np.zeros(1, np.int64), np.zeros((0, 2), np.int64)

    def _learn(self, new: list[bytes]) -> None:
        """Aligns stretches that begin with a blank."""
        texts = [s.decode() for s in new]
        a, n_a = self.encoder.encode(texts)
        # The piece vocabulary puts a blank before each text but an empty one.
        cut = [ids or self.blank for ids in self.pieces.encode([t[1:] for t in texts], num_threads=1)]
        same = np.array([b"".join(map(self.piece_bytes.__getitem__, ids)) == s for ids, s in zip(cut, new)])
        n_b = np.fromiter(map(len, cut), np.int64, len(cut))
        b = np.fromiter(chain.from_iterable(cut), np.int64)
        a, b, n_a, n_b = a[np.repeat(same, n_a)].astype(np.int64), b[np.repeat(same, n_b)], n_a * same, n_b * same

        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, new), np.int64, len(new)) * same), "right")
        n_groups = np.diff(last, prepend=0)

        upto_a, upto_b = (np.searchsorted(e, ends, "right").tolist() for e in (end_a, end_b))
        name_a, name_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        shown = [",".join(name_a[i:j]) + "|" + ",".join(name_b[k:m])
                 for i, j, k, m in zip([0, *upto_a], upto_a, [0, *upto_b], upto_b)]
        self.groups += [";".join(shown[i:j]) for i, j in zip((last - n_groups).tolist(), last.tolist())]

        # Equal tokens of a group are linked together.
        key_a, times_a = np.unique(np.searchsorted(ends, end_a) << ID_BITS | a, return_counts=True)
        key_b, times_b = np.unique(np.searchsorted(ends, end_b) << ID_BITS | b, return_counts=True)
        group = key_a >> ID_BITS
        partners = np.bincount(key_b >> ID_BITS, minlength=len(ends))
        n = partners[group]
        at_a, at_b = np.repeat(np.arange(len(key_a)), n), _stretches(n, (np.cumsum(partners) - partners)[group])
        mask = (1 << ID_BITS) - 1
        links = np.stack([(key_a[at_a] & mask) << ID_BITS | key_b[at_b] & mask, times_a[at_a] * times_b[at_b]], axis=1)
        owner = np.searchsorted(last, group[at_a], "right")
        n_links = np.bincount(owner, links[:, 1], minlength=len(new)).astype(np.int64)
        self.link_end = np.r_[self.link_end, self.link_end[-1] + np.cumsum(np.bincount(owner, minlength=len(new)))]
        self.links = np.concatenate([self.links, links])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links, ~same], axis=1)])

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every stretch of ``texts``, and how many each text has."""
        joined = "".join(texts)
        chars, bounds = np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, texts)])
        begin = (chars == 32) & (self.kinds[np.r_[32, chars[:-1]]] != SPACE)
        begin[bounds[:-1]] = True
        start = np.flatnonzero(begin)
        place = np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), dtype=np.int64)
        at = np.r_[0, place[start[1:] - 1]]
        data = np.frombuffer(joined.encode(), np.uint8)
        number, new = self.known.look_up(data, at, np.r_[at[1:], len(data)])
        if new:
            self._learn(new)
        return number, np.diff(np.searchsorted(start, bounds))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text the numbers of tokens, groups and links, and its groups;
        then all links (text, first id and second id in one number) and how
        often each occurs."""
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers, owner, waiting, whose, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], [], 0
        parts = ((i, part) for i, text in enumerate(texts) if text for part in sections(" " + text, PIECE_CHARS))
        for i, part in chain(parts, [(None, "")]):
            if waiting and (i is None or size + len(part) > PIECE_CHARS):
                number, n = self._numbers(waiting)
                numbers.append(number)
                owner.append(np.repeat(whose, n))
                waiting, whose, size = [], [], 0
            waiting.append(part)
            whose.append(i)
            size += len(part)
        number, text = np.concatenate(numbers), np.concatenate(owner)

        totals = np.zeros((len(texts), 5), np.int64)
        np.add.at(totals, text, self.counts[number])
        good = (totals[:, 4] == 0)[text]
        totals[totals[:, 4] > 0] = 0
        number, text = number[good], text[good]
        bounds = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        listed = number.tolist()
        groups = [";".join(map(self.groups.__getitem__, listed[i:j])) for i, j in zip(bounds, bounds[1:])]

        each, times = np.unique(text << 32 | number, return_counts=True)
        text, number = each >> 32, each & 0xFFFFFFFF
        n = self.link_end[number + 1] - self.link_end[number]
        found = self.links[_stretches(n, self.link_end[number])]
        key, weight = np.repeat(text, n) << 2 * ID_BITS | found[:, 0], np.repeat(times, n) * found[:, 1]
        order = np.argsort(key)
        key, weight = key[order], weight[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        return totals[:, :4], groups, key[first], np.add.reduceat(weight, first) if len(first) else weight


def align_tokens(docs: DataFrame, vocabulary: Vocabulary, model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the numbers ``n_a`` and ``n_b`` of
    tokens of the byte-level and the piece vocabulary, ``n_groups`` and ``n_links``;
    ``groups``, as in ``a1,a2|b1;a3|b2,b3``; and ``links``, each linked pair with its
    number of links.

    A blank is put before each text.  Strings of special tokens are plain text.
    Null and empty texts have no tokens, nor have texts that a vocabulary does not
    give back byte by byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        for batch in batches:
            for piece in pieces(batch.column("text"), PIECE_CHARS):
                rows = batch.slice(piece.rows.start, piece.n)
                totals, groups, key, times = aligner.align(rows.column("text").to_pylist())
                mask = (1 << ID_BITS) - 1
                fields = [pa.array(c.astype(np.int32)) for c in (key >> ID_BITS & mask, key & mask, times)]
                offsets = np.searchsorted(key >> 2 * ID_BITS, np.arange(piece.n + 1))
                links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))
                yield pa.record_batch([rows.column("id"), *totals.T.copy(), pa.array(groups, pa.string()), links],
                                      names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.make_valid_utf8(F.col(text)).alias("text"))
            .mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")
            .withColumnRenamed("id", doc_id))


def _bitmaps(row: np.ndarray, pair: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a block, whose documents have the numbers ``row``, given for
    every link its document's place in ``row``.  The block's first row holds the
    numbers themselves and no pair."""
    doc, pair = pair >> 2 * ID_BITS, pair & (1 << 2 * ID_BITS) - 1
    order = np.argsort(pair, kind="stable")
    doc, pair, times = doc[order].astype(np.uint16), pair[order], times[order]
    block = int(row[0])
    names = ["block", "pair", "digit", "n_docs", "docs"]
    yield pa.record_batch([pa.array([block]), pa.array([None], pa.int64()), pa.array([0], pa.int32()), pa.array([0]),
                           pa.array([row.tobytes()], pa.binary())], names=names)
    first = np.r_[True, pair[1:] != pair[:-1]][:len(pair)]
    n_docs = np.diff(np.r_[np.flatnonzero(first), len(pair)])
    for digit in range(int(times.max(initial=0)).bit_length()):
        chosen = times >> digit & 1 == 1
        of, where = pair[chosen], doc[chosen]
        start = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][:len(of)])
        n = np.diff(np.r_[start, len(of)])
        size, parts, end = 2 * n, [], 0
        for i in np.flatnonzero(size >= BITMAP).tolist():
            bits = np.zeros(BLOCK, bool)
            bits[where[start[i]:start[i] + n[i]]] = True
            parts += [where[end:start[i]].view(np.uint8), np.packbits(bits)]
            size[i], end = BITMAP, start[i] + n[i]
        data = np.concatenate([*parts, where[end:].view(np.uint8)])
        offsets = np.r_[0, np.cumsum(size)].astype(np.int32)
        # The union of a pair's bitmaps is counted once, beside the first of them.
        pairs = pair[first]
        at = np.searchsorted(pairs, of[start])
        count = n_docs[at]
        n_docs[at] = 0
        yield pa.record_batch([pa.array(np.full(len(start), block)), pa.array(of[start]), pa.array(np.full(len(start), digit, np.int32)),
                               pa.array(count), pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])], names=names)


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From documents with their links to blocks of bitmaps."""
    rows, keys, times, held = [], [], [], 0
    for batch in chain(batches, [None]):
        at = 0
        while batch is not None and at < len(batch):
            part = batch.slice(at, BLOCK - held)
            lists = part.column("links")
            links, n = lists.flatten(), np.diff(lists.offsets.to_numpy())
            a, b, t = (links.field(i).to_numpy().astype(np.int64) for i in range(3))
            rows.append(part.column("_row").to_numpy())
            keys.append(np.repeat(np.arange(held, held + len(part)), n) << 2 * ID_BITS | a << ID_BITS | b)
            times.append(t)
            at, held = at + len(part), held + len(part)
            if held == BLOCK:
                yield from _bitmaps(*map(np.concatenate, (rows, keys, times)))
                rows, keys, times, held = [], [], [], 0
    if held:
        yield from _bitmaps(*map(np.concatenate, (rows, keys, times)))


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From bitmaps in the order of their blocks, with their pairs' counts, to the
    documents' scores."""
    current, rows, best, total = None, None, None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([rows, best[:len(rows)], total[:len(rows)]], names=["_row", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for i, j in zip(cuts, cuts[1:]):
            if i == j:
                continue
            if blocks[i] != current:
                if current is not None:
                    yield done()
                current, best, total = blocks[i], np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
            part = batch.slice(i, j - i)
            if part.column("pair")[0].as_py() is None:
                rows = np.frombuffer(part.column("docs")[0].as_py(), np.int64)
                part = part.slice(1)
            docs = part.column("docs")
            if not len(docs):
                continue
            offsets = np.frombuffer(docs.buffers()[1], np.int32)[docs.offset:docs.offset + len(docs) + 1]
            data = np.frombuffer(docs.buffers()[2], np.uint8)
            size, weight = np.diff(offsets), np.int64(1) << part.column("digit").to_numpy().astype(np.int64)
            score, top = weight * part.column("count").to_numpy(), weight * part.column("best").to_numpy(zero_copy_only=False)
            for k in np.flatnonzero(size == BITMAP).tolist():
                where = np.unpackbits(data[offsets[k]:offsets[k + 1]]).view(bool)
                total[where] += score[k]
                best[where] += top[k]
            n = np.where(size == BITMAP, 0, size // 2)
            if n.any():
                byte = 2 * _stretches(n, np.zeros(len(n), np.int64)) + np.repeat(offsets[:-1].astype(np.int64), n)
                where = data[byte].astype(np.int64) | data[byte + 1].astype(np.int64) << 8
                np.add.at(total, where, np.repeat(score, n))
                np.add.at(best, where, np.repeat(top, n))
    if current is not None:
        yield done()


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its column ``links`` replaced by scores.

    The count of a linked pair is the number of documents that link it.
    ``count_sum`` adds the counts up over a document's links, and ``n_best`` tells
    how many of the links are the best of their first token, ties included.
    Other columns stay as they are.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)
    # Neighbouring small parts share a block.
    blocks = docs.select("_row", "links").coalesce(-(-docs.count() // BLOCK) or 1)
    path = scratch_path(spark, "bitmaps")
    blocks.mapInArrow(_invert, "block long, pair long, digit int, n_docs long, docs binary").write.parquet(path)
    bitmaps = spark.read.parquet(path)

    counts = bitmaps.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n_docs").alias("count"))
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    ranked = counts.join(most, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    scores = (bitmaps.join(ranked, "pair", "left").select("block", "pair", "digit", "docs", "count", "best")
              .repartition("block").sortWithinPartitions("block", F.col("pair").asc_nulls_first())
              .mapInArrow(_give_back, "_row long, n_best long, count_sum long"))
    return docs.drop("links").join(scores, "_row").drop("_row")
