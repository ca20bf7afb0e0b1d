"""Byte-level pair encoding of texts with a given vocabulary, and back.

The distinct words of a partition are encoded together.  An index holds, for
every pair of neighbouring tokens that the vocabulary merges, all places where
the pair stands.  Pairs are merged in the order of their ranks, each at all its
places at once, and the pairs that arise are added to the index.  A pair's parts
are always made by earlier merges (:func:`read_vocabulary` checks that), so a
pair that arises comes later in the order, and each word ends up as if it had
been encoded on its own.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from quadrant.llm.words import Rolling, pieces

#: Characters of text that are handled together, and distinct words that are
#: remembered from one such piece to the next.
PIECE_CHARS = 1 << 21
REMEMBERED = 1_000_000

#: Kinds of characters, as far as the cutting of words goes.
MARK, LETTER, DIGIT, SPACE = range(4)

#: Endings that are words of their own after an apostrophe.
CONTRACTED = ["s", "t", "m", "d", "re", "ve", "ll"]


_SPLITTER = ByteLevel(add_prefix_space=False)


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for:
    printable Latin-1 characters for themselves, those from U+0100 on for the
    other bytes in ascending order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens as bytes by id, merges as parallel arrays sorted by pair (left id
    times ``len(tokens)`` plus right id), and special tokens by their strings."""

    tokens: list[bytes]
    pair: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    kinds: np.ndarray

    @property
    def byte_ids(self) -> np.ndarray:
        ids = np.full(256, -1, np.int64)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                ids[token[0]] = i
        return ids


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a tokenizer file in JSON form, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    model, splitter = spec["model"], spec["pre_tokenizer"]
    if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
        raise ValueError("only plain byte-level pair vocabularies can be used")
    ids, code = model["vocab"], _printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(code[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()

    pairs, made = [], {t for t in ids if len(t) == 1}
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in made or right not in made or left + right in made:
            raise ValueError(f"the merge of {left} and {right} is out of order")
        made.add(left + right)
        pairs.append((ids[left] * len(tokens) + ids[right], len(pairs), ids[left + right]))
    pair, rank, merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()
    return Vocabulary(tokens, pair, rank, merged, special, _character_kinds())


def _character_kinds() -> np.ndarray:
    """The kind of every character, as the splitter of byte-level vocabularies
    sees it."""
    every, kinds = "".join(map(chr, range(0x110000))), np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start():m.end()] = kind
    # Libraries differ in the newest letters and digits that they know.
    for c in np.flatnonzero(kinds % SPACE).tolist():
        if unicodedata.category(chr(c)) == "Cn" and len(_SPLITTER.pre_tokenize_str("a1"[kinds[c] - LETTER] + chr(c))) > 1:
            kinds[c] = MARK
    return kinds


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words``, one after another, and how many each has."""
    v, size = vocabulary, len(vocabulary.tokens)
    data = np.frombuffer(b"".join(words), np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), length)
    # A place without a token stands before every word and after the last one.
    token = np.full(len(data) + len(words) + 1, -1, np.int64)
    token[np.arange(len(data)) + word + 1] = v.byte_ids[data]
    after, before = np.arange(len(token)) + 1, np.arange(len(token)) - 1

    ranks_at: dict[int, list[np.ndarray]] = {}
    active: list[int] = []
    by_rank = np.argsort(v.rank)
    left, right, merged = v.pair[by_rank] // size, v.pair[by_rank] % size, v.merged[by_rank]

    def add(places: np.ndarray) -> None:
        """Enters the pairs that begin at ``places`` in the index."""
        a, b = token[places], token[after[places]]
        key = a * size + b
        at = np.minimum(np.searchsorted(v.pair, key), len(v.pair) - 1)
        known = (v.pair[at] == key) & (a >= 0) & (b >= 0)
        rank, places = v.rank[at[known]], places[known]
        order = np.argsort(rank, kind="stable")
        rank, places = rank[order], places[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        for r, group in zip(rank[np.r_[0, cuts]].tolist() if len(rank) else [], np.split(places, cuts)):
            if r not in ranks_at:
                ranks_at[r] = []
                heapq.heappush(active, r)
            ranks_at[r].append(group)

    if len(v.pair):
        add(np.flatnonzero(token[:-1] >= 0))
    while active:
        r = heapq.heappop(active)
        found = ranks_at.pop(r)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[(token[at] == left[r]) & (token[after[at]] == right[r])]
        if left[r] == right[r] and len(at) > 1:
            # Of overlapping pairs every other one is merged, from the left.
            at = np.sort(at)
            number = np.arange(len(at))
            heads = np.r_[True, after[at[:-1]] != at[1:]]
            at = at[(number - np.maximum.accumulate(np.where(heads, number, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        token[at], token[gone] = merged[r], -1
        after[at], before[beyond] = beyond, at
        previous = before[at]
        add(np.concatenate([previous[token[previous] != merged[r]], at]))

    kept = token >= 0
    start = np.cumsum(length + 1) - length
    return token[kept].astype(np.int32), np.add.reduceat(np.r_[kept, False], start) if len(words) else np.zeros(0, np.int64)


def word_starts(chars: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words begin in texts that stand one after another in ``chars`` and
    begin at ``bounds[:-1]``.

    A word is a run of letters, of digits or of marks, with the blank before it,
    or a contracted ending.  Of white space before a word, the last character is
    apart from the others.
    """
    kind = kinds[chars]
    begin = np.r_[True, kind[1:] != kind[:-1]]
    first = np.zeros(len(chars) + 4, bool)
    first[bounds] = True
    begin |= first[:len(chars)]
    run = np.flatnonzero(begin & (kind != SPACE))
    spaced = run[~first[run]]
    spaced = spaced[kind[spaced - 1] == SPACE]
    begin[spaced - 1] = True
    blank = spaced[chars[spaced - 1] == 32]
    begin[blank] = False

    mark = np.flatnonzero((chars == 39) & begin)
    ahead = np.r_[chars, np.zeros(3, chars.dtype)]
    for ending in CONTRACTED:
        at = mark
        for i, c in enumerate(ending, 1):
            at = at[(ahead[at + i] == ord(c)) & ~first[at + i]]
        begin[at + 1] = False
        end = at + 1 + len(ending)
        end = end[end < len(chars)]
        begin[end[kind[end] == LETTER]] = True
    return np.flatnonzero(begin)


class Remembered:
    """Numbers for distinct byte strings, told apart by 64-bit hashes."""

    def __init__(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """The number of each slice of ``data``, and the slices that are new, in
        the order of their numbers."""
        hashes, where, number = np.unique(Rolling(data)(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        numbers = np.empty(len(hashes), np.int64)
        numbers[~new] = self.numbers[at[~new]]
        numbers[new] = len(self) + np.arange(new.sum())
        self.hashes, self.numbers = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.numbers, at[new], numbers[new])
        raw = data.tobytes()
        return numbers[number], [raw[a:b] for a, b in zip(start[where[new]].tolist(), end[where[new]].tolist())]


def sections(text: str, most: int) -> Iterator[str]:
    """``text`` in parts of up to ``most`` characters, cut before a blank that
    follows a word; longer where there is none."""
    start = 0
    while len(text) - start > most:
        cut = text.rfind(" ", start + 1, start + most)
        while cut > start and text[cut - 1].isspace():
            cut = text.rfind(" ", start + 1, cut)
        if cut <= start:
            m = re.compile(r"\S(?= )").search(text, start + most)
            if not m:
                break
            cut = m.end()
        yield text[start:cut]
        start = cut
    yield text[start:]


class Encoder:
    """Encodes texts of one partition and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, specials: bool = True):
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if specials and vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.start = Remembered(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(parts), np.int64)
        bounds = np.cumsum([0, *map(len, parts)])
        start = word_starts(chars, bounds, self.vocabulary.kinds)
        place = np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), dtype=np.int64)
        at = np.r_[0, place[start[1:] - 1]]
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        if len(self.words) > REMEMBERED:
            self._forget()
        word, new = self.words.look_up(data, at, np.r_[at[1:], len(data)])
        if new:
            ids, n = merge_words(new, self.vocabulary)
            self.ids = np.concatenate([self.ids, ids])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(n)])
        n = self.start[word + 1] - self.start[word]
        end = np.r_[0, np.cumsum(n)]
        ids = self.ids[np.arange(end[-1]) + np.repeat(self.start[word] - end[:-1], n)]
        return ids, np.diff(end[np.searchsorted(start, bounds)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts``, one after another, and how many each has."""
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        waiting: list[str] = []
        owner: list[int] = []

        def flush() -> None:
            found, n = self._encode(waiting)
            ids.append(found)
            np.add.at(counts, owner, n)
            waiting.clear()
            owner.clear()

        size = 0
        for i, text in enumerate(texts):
            for j, stretch in enumerate(self.special.split(text) if self.special else [text]):
                if j % 2:
                    flush()
                    size = 0
                    ids.append(np.array([self.vocabulary.special[stretch]], np.int32))
                    counts[i] += 1
                    continue
                for part in sections(stretch, PIECE_CHARS):
                    if size + len(part) > PIECE_CHARS:
                        flush()
                        size = 0
                    waiting.append(part)
                    owner.append(i)
                    size += len(part)
        flush()
        return np.concatenate(ids), counts


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, doc_id: str = "doc_id", text: str = "text",
                 specials: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``ids``, the text's tokens.

    With ``specials``, the strings of special tokens are these tokens; else they
    are text like any other.  No tokens are added.  Null and empty texts have none;
    bytes that are not UTF-8 count as U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, specials)
        for batch in batches:
            for piece in pieces(batch.column("text"), PIECE_CHARS):
                rows = batch.slice(piece.rows.start, piece.n)
                ids, n = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)], pa.int32()), pa.array(ids))
                yield pa.record_batch([rows.column("id"), lists], names=["id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.make_valid_utf8(F.col(text)).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", doc_id))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids", out: str = "text") -> DataFrame:
    """``encoded`` with the text of its token ``ids`` in the column ``out``.

    Ids that the vocabulary lacks, and null ones, stand for nothing.  Bytes that
    form no character, as when tokens were cut off, become U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = dict(enumerate(vocabulary.tokens))
        for batch in batches:
            texts = (b"".join([token.get(i, b"") for i in row or []]).decode("utf-8", "replace")
                     for row in (x.as_py() for x in batch.column(ids)))
            yield batch.append_column(out, pa.array(texts, pa.string()))

    if out in encoded.columns:
        raise ValueError(f"there is a column {out} already")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(out, StringType())]))
