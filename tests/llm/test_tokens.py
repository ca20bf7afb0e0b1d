"""Tokens of byte-level and piece vocabularies against the tokenizer libraries
and a plain count of links."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadrant.llm import alignment, bytepairs

#: Made-up building blocks of odd texts.
BITS = ["a", "aa", "aaaaaaaaa", "the", " ", "  ", "\n", "\t", "\r", "\xa0", "\x1c", "'s", "'ll", "'", "''", "--", "1", "23", "²", "é",
        "漢字", "👍🏽", "࢏", "Ᲊ", "ि", "<|endoftext|>", "<s>", "<0x41>"]


def odd_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(BITS, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return bytepairs.read_vocabulary()


@pytest.fixture(scope="module")
def reference():
    return lambda: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def split(ids, counts):
    out, at = [], 0
    for n in counts.tolist():
        out.append(ids[at:at + n].tolist())
        at += n
    return out


@pytest.mark.parametrize("specials", [True, False])
def test_tokens_equal_the_librarys(vocabulary, reference, specials, monkeypatch):
    # Small pieces, and words that are forgotten again and again.
    monkeypatch.setattr(bytepairs, "PIECE_CHARS", 50)
    monkeypatch.setattr(bytepairs, "REMEMBERED", 100)
    tokenizer, texts = reference(), odd_texts(3000, 1)
    tokenizer.encode_special_tokens = not specials
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert split(*bytepairs.Encoder(vocabulary, specials).encode(texts)) == want


def test_merges_out_of_order_are_refused(tmp_path):
    path = tmp_path / "made_up.json"
    path.write_text('{"model": {"type": "BPE", "vocab": {"a": 0, "b": 1, "ab": 2, "abb": 3}, "merges": ["ab b", "a b"]}, '
                    '"normalizer": null, "added_tokens": [], "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": false}}')
    with pytest.raises(ValueError, match="out of order"):
        bytepairs.read_vocabulary(str(path))


def test_texts_survive_encoding_and_decoding(spark, vocabulary):
    texts = [*odd_texts(200, 2), None, "", "word " * 300_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, ids string")
    coded = bytepairs.encode_texts(docs, vocabulary, doc_id="id")
    got = {r.id: r.same for r in bytepairs.decode_tokens(coded, vocabulary, out="again").join(docs.select("id", "text"), "id")
           .select("id", F.col("again").eqNullSafe(F.coalesce("text", F.lit(""))).alias("same")).collect()}
    assert len(got) == len(texts) and all(got.values())
    assert bytepairs.encode_texts(docs.limit(0), vocabulary, doc_id="id").count() == 0


def test_decoding_skips_unknown_ids_and_marks_cut_characters(spark, vocabulary, reference):
    ids = reference().encode("né", add_special_tokens=False).ids
    half = int(vocabulary.byte_ids["é".encode()[0]])
    rows = spark.createDataFrame([([ids[0], None, 10**6, half],), (None,)], "ids array<int>")
    assert [r.text for r in bytepairs.decode_tokens(rows, vocabulary).collect()] == ["n" + "�" if len(ids) > 1 else "né�", ""]


def plain_alignment(text, tokenizer, model):
    """Numbers of tokens, groups, and links of a text, one step at a time."""
    if not text:
        return 0, 0, "", Counter()
    whole = (" " + text).encode()
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    code = bytepairs._printable_bytes()
    sizes_a = [len(t) for t in a.tokens]
    assert bytes(code[c] for t in a.tokens for c in t) == whole
    b = model.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
    if b"".join(bytes_b) != whole:
        return 0, 0, "", Counter()
    groups, links, i, j, end_a, end_b = [], Counter(), 0, 0, 0, 0
    while i < len(sizes_a):
        left, right = [a.ids[i]], [b[j]]
        end_a, end_b, i, j = end_a + sizes_a[i], end_b + len(bytes_b[j]), i + 1, j + 1
        while end_a != end_b:
            if end_a < end_b:
                left.append(a.ids[i])
                end_a, i = end_a + sizes_a[i], i + 1
            else:
                right.append(b[j])
                end_b, j = end_b + len(bytes_b[j]), j + 1
        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        links.update((x, y) for x in left for y in right)
    return len(a.ids), len(b), ";".join(groups), links


def test_links_and_their_counts_equal_a_plain_version(spark, vocabulary, reference, monkeypatch):
    tokenizer, model = reference(), SentencePieceProcessor(model_proto=alignment.read_pieces())
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts(700, 3), *["the same text again\n and again"] * 700, "a▁b", None, "", "long " * 3000]
    want = [plain_alignment(t, tokenizer, model) for t in texts]
    counts = Counter(pair for *_, links in want for pair in links)
    top = Counter()
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in alignment.score_links(alignment.align_tokens(docs, vocabulary, alignment.read_pieces())).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, sum(links.values()))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == top[pair[0]])


def test_no_documents_give_no_links(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string, links string")
    assert alignment.score_links(alignment.align_tokens(docs, vocabulary, alignment.read_pieces())).count() == 0
