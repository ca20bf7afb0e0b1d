"""The text operators against brute-force versions of themselves, on small
made-up tables with nulls, empty and long texts, repeated rows and extra
columns whose names the operators use themselves."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quadrant.llm import contamination, language, licenses, linkgraph, maintext, packing, quality, repeats, similar, toxicity

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts() -> list[tuple]:
    """Made-up prose: near and exact copies, a shared passage, odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeéo", k=rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.randint(30, 90))) for _ in range(25)]
    for t in texts[:10]:
        words = t.split()
        words[rng.randrange(len(words))] = "Other"
        texts.append(" ".join(words))
    texts += [t + " " + passage for t in texts[10:16]] + [texts[3]] * 3 + ["ab " * 200, "x", "one two", "one TWO", "", " \n", "?!", None]
    texts.append(" ".join(word() for _ in range(6000)))
    rows = [(i, t, f"d{i}", -1) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, "lost words " * 30, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string, doc string, n long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_contamination_equals_a_scan(spark, docs, none):
    texts = dict(r[:2] for r in made_up_texts())
    items = [(1, " ".join(texts[12].split()[5:25])), (2, "One two"), (3, None), (4, texts[13]), (5, "x"), (5, "x"), (None, texts[14])]
    windows: dict = {}
    for item, text in items:
        words = PLAIN.findall((text or "").translate(LOWER))
        for i in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).update([] if item is None else [str(item)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (100_000, 20):
        got = by_id(contamination.find_contamination(docs, bench, block=block))
        assert len(got) == len(texts)
        for i, text in texts.items():
            words, hit, found = PLAIN.findall((text or "").translate(LOWER)), set(), set()
            for window, ids in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found |= ids
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
    assert not any(r.n_hit for r in contamination.find_contamination(docs, bench.limit(0)).collect())
    assert contamination.find_contamination(none, bench).count() == 0


@pytest.mark.parametrize(("most_segments", "often"), [(5000, None), (1, None), (5000, 1), (1, 3)])
def test_repeats_equal_a_scan(docs, none, monkeypatch, most_segments, often):
    if often:  # treat anchors that occur this often as frequent
        data = [np.frombuffer((t or "").encode(), np.uint8) for _, t, *_ in made_up_texts()]
        anchors = Counter(a for d in data for a in repeats.segments(d, np.array([0, len(d)]), 100)[0].view(np.int64).tolist())
        monkeypatch.setattr(repeats, "frequent_anchors", lambda *_: np.array([a for a, n in anchors.items() if n >= often]))
    texts = dict(r[:2] for r in made_up_texts())
    seen, want = set(), {}
    for i in sorted(texts, key=lambda i: (i is not None, i or 0)):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(string)
        want[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    rows = repeats.remove_repeats(docs, most_segments=most_segments).collect()
    assert len(rows) == len(made_up_texts())
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == want
    assert repeats.remove_repeats(none).count() == 0


def test_frequent_anchors_of_a_shared_line(spark):
    line = "a line that very many of these texts share, long enough to hold strings of a hundred bytes and a few more of them"
    texts = spark.createDataFrame([(f"{i * 7919} {line} {i * 104729}",) for i in range(50)], "text string").coalesce(1)
    found = repeats.frequent_anchors(texts, 100)
    own = repeats.segments(np.frombuffer(line.encode(), np.uint8), np.array([0, len(line)]), 100)[0].view(np.int64)
    assert len(found) and set(own) & set(found)


def test_similar_groups_equal_all_pairs(docs, none):
    texts = dict(r[:2] for r in made_up_texts())
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a is not None and b is not None and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = by_id(similar.similar_groups(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar.similar_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in similar.components(links).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_language_and_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = []
    for i in range(400):
        lang, toxic = rng.choice(list(sounds)), i % 5 == 0
        words = ["".join(rng.choices(sounds[lang], k=3)) for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "Rotten"
        rows.append((i, " ".join(words), lang, int(toxic)))
    rows += [(900, None, "aa", None), (901, "12 %", None, 0), (902, "", "bb", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    truth = {r[0]: r for r in rows[:400]}
    for i, r in by_id(language.predict_language(table, table.where("doc_id < 250"))).items():
        assert r.lang_pred == (truth[i][2] if i in truth else "und") and 0 <= r.score <= 1
    for i, r in by_id(toxicity.tag_toxicity(table, table.where("doc_id < 250"))).items():
        assert (r.score >= 0.5) == bool(i in truth and truth[i][3])
        assert [truth[i][1][s.start:s.end] for s in r.spans] == (["Rotten"] if r.score >= 0.5 else [])
    assert {r.lang_pred for r in language.predict_language(table, table.limit(0)).collect()} == {"und"}
    assert {r.score >= 0.5 for r in toxicity.tag_toxicity(table, table.limit(0)).collect()} == {False}


def test_toxic_words_of_a_rare_language(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        rare, toxic = i % 120 in (4, 5, 6, 7), i % 4 == 0
        words = ["".join(rng.choices(["sch", "ung", "ei"] if rare else ["ka", "lo", "mi"], k=3)) for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "faul" if rare else "rotten"
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(toxicity.tag_toxicity(table, table.where("doc_id < 960")))
    assert {i: int(r.score >= 0.5) for i, r in got.items()} == {i: toxic for i, _, toxic in rows}


def test_quality_counts_and_monotonic_trees(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    got = by_id(quality.judge_quality(docs, labels))
    for i, text in dict(r[:2] for r in made_up_texts()).items():
        words = SPACED.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert not (got[i].kept and got[i].base_failed)


def test_packing_bounds_are_the_best(docs):
    from itertools import combinations

    lengths, counts = np.array([3.0, 5, 9, 10, 20, 21, 40]), np.array([5.0, 1, 7, 2, 3, 9, 1])
    cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(cost((*c, 40)) for c in combinations(lengths[:-1], 2))
    assert cost(packing.bucket_bounds(lengths, counts, 3)) == best
    rows = packing.pack_documents(docs, buckets=4, budget=2000).collect()
    assert len(rows) == len(made_up_texts())
    size = Counter(r.batch for r in rows)
    assert all(r.n_tokens <= r.padded and (size[r.batch] == 1 or size[r.batch] * r.padded <= 2000) for r in rows)
    assert len({(r.batch, r.slot) for r in rows}) == len(rows)


def test_license_templates(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "under the MIT License", "Copyright 2020 Ann Lee, all RIGHTS reserved", "under the MITRE license", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(licenses.scan_licenses(table))
    assert [got[i].labels for i in range(5)] == [["cc-by", "cc-by-nc-4.0"], ["mit"], ["reserved"], [], []]
    assert (got[0].first_word, got[2].first_word, got[1].first_word, got[4].n_words) == (2, 4, None, 0)


def test_licenses_need_their_mandatory_wording(spark):
    whole = licenses.TEMPLATES["mit-text"].replace("( the authors or copyright holders | {9} )", "the authors")
    bsd = licenses.TEMPLATES["bsd"].replace("{9}", "Ann Lee").replace("[", "").replace("]", "")
    texts = ["Licensed under 4.0", "licensed under the Creative Commons Attribution 4.0 license", whole, whole.replace("free of charge", "for a fee"),
             whole.rsplit(" ", 1)[0], bsd, bsd.replace("disclaimed", "given"), "Licensed under CC-BY-NC 4.0"]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(8)] == [[], ["cc-by-4.0"], ["mit-text"], [], [], ["bsd"], [], ["cc-by", "cc-by-nc-4.0"]]


def test_template_automaton_equals_a_pattern():
    rng = random.Random(4)
    automaton = licenses.Automaton.of("a [b [c]] ( d | e f | [g] ) {2} a")
    pattern = re.compile(r"a (b (c )?)?(d |e f |(g )?)(\w ){0,2}a ")
    for _ in range(3000):
        words = rng.choices("aabcdefg", k=rng.randint(1, 9))
        ends = [j for j in range(1, len(words) + 1) if pattern.fullmatch(" ".join(words[:j]) + " ")]
        assert automaton.match(words, 0) == max(ends, default=None)


def test_url_rules_and_distrust(spark):
    pages = spark.createDataFrame([
        (1, "http://A.bad/x?q", None), (2, "http://friend.org/y", '<a href="http://a.bad/1">'), (3, "https://good.com/en/1", '<a href="//site.info/">'),
        (4, "http://site.info/z", ""), (5, None, ""), (6, "no scheme", None)], "page_id long, url string, html string")
    rows = linkgraph.judge_urls(pages, [("block", "bad/"), ("allow", "good.com/en/")]).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("a.bad", "/x", "bad/", "block"), 2: ("friend.org", "/y", None, "block"), 3: ("good.com", "/en/1", "good.com/en/", "allow"),
        4: ("site.info", "/z", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def plain_rank(links, seeds, rounds=200):
    """Personalised PageRank by the definition; ends of the web keep nothing."""
    hosts = {h for link in links for h in link} | set(seeds)
    rank = start = {h: 0.15 * seeds.get(h, 0) / sum(seeds.values()) for h in hosts}
    for _ in range(rounds):
        passed = dict(start)
        for a, b in links:
            passed[b] += 0.85 * rank[a] / sum(a == c for c, _ in links)
        rank = passed
    return rank


def test_trust_and_distrust_of_a_branching_graph(spark):
    # Made-up hosts: every one links to some others, one to nearly all.
    rng = random.Random(8)
    links = sorted({(rng.choice("aabcdefghij"), rng.choice("bcdefghijk")) for _ in range(60)})
    links = [(a, b) for a, b in links if a != b]
    trusted, blocked = {"a": 2.0, "e": 1.0}, {"k": 1.0, "b": 3.0}
    seeds = [("trust", h, s) for h, s in trusted.items()] + [("distrust", h, s) for h, s in blocked.items()]
    got = linkgraph.propagate(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame(seeds, "kind string, host string, score double"))
    trust, distrust = plain_rank(links, trusted), plain_rank([(b, a) for a, b in links], blocked)
    for r in got.collect():
        assert (r.trust, r.distrust) == (pytest.approx(trust[r.host], abs=1e-5), pytest.approx(distrust[r.host], abs=1e-5))
    assert got.count() == 11


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">') for i in range(15)] + [(15, "http://h15.org/", "")]
    rows = linkgraph.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "h15.org/")]).collect()
    assert {r.verdict for r in rows} == {"block"}
    for r in rows:
        assert r.distrust == pytest.approx(0.15 * 0.85 ** (15 - r.page_id), abs=1e-6)


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>no</title></head><body><nav><a href=/>Home</a></nav><div class=cookie-notice>We use cookies</div><article><h1>Head &amp; line</h1>"
            "<script>var t='</p>'</script><p>First <b>bold</b>\n text of some length that reads like prose.<p>Second paragraph, also with a few words in it.</article>"
            "<div class=comments><p>Nice article, thanks a lot!</p></div><footer>Imprint</footer>")
    got = maintext.extract_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "Head & line\n\nFirst bold text of some length that reads like prose.\n\nSecond paragraph, also with a few words in it.", 2: "", 3: ""}


@pytest.mark.parametrize("talk", ["<ul class=commentlist><li><p>{}</p></li></ul>", "<div id=disqus_thread><p>{}</p></div>", "<div class=comments>{}</div>"])
def test_short_articles_stay_and_comments_go(spark, talk):
    talk = talk.format("So nice to read this, thanks a lot.")
    page = f"<nav><a href=/>Home</a></nav><article><h1>Eau.</h1><p>Eau.</article>{talk}<footer>Imprint and more</footer>"
    assert maintext.extract_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text == "Eau.\n\nEau."


@pytest.mark.parametrize("head", ["<head><meta charset=utf-8><title>no</title><style>p {}</style><body>", "<head><link rel=icon href=x><title>no</title>",
                                  "<head><title>no</title><noframes>no</noframes></head><body>"])
def test_pages_may_leave_out_the_end_of_their_head(head):
    tree = maintext.parse(f"<html>{head}<article><p>First.<p>Second.</article>")
    assert maintext.blocks(tree, set(tree)) == ["First.", "Second."]


@pytest.mark.parametrize("mark", ["<![x]>", "<![]>", "<![ if !IE]>", "<![if !IE>", "<![endif]>", "<svg><![CDATA[</svg>no]]></svg>"])
def test_text_after_a_marked_section_stays(mark):
    tree = maintext.parse(f"<p>First.</p>{mark}<p>Second.</p>")
    assert maintext.blocks(tree, set(tree)) == ["First.", "Second."]
