"""Repeating stretches against a search that tries every period."""

import random
import re

from quadrant.llm.runs import collapse_runs, runs_of


def every_run(words, power=4, shortest=6):
    found = {}
    for q in range(1, len(words) // power + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, power * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Made-up words with stretches that repeat, touch and nest."""
    kinds, words = rng.choice([1, 2, 3, 5]), []
    for _ in range(rng.randint(0, 8)):
        unit = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 6))]
        words += unit * rng.randint(1, 6) + unit[:rng.randint(0, 5)]
        words += [f"w{rng.randrange(kinds + 3)}" for _ in range(rng.randint(0, 6))]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert runs_of(words) == every_run(words)
        assert runs_of(words, 2, 2) == every_run(words, 2, 2)


def test_texts_keep_the_first_period_of_each_run(spark):
    rng = random.Random(6)
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t", "  "]).join(made_up_words(rng)) for _ in range(800)]
    texts += [None, "", "  \n", "é " * 7, "a b c " * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    last = got[len(texts) - 1]
    assert ([tuple(r) for r in last.runs], last.collapsed) == ([(0, 300_000, 3)], "a b c")
    assert collapse_runs(docs.limit(0)).count() == 0
