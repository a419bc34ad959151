"""Spelling variants against comparing every pair of words; the words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from parley.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20, 1 << 15])
def test_variants_equal_a_comparison_of_all_pairs(spark, cell_words):
    r, counts = random.Random(11), {}
    for _ in range(90):
        word = "".join(r.choice("abcdeßéà") for _ in range(r.randint(7, 12)))
        for _ in range(6):
            counts[word] = r.randint(1, 40)
            i = r.randrange(len(word))
            word = r.choice((word[:i] + word[i + 1 :], word[:i] + r.choice("abcdé") + word[i:], word[:i] + r.choice("abcà") + word[i + 1 :]))
    counts |= {"a" * 300: 9, "a" * 301: 4, "abcab" * 99: 5, "aaaaa": 7, "aaaab": 7, "aaaac": 3}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").withColumn("near", F.lit(1))
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words, cell_words=cell_words).collect()}
    chosen = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, close = {}, {w: [v for v in chosen if near(v, w)] for w in chosen}
    for w, n in chosen.items():
        best = min(close[w], key=lambda v: (-chosen[v], v), default=None)
        forms[w] = best if best and chosen[best] >= 2 * n else None
    for w, n in chosen.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w] == (forms[w], root, n, len(close[w]), chosen.get(forms[w]))
    assert len(got) == len(chosen) and sum(f is not None for f in forms.values()) > 20


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Haus HAUS haus. x1y2 Àb × ÀB"), (2, None), (2, "haus"), (None, ""), (3, "слово z" * 2)], "doc_id long, text string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"haus": 4, "x": 1, "y": 1, "Àb": 2, "×": 1, "z": 2}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
