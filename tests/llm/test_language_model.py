"""The n-gram model against a plain version with dictionaries, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parley.llm import language_model


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


class PlainModel:
    """Counts, discounts and interpolation as the method's definition states them."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(w for t in texts for w in tokens(t))
        grams = Counter(g for t in texts for g in self.grams(tokens(t), order))
        self.tables = {order: grams}
        for k in range(order - 1, 0, -1):
            self.tables[k] = Counter(g[1:] for g in self.tables[k + 1])
        self.after = {k: defaultdict(list) for k in self.tables}
        for k, table in self.tables.items():
            for g, n in table.items():
                self.after[k][g[:-1]].append(n)

    @staticmethod
    def grams(words, order):
        padded = ["<s>"] * (order - 1) + words
        return [tuple(padded[i : i + order]) for i in range(len(words))]

    def discount(self, k, n):
        sizes = Counter(self.tables[k].values())
        taken = [0.5, 1, 1.5]
        if all(sizes[i] for i in range(1, 5)):
            y = sizes[1] / (sizes[1] + 2 * sizes[2])
            own = [i - (i + 1) * y * sizes[i + 1] / sizes[i] for i in (1, 2, 3)]
            taken = own if min(own) > 0 else taken
        return taken[min(n, 3) - 1] if n else 0

    def p(self, gram):
        k = len(gram)
        lower = self.p(gram[1:]) if k > 1 else 1 / (len(self.words) + 1)
        counts = self.after[k].get(gram[:-1])
        if not counts:
            return lower
        n = self.tables[k][gram]
        return (n - self.discount(k, n) + sum(self.discount(k, c) for c in counts) * lower) / sum(counts)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["Über", "Ä", "ABC", "abc", " x"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(r.choices(words, weights, k=r.randint(1, 40))) for _ in range(60)] + [None, "", " \n\t", "w1", "w1", "w0 " * 3000]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, texts, order, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_NGRAMS", 300)
    plain = PlainModel(texts, order)
    model = language_model.train_model(spark.createDataFrame([(t, "x") for t in texts], "text string, keys string").repartition(3), order, parts=5)
    asked = [*enumerate(texts), (None, "w2 neu neu w3"), (3, texts[3])]
    table = spark.createDataFrame(asked, "doc_id long, text string").withColumn("score", F.lit("x"))
    got = sorted(language_model.score_texts(table, model).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    for (i, text), r in zip(sorted(asked, key=lambda a: (a[0] is None, a[0])), got, strict=True):
        own, total = tokens(text), plain.words.total()
        assert (r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i, len(own), sum(w in plain.words for w in own), total)
        base = sum(math.log10((plain.words[w] + 0.1) / (total + 0.1 * (len(plain.words) + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(plain.p(g)) for g in plain.grams(own, order)))
        assert r["perplexity"] == pytest.approx(10 ** (-r["score"] / len(own)))


def test_probabilities_after_a_word_add_up_to_one(texts):
    plain = PlainModel(texts, 2)
    for before in ("<s>", "w0", "w7", "never seen"):
        assert sum(plain.p((before, w)) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_a_model_without_texts_knows_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train_model(empty)
    r = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) == (3, 0, 0, 0, 0)
    assert language_model.score_texts(empty, model).count() == 0
