"""Topics, reports and text search over the test tables."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter

import pytest

from parley.operators import keywords as K
from parley.operators import topics as TP
from parley.plans import text


def test_topics_hold_terms_that_go_together(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    rows = text.discover_topics(spark, folder, out=str(tmp_path / "topics")).collect()
    topics = {t: sorted((r for r in rows if r["topic"] == t), key=lambda r: r["rank"]) for t in range(5)}
    assert all([r["rank"] for r in t] == list(range(1, 11)) and t == sorted(t, key=lambda r: (-r["weight"], r["term"])) for t in topics.values())
    docs = {r["path"]: set(r["tokens"]) for r in text.clean_tokens(spark, folder).collect()}
    holding = Counter(t for d in docs.values() for t in d)
    both = Counter(p for d in docs.values() for p in itertools.combinations(sorted(d & {r["term"] for r in rows}), 2))
    lifts = [[len(docs) * both[tuple(sorted((a["term"], b["term"])))] / holding[a["term"]] / holding[b["term"]] for a, b in itertools.combinations(t, 2)] for t in topics.values()]
    assert sum(sum(x) / len(x) for x in lifts) / 5 >= 3.5
    assert len({r["term"] for r in rows}) >= 0.6 * len(rows)
    stored = {r["path"]: r["topic"] for r in spark.read.parquet(str(tmp_path / "topics")).collect()}
    assert set(stored) == set(docs) and set(stored.values()) == {None, *range(5)}


def test_a_text_without_known_terms_has_no_topic(spark):
    table = spark.createDataFrame([(i, ["кіт", "пес"] if i % 2 else ["чай", "сік"]) for i in range(40)] + [(40, []), (41, ["x"])], "path int, tokens array<string>")
    model = TP.train_topics(table, topics=2, max_share=1.0)
    assert {r["path"] for r in TP.with_topic(table, model).where("topic IS NULL").collect()} == {40, 41}


def test_report_joins_what_the_single_jobs_give(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    rows = {r["path"]: r for r in text.keyword_report(spark, folder, out=str(tmp_path / "r")).collect()}
    words = {r["path"]: (r["tokens"], r["keywords"]) for r in text.extract_keywords(spark, folder).collect()}
    phrases = {r["path"]: r["phrases"] for r in text.key_phrases(spark, folder).collect()}
    assert {p: (r["tokens"], r["keywords_tf_idf"]) for p, r in rows.items()} == words and {p: r["key_phrases"] for p, r in rows.items()} == phrases
    assert all(set(r["keywords_tf_idf"]) <= set(r["tokens"]) for r in rows.values())
    lines = [json.loads(line) for f in (tmp_path / "r").glob("part-*") for line in f.read_text().splitlines()]
    assert {r["path"] for r in lines} == set(rows)


def test_similar_documents(spark):
    docs = spark.createDataFrame([("a", "Кіт СПИТЬ"), ("b", "кіт спить"), ("c", "кота немає"), ("d", "пес"), ("e", "")], "path string, text string")
    forms = spark.createDataFrame([("кота", "кіт")], "form string, lemma string")
    got = [tuple(r) for r in K.similar_documents(docs, forms, "спить кіт невідоме", 5).collect()]
    assert [(r, p) for r, p, _ in got] == [(1, "a"), (2, "b"), (3, "c")] and got[0][2] == got[1][2] == pytest.approx(1)
    cat, none = math.log(6 / 4), math.log(6 / 2)
    sleeps = math.log(6 / 3)
    assert got[2][2] == pytest.approx(cat * cat / math.hypot(cat, sleeps) / math.hypot(cat, none))
    assert K.similar_documents(docs, forms, "невідоме").count() == 0 == K.similar_documents(docs.limit(0), forms, "кіт").count()


def test_description_terms_leave_out_the_languages_stop_words(spark, data_root):
    rows = text.description_tf_idf(spark, str(data_root / "sf0.001")).collect()
    terms = {r["term"] for r in rows}
    assert "of" not in terms and terms == {t.lower() for t in terms}
    assert "of" in {r["term"] for r in text.description_tf_idf(spark, str(data_root / "sf0.001"), "german").collect()}
    docs = len({r["description"] for r in rows})
    assert all(r["score"] == pytest.approx(r["tf"] * math.log((docs + 1) / (r["df"] + 1))) for r in rows)
