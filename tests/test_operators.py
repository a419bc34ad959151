"""Edge cases of single operators on small rows built here (all names and texts are made up)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Row
from pyspark.sql import functions as F

from parley.functions import dialog_slug, parse_day
from parley.operators import activity as A
from parley.operators import classify as C
from parley.operators import exports as EX
from parley.operators import features as FE
from parley.operators import keywords as K
from parley.operators import labels as LB
from parley.operators import messages as M
from parley.operators import text as X
from parley.operators.ordering import rank_rows
from parley.operators.runs import collapse_runs
from parley.plans import classify as plans
from parley.schemas import USER_SCHEMA

MSG_SCHEMA = ("path string, crawling_date string, message_date string, message_text string, "
              "dialog string, post_author string, is_channel string, is_group string, "
              f"user {USER_SCHEMA.simpleString()}")


def user(uid, **leaves):
    values = {f.name: None for f in USER_SCHEMA.fields}
    values.update({"id": uid, "_": "User"}, **leaves)
    return Row(**values)


def messages(spark, rows):
    full = []
    for r in rows:
        base = dict(path=None, crawling_date=None, message_date=None, message_text=None, dialog=None,
                    post_author=None, is_channel=None, is_group=None, user=None)
        base.update(r)
        full.append(tuple(base[k] for k in base))
    return spark.createDataFrame(full, MSG_SCHEMA)


def docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "path string, text string")


def test_dialog_slug(spark):
    got = spark.createDataFrame([("Team: north/south",), ("A | b",)], "d string") \
        .select(dialog_slug("d")).collect()
    assert [r[0] for r in got] == ["Team_north_south", "A___b"]


def test_parse_day_turns_bad_values_into_null(spark):
    rows = spark.createDataFrame([("zz",), ("2024-02-30",), ("",), ("2024-02-29",)], "d string") \
        .select(parse_day("d")).collect()
    assert [r[0] for r in rows] == [None, None, None, dt.date(2024, 2, 29)]


def test_user_export_flags(spark):
    df = messages(spark, [dict(path="a", user=user("1", is_self="True", stories_unavailable="None"))])
    row = M.user_export_rows(df).first()
    assert row["is_self"] is True and row["stories_unavailable"] is None


def test_user_dimension_keeps_latest_record_and_a_null_row(spark):
    df = messages(spark, [
        dict(path="a", message_date="2024-01-01", user=user("1", first_name="Old")),
        dict(path="b", message_date="2024-02-01", user=user("1", first_name="New")),
        dict(path="c", message_date="2024-03-01"),
    ])
    rows = {r["id"]: r["first_name"] for r in M.user_dimension(df).collect()}
    assert rows == {"1": "New", None: None}
    both = M.user_export_rows(df).collect()
    assert sorted(r["first_name"] for r in both) == ["New", "Old"]


def test_rank_rows_is_consecutive_and_partition_independent(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("path"),
                                     (F.col("id") % 37).alias("k"))
    order = [F.col("k").desc(), F.col("path").asc()]
    one = {r["path"]: r["rank"] for r in rank_rows(df.repartition(1), order).collect()}
    many = {r["path"]: r["rank"] for r in rank_rows(df.repartition(13), order).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))


def test_limit_messages_keeps_newest(spark):
    df = messages(spark, [dict(path="a", message_date="2024-01-02"), dict(path="b", message_date="bad"),
                          dict(path="c", message_date="2024-01-03")])
    assert [(r["path"], r["rank"]) for r in M.limit_messages(df, 2).orderBy("rank").collect()] == \
        [("c", 1), ("a", 2)]


def test_unlabelled_backlog_is_except_distinct(spark):
    msgs = messages(spark, [
        dict(path="p1", dialog="1", message_text=None, user=user("s")),
        dict(path="p2", dialog="2", message_text="a", user=user("s")),
        dict(path="p3", dialog="2", message_text="a", user=user("s")),
    ])
    store = spark.createDataFrame([("1", None, None, "s", "food")],
                                  "dialog string, message_date string, message_text string, "
                                  "user_id string, category string")
    rows = LB.unlabelled_backlog(msgs, store, "s").collect()
    assert [(r["dialog"], r["message_text"]) for r in rows] == [("2", "a")]


def test_attach_labels_gives_a_row_per_label(spark):
    msgs = messages(spark, [dict(path="x/1.json", message_text="hello", message_date="2024-01-01")])
    store = spark.createDataFrame([("hello", "food"), ("hello", "toxic"), ("hello ", "food")],
                                  "message_text string, category string")
    rows = LB.attach_labels(msgs, store).collect()
    assert sorted(r["category"] for r in rows) == ["food", "toxic"]


def test_hash_split_is_per_text(spark):
    df = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a")], "message_text string, category string")
    split = LB.with_dataset(df).collect()
    by_text = {}
    for r in split:
        by_text.setdefault(r["message_text"], set()).add(r["dataset"])
    assert all(len(v) == 1 for v in by_text.values())


def test_toxicity_rate_and_threshold(spark):
    scored = spark.createDataFrame([(0.98, "d"), (0.99, "d")], "toxicity double, dialog string")
    assert C.filter_toxic(scored, 0.98).count() == 1
    empty = spark.createDataFrame([], "toxicity double")
    row = C.toxicity_rate(empty).first()
    assert (row["total"], row["toxic"], row["rate"]) == (0, 0, None)


def test_toxicity_by_groups_on_given_scores(spark):
    scored = spark.createDataFrame(
        [("u1", "2024-01", 0.99), ("u1", "2024-01", 0.98), ("u1", "2024-02", 0.5), (None, "2024-01", 1.0)],
        "user_id string, month string, toxicity double")
    rows = {(r["user_id"], r["month"]): (r["scored"], r["toxic"], r["rate"])
            for r in C.toxicity_by(scored, ["user_id", "month"]).collect()}
    assert rows == {("u1", "2024-01"): (2, 1, 50.0), ("u1", "2024-02"): (1, 0, 0.0),
                    (None, "2024-01"): (1, 1, 100.0)}


def test_evaluate_counts(spark):
    preds = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b")], "category string, predicted string")
    rows = {r["category"]: r for r in C.evaluate(preds).collect()}
    assert (rows["a"]["tp"], rows["a"]["fn"], rows["b"]["fp"]) == (1, 1, 1)
    assert rows["b"]["precision"] == pytest.approx(0.5)


def test_json_array_shards(spark):
    elements = spark.createDataFrame([(i, json.dumps({"i": i})) for i in range(5)], "k int, json string")
    shards = {r["shard"]: r for r in EX.json_array_shards(elements, [F.col("k")], 2).collect()}
    assert sorted(shards) == [0, 1, 2]
    assert json.loads(shards[0]["json"]) == [{"i": 0}, {"i": 1}]
    assert shards[2]["n_rows"] == 1
    none = spark.createDataFrame([], "k int, json string")
    assert EX.json_array_shards(none, [F.col("k")], 2).count() == 0


def test_file_exports_round_trip(spark, tmp_path):
    from parley.sources import export_documents, export_json_arrays
    shards = spark.createDataFrame([(0, 1, '[{"t":"Привіт 👋 \\"x\\"\\n"}]')], "shard int, n_rows long, json string")
    export_json_arrays(shards, str(tmp_path / "arrays"))
    raw = (tmp_path / "arrays" / "shard-00000.json").read_bytes()
    assert raw[:2] in (b"\xff\xfe", b"\xfe\xff")
    assert json.loads(raw.decode("utf-16")) == [{"t": 'Привіт 👋 "x"\n'}]
    rows = spark.createDataFrame([("a.json", "line\nтекст"), ("b.json", '"q"')], "file_name string, message_text string")
    export_documents(rows, str(tmp_path / "docs"))
    export_documents(rows, str(tmp_path / "docs"))
    assert sorted(p.name for p in (tmp_path / "docs").iterdir()) == ["a.json", "b.json"]
    assert json.loads((tmp_path / "docs" / "a.json").read_text(encoding="utf-8")) == "line\nтекст"


def test_export_omits_null_keys(spark):
    df = messages(spark, [dict(path="a", message_text=None, message_date="2024-01-01", user=user("1"))])
    row = EX.export_message_array(df).first()
    assert json.loads(row["json"]) == [{"path": "a", "message_date": "2024-01-01"}]


def test_tf_idf_values(spark):
    # Terms [a, a, b], [a, c], [a, b], [] as four-letter words.
    d = docs(spark, ["aaaa aaaa bbbb", "aaaa cccc", "aaaa bbbb", ""])
    empty = spark.createDataFrame([], "form string, lemma string")
    scores = K.tf_idf_scores(d, empty)
    idf = {r["term"]: r["score"] / r["tf"] for r in scores.collect()}
    assert idf["aaaa"] == pytest.approx(math.log(5 / 4), abs=1e-4)
    assert idf["bbbb"] == pytest.approx(0.5108, abs=1e-4)
    assert idf["cccc"] == pytest.approx(0.9163, abs=1e-4)
    with_min = {r["term"]: r["score"] for r in K.tf_idf_scores(d, empty, min_doc_freq=2).collect()}
    assert with_min["cccc"] == 0
    vocab = {r["term"] for r in K.term_counts(d, empty, max_df=2).collect()}
    assert vocab == {"bbbb", "cccc"}


@pytest.mark.parametrize("n,expected", [(39, 0), (40, 1)])
def test_keyword_threshold_needs_forty_documents(spark, n, expected):
    texts = ["unique"] + ["" for _ in range(n - 1)]
    empty = spark.createDataFrame([], "form string, lemma string")
    ranked = K.top_keywords(K.tf_idf_scores(docs(spark, texts), empty), 5, 3.0)
    assert ranked.count() == expected


def test_lemmas_and_clean_tokens(spark):
    d = docs(spark, ["Коти бігли 9:00 кота 2024рік"])
    lemmas = spark.createDataFrame([("кота", "кіт"), ("бігли", "бігти")], "form string, lemma string")
    assert X.lemmatize(d, lemmas).first()["lemmas"] == ["Коти", "бігти", "9", "00", "кіт", "2024рік"]
    assert X.clean_tokens(d, lemmas, 4).first()["tokens"] == ["Коти", "бігти"]


def test_word_tokens_keep_modifier_apostrophe(spark):
    d = docs(spark, ["Графік на пʼятницю: 9:00", "зв'язку"])
    rows = {r["path"]: r["tokens"] for r in X.tokenize_words(d).collect()}
    assert rows["d0"] == ["Графік", "на", "пʼятницю", "9", "00"]
    assert rows["d1"] == ["зв", "язку"]


def test_whitespace_and_regex_tokenizers(spark):
    df = spark.createDataFrame([("A  b ",)], "t string")
    assert X.tokenize_whitespace(df, "t").first()["tokens"] == ["a", "", "b"]
    assert X.tokenize_whitespace_expr(df, "t").first()["tokens"] == ["a", "", "b"]
    assert X.tokenize_regex(df, "t").first()["tokens"] == ["a", "b"]


def test_hashed_buckets(spark):
    rows = {r["bucket"]: r["count"] for r in X.hashed_term_counts(docs(spark, ["cat table cat"])).collect()}
    assert rows == {2451: 2, 3931: 1}


def test_stop_words_and_ngrams(spark):
    d = docs(spark, ["Я купив хліб та МОЛОКО і хліб", "на"])
    rows = {r["path"]: r for r in X.word_ngrams(d).collect()}
    assert X.remove_stop_words(d).orderBy("path").first()["tokens"] == ["купив", "хліб", "МОЛОКО", "хліб"]
    assert rows["d0"]["bigrams"] == ["купив хліб", "хліб МОЛОКО", "МОЛОКО хліб"]
    assert rows["d1"]["trigrams"] == []


def rake_reference(texts, stops, k=3):
    """A plain-Python RAKE over the same candidate rule, for comparison."""
    import regex
    cands = []
    for path, text in texts:
        for seg in regex.split(r"[^\p{L}\p{M}'’ \t]+", text.lower()):
            run = []
            for w in regex.findall(r"[\p{L}\p{M}'’]+", seg):
                if w in stops:
                    if run:
                        cands.append((path, run))
                    run = []
                else:
                    run.append(w)
            if run:
                cands.append((path, run))
    freq, degree = {}, {}
    for _, words in cands:
        for w in words:
            freq[w] = freq.get(w, 0) + 1
        for w in set(words):
            degree[w] = degree.get(w, 0) + len(words)
    out = {}
    for path, _ in texts:
        scored = {" ".join(ws): sum(degree[w] / freq[w] for w in ws) for p, ws in cands if p == path}
        out[path] = [p for p, _ in sorted(scored.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))][:k]
    return out


def test_key_phrases_match_plain_rake(spark):
    from parley.functions import STOP_WORDS_UK
    texts = [("d0", "Купи свіже молоко і хліб, потім зустріч у школі"),
             ("d1", "свіже молоко\tта хліб на вечерю!"),
             ("d2", "!!!"), ("d3", "Зустріч у школі завтра о 9:00 — свіже молоко")]
    got = {r["path"]: r["phrases"] for r in K.key_phrases(
        spark.createDataFrame(texts, "path string, text string")).collect()}
    assert got == rake_reference(texts, set(STOP_WORDS_UK))


def test_key_phrases_count_a_candidate_once_for_a_repeated_word(spark):
    # "bla bla" and "bla foo": bla occurs 3 times in candidates of 2 + 2 words, foo once in one of 2.
    # Scores: "bla bla" 4/3 + 4/3 = 2.67 and "bla foo" 4/3 + 2 = 3.33.
    docs = spark.createDataFrame([("a", "bla bla. bla foo")], "path string, text string")
    assert K.key_phrases(docs, k=2).first()["phrases"] == ["bla foo", "bla bla"]
    # Were the repeated word's degree counted twice, bla would score 2 and both phrases 4, "bla bla" first.


def test_every_row_is_ranked_once_whatever_the_partitions(spark):
    wide = spark.range(0, 30_000, 1, 7).selectExpr("id", "repeat(cast(id % 97 as string), 50) AS filler", "id * 7919 % 30011 AS k")
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            ranks = [r["rank"] for r in rank_rows(wide, [F.col("k"), F.col("id")]).orderBy("k", "id").select("rank").collect()]
            assert ranks == list(range(1, 30_001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_clustered_search_misses_no_close_neighbour(spark):
    import numpy as np
    from parley.operators.similarity import approximate_neighbors, usable_vectors
    vecs = np.random.default_rng(3).normal(size=(900, 3))
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], "vec_id long, embedding array<double>")
    found = {}
    for r in approximate_neighbors(usable_vectors(df), 3, probes=1).collect():
        found.setdefault(r["vec_id"], set()).add(r["neighbor_id"])
    sims = unit @ unit.T - 2 * np.eye(len(unit))
    for i, near in enumerate(np.argsort(-sims, axis=1)[:, :3]):
        assert {int(j) for j in near if sims[i, j] >= 0.95} <= found[i]


def test_exports_land_where_spark_writes(spark, tmp_path):
    from parley.session import qualified
    from parley.sources.exports import write_text_lines
    for path in (f"{tmp_path}/a/x.txt", f"file:{tmp_path}/b/x.txt", f"file://{tmp_path}/c/x.txt"):
        write_text_lines(spark, iter(["one\n", "two\n"]), path)
        assert [r[0] for r in spark.read.text(path).collect()] == ["one", "two"]
    assert qualified(spark, "rel/x").startswith("file:///")
    assert {p.name for p in tmp_path.iterdir()} == {"a", "b", "c"}


def test_manifest_is_one_document(spark, tmp_path):
    import json
    from parley.plans.labels import write_manifest
    rows = spark.createDataFrame([(f"{i}.txt", "food" if i % 2 else 'a"b', "Train") for i in range(50)], "file_name string, category string, dataset string")
    write_manifest(rows, str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text(encoding="utf-8"))
    assert manifest["classes"] == [{"category": 'a"b'}, {"category": "food"}]
    assert {d["location"] for d in manifest["documents"]} == {f"{i}.txt" for i in range(50)}


def test_collapse_runs_across_buckets(spark):
    seqs = list(range(0, 200, 3))
    values = ["A", "A", "B", "A"] * 20
    rows = [("h", s, values[i]) for i, s in enumerate(seqs)] + [("g", 5, None), ("g", 6, None)]
    df = spark.createDataFrame(rows, "host string, seq long, network string")
    runs = collapse_runs(df, "host", "seq", "network", bucket_width=7)
    got = sorted((r["host"], r["pos"], r["network"], r["rows"]) for r in runs.collect())
    expected, pos = [], 0
    prev = object()
    for i, s in enumerate(seqs):
        if values[i] != prev:
            pos += 1
            expected.append(["h", pos, values[i], 0])
        expected[-1][3] += 1
        prev = values[i]
    expected = [tuple(e) for e in expected] + [("g", 1, None, 2)]
    assert got == sorted(expected, key=lambda t: (t[0], t[1]))


def test_recrawl_keeps_earliest_crawl(spark):
    df = messages(spark, [
        dict(path="b", crawling_date="2024-01-02 00:00:00.000000", message_text="hi", user=user("1")),
        dict(path="a", crawling_date="2024-01-01 00:00:00.000000", message_text="hi", user=user("1")),
        dict(path="c", crawling_date=None, message_text="hi", user=user("1")),
    ])
    rows = {r["path"]: r["original_path"] for r in A.recrawl_duplicates(df).collect()}
    assert rows == {"b": "a", "c": "a"}


def test_feature_scalers(spark):
    df = spark.createDataFrame([(1, [-2.0, 1.0, 0.0]), (2, [4.0, 1.0, 0.0]), (3, [10.0, 1.0, 0.0])],
                               "sample_id long, features array<double>")
    std = {r["sample_id"]: r["scaled"] for r in FE.standard_scale(df).collect()}
    assert std[1][0] == pytest.approx(-1 / 3) and std[3][0] == pytest.approx(5 / 3) and std[1][1] == 0
    mm = {r["sample_id"]: r["scaled"] for r in FE.min_max_scale(df).collect()}
    assert (mm[1][0], mm[2][0], mm[3][0], mm[1][1]) == (5.0, 7.5, 10.0, 7.5)
    ma = {r["sample_id"]: r["scaled"] for r in FE.max_abs_scale(df).collect()}
    assert (ma[1][0], ma[2][0], ma[3][0]) == pytest.approx((-0.2, 0.4, 1.0))


def test_quantile_splits_on_a_range(spark):
    df = spark.range(20).select(F.col("id").alias("sample_id"), F.col("id").cast("int").alias("x"))
    buckets = {r["sample_id"]: r["bucket"] for r in FE.quantile_buckets(df, "x", 5, 0.0).collect()}
    # Inner splits 3, 7, 11, 15: four values below the first split, then four per bucket.
    assert [buckets[i] for i in (2, 3, 6, 7, 15, 19)] == [0, 1, 1, 2, 4, 4]


def test_index_and_one_hot(spark):
    df = spark.createDataFrame([("p",), ("q",), ("r",), ("r",), (None,)], "color string")
    idx = {r["color"]: r["index"] for r in FE.label_counts(df, "color").collect()}
    assert idx == {"r": 0.0, "p": 1.0, "q": 2.0}
    oh = {r["color"]: r["one_hot"] for r in FE.one_hot(df, "color").collect()}
    assert oh == {"r": [1.0, 0.0], "p": [0.0, 1.0], "q": [0.0, 0.0]}


def test_vector_indexer_puts_zero_first(spark):
    df = spark.createDataFrame([(1, [-1.0, 5.0, 1.5]), (2, [0.0, 6.0, 2.5]), (3, [0.0, 7.0, 3.5])],
                               "sample_id long, features array<double>")
    got = {r["sample_id"]: r["indexed"][0] for r in FE.index_vector(df).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0}


def test_formula_width(spark):
    df = spark.createDataFrame([("good", "red", 1, 2.0), ("bad", "green", 3, 4.0), ("bad", "blue", 5, 6.0)],
                               "lab string, color string, value1 long, value2 double")
    assert {len(r["features"]) for r in FE.formula_features(df).collect()} == {10}


def test_exact_neighbors_match_brute_force(spark):
    import numpy as np
    from parley.operators.similarity import exact_neighbors, usable_vectors
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(300, 8))
    vecs[5] = vecs[7]  # an exact tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)] + [(999, [0.0] * 8), (998, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["rank"]): r["neighbor_id"]
           for r in exact_neighbors(usable_vectors(df), 3, block_rows=64).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(300):
        order = sorted((j for j in range(300) if j != i), key=lambda j: (-round(sims[i, j], 12), j))[:3]
        assert [got[(i, r)] for r in (1, 2, 3)] == order
    assert (999, 1) not in got


def test_clustered_search_meets_its_recall_target(spark):
    import numpy as np
    from parley.operators.similarity import approximate_neighbors, exact_neighbors, usable_vectors
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vecs = np.vstack([c + 0.3 * rng.normal(size=(60, 16)) for c in centres])
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "vec_id long, embedding array<double>")
    vectors = usable_vectors(df)
    exact = {}
    for r in exact_neighbors(vectors, 3).collect():
        exact.setdefault(r["vec_id"], set()).add(r["neighbor_id"])
    approx = approximate_neighbors(vectors, 3, chunk_rows=50).collect()
    found = {}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    for r in approx:
        found.setdefault(r["vec_id"], set()).add(r["neighbor_id"])
        assert r["neighbor_id"] != r["vec_id"]
        assert r["cosine"] == pytest.approx(float(unit[r["vec_id"]] @ unit[r["neighbor_id"]]), abs=1e-6)
    recall = np.mean([len(exact[v] & found.get(v, set())) / len(exact[v]) for v in exact])
    assert recall >= 0.9


def test_backlog_job_rerun_adds_nothing(spark, tmp_path):
    from parley.plans.labels import refresh_label_backlog_job
    msgs = messages(spark, [dict(path="a", dialog="d", message_text="t1", user=user("s")),
                            dict(path="b", dialog="d", message_text="t1", user=user("s")),
                            dict(path="c", dialog="d", message_text="t2", user=user("s"))])
    store = str(tmp_path / "store")
    first, coverage = refresh_label_backlog_job(spark, msgs, store, "s", str(tmp_path / "s1"))
    assert first.count() == 2
    assert coverage.first()["backlog"] == 2
    second, _ = refresh_label_backlog_job(spark, msgs, store, "s", str(tmp_path / "s2"))
    assert second.count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the test tables")
def test_models_beat_baselines_and_reload(spark, data_root, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    store = spark.read.parquet(str(data_root / "sf0.01" / "label_store.parquet"))
    train, test = C.held_out(C.training_pairs(store))
    tox = C.score_toxicity(test, C.train_toxicity(train)) \
        .withColumn("label", (F.col("category") == "toxic").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="toxicity", labelCol="label").evaluate(tox)
    assert auc >= 0.8
    model = C.train_classifier(train)
    predicted = C.classify(test, model)
    accuracy = predicted.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    majority = test.groupBy("category").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert accuracy >= majority + 0.15
    assert C.evaluate(predicted).agg(F.min("recall")).first()[0] > 0
    C.publish_model(model, str(tmp_path / "m"), 1, ["x"])
    again = C.classify(test, C.load_model(str(tmp_path / "m")))
    assert sorted(map(tuple, predicted.select("message_text", "predicted").collect())) == \
        sorted(map(tuple, again.select("message_text", "predicted").collect()))


def test_equal_texts_get_equal_vectors_on_any_partitioning(spark):
    texts = ["кіт спить удома", "пес гавкає на кота", "кіт спить удома", "кіт їсть", "", "!!"]
    table = spark.createDataFrame(list(enumerate(texts)), "path int, message_text string")
    found = []
    for parts in (1, 5):
        dealt = table.repartition(parts)
        found.append({r["path"]: r["embedding"] for r in C.embed(dealt, C.fit_encoder(dealt), 70).collect()})
    assert found[0] == found[1] and found[0][0] == found[0][2] != found[0][1]
    assert all(len(v) == 70 for v in found[0].values()) and not any(found[0][4] + found[0][5])
    encoder = C.fit_encoder(table)
    near = C.nearest_texts(C.embed(table, encoder), found_vector(spark, encoder, "КІТ спить!"), 2).collect()
    assert [r["path"] for r in near] == [0, 2] and near[0]["cosine"] > 0.5
    assert C.nearest_texts(C.embed(table, encoder), [0.0] * 64).count() == 0


def found_vector(spark, encoder, text):
    return C.embed(spark.createDataFrame([(text,)], "message_text string"), encoder).first()["embedding"]


def test_text_search_returns_the_chosen_columns(spark, data_root):
    folder = str(data_root / "sf0.001")
    text = plans.chat_messages(spark, folder).where("length(message_text) > 20").first()["message_text"]
    found = plans.nearest_messages(spark, folder, text, k=1, columns=("dialog", "message_text"))
    (row,) = found.collect()
    assert found.columns == ["dialog", "message_text", "cosine"] and row["cosine"] == pytest.approx(1)


def test_toxicity_report_is_measured_on_unseen_texts(spark, data_root, monkeypatch):
    models, train = [], C.train_toxicity
    monkeypatch.setattr(C, "train_toxicity", lambda pairs: models.append((pairs, train(pairs))) or models[-1][1])
    folder = str(data_root / "sf0.01")
    toxic, rate = plans.toxicity_job(spark, folder)
    (seen, model), (counts,) = models[0], rate.collect()
    assert counts["toxic"] == toxic.count() <= counts["total"]
    _, test = C.held_out(C.training_pairs(plans.label_store(spark, folder)))
    assert test.join(seen, "message_text", "left_semi").count() == 0
    scored = C.score_toxicity(test, model).selectExpr("toxicity", "CAST(category = 'toxic' AS DOUBLE) AS label")
    assert BinaryClassificationEvaluator(rawPredictionCol="toxicity").evaluate(scored) >= 0.8
