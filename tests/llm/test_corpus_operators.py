"""Each corpus operator against a plain version over small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import chunks, contamination, idfiles, licenses, near_duplicates, quality, repeats, toolcalls, toxicity, warc
from parley.llm.blocks import LOWER_BYTES, Block, Hasher
from parley.llm.components import connected_components
from parley.llm.encoding import Encoder

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n):
    """Made-up words, so texts share passages only where a test puts them."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeéoñü") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 400), prose(2, 30)
    texts = [base, base, base.replace(" ", "  ", 3), f"{prose(3, 60)} {passage} {prose(4, 60)}", f"{passage}. {prose(5, 80)}", None, "", "a", " \n \t ",
             "x y z " * 300, prose(6, 20_000), f"{prose(7, 3)} {passage[:49]}", "All rights reserved. Licensed under CC BY-NC 4.0.", "привет мир 🙂  <|endoftext|> z  y", base]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names clash with those that operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("score", "node", "row_key", "kept", "part")})


def by_id(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, str(r)))


def tokenizer(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_quality_rules_and_empty_inputs(spark, docs, rows):
    out = quality.score_quality(docs, spark.createDataFrame([(0,), (None,), (99,)], "doc_id long"))
    for r in out.collect():
        text = next(t for i, t in rows if i == r["doc_id"]) or ""
        assert r["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert r["kept"] is False or not r["base_failed"]
    assert out.count() == len(rows)
    assert all(abs(r["score"]) < 1e-12 for r in quality.score_quality(docs, docs.limit(0)).collect())
    assert quality.score_quality(docs.limit(0), docs).count() == 0
    assert quality.keep_good(docs, docs).columns == docs.columns


def test_chunked_encoding_equals_the_tokenizer(docs, rows):
    path, plain = tokenizer("byte_bpe_50k.json")
    for bits in (0, 3):
        got = by_id(chunks.encode_texts(docs, path, bits=bits))
        want = []
        for i, t in rows:
            ids = plain.encode(t or "", add_special_tokens=False).ids
            want.append((i, len(ids), ids, plain.decode(ids, skip_special_tokens=False)))
        assert got == sorted(want, key=lambda r: (r[0] is None, str(r)))


def test_chunks_follow_the_text_and_joins_are_compared():
    path, plain = tokenizer("byte_bpe_50k.json")
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    passage = prose(11, 300)
    odd = "\u00a0 \u00a0 x\u2003 \u2003  y\u00a0  z " * 40  # made up: white space beyond ASCII before spaces
    texts = [passage, "Other words first. " + passage, odd, "", passage + odd + passage]
    block = Block([t.encode() for t in texts])
    for bits in (0, 1, 3):
        starts, ends = encoder.cut_chunks(block, bits)
        pieces = [block.raw[a:b].decode() for a, b in zip(starts, ends)]
        assert "".join(pieces) == "".join(texts)
        ids = [i for p in pieces for i in plain.encode(p, add_special_tokens=False).ids]
        assert ids == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    # Chunks are longer than words by default, and those of a passage recur wherever it stands.
    owners = block.owners(encoder.cut_chunks(block)[0])
    pieces = [block.raw[a:b] for a, b in zip(*encoder.cut_chunks(block))]
    first, second = ([p for p, o in zip(pieces, owners) if o == k] for k in (0, 1))
    assert 10 < len(first) < 100 and first[1:] == second[-len(first) + 1 :]


def test_new_chunks_are_put_together_from_known_words(monkeypatch):
    path, plain = tokenizer("byte_bpe_50k.json")
    encoder, text = Encoder(Path(path).read_text(encoding="utf-8")), prose(12, 300)
    seen, encode = [], encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda piece: (seen.append(piece), encode(piece))[1])
    ids, ends = encoder.encode_block(Block([text.encode(), b""]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and ends.tolist() == [len(ids)] * 2
    # Only single words, and the two words around a join, are encoded one by one.
    assert max(len(piece.split()) for piece in seen) == 2


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path, plain = tokenizer("word_bpe_49k.json")
    files = idfiles.write_token_files(docs, path, f"file:{tmp_path}/ids", end_id=2, partitions=3, ids_per_file=500)
    got = idfiles.read_token_files(spark, f"file:{tmp_path}/ids", files).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    sizes = sorted(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert sorted(r["n_tokens"] for r in got) == sizes


@pytest.mark.parametrize(("n", "top"), [(0, 0), (1, 0), (700, 90), (3000, 10**7)])
def test_boundaries_select(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    packed = idfiles.Boundaries.of(values)
    assert packed.all().tolist() == values.tolist() == [packed.select(i) for i in range(n)]


def test_contamination_equals_plain_search(spark, docs, rows):
    items = [(1, prose(2, 30)), (2, "All rights"), (3, None), (4, "x y z x"), (5, prose(9, 15)), (1, prose(2, 30))]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    for per_block in (2, 1000):
        got = {r["doc_id"]: r for r in contamination.find_items(docs, table, items_per_block=per_block).collect()}
        for i, t in rows:
            w, hit, found = words(t), set(), set()
            for window, names in windows.items():
                for p in range(len(w) - len(window) + 1):
                    if tuple(w[p : p + len(window)]) == window:
                        hit |= {*range(p, p + len(window))}
                        found |= names
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))
    assert contamination.find_items(docs, table.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("common", [0, 2, 20_000])  # all anchors are dealt twice, some are, none is
def test_repeated_passages_equal_plain_search(docs, rows, common, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", common)
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49 if i is not None else 0):
            first[b[p : p + 50]] = min(i, first.get(b[p : p + 50], i))
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = {q for p in range(len(b) - 49 if i is not None else 0) if first[b[p : p + 50]] < i for q in range(p, p + 50)}
        kept = bytes(c for p, c in enumerate(b) if p not in gone)
        want.append((i, len(b), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest()))
    assert by_id(repeats.remove_repeats(docs, digests=True, parts=3)) == sorted(want, key=lambda r: (r[0] is None, str(r)))
    assert repeats.cut_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_phrase_is_compared_in_small_arrays(spark, monkeypatch):
    r, phrase = random.Random(8), "All rights reserved by the made-up firm Q."
    around = [prose(100 + i, 12) for i in range(40)]
    texts = [f"{r.choice(around)[-r.randint(0, 40):]}{phrase}{r.choice(around)[:r.randint(0, 40)]}".encode() for _ in range(600)]
    first = {}
    for i, b in enumerate(texts):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    want = {i: len({q for p in range(len(b) - 49) if first[b[p : p + 50]] < i for q in range(p, p + 50)}) for i, b in enumerate(texts)}
    sizes, plain = [], repeats.repeated_around
    monkeypatch.setattr(repeats, "ARRAY_ROWS", 50)
    monkeypatch.setattr(repeats, "repeated_around", lambda around, *rest: sizes.append(len(around)) or plain(around, *rest))
    at = [b.index(phrase.encode()) + 9 for b in texts]
    rows = np.array([list((bytes(26) + b + bytes(76))[p : p + 76]) for b, p in zip(texts, at)], np.uint8)
    left, right = (np.array(x) for x in zip(*((max(26 - p, 0), min(len(b) + 26 - p, 76)) for b, p in zip(texts, at))))
    got = repeats.repeated_in_parts(rows, left, right, np.arange(600), 50)
    whole = plain(rows, left, right, np.arange(600), 50)
    assert all((x == y).all() for x, y in zip(got, whole)) and (got[0] < got[1]).any()
    assert max(sizes) <= 50
    table = spark.createDataFrame([(i, b.decode("utf-8", "ignore")) for i, b in enumerate(texts)], "doc_id long, text string")
    assert {x["doc_id"]: x["n_removed"] for x in repeats.remove_repeats(table, parts=3).collect()} == want


def test_near_duplicates(spark, docs, rows):
    base = prose(20, 500).split()
    near = [(100 + i, " ".join(base[:k] + ["neu"] + base[k + 1 :])) for i, k in enumerate(range(5, 480, 40))]
    out = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string")))
    classes = {}
    for r in out.collect():
        classes.setdefault(r["class_id"], set()).add(r["doc_id"])
    assert classes[100] == {i for i, _ in near}
    assert classes[0] == {0, 1, 2, 14, None} and classes[5] == {5, 6}
    assert all(len(c) == 1 for k, c in classes.items() if k not in (0, 5, 100))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
    kept = near_duplicates.keep_first_of_class(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 3").count() == 1


def test_classes_of_drifting_copies_are_whole(spark, monkeypatch):
    """Each copy changes some words of an earlier copy, so many are close to few others only."""
    monkeypatch.setattr(near_duplicates, "BAND_BYTES", 100_000)  # several blocks for a band
    r, texts = random.Random(5), [prose(40, 300).split()]
    for i in range(250):
        copy = list(texts[r.randrange(len(texts))])
        for k in r.sample(range(300), r.choice((3, 5, 8))):
            copy[k] = f"neu{i}w{k}"
        texts.append(copy)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rarity = near_duplicates.word_rarity(table)
    owner, shingles, weights = near_duplicates.weighted_shingles(Block([" ".join(t).encode() for t in texts]), Hasher(LOWER_BYTES), rarity)
    sets = [(shingles[owner == i], weights[owner == i]) for i in range(len(texts))]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and near_duplicates.weighted_jaccard(*sets[i], *sets[j]) >= 0.8:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    got = {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicate_classes(table).collect()}
    assert 1 < len(set(classes)) < len(texts)
    assert got == dict(enumerate(classes))


def test_near_copies_that_repeat_a_rare_word_are_linked(spark):
    long = f"{prose(50, 40)} {'selten ' * 20_000}"
    texts = [long, f"{long} neu", *(prose(60 + i, 20) for i in range(100))]
    out = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in out.collect()}
    assert got == {0: (0, 1), 1: (0, 1), **{i: (i, 0) for i in range(2, 102)}}


def test_components_of_a_long_path(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(90, 80), (80, 80)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 80: 80, 90: 80}


def test_license_phrases_and_templates(docs, rows):
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[12]["n_base"], got[12]["first_word"], got[12]["last_word"], got[12]["base_labels"], got[12]["labels"]) == (2, 0, 5, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert all(r["n_base"] == 0 and r["first_word"] is None and r["score"] == 0 for i, r in got.items() if i != 12)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 20, 90])
def test_nearest_examples_are_exact(common):
    r = np.random.default_rng(0)
    counts = r.integers(1, 5, (500, 90)) * (r.random((500, 90)) < 0.2)
    owner, words = np.nonzero(counts)
    index = toxicity.BlockMaxIndex(owner, words.astype(np.uint64), counts[owner, words], r.integers(0, 2, 500), common)
    examples = np.sqrt(counts) * index.rarity[:-1]
    examples /= np.sqrt((examples**2).sum(axis=1, keepdims=True))
    asked, used = np.nonzero(counts[:40])
    for i, (near, cosines) in enumerate(index.nearest(40, asked, used.astype(np.uint64), counts[asked, used], 7)):
        assert cosines == pytest.approx(np.sort(examples @ examples[i])[::-1][:7], abs=1e-5)
        assert cosines == pytest.approx(examples[near] @ examples[i], abs=1e-5)


def test_toxicity_learns_a_word(spark, docs):
    # "grobian" stands for an insult; the texts are made up.
    texts = [(i, f"{prose(i, 40)} {'grobian grobian' if i % 4 == 0 else ''} {prose(-i - 1, 40)}") for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(250)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(table, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(250, 400))
    # a labelled text and its unlabelled copy get one score, and a text doesn't vouch for itself
    copied = table.unionByName(table.where("doc_id < 40").selectExpr("doc_id + 1000 AS doc_id", "text"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(copied, labels).collect()}
    assert all(scores[i] == scores[i + 1000] for i in range(40))
    assert {r["score"] for r in toxicity.score_texts(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_knows_insults_of_few_examples(spark):
    # 150 made-up words stand for insults, each in ten labelled texts.
    texts = [(i, f"{prose(i, 6)} {f'q{i // 2 % 150}z' * 2 if i % 2 else ''} {prose(-i - 1, 6)}") for i in range(3300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()}
    assert min(scores[i] for i in range(3001, 3300, 2)) >= 0.7
    assert np.mean([scores[i] for i in range(3000, 3300, 2)]) < 0.6


def test_archives_round_trip_in_order(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    pages = [(5, "http://b.example/x", page), (2, "http://a.example/", page), (7, None, None), (8, "no url\n", "kurz"), (9, "http://b.example/x", "kurz"), (3, "http://a.b.example/?q", page)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    found = warc.capture_index(spark, str(tmp_path / "w")).collect()
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found}
    for i, _, html in pages:
        body = (html or "").encode()
        revisit = html == page and i != 2
        assert got[i] == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None)


def test_loser_tree_merges_any_runs():
    r = random.Random(4)
    for k in range(9):
        runs = [sorted(r.choices(range(50), k=r.randint(0, 30))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns: a late call, a missing result, a repeated identifier, a circle and broken JSON.
    schema = {"sum": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    turns = [("c", 5, "call", "1", None, "sum", '{"a": 1}'), ("c", 2, "result", "1", None, None, "2"), ("c", 3, "call", "2", "1", "sum", '{"b":2,"a":true}'),
             ("c", 7, "call", "1", None, "sum", "{}"), ("c", 8, "call", "x", "y", "sum", '{"a":1}'), ("c", 9, "call", "y", "x", "nix", "{"), ("d", 1, "result", None, None, None, None)]
    out = toolcalls.link_tool_calls(spark.createDataFrame(turns, "conv_id string, turn long, kind string, call_id string, parent_id string, name string, body string"), schema)
    got = {(r["conv_id"], r["turn"]): r for r in out.collect()}
    order = sorted((r for r in got.values() if r["depth"] is not None and r["conv_id"] == "c"), key=lambda r: (r["place"], r["depth"], r["turn"]))
    assert [r["turn"] for r in order] == [5, 2, 3, 7]
    assert got["c", 5]["linked"] and got["c", 2]["linked"] and not got["c", 3]["linked"] and not got["d", 1]["linked"]
    assert got["c", 3]["errors"] == ["$.a: not of type integer", "$.b: unknown"]
    assert got["c", 7]["errors"] == ["identifier is used again", "$.a: missing"]
    assert "circular dependency" in got["c", 8]["errors"] and "arguments are not JSON" in got["c", 9]["errors"]
    assert got["c", 5]["message"] == '{"arguments":{"a":1},"id":"1","name":"sum","type":"call"}' == toolcalls.canonical_json(json.loads(got["c", 5]["message"]))
