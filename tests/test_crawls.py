"""New crawls, schedules, label checks and the stored keyword index, over small rows made up here."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from parley.operators import classify as C
from parley.operators import crawls as CR
from parley.operators import messages as M
from parley.operators.schedules import schedule_entries
from parley.operators.text import documents
from parley.plans import classify, messages as tables
from parley.plans.crawls import merge_crawl, route_message_files
from parley.schemas import USER_FIELDS
from parley.sources import read_csv, read_input
from tests.test_operators import messages, user


def test_each_file_is_sound_or_quarantined(spark, tmp_path):
    good = "2024-02-29 10:00:00"
    dates = {("2024-02-29", good): [], ("2024-02-29", f"{good}.123456"): [], (None, good): ["bad_message_date"], ("2024-2-29", good): ["bad_message_date"],
             ("2023-02-29", good): ["bad_message_date"], ("2024-02-29\n", good): ["bad_message_date"], ("2024-02-29", f" {good}"): ["bad_crawling_date"],
             ("2024-02-29", "2024-02-29 10:00:60"): ["bad_crawling_date"], ("2024-02-29", "2024-02-29 24:00:00"): ["bad_crawling_date"], ("2024-02-29", f"{good}.1234567"): ["bad_crawling_date"],
             ("", "2024-02-30 10:00:00"): ["bad_crawling_date", "bad_message_date"]}
    rows = [dict(path=str(i), message_date=d, crawling_date=c, dialog="x") for i, (d, c) in enumerate(dates)] + [dict(path="cut"), dict(path="no text", message_date="2024-01-01", crawling_date=good)]
    raw = messages(spark, rows)
    clean, damaged = route_message_files(raw, str(tmp_path / "checked"))
    want = {str(i): r for i, r in enumerate(dates.values()) if r} | {"cut": ["truncated"]}
    assert {r["path"]: r["reasons"] for r in damaged.collect()} == want
    assert {r["path"] for r in clean.collect()} == {r["path"] for r in rows} - set(want)
    assert clean.columns == raw.columns and damaged.columns == [*raw.columns, "reasons"]
    assert route_message_files(clean, str(tmp_path / "again"))[1].count() == 0


def test_merged_users_equal_a_full_rebuild(spark, tmp_path):
    day = lambda path, d, uid, crawl="2024-05-01", **leaves: dict(path=path, message_date=d, crawling_date=crawl, user=user(uid, **leaves))
    first = messages(spark, [day("a", "2024-01-05", "1", first_name="Old", phone="5"), day("b", "2024-03-01", "2", first_name="Same"), dict(path="c", message_date="2024-01-01")])
    second = messages(spark, [day("d", "2024-01-06", "1", first_name="New"), day("e", "2024-02-01", "2", first_name="Late file"), day("f", "bad", "3"), day("g", "2024-03-01", "2", None, first_name="?")])
    merge_crawl(spark, first, None, str(tmp_path / "1"))
    merged = merge_crawl(spark, second, str(tmp_path / "1"), str(tmp_path / "2"))
    assert {(r["id"], r["change"], *r["changed_fields"]) for r in merged.where("change IS NOT NULL").collect()} == {("1", "changed", "first_name", "phone"), ("3", "new")}
    rebuilt = M.user_dimension(first.union(second)).where("id IS NOT NULL")
    assert sorted(merged.select("user.*").collect(), key=str) == sorted(rebuilt.select(*USER_FIELDS).collect(), key=str)
    assert merge_crawl(spark, second, str(tmp_path / "2"), str(tmp_path / "3")).where("change IS NOT NULL").count() == 0


def test_schedule_messages_become_entries(spark):
    # Made-up schedules; 2024-05-01 is a Wednesday.
    texts = ["Графік на понеділок: 9:00 - Робота \n21:30-спорт", "ГРАФІК  НА П’ЯТНИЦЮ:10:00 - 11:00 -  \t", "графік на середу: 8:15 - a графік на пʼятницю: 25:00 - b 7:05 -c", "телеграфік на середу: 9:00 - x",
             "Графік на середу 9:00 - x", "9:00 - before графік на четвер: nothing", "графік на суботу: 9:60 - x 123:10 - y", "графік на неділю: " + "7:00 - довго " * 3000]
    rows = [dict(path=str(i), dialog="d", message_date="2024-05-01", message_text=t) for i, t in enumerate(texts)]
    rows += [dict(rows[0], path="copy"), dict(rows[0], path="no day", message_date="2024-02-30"), dict(path="null", message_date="2024-05-01")]
    found = schedule_entries(messages(spark, rows)).collect()
    got = {(r["day"].day, r["starts_at"], r["activity"]) for r in found}
    assert got == {(6, "09:00", "Робота"), (6, "21:30", "спорт"), (3, "10:00", ""), (3, "11:00", ""), (1, "08:15", "a"), (3, "07:05", "c"), (5, "07:00", "довго")}
    assert len(found) == len(got) and {r["sender_id"] for r in found} == {None}


def test_schedule_entries_equal_a_plain_reading(spark, data_root):
    raw = tables.chat_messages(spark, str(data_root / "sf0.001"))
    days, want = "понеділок вівторок середу четвер п'ятницю суботу неділю".split(), set()
    for m in raw.collect():
        said = next((dt.date(*map(int, d[0])) for d in [re.findall(r"^(\d{4})-(\d\d)-(\d\d)$", m["message_date"] or "")] if d and d[0][1:] != ("02", "30")), None)
        parts = re.split(r"(?i)(?<!\w)графік\s+на\s+(понеділок|вівторок|середу|четвер|п['’ʼ]ятницю|суботу|неділю):", m["message_text"] or "")
        for weekday, body in zip(parts[1::2], parts[2::2]) if said else ():
            ahead = (days.index(re.sub("[’ʼ]", "'", weekday.lower())) - said.weekday()) % 7
            entries = re.split(r"(?<!\d)((?:[01]?\d|2[0-3]):[0-5]\d)\s*-", body)
            want |= {(m["dialog"], m["user"] and m["user"]["id"], said + dt.timedelta(ahead), t.zfill(5), a.strip(" \t\n\v\f\r")) for t, a in zip(entries[1::2], entries[2::2])}
    assert {tuple(r) for r in schedule_entries(raw).collect()} == want and want


def test_labels_are_judged_by_models_of_other_texts(spark, data_root, monkeypatch):
    seen, train, rank = [], C.train_classifier, C.rank_classes
    monkeypatch.setattr(C, "train_classifier", lambda pairs, **options: seen.append((model := train(pairs, **options), {r[0] for r in pairs.select("message_text").collect()})) or model)
    judged = []
    monkeypatch.setattr(C, "rank_classes", lambda texts, model: judged.append((model, {r[0] for r in texts.collect()})) or rank(texts, model))
    folder = str(data_root / "sf0.01")
    rows = classify.suspect_labels(spark, folder, folds=3).collect()
    known = {id(model): texts for model, texts in seen}
    assert len(judged) == 3 and all(texts and not texts & known[id(model)] for model, texts in judged)
    pairs = {tuple(r) for r in C.training_pairs(classify.label_store(spark, folder)).collect()}
    assert {(r["message_text"], r["category"]) for r in rows} == pairs and len(rows) == len(pairs)
    categories = [c for _, c in pairs]
    assert {r["predicted"] for r in rows} <= set(categories) and all(0 <= r["confidence"] <= 1 for r in rows)
    assert len({r["message_text"] for r in rows}) == len({(r["message_text"], r["predicted"], r["confidence"]) for r in rows})
    assert sum(not r["suspect"] for r in rows) / len(rows) >= max(map(categories.count, categories)) / len(rows) + 0.15


def test_one_text_cannot_be_judged_and_one_class_is_certain(spark):
    pair = spark.createDataFrame([("кіт", "food"), ("кіт", "toxic")], "message_text string, category string")
    assert C.suspect_labels(pair).count() == 0
    (row,) = C.labelling_priorities(pair.select("message_text"), C.train_classifier(pair.limit(1).union(pair.limit(1)))).collect()
    assert (row["rank"], row["margin"]) == (1, 1.0)


def test_queued_texts_are_ranked_by_doubt(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = classify.labelling_priorities(spark, folder).collect()
    store = read_input(spark, folder, "label_store")
    labelled = store.where("category <> 'undefined'").select("message_text")
    assert {r["message_text"] for r in rows} == {r[0] for r in store.where("category = 'undefined'").select("message_text").subtract(labelled).collect()}
    assert [r["rank"] for r in sorted(rows, key=lambda r: (round(r["margin"], 9), r["message_text"]))] == list(range(1, len(rows) + 1))


def test_csv_types_of_codes_and_empty_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code,text,n,empty,day\n007,12,1,,\n008," 13, x",2,,\n')
    types = {"empty": "double", "text": "int", "day": "timestamp", "absent": "int"}
    got = read_csv(spark, str(tmp_path / "*.csv"), infer=True, text_columns=["code"], empty_types=types)
    assert dict(got.dtypes) == {"code": "string", "text": "string", "n": "int", "empty": "double", "day": "timestamp"}
    assert sorted(map(tuple, got.collect())) == [("007", "12", 1, None, None), ("008", " 13, x", 2, None, None)]
