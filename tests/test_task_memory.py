"""Steps whose tasks would need more memory the larger the archive is."""

from __future__ import annotations

from parley.operators import crawls as CR
from parley.operators import keywords as K
from parley.operators import messages as M
from parley.plans import crawls
from parley.schemas import RAW_MESSAGE_SCHEMA


def test_documents_are_dealt_to_partitions_of_bounded_size(spark, monkeypatch):
    docs = spark.range(1000).selectExpr("cast(id as string) path", "'some text' text")
    monkeypatch.setattr(K, "DOCUMENTS_PER_PARTITION", 20)
    assert K.by_document(docs).rdd.getNumPartitions() == 50


def test_checked_files_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    rows = [("2024-01-02 00:00:00", "2024-01-01"), ("2024-01-02 00:00:00", "2024-13-01")]
    raw = spark.createDataFrame([(c, d, "x", "chat", None, None, None, None) for c, d in rows], RAW_MESSAGE_SCHEMA).selectExpr("message_date path", "*")
    split, write = [], crawls.write_table
    monkeypatch.setattr(crawls, "write_table", lambda *a, **k: (split.append(k.get("partition_by")), write(*a, **k)))
    sound, damaged = crawls.route_message_files(raw, str(tmp_path / "out"))
    assert split == [None, None] and sound.columns == raw.columns
    assert [r["path"] for r in sound.collect()] == ["2024-01-01"]
    assert [(r["path"], r["reasons"]) for r in damaged.collect()] == [("2024-13-01", ["bad_message_date"])]


def test_partitions_of_documents_are_not_merged(spark, monkeypatch):
    docs = spark.range(1000).selectExpr("cast(id as string) path", "'some text' text")
    monkeypatch.setattr(K, "DOCUMENTS_PER_PARTITION", 200)
    held = K.by_document(docs).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(held) >= 5 and max(held) < 250


def _dealt_by_path(df, capsys):
    df.explain()
    return "hashpartitioning(path" in capsys.readouterr().out


def test_sender_records_are_sorted_in_partitions_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(K, "DOCUMENTS_PER_PARTITION", 1)
    raw = spark.createDataFrame([("2024-01-02 00:00:00", "2024-01-01", "x", "chat", None, None, None, None)] * 3, RAW_MESSAGE_SCHEMA).selectExpr("message_date path", "*")
    assert _dealt_by_path(M.user_dimension(raw), capsys)


def test_crawled_senders_are_sorted_in_partitions_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(K, "DOCUMENTS_PER_PARTITION", 1)
    sender = "named_struct(" + ", ".join(f"'{f.name}', '1'" for f in RAW_MESSAGE_SCHEMA["user"].dataType.fields) + ")"
    raw = spark.range(3).selectExpr("cast(id as string) path", "'2024-01-01' message_date", "'2024-01-02 00:00:00' crawling_date", f"{sender} user")
    assert _dealt_by_path(CR.latest_records(raw), capsys)
