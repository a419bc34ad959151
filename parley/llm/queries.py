"""The corpus operators over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import chunks, contamination, idfiles, infill, language_model, licenses, near_duplicates, quality, repeats, toxicity, warc
from parley.session import run_dir
from parley.sources.tables import read_input


def tokenizer_file(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people marked as good."""
    return read_input(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, target likelihood and verdict of every document."""
    return quality.score_quality(read_input(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' token ids to files and reads back where each document lies."""
    folder = f"{run_dir(spark, 'token-files')}/files"
    files = idfiles.write_token_files(read_input(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), folder, end_id=2)
    return idfiles.read_token_files(spark, folder, files)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return chunks.encode_texts(read_input(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), digests=True)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    return repeats.remove_repeats(read_input(spark, tables_dir, "documents"), digests=True)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document quotes which benchmark items."""
    found = contamination.find_items(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_item", "longest_at")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_input(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_input(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_texts(read_input(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(read_input(spark, tables_dir, "documents"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages as WARC records and returns the merged index of their captures."""
    folder = f"{run_dir(spark, 'warc')}/archives"
    warc.write_archives(read_input(spark, tables_dir, "pages"), folder)
    captures = warc.capture_index(spark, folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time", "archive", "offset")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a word model finds every document, learnt from all documents but a held-out tenth."""
    docs, held_out = read_input(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language_model.train_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).withColumn("held_out", held_out)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    texts = infill.restore_texts(infill.fill_in_middle(read_input(spark, tables_dir, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
