"""From raw documents to token ids: quality rules, two kinds of de-duplication, decontamination, encoding.

``run(spark, tables_dir)`` applies the stages in order to the table ``documents``.
Each stage's result is written as Parquet to the shared folder and read back, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import chunks, contamination, near_duplicates, quality, repeats
from parley.llm.queries import tokenizer_file, trusted_ids
from parley.session import run_dir
from parley.sources.tables import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the rules or are unlike those marked as good."""
    return quality.keep_good(docs, trusted_ids(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates."""
    return near_duplicates.keep_first_of_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; ``n_chars`` follows the text."""
    cut = repeats.cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return contamination.remove_quoting(docs, read_input(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return chunks.encode_texts(docs, tokenizer_file(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, folder = read_input(spark, tables_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
