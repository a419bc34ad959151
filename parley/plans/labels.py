"""Label-store jobs: labelled rows, backlog queueing, training-set preparation and manifests."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parley.operators import labels as LB
from parley.plans.messages import DEFAULT_SENDER, chat_messages
from parley.schemas import LABEL_STORE_SCHEMA
from parley.session import run_dir
from parley.sources import (
    append_partitioned, export_documents, read_input, read_json_lines, read_label_store, write_json,
)
from parley.sources.exports import write_text_lines

DEFAULT_SEED = "45"


def label_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "label_store")


def labelled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.labelled_messages(label_store(spark, tables_dir))


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.distinct_categories(label_store(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_conflicts(label_store(spark, tables_dir))


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.orphan_labels(label_store(spark, tables_dir), chat_messages(spark, tables_dir))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.attach_labels(chat_messages(spark, tables_dir), label_store(spark, tables_dir))


def unlabelled_backlog(spark: SparkSession, tables_dir: str,
                       sender_id: str = DEFAULT_SENDER) -> DataFrame:
    return LB.unlabelled_backlog(chat_messages(spark, tables_dir), label_store(spark, tables_dir),
                                 sender_id)


def split_train_test(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED,
                     train: float = 0.7) -> DataFrame:
    return LB.split_train_test(label_store(spark, tables_dir), seed, train)


def needs_retraining(spark: SparkSession, tables_dir: str, previous: int | None = None) -> DataFrame:
    return LB.needs_retraining(label_store(spark, tables_dir), previous)


def refresh_label_backlog(spark: SparkSession, tables_dir: str,
                          sender_id: str = DEFAULT_SENDER) -> DataFrame:
    """Rows the backlog job would queue for the given store (nothing is written)."""
    return LB.refresh_backlog(chat_messages(spark, tables_dir), label_store(spark, tables_dir),
                              sender_id)


def label_coverage(spark: SparkSession, tables_dir: str,
                   sender_id: str = DEFAULT_SENDER) -> DataFrame:
    messages = chat_messages(spark, tables_dir)
    store = label_store(spark, tables_dir)
    backlog = LB.refresh_backlog(messages, store, sender_id)
    return LB.label_coverage(messages, store, backlog, sender_id)


STORE_READ_SCHEMA = T.StructType(list(LABEL_STORE_SCHEMA.fields)
                                 + [T.StructField("category", T.StringType())])
QUEUED_COLUMNS = ["dialog", "message_date", "message_text", "user_id", "category"]


def open_label_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The stored label store, or None when it does not exist yet."""
    try:
        return read_label_store(spark, store_path, LABEL_STORE_SCHEMA)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def refresh_label_backlog_job(spark: SparkSession, messages: DataFrame, store_path: str,
                              sender_id: str = DEFAULT_SENDER,
                              staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Queues the sender's new messages into the store and reports coverage.

    The rows are computed once into a staging folder, then appended to the
    store under ``category=undefined``; a rerun finds every message present
    and appends nothing. Returns the queued rows and the coverage row.
    """
    staging = staging or run_dir(spark, "backlog")
    store = open_label_store(spark, store_path)
    backlog = LB.refresh_backlog(messages, store, sender_id).select(QUEUED_COLUMNS)
    write_json(backlog, staging)
    queued = read_json_lines(spark, staging, STORE_READ_SCHEMA).select(QUEUED_COLUMNS)
    coverage = LB.label_coverage(messages, store, queued, sender_id)
    append_partitioned(queued, store_path, "category")
    return queued, coverage


def prepare_training_set(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                         seed: str = DEFAULT_SEED, language: str = "uk",
                         out: str | None = None) -> DataFrame:
    """Builds the split training set, writes one document per row and the manifest.

    Documents are written by the executors under their fixed file names, so
    a rerun rewrites the same files. The manifest is one JSON document.
    """
    out = out or run_dir(spark, "training_set")
    rows = LB.training_set(chat_messages(spark, tables_dir), label_store(spark, tables_dir),
                           sender_id, seed)
    write_json(rows, f"{out}/rows")
    stored = read_json_lines(spark, f"{out}/rows",
                             "file_name string, category string, message_date string, "
                             "message_text string, dataset string")
    export_documents(stored, f"{out}/documents")
    write_manifest(stored, f"{out}/manifest", language)
    return stored


def write_manifest(rows: DataFrame, path: str, language: str = "uk") -> None:
    """Writes the labelling project's manifest to ``path/manifest.json``: one document with classes and entries.

    The class list is what the rows hold. Entries pass through the driver one
    partition at a time on their way into the file.
    """
    classes = [{"category": r[0]} for r in rows.select("category").distinct().orderBy("category").collect()]
    header = json.dumps({"language": language, "multilingual": False, "classes": classes}, ensure_ascii=False)

    def parts():
        yield header[:-1] + ', "documents": ['
        for i, row in enumerate(LB.training_manifest(rows, language).select("entry").toLocalIterator()):
            yield ("," if i else "") + "\n" + row["entry"]
        yield "\n]}\n"

    write_text_lines(rows.sparkSession, parts(), f"{path}/manifest.json")


def training_manifest(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                      seed: str = DEFAULT_SEED, language: str = "uk",
                      out: str | None = None) -> DataFrame:
    """Manifest entries of the training set; the manifest documents are written below ``out``."""
    out = out or run_dir(spark, "manifest")
    rows = LB.training_set(chat_messages(spark, tables_dir), label_store(spark, tables_dir),
                           sender_id, seed)
    write_json(rows, f"{out}/rows")
    stored = read_json_lines(spark, f"{out}/rows",
                             "file_name string, category string, message_date string, "
                             "message_text string, dataset string")
    write_manifest(stored, f"{out}/manifest", language)
    return LB.training_manifest(stored, language)
