"""Message-table jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)`` plus the job's parameters and
returns the result DataFrame. Jobs that store tables write below ``out`` or,
when it is not given, below a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import dialog_slug, parse_day
from parley.operators import messages as M
from parley.session import run_dir
from parley.sources import (
    read_input, read_messages, read_table, write_message_archive, write_table,
)
from parley.sources.archive import read_message_archive
from parley.schemas import USER_FIELDS

DEFAULT_SENDER = "7300451122"
MESSAGE_COLUMNS = ["path", "file_name", "message_date", "message_text", "dialog",
                   "post_author", "crawling_date", "is_channel", "is_group", "sender_id"]


def chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "chat_messages")


def store_message_tables(raw: DataFrame, out: str, fmt: str = "parquet") -> tuple[str, str]:
    """Writes the message table and the user dimension below ``out``; returns both paths.

    The message table keeps the full sender struct; both writes replace any
    earlier data and schema.
    """
    messages_path, users_path = f"{out}/messages", f"{out}/users"
    write_table(M.message_table(raw), messages_path, fmt)
    write_table(M.user_dimension(raw), users_path, fmt)
    return messages_path, users_path


def build_tables(spark: SparkSession, archive_root: str, out: str) -> tuple[str, str]:
    """The archive-to-tables job: scan every landed file, then store both tables."""
    return store_message_tables(read_messages(spark, archive_root), out)


def build_message_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The stored message table, one row per landed file, read back from storage."""
    out = out or run_dir(spark, "message_table")
    path = f"{out}/messages"
    write_table(M.message_table(chat_messages(spark, tables_dir)), path)
    return read_table(spark, path).select(MESSAGE_COLUMNS)


def build_user_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The stored user dimension: one row per sender id from its latest message."""
    out = out or run_dir(spark, "user_table")
    path = f"{out}/users"
    write_table(M.user_dimension(chat_messages(spark, tables_dir)), path)
    return read_table(spark, path).select(USER_FIELDS)


def read_message_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stores the message table, reads it back and ranks messages newest first."""
    out = out or run_dir(spark, "message_table")
    path = f"{out}/messages"
    write_table(M.message_table(chat_messages(spark, tables_dir)), path)
    return M.rank_newest_first(read_table(spark, path))


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.normalize_messages(chat_messages(spark, tables_dir))


def search_messages(spark: SparkSession, tables_dir: str, term: str = "") -> DataFrame:
    return M.search_messages(chat_messages(spark, tables_dir), term)


def filter_dialog(spark: SparkSession, tables_dir: str, title: str = "Мирослава К.") -> DataFrame:
    return M.filter_dialog(chat_messages(spark, tables_dir), title)


def messages_by_sender(spark: SparkSession, tables_dir: str,
                       sender_id: str = DEFAULT_SENDER) -> DataFrame:
    return M.messages_by_sender(chat_messages(spark, tables_dir), sender_id)


def message_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_source_files(chat_messages(spark, tables_dir))


def parse_message_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_message_dates(chat_messages(spark, tables_dir))


def message_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_export_rows(chat_messages(spark, tables_dir))


def messages_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.messages_with_text(chat_messages(spark, tables_dir))


def limit_messages(spark: SparkSession, tables_dir: str, n: int = 10_000_000) -> DataFrame:
    return M.limit_messages(chat_messages(spark, tables_dir), n)


def dialog_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dialog_slugs(chat_messages(spark, tables_dir))


def user_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.user_export_rows(chat_messages(spark, tables_dir))


INGEST_COLUMNS = ["path", "dialog_slug", "dialog", "message_date", "message_text", "sender_id"]


def select_for_archive(raw: DataFrame, term: str = "", title: str | None = None) -> DataFrame:
    """Messages matching a search term and, optionally, one chat title, shaped for the archive."""
    text = F.col("message_text")
    keep = text.isNotNull() & (F.length(text) > 0) & F.lower(text).contains(F.lower(F.lit(term)))
    if title is not None:
        keep = keep & (F.lower("dialog") == F.lower(F.lit(title)))
    return raw.filter(keep).select(
        "path", dialog_slug("dialog").alias("dialog_slug"), "dialog",
        parse_day("message_date").alias("message_date"), "message_text",
        F.col("user.id").alias("sender_id"))


def ingest_messages(spark: SparkSession, tables_dir: str, term: str = "",
                    title: str | None = None, out: str | None = None) -> DataFrame:
    """Selects messages, writes them as a JSON-lines archive by dialog slug and reads it back."""
    out = out or run_dir(spark, "message_archive")
    selected = select_for_archive(chat_messages(spark, tables_dir), term, title)
    write_message_archive(selected, out)
    # The slug is typed explicitly so folder values never turn into numbers.
    return read_message_archive(spark, out, selected.schema).select(INGEST_COLUMNS)
