"""Database export jobs: message and user rows as UTF-16 JSON-array shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import exports as EX
from parley.plans.messages import chat_messages
from parley.session import run_dir
from parley.sources import export_json_arrays, read_table, write_table


def _export(spark: SparkSession, shards: DataFrame, out: str, prefix: str) -> DataFrame:
    """Stores the shards once, writes one UTF-16 file per shard from the executors, returns them."""
    write_table(shards, f"{out}/{prefix}-table")
    stored = read_table(spark, f"{out}/{prefix}-table")
    export_json_arrays(stored, f"{out}/{prefix}", encoding="utf-16", prefix=prefix)
    return stored


def export_message_array(spark: SparkSession, tables_dir: str,
                         rows_per_shard: int = EX.DEFAULT_ROWS_PER_SHARD,
                         out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "export")
    shards = EX.export_message_array(chat_messages(spark, tables_dir), rows_per_shard)
    return _export(spark, shards, out, "messages")


def export_user_array(spark: SparkSession, tables_dir: str,
                      rows_per_shard: int = EX.DEFAULT_ROWS_PER_SHARD,
                      out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "export")
    shards = EX.export_user_array(chat_messages(spark, tables_dir), rows_per_shard)
    return _export(spark, shards, out, "users")
