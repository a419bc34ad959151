"""Jobs that take in a new crawl: set damaged files aside, merge senders into the stored user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import crawls as CR
from parley.plans.messages import chat_messages
from parley.session import run_dir
from parley.sources import read_table, write_table


def route_message_files(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Writes sound files to ``out/damaged=false`` and damaged ones, with their ``reasons``, to ``out/damaged=true``.

    Each table is written by a pass of its own: a single pass into two folders would first sort all files in memory.
    Returns them as stored, all columns kept.
    """
    checked = CR.with_faults(raw)
    write_table(checked.where(F.size("reasons") == 0), f"{out}/damaged=false")
    write_table(checked.where(F.size("reasons") > 0), f"{out}/damaged=true")
    spark = raw.sparkSession
    return read_table(spark, f"{out}/damaged=false").drop("reasons"), read_table(spark, f"{out}/damaged=true")


def quarantine_damaged_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The path and faults of every landed file that later jobs should not read."""
    _, damaged = route_message_files(chat_messages(spark, tables_dir), out or run_dir(spark, "checked_files"))
    return damaged.select("path", "reasons")


def merge_crawl(spark: SparkSession, crawl: DataFrame, table: str | None, out: str) -> DataFrame:
    """Merges a crawl into the user table stored at ``table`` and writes the result to ``out``.

    Without ``table`` the crawl is the first one. Only the stored users and the new
    files are read. Returns the merged table with each sender's ``change``.
    """
    write_table(CR.merge_users(read_table(spark, table) if table else None, crawl), out)
    return read_table(spark, out)


def merge_new_crawl(spark: SparkSession, tables_dir: str, cutoff: str = "2023-04-01 00:00:00.000000", out: str | None = None) -> DataFrame:
    """Senders that are new or changed since ``cutoff``.

    Files crawled before it make up the stored user table; all others, those without a
    crawl time included, are merged into it.
    """
    out = out or run_dir(spark, "user_merge")
    raw, earlier = chat_messages(spark, tables_dir), F.coalesce(F.col("crawling_date") < cutoff, F.lit(False))
    merge_crawl(spark, raw.where(earlier), None, f"{out}/before")
    merged = merge_crawl(spark, raw.where(~earlier), f"{out}/before", f"{out}/after")
    return merged.where(F.col("change").isNotNull()).select("id", "change", "changed_fields")
