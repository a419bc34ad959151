"""Message projections, filters, typing and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import (
    crawl_timestamp, dialog_slug, file_name_of, flag, none_to_null, parse_day,
)
from parley.operators.keywords import by_document
from parley.operators.ordering import rank_rows
from parley.schemas import USER_FIELDS


def message_table(raw: DataFrame) -> DataFrame:
    """Types raw archive rows: one row per landed file, truncated files included.

    Dates parse to ``date`` (null when invalid), ``true``/``false`` flags to
    booleans (any case), and the whole sender struct is kept next to its id.
    """
    return raw.select(
        "path",
        file_name_of("path").alias("file_name"),
        parse_day("message_date").alias("message_date"),
        "message_text", "dialog", "post_author", "crawling_date",
        flag("is_channel", ["true"], ["false"], ignore_case=True).alias("is_channel"),
        flag("is_group", ["true"], ["false"], ignore_case=True).alias("is_group"),
        F.col("user.id").alias("sender_id"),
        "user",
    )


def messages_by_sender(df: DataFrame, sender_id: str) -> DataFrame:
    """One sender's messages as chat, sender, stored date and text; ids compare as strings."""
    return (df.filter(F.col("user.id") == F.lit(sender_id))
            .select("path", "dialog", F.col("user.id").alias("user_id"),
                    "message_date", "message_text"))


def search_messages(df: DataFrame, term: str = "") -> DataFrame:
    """Non-empty texts containing ``term`` as a literal substring, ignoring case."""
    text = F.col("message_text")
    return (df.filter(text.isNotNull() & (F.length(text) > 0)
                      & F.lower(text).contains(F.lower(F.lit(term))))
            .select("path", "dialog", "message_text"))


def filter_dialog(df: DataFrame, title: str) -> DataFrame:
    """Messages of the chat whose whole title equals ``title`` ignoring case (no trimming)."""
    return (df.filter(F.lower("dialog") == F.lower(F.lit(title)))
            .select("path", "dialog", "message_text"))


def messages_with_text(df: DataFrame) -> DataFrame:
    """Drops null texts; empty and blank texts stay."""
    return df.filter(F.col("message_text").isNotNull()).select("path", "message_text")


def parse_message_dates(df: DataFrame) -> DataFrame:
    """The stored day, its parsed date (null when malformed) and a validity flag."""
    parsed = parse_day("message_date")
    return df.select("path", F.col("message_date").alias("raw"),
                     parsed.alias("message_date"), parsed.isNotNull().alias("valid"))


def message_export_rows(df: DataFrame) -> DataFrame:
    """Messages with a known sender as path, date, text and first name (as stored)."""
    return (df.filter(F.col("user").isNotNull())
            .select("path", parse_day("message_date").alias("message_date"),
                    "message_text", F.col("user.first_name").alias("first_name")))


def normalize_messages(df: DataFrame) -> DataFrame:
    """Typed records: real dates and timestamps, booleans, and nulls for ``'None'`` sender leaves."""
    u = F.col("user")
    return df.select(
        "path",
        parse_day("message_date").alias("message_date"),
        crawl_timestamp("crawling_date").alias("crawled_at"),
        u.getField("id").alias("sender_id"),
        u.getField("_").alias("sender_kind"),
        none_to_null(u.getField("first_name")).alias("first_name"),
        none_to_null(u.getField("last_name")).alias("last_name"),
        none_to_null(u.getField("username")).alias("username"),
        flag(u.getField("bot")).alias("is_bot"),
        flag(u.getField("premium")).alias("is_premium"),
        flag(u.getField("deleted")).alias("is_deleted"),
        flag(u.getField("is_self")).alias("is_self"),
    )


def message_source_files(df: DataFrame) -> DataFrame:
    """Splits ``dialogs/<slug>/<ns>.json`` into folder, file name and crawl instant."""
    name = file_name_of("path")
    stem = F.regexp_extract(name, r"^(\d+)\.json$", 1)
    return df.select(
        "path",
        F.substring_index(F.substring_index("path", "/", -2), "/", 1).alias("folder"),
        name.alias("file_name"),
        F.when(stem != "", stem.try_cast("long")).alias("crawl_ns"),
    )


def dialog_slugs(df: DataFrame) -> DataFrame:
    """Each distinct title with its folder slug, whether listings hide it, and slug collisions."""
    titles = (df.filter(F.col("dialog").isNotNull())
              .groupBy("dialog").agg(F.count(F.lit(1)).alias("messages"))
              .withColumn("slug", dialog_slug("dialog")))
    per_slug = titles.groupBy("slug").agg(F.count(F.lit(1)).alias("_titles"))
    return (titles.join(per_slug, "slug")
            .select("dialog", "slug",
                    (F.col("slug").startswith("_") | F.col("slug").startswith(".")).alias("hidden"),
                    (F.col("_titles") > 1).alias("collides"),
                    "messages"))


def user_dimension(df: DataFrame) -> DataFrame:
    """One row per sender id, holding the sender record of that id's latest message.

    Latest means greatest parsed day (invalid days lowest), then crawl time,
    then path. ``max_by`` aggregates partially on each partition, so a sender
    with a third of all messages does not overload one task. Spark sorts a partition's
    records for that, so they are dealt to partitions of bounded size first. Rows without a
    sender id form one extra all-null row.
    """
    df = by_document(df.select("path", "message_date", "crawling_date", "user"))
    latest = F.struct(parse_day("message_date"), F.col("crawling_date"), F.col("path"))
    picked = (df.groupBy(F.col("user.id").alias("_id"))
              .agg(F.max_by("user", latest).alias("_user")))
    return picked.select([
        F.when(F.col("_id").isNotNull(), F.col("_user").getField(f)).alias(f)
        for f in USER_FIELDS])


def user_export_columns():
    u = F.col("user")
    return [
        u.getField("id").alias("id"),
        flag(u.getField("is_self"), ["True", "true"], ["False", "false"]).alias("is_self"),
        u.getField("access_hash").alias("access_hash"),
        u.getField("first_name").alias("first_name"),
        u.getField("last_name").alias("last_name"),
        flag(u.getField("stories_unavailable"), ["True", "true"], ["False", "false"])
        .alias("stories_unavailable"),
        u.getField("phone").alias("phone"),
    ]


def user_export_rows(df: DataFrame) -> DataFrame:
    """Distinct exported sender fields with typed flags; a changed record gives several rows."""
    return df.filter(F.col("user").isNotNull()).select(user_export_columns()).distinct()


def newest_first_order():
    """Message order for listings: parsed day descending (nulls last), then path."""
    return [F.desc_nulls_last("message_date"), F.asc("path")]


def rank_newest_first(df: DataFrame) -> DataFrame:
    """Every message with its 1-based rank, newest first."""
    typed = df.select("path", parse_day("message_date").alias("message_date")) \
        if dict(df.dtypes).get("message_date") == "string" else df.select("path", "message_date")
    return rank_rows(typed, newest_first_order())


def limit_messages(df: DataFrame, n: int = 10_000_000) -> DataFrame:
    """The newest ``n`` messages with their rank; identical for any partitioning."""
    return rank_newest_first(df).filter(F.col("rank") <= F.lit(n))


def with_dialog_slug(df: DataFrame) -> DataFrame:
    """Adds the archive folder slug of each message's chat."""
    return df.withColumn("dialog_slug", dialog_slug("dialog"))
