"""Archive activity summaries: per chat and day, per sender, re-crawls, crawl lag, profile history.

Distinct counts are computed in two aggregation levels (first per distinct
message, then per summary key) so every level combines rows on each
partition before shuffling; a sender or chat with a large share of all rows
never sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import crawl_timestamp, parse_day

MESSAGE_KEY = ["dialog", "message_date", "message_text", "_uid"]


def dialog_daily_activity(df: DataFrame) -> DataFrame:
    """Messages, senders, texts and files per chat and day; re-crawled copies count once."""
    rows = (df.select("dialog", parse_day("message_date").alias("day"),
                      F.col("user.id").alias("uid"), "message_text")
            .filter(F.col("dialog").isNotNull() & F.col("day").isNotNull()
                    & F.col("message_text").isNotNull()))
    messages = rows.groupBy("dialog", "day", "uid", "message_text").agg(
        F.count(F.lit(1)).alias("_files"))
    return messages.groupBy("dialog", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("uid").alias("senders"),
        F.count_distinct("message_text").alias("texts"),
        F.sum("_files").alias("files"))


def sender_activity(df: DataFrame) -> DataFrame:
    """Files, chats, active days, first and last day and share of rows per sender."""
    rows = df.filter(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "dialog", parse_day("message_date").alias("day"))
    total = rows.count()
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("dialog").alias("dialogs"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).withColumn("share", F.col("files") / F.lit(total))


def recrawl_duplicates(df: DataFrame) -> DataFrame:
    """Files holding a message already landed in an earlier-crawled file.

    Groups are found with an aggregate (the original is the least
    ``(crawling_date, path)``, an unknown crawl time counting as latest), then
    joined back on the null-safe message key,
    so a large group is combined map-side instead of sorted in one window.
    """
    rows = (df.filter(F.col("message_text").isNotNull())
            .select("path", "crawling_date", "dialog", "message_date", "message_text",
                    F.col("user.id").alias("_uid")))
    groups = (rows.groupBy(*MESSAGE_KEY)
              .agg(F.min(F.struct(F.col("crawling_date").isNull().alias("_unknown"),
                                  "crawling_date", "path")).alias("_orig"),
                   F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    g = groups.alias("g")
    r = rows.alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in MESSAGE_KEY]
    return (r.join(g, cond)
            .filter(F.col("r.path") != F.col("g._orig.path"))
            .select(F.col("r.path").alias("path"),
                    F.col("g._orig.path").alias("original_path"),
                    F.col("g.copies").alias("copies")))


def crawl_lag_by_month(df: DataFrame, late_days: int = 30) -> DataFrame:
    """Crawl lag in days per message month: files, lower median, maximum and late rows.

    ``percentile_disc(0.5)`` keeps a value-to-count map per group, so the
    median is exact and combinable; lags are whole days and few in number.
    """
    day = parse_day("message_date")
    lag = F.datediff(F.to_date(crawl_timestamp("crawling_date")), day)
    rows = (df.select(day.alias("day"), lag.alias("lag_days"))
            .filter(F.col("day").isNotNull() & F.col("lag_days").isNotNull()))
    return rows.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("int")
        .alias("median_lag"),
        F.max("lag_days").cast("int").alias("max_lag"),
        F.count_if(F.col("lag_days") > late_days).alias("late"))


def user_profile_history(df: DataFrame) -> DataFrame:
    """Each distinct version of a sender's record with the days it was current.

    Versions are grouped by the whole sender struct; the ordering window then
    holds one row per version of one sender.
    """
    rows = (df.select(F.col("user.id").alias("user_id"), "user",
                      parse_day("message_date").alias("day"))
            .filter(F.col("user_id").isNotNull() & F.col("day").isNotNull()))
    versions = rows.groupBy("user_id", "user").agg(F.min("day").alias("valid_from"))
    order = Window.partitionBy("user_id").orderBy(
        F.col("valid_from").asc(),
        F.col("user.first_name").asc_nulls_first(),
        F.col("user.premium").asc_nulls_first(),
        F.col("user.status").asc_nulls_first(),
        F.to_json("user").asc())
    return (versions
            .withColumn("version", F.row_number().over(order).cast("int"))
            .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(order), 1))
            .select("user_id", "version",
                    F.col("user.first_name").alias("first_name"),
                    F.col("user.premium").alias("premium"),
                    F.col("user.status").alias("status"),
                    "valid_from", "valid_to"))
