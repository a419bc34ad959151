"""New crawls: checking landed files, and merging senders into the stored user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import crawl_timestamp, parse_day
from parley.operators.keywords import by_document
from parley.schemas import USER_FIELDS

DAY = r"^\d{4}-\d{2}-\d{2}\z"
CRAWL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?\z"


def with_faults(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``, the faults of each landed file in ascending order; empty for a sound one.

    A file that was cut off has only a path (``truncated``, its only fault). Others are
    damaged if their message day or crawl time is missing, written in another form, padded
    with white space, or no real day or time. Nothing else is a fault.
    """
    day, crawl = F.col("message_date"), F.col("crawling_date")
    sound = lambda ok: F.coalesce(ok, F.lit(False))
    cut_off = F.lit(True)
    for name in raw.columns:
        if name != "path":
            cut_off = cut_off & F.col(name).isNull()
    found = F.array(F.when(~sound(crawl.rlike(CRAWL_TIME) & crawl_timestamp(crawl).isNotNull()), "bad_crawling_date"),
                    F.when(~sound(day.rlike(DAY) & parse_day(day).isNotNull()), "bad_message_date"))
    return raw.withColumn("reasons", F.when(cut_off, F.array(F.lit("truncated"))).otherwise(F.array_compact(found)))


# --- the stored user table --------------------------------------------------------

def latest_records(raw: DataFrame) -> DataFrame:
    """``id, seen, user``: each sender's record in its latest message, and which message that is.

    ``seen`` orders messages by parsed day, crawl time and path, missing values first.
    Kept with the record, it lets a later crawl be merged without the earlier messages.
    Spark sorts a partition's records here, so they are dealt to partitions of bounded size first.
    """
    seen = F.struct(parse_day("message_date").alias("day"), "crawling_date", "path")
    known = by_document(raw.where(F.col("user.id").isNotNull()).select("path", "message_date", "crawling_date", "user"))
    return (known.groupBy(F.col("user.id").alias("id"))
            .agg(F.max(seen).alias("seen"), F.max_by("user", seen).alias("user")))


def merge_users(stored: DataFrame | None, crawl: DataFrame) -> DataFrame:
    """The user table after a crawl: ``id, seen, user`` and what the crawl did to each sender.

    ``change`` is ``new``, ``changed`` or null, and ``changed_fields`` names the
    record's fields that differ from before, in code-point order, nulls being equal. ``stored`` is an earlier
    result. Merging the same crawl again changes nothing.
    """
    new = latest_records(crawl).withColumn("before", F.lit(None).cast(crawl.schema["user"].dataType))
    rows = new if stored is None else stored.select("id", "seen", "user", F.col("user").alias("before")).unionByName(new)
    merged = rows.groupBy("id").agg(F.max("seen").alias("seen"), F.max_by("user", "seen").alias("user"), F.max_by("before", F.col("before").isNotNull()).alias("before"))
    fields = F.array_compact(F.array(*[F.when(~F.col(f"user.`{f}`").eqNullSafe(F.col(f"before.`{f}`")), f) for f in sorted(USER_FIELDS)]))
    known = F.col("before").isNotNull()
    change = F.when(~known, "new").when(F.size("fields") > 0, "changed")
    return (merged.withColumn("fields", F.when(known, fields).otherwise(F.array().cast("array<string>")))
            .select("id", "seen", "user", change.alias("change"), F.col("fields").alias("changed_fields")))
