"""Calendar entries out of schedule messages, read by column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import parse_day
from parley.operators.labels import trim_space

#: Days as they follow "Графік на", Monday first.
WEEKDAYS = ["понеділок", "вівторок", "середу", "четвер", "п'ятницю", "суботу", "неділю"]
APOSTROPHE = "['’ʼ]"
HEADER = rf"(?iu)(?<![\p{{L}}\p{{M}}\p{{N}}])графік\s+на\s+({'|'.join(WEEKDAYS).replace("'", APOSTROPHE)}):"
#: A time of day that a hyphen follows.
TIME = r"(?<!\d)((?:[01]?\d|2[0-3]):[0-5]\d)\s*-"
# Noncharacters, which no text contains, mark where a section or an entry starts and where its heading ends.
START, END = "\ufdd0", "\ufdd1"


def _headed_parts(text: F.Column, heading: str) -> F.Column:
    """The text from each match of ``heading`` to the next, as ``head`` (the first group) and ``body``."""
    marked = F.split(F.regexp_replace(text, heading, f"{START}$1{END}"), START)
    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))),
                       lambda part: F.struct(F.substring_index(part, END, 1).alias("head"), F.substring_index(part, END, -1).alias("body")))


def schedule_entries(messages: DataFrame) -> DataFrame:
    """``dialog, sender_id, day, starts_at, activity`` for each entry below a "Графік на <weekday>:" heading.

    An entry starts at a time followed by a hyphen and ends at the next one, the next heading or the
    text's end. Its day is the first such weekday on or after the message's day; messages
    without a valid day have none. Equal entries of one chat and sender, as in copies of a message, give one row.
    """
    day = parse_day("message_date")
    sections = (messages.where(F.col("message_text").rlike(HEADER) & day.isNotNull())
                .select("dialog", F.col("user.id").alias("sender_id"), day.alias("said"), F.explode(_headed_parts(F.col("message_text"), HEADER)).alias("s")))
    name = F.regexp_replace(F.lower("s.head"), APOSTROPHE, "'")
    weekday = F.array_position(F.array(*map(F.lit, WEEKDAYS)), name).cast("int") - 1
    ahead = F.pmod(weekday - F.weekday("said"), F.lit(7))
    return (sections.select("dialog", "sender_id", F.date_add("said", ahead).alias("day"), F.explode(_headed_parts(F.col("s.body"), TIME)).alias("e"))
            .select("dialog", "sender_id", "day", F.lpad("e.head", 5, "0").alias("starts_at"), trim_space(F.col("e.body")).alias("activity")).distinct())
