"""Phrase alerts: recent messages from a watched sender in a watched chat containing all phrases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import parse_day


def rendered(day: Column, text: Column) -> Column:
    """The notifier's text: two line feeds, the day (empty when unknown), a line feed, the text."""
    return F.concat(F.lit("\n\n"), F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("")),
                    F.lit("\n"), text)


def phrase_matches(messages: DataFrame, rules: DataFrame, as_of: dt.date) -> DataFrame:
    """``(rule_id, path, message_date, message_text, rendered)`` for every matching pair.

    A message matches a rule when sender and exact chat title agree, its
    parsed day is after ``as_of - days`` (no upper bound), and every phrase,
    taken as given, occurs in the lower-cased text. Spark broadcasts the rules
    if their bytes are few, and then messages are never shuffled.
    """
    msgs = messages.filter(F.col("message_text").isNotNull()).select(
        "path", F.col("user.id").alias("_sender"), F.col("dialog").alias("_dialog"),
        parse_day("message_date").alias("message_date"), "message_text")
    joined = msgs.join(rules.select("rule_id", "sender_id", "dialog", "phrases", "days"),
                       (msgs["_sender"] == rules["sender_id"]) & (msgs["_dialog"] == rules["dialog"]))
    lowered = F.lower(F.col("message_text"))
    keep = ((F.col("message_date") > F.date_sub(F.lit(as_of), F.col("days")))
            & F.forall("phrases", lambda p: lowered.contains(p)))
    return joined.filter(keep).select(
        "rule_id", "path", "message_date", "message_text",
        rendered(F.col("message_date"), F.col("message_text")).alias("rendered"))


def render_alerts(messages: DataFrame, sender_id: str, dialog: str) -> DataFrame:
    """``(path, rendered)`` for every message with text of one sender in one chat."""
    return (messages.filter((F.col("user.id") == F.lit(sender_id)) & (F.col("dialog") == F.lit(dialog))
                            & F.col("message_text").isNotNull())
            .select("path", rendered(parse_day("message_date"), F.col("message_text")).alias("rendered")))
