"""Alert jobs: phrase alerts per rule, rendered notifier texts and the calendar of announced schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import parse_day
from parley.operators import alerts as AL
from parley.operators.schedules import schedule_entries
from parley.plans.messages import DEFAULT_SENDER, chat_messages
from parley.sources import read_input


def default_as_of(messages: DataFrame) -> dt.date | None:
    """The day after the newest valid message day: "today" for a run over the whole archive."""
    return messages.agg(F.date_add(F.max(parse_day("message_date")), 1)).first()[0]


def phrase_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    messages = chat_messages(spark, tables_dir)
    rules = read_input(spark, tables_dir, "alert_rules")
    return AL.phrase_matches(messages, rules, as_of or default_as_of(messages))


def render_alerts(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                  dialog: str = "Мирослава К.") -> DataFrame:
    return AL.render_alerts(chat_messages(spark, tables_dir), sender_id, dialog)


def schedule_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated entries of all schedules announced in any chat."""
    return schedule_entries(chat_messages(spark, tables_dir))
