"""Rows folded into bounded JSON-array shards for a database bulk import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import parse_day
from parley.operators.messages import user_export_columns
from parley.operators.ordering import rank_rows

DEFAULT_ROWS_PER_SHARD = 100_000


def json_array_shards(elements: DataFrame, order: list[Column],
                      rows_per_shard: int = DEFAULT_ROWS_PER_SHARD) -> DataFrame:
    """``(shard, n_rows, json)``: ``elements.json`` strings folded into ordered JSON arrays.

    Rows are ranked over ``order`` without a single-partition window; the row
    at 0-based position i goes to shard ``i // rows_per_shard``, so no shard
    holds more than ``rows_per_shard`` elements and no shard passes through
    the driver.
    """
    ranked = rank_rows(elements, order, "_pos").withColumn("_pos", F.col("_pos") - 1)
    return (ranked.groupBy(F.floor(F.col("_pos") / rows_per_shard).cast("int").alias("shard"))
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "json"))).alias("_items"))
            .select("shard", F.size("_items").cast("long").alias("n_rows"),
                    F.concat(F.lit("["), F.array_join(F.transform("_items", lambda s: s["json"]), ","),
                             F.lit("]")).alias("json")))


def message_array_elements(messages: DataFrame) -> DataFrame:
    """One JSON object per message with a known sender, with its sort keys."""
    rows = (messages.filter(F.col("user").isNotNull())
            .select("path", parse_day("message_date").alias("message_date"), "message_text",
                    F.col("user.first_name").alias("first_name")))
    return rows.select("path", "message_date", F.to_json(F.struct(
        "path", F.date_format("message_date", "yyyy-MM-dd").alias("message_date"),
        "message_text", "first_name")).alias("json"))


def export_message_array(messages: DataFrame, rows_per_shard: int = DEFAULT_ROWS_PER_SHARD) -> DataFrame:
    """Messages newest first (then by path) as JSON-array shards."""
    elements = message_array_elements(messages)
    return json_array_shards(elements, [F.desc_nulls_last("message_date"), F.asc("path")],
                             rows_per_shard)


def export_user_array(messages: DataFrame, rows_per_shard: int = DEFAULT_ROWS_PER_SHARD) -> DataFrame:
    """Distinct exported sender rows (by id, then element text) as JSON-array shards."""
    rows = messages.filter(F.col("user").isNotNull()).select(user_export_columns()).distinct()
    elements = rows.select("id", F.to_json(F.struct(*rows.columns)).alias("json"))
    return json_array_shards(elements, [F.asc("id"), F.asc("json")], rows_per_shard)
