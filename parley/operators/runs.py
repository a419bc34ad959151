"""Collapsing runs of equal adjacent values in ordered data (gaps and islands).

A window partitioned only by the group key (``host``) would put all of a hot
host's lines into one task. Here each group's order is cut into buckets of
``bucket_width`` consecutive order values, so every window partition is
bounded. Run boundaries across buckets and run numbers are then fixed with a
summary table that has one row per (group, bucket), which is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def collapse_runs(df: DataFrame, group: str, order: str, value: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``(group, pos, value, first_<order>, last_<order>, rows)``, one row per run.

    Rows are ordered by ``order`` (unique within a group); a run is a maximal
    stretch of adjacent rows with equal ``value`` (null equals null). ``pos`` is
    the 1-based run number within the group.
    """
    local = Window.partitionBy(group, "_bucket").orderBy(order)
    rows = (df.select(group, order, value)
            .withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
            .withColumn("_prev", F.lag(value).over(local))
            .withColumn("_i", F.row_number().over(local)))

    # One row per (group, bucket): its last value, the previous bucket's last
    # value, and whether it is the group's first bucket.
    buckets = Window.partitionBy(group).orderBy("_bucket")
    ends = (rows.groupBy(group, "_bucket").agg(F.max_by(value, order).alias("_last"))
            .withColumn("_prev_last", F.lag("_last").over(buckets))
            .withColumn("_first_bucket", F.row_number().over(buckets) == 1)
            .drop("_last"))

    first_row = F.col("_i") == 1
    before = F.when(first_row, F.col("_prev_last")).otherwise(F.col("_prev"))
    opens = (first_row & F.col("_first_bucket")) | ~before.eqNullSafe(F.col(value))
    flagged = rows.join(ends, [group, "_bucket"]).withColumn("_opens", opens.cast("int"))

    # Run number = runs opened in earlier buckets + runs opened so far in this bucket.
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (flagged.groupBy(group, "_bucket").agg(F.sum("_opens").alias("_opened"))
               .select(group, "_bucket",
                       F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("_offset")))
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (flagged.join(offsets, [group, "_bucket"])
                .withColumn("pos", (F.col("_offset") + F.sum("_opens").over(so_far)).cast("int")))
    return (numbered.groupBy(group, "pos")
            .agg(F.min_by(value, order).alias(value),
                 F.min(order).alias(f"first_{order}"),
                 F.max(order).alias(f"last_{order}"),
                 F.count(F.lit(1)).alias("rows")))
