"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based, consecutive rank over a total order.

    A window without ``partitionBy`` would pull every row into one task.
    Instead the rows are range-partitioned and sorted (one shuffle), each row
    gets its index inside its sorted partition, and a table with one row per
    partition supplies the offset of each partition. The numbered rows are stored
    once: sorting again for the offsets could deal them to other partitions. The
    table of offsets is bounded by the partition count, so it is broadcast. ``order`` must be a
    total order (end it with a unique column) for ranks to be reproducible.
    """
    stored = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    tagged = (stored.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
              .withColumn("_local", F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_rid", "_part", "_local", "_offset"))
