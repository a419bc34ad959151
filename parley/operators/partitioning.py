"""Parallelism for row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions ``df`` when it has fewer partitions than the cluster has cores.

    Row-wise stages with real CPU cost (tokenizers, model scoring) otherwise
    run on as many tasks as the input has splits, which for a few large files
    can be far fewer than the cores. Inputs that already have enough splits
    are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
