"""Similarity-search jobs over stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import similarity as S
from parley.sources import read_input


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.usable_vectors(read_input(spark, tables_dir, "embeddings"))


def similarity_search(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every usable embedding, its ``k`` most similar other embeddings (exact)."""
    return S.exact_neighbors(embeddings(spark, tables_dir), k)


def approx_similarity_search(spark: SparkSession, tables_dir: str, k: int = 3,
                             probes: int | None = None) -> DataFrame:
    """For every usable embedding, approximate ``k`` nearest neighbours from a clustered search."""
    return S.approximate_neighbors(embeddings(spark, tables_dir), k, probes)
