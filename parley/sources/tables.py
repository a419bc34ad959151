"""Columnar tables: the input folder of Parquet tables and stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from a folder of input tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads Parquet, vector columns included."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Replaces a table's data and schema.

    Parquet overwrites are not atomic, so never overwrite a path that the same
    plan reads. With ``fmt='delta'`` (when Delta is on the class path) the
    schema is replaced through ``overwriteSchema``.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Loads a stored table."""
    return spark.read.format(fmt).load(path)
