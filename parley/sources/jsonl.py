"""JSON-lines readers and writers, including the category-partitioned label store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parley.schemas import LABEL_READ_SCHEMA

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_json_lines(spark: SparkSession, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """JSON lines with a fixed or inferred schema; ``key=value`` folders become columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_label_store(spark: SparkSession, path: str,
                     schema: T.StructType = LABEL_READ_SCHEMA) -> DataFrame:
    """The label store under a fixed schema, ``category`` recovered from folder names.

    Partition-type inference is off, so category values stay strings, and the
    null-partition folder reads back as a null category.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("category", T.StringType())])
    return (spark.read.schema(full)
            .option("basePath", path)
            .json(path))


def write_json(df: DataFrame, path: str) -> None:
    """Overwrites a folder with JSON lines."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def append_partitioned(df: DataFrame, path: str, by: str = "category") -> None:
    """Appends JSON lines, one folder per value of ``by``; a new store is created."""
    df.write.mode("append").partitionBy(by).option("encoding", "UTF-8").json(path)
