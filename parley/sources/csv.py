"""CSV with a header row, from one file or a glob."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, multiline: bool):
    return (spark.read
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multiline)
            .option("escape", '"'))


def read_csv(spark: SparkSession, path: str, infer: bool = False,
             text_columns: Iterable[str] = (), empty_types: dict[str, str] | None = None,
             multiline: bool = False) -> DataFrame:
    """Reads header CSV files; ``infer`` types the columns from their values.

    White space inside fields is kept, quoted commas stay in their field and
    empty unquoted fields read as null. Columns named in ``text_columns``
    (codes and identifiers) stay strings even when every value looks numeric,
    so leading zeros and code formats survive. A column without any value has the
    type that ``empty_types`` names for it, else string. Inference costs an extra pass;
    recurring loads should pass a fixed schema instead. ``multiline`` allows line
    breaks inside quoted fields, but then a file can't be split between tasks.
    """
    reader = _reader(spark, multiline)
    if not infer:
        return reader.csv(path)
    types = {f.name: f.dataType for f in reader.option("inferSchema", True).csv(path).schema.fields}
    texts = reader.option("inferSchema", False).csv(path)
    types |= dict.fromkeys(set(text_columns) & set(types), T.StringType())
    doubtful = [c for c in empty_types or {} if isinstance(types.get(c), T.StringType)]
    if doubtful:
        values = texts.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in doubtful]).first()
        types |= {c: T.DataType.fromDDL(empty_types[c]) for c in doubtful if not values[c]}
    return reader.schema(T.StructType([T.StructField(c, t) for c, t in types.items()])).csv(path)
