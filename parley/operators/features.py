"""Feature engineering with MLlib transformers and estimators.

Estimators learn their state (splits, scales, label indices) with distributed
aggregations; the fitted models then transform each partition independently.
Vector outputs are turned into plain ``array<double>`` columns for storage.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    Bucketizer, IndexToString, MaxAbsScaler, MinMaxScaler, OneHotEncoder, QuantileDiscretizer,
    RFormula, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPLITS = [-1.0, 5.0, 10.0, 250.0, 600.0]


def complete_vectors(df: DataFrame, col: str = "features", width: int = 3) -> DataFrame:
    """Rows whose array column is non-null, has ``width`` elements and no null element."""
    arr = F.col(col)
    ok = (arr.isNotNull() & (F.size(arr) == width)
          & (F.size(F.filter(arr, lambda x: x.isNull())) == 0))
    return df.filter(ok).withColumn("_vec", array_to_vector(arr))


def bucketize(df: DataFrame, col: str, splits: list[float] = DEFAULT_SPLITS) -> DataFrame:
    """Adds ``bucket``: index i with ``splits[i] <= x < splits[i+1]``, the last bucket closed.

    Null and out-of-range values get a null bucket.
    """
    x = F.col(col).cast("double")
    inside = x.between(splits[0], splits[-1])
    # Bucketizer rejects out-of-range values, so it only sees in-range ones.
    rows = df.withColumn("_x", F.when(inside, x).otherwise(F.lit(splits[0])))
    model = Bucketizer(splits=splits, inputCol="_x", outputCol="_b")
    return (model.transform(rows)
            .withColumn("bucket", F.when(inside, F.col("_b").cast("int")))
            .drop("_x", "_b"))


def quantile_buckets(df: DataFrame, col: str, buckets: int = 5,
                     relative_error: float = 0.001) -> DataFrame:
    """Adds ``bucket`` from learned, approximately equal-frequency splits; null stays null."""
    rows = df.withColumn("_x", F.col(col).cast("double"))
    model = QuantileDiscretizer(numBuckets=buckets, inputCol="_x", outputCol="_b",
                                relativeError=relative_error, handleInvalid="keep").fit(rows)
    return (model.transform(rows)
            .withColumn("bucket", F.when(F.col("_x").isNotNull(), F.col("_b").cast("int")))
            .drop("_x", "_b"))


def _scaled(df: DataFrame, model_cls, **params) -> DataFrame:
    rows = complete_vectors(df)
    fitted = model_cls(inputCol="_vec", outputCol="_scaled", **params).fit(rows)
    return (fitted.transform(rows)
            .withColumn("scaled", vector_to_array("_scaled"))
            .drop("_vec", "_scaled"))


def standard_scale(df: DataFrame) -> DataFrame:
    """Divides each slot by its sample standard deviation, without centring (0 for a constant slot)."""
    return _scaled(df, StandardScaler, withMean=False, withStd=True)


def min_max_scale(df: DataFrame, lo: float = 5.0, hi: float = 10.0) -> DataFrame:
    """Rescales each slot to ``[lo, hi]``; a constant slot maps to the midpoint."""
    return _scaled(df, MinMaxScaler, min=lo, max=hi)


def max_abs_scale(df: DataFrame) -> DataFrame:
    """Divides each slot by its largest absolute value."""
    return _scaled(df, MaxAbsScaler)


def string_index(df: DataFrame, col: str):
    """A fitted frequency indexer (most frequent first, ties alphabetical) that skips null and unseen labels."""
    return StringIndexer(inputCol=col, outputCol=f"{col}_index", handleInvalid="skip",
                         stringOrderType="frequencyDesc").fit(df)


def label_counts(df: DataFrame, col: str) -> DataFrame:
    """``(label, index, rows)`` for every non-null label of ``col``."""
    indexed = string_index(df, col).transform(df.filter(F.col(col).isNotNull()))
    return (indexed.groupBy(col, F.col(f"{col}_index").alias("index"))
            .agg(F.count(F.lit(1)).alias("rows")))


def index_to_string(df: DataFrame, col: str) -> DataFrame:
    """Indexes ``col`` and maps the indices back with ``IndexToString``; one row per index."""
    model = string_index(df, col)
    indexed = model.transform(df.filter(F.col(col).isNotNull()))
    back = IndexToString(inputCol=f"{col}_index", outputCol="label", labels=model.labels)
    restored = back.transform(indexed)
    return (restored.groupBy(F.col(f"{col}_index").alias("index"), "label")
            .agg(F.count_if(F.col("label") != F.col(col)).alias("mismatches")))


def one_hot(df: DataFrame, col: str) -> DataFrame:
    """``(col, one_hot)`` per distinct label: frequency index, one-hot with the last index dropped."""
    model = string_index(df, col)
    indexed = model.transform(df.filter(F.col(col).isNotNull()).select(col).distinct())
    encoder = OneHotEncoder(inputCols=[f"{col}_index"], outputCols=["_oh"], dropLast=True)
    encoded = encoder.fit(indexed).transform(indexed)
    return encoded.select(col, vector_to_array("_oh").alias("one_hot"))


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Concatenates numeric columns into an ``array<double>``; rows with a null input are skipped."""
    assembler = VectorAssembler(inputCols=cols, outputCol="_vec", handleInvalid="skip")
    return assembler.transform(df).withColumn(out, vector_to_array("_vec")).drop("_vec")


def index_vector(df: DataFrame, max_categories: int = 2) -> DataFrame:
    """Re-indexes slots with at most ``max_categories`` distinct values; others pass through."""
    rows = complete_vectors(df)
    model = VectorIndexer(inputCol="_vec", outputCol="_idx", maxCategories=max_categories,
                          handleInvalid="keep").fit(rows)
    return (model.transform(rows).withColumn("indexed", vector_to_array("_idx"))
            .drop("_vec", "_idx"))


def formula_features(df: DataFrame, formula: str = "lab ~ . + color:value1 + color:value2") -> DataFrame:
    """Label and feature vectors from an R-style formula (``RFormula``)."""
    model = RFormula(formula=formula, featuresCol="_f", labelCol="label",
                     handleInvalid="skip").fit(df)
    return model.transform(df).withColumn("features", vector_to_array("_f")).drop("_f")


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Applies a SQL statement over ``__THIS__`` as a pipeline stage."""
    return SQLTransformer(statement=statement).transform(df)
