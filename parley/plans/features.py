"""Feature-study jobs over the numeric, labelled and invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import features as FE
from parley.operators import segments as SG
from parley.sources import read_input

INVOICE_TOTALS_STATEMENT = (
    "SELECT CustomerID, sum(Quantity) AS quantity_sum, count(*) AS rows_count "
    "FROM __THIS__ GROUP BY CustomerID")


def numeric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "numeric_samples")


def lab_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "lab_samples")


def bucketize(spark: SparkSession, tables_dir: str, splits: list[float] = FE.DEFAULT_SPLITS) -> DataFrame:
    return FE.bucketize(numeric_samples(spark, tables_dir), "int3", splits).select(
        "sample_id", "int3", "bucket")


def quantile_buckets(spark: SparkSession, tables_dir: str, buckets: int = 5) -> DataFrame:
    return FE.quantile_buckets(numeric_samples(spark, tables_dir), "int3", buckets).select(
        "sample_id", "bucket")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.standard_scale(numeric_samples(spark, tables_dir)).select("sample_id", "scaled")


def min_max_scale(spark: SparkSession, tables_dir: str, lo: float = 5.0, hi: float = 10.0) -> DataFrame:
    return FE.min_max_scale(numeric_samples(spark, tables_dir), lo, hi).select("sample_id", "scaled")


def max_abs_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.max_abs_scale(numeric_samples(spark, tables_dir)).select("sample_id", "scaled")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.assemble(numeric_samples(spark, tables_dir), ["int1", "int2", "int3"]).select(
        "sample_id", "features")


def index_vector_slots(spark: SparkSession, tables_dir: str, max_categories: int = 2) -> DataFrame:
    return FE.index_vector(numeric_samples(spark, tables_dir), max_categories).select(
        "sample_id", "indexed")


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.label_counts(lab_samples(spark, tables_dir), "color").select("color", "index", "rows")


def index_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and label per distinct index; fails loudly if any row does not round-trip."""
    mapping = FE.index_to_string(lab_samples(spark, tables_dir), "color")
    return mapping.filter(F.assert_true(F.col("mismatches") == 0).isNull()).select("index", "label")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.one_hot(lab_samples(spark, tables_dir), "color")


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lab_samples(spark, tables_dir).filter(F.col("color").isNotNull())
    return FE.formula_features(rows).select("lab", "color", "value1", "value2", "label", "features")


def invoice_totals_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity total and line count per customer, as a SQL feature stage."""
    return FE.sql_transform(read_input(spark, tables_dir, "invoice_lines"), INVOICE_TOTALS_STATEMENT)


def sql_transform(spark: SparkSession, tables_dir: str,
                  statement: str = INVOICE_TOTALS_STATEMENT) -> DataFrame:
    return FE.sql_transform(read_input(spark, tables_dir, "invoice_lines"), statement)


def customer_segments(spark: SparkSession, tables_dir: str, segments: int = 5) -> DataFrame:
    """Retail customers grouped by how recently, how often and for how much they buy."""
    return SG.customer_segments(read_input(spark, tables_dir, "invoice_lines"), segments)
