"""Customer segments by recency, frequency and value of purchases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.ordering import rank_rows
from parley.session import materialize

MEASURES = ["recency", "frequency", "monetary"]


def purchase_measures(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, invoices other than cancellations, and money spent.

    Days count up to the latest date of the whole table. Lines without a customer
    count only for that date.
    """
    day, amount = F.to_date("InvoiceDate"), F.col("Quantity") * F.col("UnitPrice").cast("decimal(18,6)")
    newest = lines.agg(F.max(day).alias("newest"))
    bought = F.when(~F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo"))
    customers = lines.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.max(day).alias("latest"), F.count_distinct(bought).alias("frequency"), F.sum(amount).cast("double").alias("monetary"))
    return customers.join(F.broadcast(newest)).select("CustomerID", F.datediff("newest", "latest").alias("recency"), "frequency", "monetary")


def with_share_below(df: DataFrame, col: str, key: str) -> DataFrame:
    """Adds ``<col>_share``: the share of rows with a smaller value plus half of those with an equal one."""
    places = rank_rows(df.select(col, key), [F.col(col), F.col(key)], "place").groupBy(col).agg(F.avg("place").alias("place"))
    return df.join(places, col).withColumn(f"{col}_share", (F.col("place") - 0.5) / F.lit(max(df.count(), 1))).drop("place")


def customer_segments(lines: DataFrame, segments: int = 5, seeds: int = 4) -> DataFrame:
    """Customers in ``segments`` groups that rank alike in all three measures.

    k-means runs over ranks, not amounts, so a few very large customers don't take
    groups of their own. The closest grouping of ``seeds`` runs is kept. Customers
    with equal measures share a segment.
    """
    customers = materialize(purchase_measures(lines))
    ranked = customers
    for measure in MEASURES:
        ranked = with_share_below(ranked, measure, "CustomerID")
    points = materialize(ranked.withColumn("_point", array_to_vector(F.array(*(f"{m}_share" for m in MEASURES)))))
    if points.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    models = [KMeans(k=segments, seed=seed, featuresCol="_point", predictionCol="segment", maxIter=50).fit(points) for seed in range(seeds)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("CustomerID", *MEASURES, "segment")
