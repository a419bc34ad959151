"""Topics of a collection of texts: which terms go together, and what each text is mostly about."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def train_topics(tokens: DataFrame, topics: int = 5, min_docs: int = 5, max_share: float = 0.05,
                 vocabulary: int = 1 << 16, iterations: int = 30, seed: int = 7) -> PipelineModel:
    """A topic model of ``tokens`` arrays.

    Terms of fewer than ``min_docs`` texts say little about topics, and those of more than ``max_share`` of all
    texts belong to no topic in particular; of the others the ``vocabulary`` most frequent ones are used.
    Each iteration learns from a part of the texts, so the model's size, not the collection's, bounds the memory.
    """
    most = max(min_docs, math.ceil(max_share * tokens.count()))
    terms = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocabulary, minDF=min_docs, maxDF=most).fit(tokens)
    counted = terms.transform(tokens.select("tokens")).where(F.size(F.unwrap_udt("features")["indices"]) > 0)
    lda = LDA(k=topics, maxIter=iterations, seed=seed, optimizer="online", subsamplingRate=0.2)
    return PipelineModel(stages=[terms, lda.fit(counted.select("features"))])


def topic_terms(model: PipelineModel, terms: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: the terms most probable within each topic."""
    vocabulary = model.stages[0].vocabulary
    found = [(r["topic"], vocabulary[i], w) for r in model.stages[1].describeTopics(terms).collect() for i, w in zip(r["termIndices"], r["termWeights"])]
    rows = SparkSession.active().createDataFrame(found, "topic int, term string, weight double")
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    return rows.select("topic", F.row_number().over(order).alias("rank"), "term", "weight")


def with_topic(tokens: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``topic``, the most probable one; null for a text without any of the model's terms."""
    shares = vector_to_array("topicDistribution")
    topic = F.array_position(shares, F.array_max(shares)).cast("int") - 1
    return (model.transform(tokens).withColumn("topic", F.when(F.array_max(shares) > 0, topic)).drop("features", "topicDistribution"))
