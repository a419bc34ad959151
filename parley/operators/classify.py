"""Text classifiers on MLlib: toxicity scoring, category classification and evaluation.

Features are built inside the JVM: word tokens (letters, marks and numbers,
lower-cased), word bigrams, hashed term counts and IDF weights. Models are
``PipelineModel`` objects, so scoring is a ``transform`` that runs on every
partition without Python, and identical texts always receive identical
outputs.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import WORD_PATTERN, hash_fraction
from parley.operators.labels import is_labelled, with_dataset
from parley.operators.ordering import rank_rows
from parley.session import materialize

TOXIC = "toxic"
NUM_FEATURES = 1 << 18
TRAIN_ROWS_PER_PARTITION = 10_000
#: Models that are trained side by side have fewer term buckets, as the optimizer keeps some 20 copies of each model's weights.
FOLD_FEATURES = 1 << 15


def text_feature_stages(text_col: str = "message_text", num_features: int = NUM_FEATURES,
                        min_doc_freq: int = 1) -> list:
    """Tokens, bigrams, hashed counts of both, and IDF weighting into ``features``."""
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=WORD_PATTERN,
                       gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=min_doc_freq),
    ]


def _drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop("_words", "_bigrams", "_terms", "_tf", "features", "rawPrediction",
                   "probability", "prediction", "label")


def training_pairs(store: DataFrame) -> DataFrame:
    """Distinct labelled ``(message_text, category)`` pairs."""
    return store.filter(is_labelled()).select("message_text", "category").distinct()


def training_partitions(df: DataFrame, rows_per_partition: int = TRAIN_ROWS_PER_PARTITION) -> DataFrame:
    """Spreads training rows over ``ceil(rows / rows_per_partition)`` partitions.

    Each optimizer iteration is one distributed pass; a small label set split
    over many partitions pays task overhead on every pass, a large one needs
    the parallelism.
    """
    rows = df.count()
    return df.repartition(max(1, math.ceil(rows / rows_per_partition)))


def train_toxicity(pairs: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Binary model: ``toxic`` against every other category."""
    pairs = training_partitions(pairs)
    data = pairs.withColumn("label", (F.col("category") == F.lit(TOXIC)).cast("double"))
    # IDF weights already scale the features, so the optimizer works on them as they are.
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=20, standardization=False)
    return Pipeline(stages=text_feature_stages() + [lr]).fit(data)


def _positive_class(weights: np.ndarray, intercept: float):
    """A logistic model's probability of class 1, from the terms of each row and their values."""
    def probability(terms: pa.Array, values: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lengths)), lengths)
        margins = np.bincount(row, weights[terms.flatten().to_numpy()] * values.flatten().to_numpy(), len(lengths)) + intercept
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-margins)))

    # Otherwise a filter on the result would make Spark work it out twice.
    return F.arrow_udf(probability, "double").asNondeterministic()


def score_toxicity(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``toxicity``, the model's probability of the toxic class, in [0, 1].

    MLlib keeps the weights as a sparse vector and walks through all of them for every
    row. Here each term's weight is looked up, so a row costs as much as it has terms.
    """
    *features, classifier = model.stages
    v = F.unwrap_udt("features")
    scored = PipelineModel(features).transform(messages)
    toxicity = _positive_class(classifier.coefficients.toArray(), classifier.intercept)
    return _drop_work_columns(scored.withColumn("toxicity", toxicity(v["indices"], v["values"])))


def filter_toxic(scored: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Rows scored strictly above ``threshold`` (a score equal to it is not toxic)."""
    return scored.filter(F.col("toxicity") > F.lit(threshold))


def toxicity_rate(scored: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row: scored rows, toxic rows and ``toxic / total * 100`` (null for no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("toxicity") > F.lit(threshold)).alias("toxic"),
    ).withColumn("rate", F.try_divide(F.col("toxic") * F.lit(100.0), F.col("total")))


def toxicity_by(scored: DataFrame, keys: list, threshold: float = 0.98) -> DataFrame:
    """Scored rows, toxic rows and toxicity percentage per group of ``keys``.

    Counts combine on each partition before the shuffle, so a group holding a
    large share of the rows does not concentrate raw rows in one task.
    """
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("toxicity") > F.lit(threshold)).alias("toxic"))
            .withColumn("rate", F.try_divide(F.col("toxic") * F.lit(100.0), F.col("scored"))))


def toxicity_by_dialog(scored: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Scored rows, toxic rows and toxicity percentage per chat (null chats form one row)."""
    return toxicity_by(scored, ["dialog"], threshold)


def train_classifier(pairs: DataFrame, reg: float = 0.001, max_iter: int = 20,
                     num_features: int = NUM_FEATURES) -> PipelineModel:
    """Single-label multi-class model over the categories present in ``pairs``.

    Categories are indexed by frequency for training only; the saved pipeline
    holds the feature stages, the model and the index-to-name mapping, so
    scoring needs no label column and drops no row.
    """
    pairs = training_partitions(pairs)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip").fit(pairs)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
                            standardization=False)
    fitted = Pipeline(stages=text_feature_stages(num_features=num_features) + [lr]).fit(indexer.transform(pairs))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=fitted.stages + [back])


def classify(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``predicted``: the best category of each row's text."""
    return _drop_work_columns(model.transform(messages))


def rank_classes(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``predicted``, its probability ``confidence``, and ``margin``, how far the second best class lies behind.

    With a single class the margin is its whole probability.
    """
    best = F.reverse(F.array_sort(vector_to_array("probability")))
    return _drop_work_columns(model.transform(texts).withColumn("_best", best)
                              .withColumns({"confidence": F.col("_best")[0], "margin": F.col("_best")[0] - F.coalesce(F.get("_best", F.lit(1)), F.lit(0.0))})).drop("_best")


def predict_unseen(pairs: DataFrame, folds: int = 5, seed: str = "folds") -> DataFrame:
    """``message_text, predicted, confidence`` for each labelled text, by a model that never saw the text.

    Texts are dealt to ``folds`` by their hash, so all labels of a text share a fold, and each
    fold is judged by a model of the others. Folds without texts are skipped. Where all texts
    share one fold nothing can judge them, and the result is empty.
    """
    dealt = materialize(pairs.withColumn("_fold", F.floor(hash_fraction("message_text", seed) * folds)))
    used = [r[0] for r in dealt.select("_fold").distinct().collect()]

    def judge(fold: int) -> DataFrame:
        model = train_classifier(dealt.where(F.col("_fold") != fold), num_features=FOLD_FEATURES)
        return rank_classes(dealt.where(F.col("_fold") == fold).select("message_text").distinct(), model)

    # Training is many short jobs, so the folds are trained side by side.
    with ThreadPool(folds) as pool:
        judged = pool.map(inheritable_thread_target(dealt.sparkSession)(judge), used if len(used) > 1 else [])
    none = dealt.limit(0).select("message_text", F.lit("").alias("predicted"), F.lit(0.0).alias("confidence"))
    return reduce(DataFrame.union, [j.select(none.columns) for j in judged], none)


def suspect_labels(pairs: DataFrame, folds: int = 5) -> DataFrame:
    """Each labelled pair with what a model of other texts says, and whether it disagrees (``suspect``)."""
    return (pairs.join(predict_unseen(pairs, folds), "message_text")
            .select("message_text", "category", "predicted", "confidence", (F.col("predicted") != F.col("category")).alias("suspect")))


def labelling_priorities(queued: DataFrame, model: PipelineModel) -> DataFrame:
    """``rank, message_text, category, margin``: the texts that the model is least sure of come first."""
    ranked = rank_rows(rank_classes(queued.select("message_text").distinct(), model).select("message_text", F.col("predicted").alias("category"), "margin"),
                       [F.round("margin", 9).asc(), F.col("message_text").asc()])
    return ranked.select(F.col("rank").cast("long").alias("rank"), "message_text", "category", "margin")


def evaluate(predictions: DataFrame, truth: str = "category",
             predicted: str = "predicted") -> DataFrame:
    """Per-category confusion counts with precision, recall and F1 (null on a zero denominator)."""
    t, p = F.col(truth), F.col(predicted)
    hit = t == p
    events = predictions.select(F.explode(F.array(
        F.struct(t.alias("category"), hit.cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                 (~hit).cast("long").alias("fn")),
        F.struct(p.alias("category"), F.lit(0).cast("long").alias("tp"), (~hit).cast("long").alias("fp"),
                 F.lit(0).cast("long").alias("fn")),
    )).alias("e")).select("e.*")
    counts = events.groupBy("category").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                           F.sum("fn").alias("fn"))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))))


def category_distribution(predictions: DataFrame, col: str = "predicted") -> DataFrame:
    """Rows and share of rows per predicted category."""
    total = predictions.count()
    return (predictions.groupBy(F.col(col).alias("category"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("share", F.col("messages") / F.lit(total)))


# --- publishing -----------------------------------------------------------------

def publish_model(model: PipelineModel, path: str, labelled: int, classes: list[str]) -> None:
    """Saves the model under ``path`` with the labelled count it was trained on.

    Saving again replaces the model and its note.
    """
    model.write().overwrite().save(f"{path}/model")
    session = SparkSession.getActiveSession()
    note = json.dumps({"labelled": labelled, "classes": sorted(classes)})
    session.createDataFrame([(note,)], "note string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/note")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def saved_note(spark, path: str) -> dict | None:
    """The labelled count and classes saved with a model, or None when no model exists."""
    try:
        rows = spark.read.text(f"{path}/note").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return json.loads(rows[0][0]) if rows else None


def held_out(pairs: DataFrame, seed: str = "45") -> tuple[DataFrame, DataFrame]:
    """The Train and Test parts of labelled pairs under the text-hash split."""
    split = with_dataset(pairs, seed)
    return (split.filter(F.col("dataset") == "Train").drop("dataset"),
            split.filter(F.col("dataset") == "Test").drop("dataset"))


# --- sentence vectors -----------------------------------------------------------

def fit_encoder(texts: DataFrame, text_col: str = "message_text") -> PipelineModel:
    """Word weights for :func:`embed`: hashed words and how rare each is among ``texts``.

    No vocabulary is held anywhere; the model has a fixed size.
    """
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=WORD_PATTERN,
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_vec"),
    ]
    return Pipeline(stages=stages).fit(texts)


#: Term rows that :func:`_project` expands at a time, each to one number per dimension.
TERMS_AT_ONCE = 50_000


def _project(size: int):
    """Sums each row's weights in every dimension, added or subtracted as the bits of their hashes say."""
    def project(weights: pa.Array, hashes: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(weights).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        w = weights.flatten().to_numpy()
        bits = hashes.flatten().to_numpy().astype("<i8").reshape(len(w), (size + 63) // 64)
        out = np.zeros((len(lengths), size), np.float32)
        rows = np.flatnonzero(lengths)
        at = 0
        while at < len(rows):
            first = ends[rows[at]] - lengths[rows[at]]
            to = max(at + 1, int(np.searchsorted(ends[rows], first + TERMS_AT_ONCE, "right")))
            part, last = rows[at:to], ends[rows[to - 1]]
            up = np.unpackbits(bits[first:last].view(np.uint8), axis=1, count=size, bitorder="little").astype(bool)
            signed = np.where(up, w[first:last, None], -w[first:last, None])
            out[part] = np.add.reduceat(signed, ends[part] - lengths[part] - first, axis=0) + 0.0
            at = to
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, size, dtype=np.int32), out.ravel())

    # Otherwise a filter on the result would make Spark work it out twice.
    return F.arrow_udf(project, "array<float>").asNondeterministic()


def embed(messages: DataFrame, encoder: PipelineModel, size: int = 64) -> DataFrame:
    """Adds ``embedding``, a float array of length ``size`` per row.

    It is a random projection of the word weights: each hashed word adds or
    subtracts its weight in every dimension, as the bits of its hash say. Equal texts
    get equal vectors on any cluster, and a text without words gets zeros.
    """
    v = F.unwrap_udt("_vec")
    signs = lambda i: F.array(*[F.xxhash64(i, F.lit(part)) for part in range((size + 63) // 64)])
    hashes = F.flatten(F.transform(v["indices"], signs))
    return encoder.transform(messages).withColumn("embedding", _project(size)(v["values"], hashes)).drop("_words", "_tf", "_vec")


def _cosine(query: list[float]):
    """Each vector's cosine with ``query``; null where one of them is zero or their lengths differ."""
    q = np.array(query, np.float64)

    def cosine(vectors: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), len(q)), False).to_numpy(zero_copy_only=False)
        m = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, len(q))
        size = np.sqrt((m * m).sum(axis=1)) * np.sqrt((q * q).sum())
        out = np.full(len(fits), np.nan)
        out[fits] = np.divide((m * q).sum(axis=1), size, out=np.full(len(m), np.nan), where=size > 0)
        return pa.array(out, from_pandas=True)

    return F.arrow_udf(cosine, "double").asNondeterministic()


def nearest_texts(embedded: DataFrame, query: list[float], k: int = 3, key: str = "path") -> DataFrame:
    """The ``k`` rows whose ``embedding`` has the highest ``cosine`` with ``query`` (ties: smaller key).

    Rows with a zero vector match nothing, and neither does a zero query.
    """
    return (embedded.withColumn("cosine", _cosine(query)("embedding"))
            .filter(F.col("cosine").isNotNull()).orderBy(F.round("cosine", 9).desc(), F.col(key).asc()).limit(k))
