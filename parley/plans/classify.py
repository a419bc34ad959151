"""Classifier jobs: toxicity scoring and reports, category classification, evaluation, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import parse_day
from parley.operators import classify as C
from parley.operators.labels import is_labelled
from parley.operators.partitioning import spread
from parley.plans.labels import DEFAULT_SEED, label_store
from parley.plans.messages import DEFAULT_SENDER, chat_messages
from parley.schemas import UNLABELLED
from parley.session import run_dir
from parley.sources import read_json_lines, read_table, write_json, write_table

STORE_CATEGORIES = ["food", "schedule", "toxic", "children"]


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with text, spread over the cluster's cores for row-wise scoring."""
    return spread(chat_messages(spark, tables_dir).filter(F.col("message_text").isNotNull()))


def toxicity_model(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED):
    """The binary toxicity model trained on the Train part of the labelled pairs."""
    train, _ = C.held_out(C.training_pairs(label_store(spark, tables_dir)), seed)
    return C.train_toxicity(train)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = C.score_toxicity(_texts(spark, tables_dir), toxicity_model(spark, tables_dir))
    return scored.select("path", "toxicity")


def filter_toxic(spark: SparkSession, tables_dir: str, threshold: float = 0.98) -> DataFrame:
    scored = C.score_toxicity(_texts(spark, tables_dir), toxicity_model(spark, tables_dir))
    return C.filter_toxic(scored, threshold).select("path", "message_date", "message_text", "toxicity")


def toxicity_by_dialog(spark: SparkSession, tables_dir: str, threshold: float = 0.98) -> DataFrame:
    scored = C.score_toxicity(_texts(spark, tables_dir), toxicity_model(spark, tables_dir))
    return C.toxicity_by_dialog(scored, threshold)


def sender_toxicity_trend(spark: SparkSession, tables_dir: str, threshold: float = 0.98) -> DataFrame:
    """Per sender and message month: scored messages, toxic ones and the toxicity percentage.

    Follows each sender's toxicity over time instead of one overall rate.
    Messages without a sender or a valid day are left out.
    """
    scored = C.score_toxicity(_texts(spark, tables_dir), toxicity_model(spark, tables_dir))
    rows = (scored.select(F.col("user.id").alias("user_id"),
                          F.trunc(parse_day("message_date"), "month").alias("month"), "toxicity")
            .filter(F.col("user_id").isNotNull() & F.col("month").isNotNull()))
    return C.toxicity_by(rows, ["user_id", "month"], threshold)


SCORED_SCHEMA = "path string, dialog string, message_date string, message_text string, toxicity double"


def toxicity_job(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                 threshold: float = 0.98, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores one sender's messages once, writes the toxic rows, and returns them with the rate.

    The model learns from the Train part of the distinct labelled pairs of the
    store's four categories, so the Test part can measure it. Scores are stored once and both outputs are read from them.
    """
    out = out or run_dir(spark, "toxicity")
    pairs = (label_store(spark, tables_dir).filter(F.col("category").isin(STORE_CATEGORIES))
             .select("message_text", "category").distinct())
    model = C.train_toxicity(C.held_out(pairs, DEFAULT_SEED)[0])
    msgs = _texts(spark, tables_dir).filter(F.col("user.id") == F.lit(sender_id))
    scored = C.score_toxicity(msgs.select("path", "dialog", "message_date", "message_text"), model)
    write_table(scored, f"{out}/scores")
    stored = read_table(spark, f"{out}/scores")
    toxic = C.filter_toxic(stored, threshold).select("path", "message_date", "message_text", "toxicity")
    write_json(toxic, f"{out}/toxic")
    return (read_json_lines(spark, f"{out}/toxic",
                            "path string, message_date string, message_text string, toxicity double"),
            C.toxicity_rate(stored, threshold))


def toxicity_report(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                    threshold: float = 0.98) -> DataFrame:
    return toxicity_job(spark, tables_dir, sender_id, threshold)[0]


def toxicity_rate(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                  threshold: float = 0.98) -> DataFrame:
    return toxicity_job(spark, tables_dir, sender_id, threshold)[1]


def _train_test(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED):
    return C.held_out(C.training_pairs(label_store(spark, tables_dir)), seed)


def evaluate_classifier(spark: SparkSession, tables_dir: str, seed: str = DEFAULT_SEED) -> DataFrame:
    train, test = _train_test(spark, tables_dir, seed)
    model = C.train_classifier(train)
    return C.evaluate(C.classify(test, model))


def suspect_labels(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Labels that a classifier trained on other texts contradicts, for people to check again."""
    return C.suspect_labels(C.training_pairs(label_store(spark, tables_dir)), folds)


def labelling_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queued texts that no label exists for, most useful to label first."""
    store = label_store(spark, tables_dir)
    pairs = C.training_pairs(store)
    queued = store.where(F.col("category") == UNLABELLED).join(pairs, "message_text", "left_anti")
    return C.labelling_priorities(queued, C.train_classifier(pairs))


def train_message_classifier(spark: SparkSession, tables_dir: str,
                             seed: str = DEFAULT_SEED) -> DataFrame:
    """Fits the classifier on the Train part; one row with its classes and held-out accuracy."""
    train, test = _train_test(spark, tables_dir, seed)
    model = C.train_classifier(train)
    scored = C.classify(test, model)
    classes = list(model.stages[-1].getLabels())
    return scored.agg(
        F.lit(sorted(classes)).alias("classes"),
        F.lit(train.count()).alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("test_accuracy"))


def publish_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Trains on every labelled pair, saves the model with the labelled count, reloads it by name."""
    path = path or run_dir(spark, "classifier")
    store = label_store(spark, tables_dir)
    pairs = C.training_pairs(store)
    model = C.train_classifier(pairs)
    labelled = store.filter(is_labelled()).count()
    classes = sorted(model.stages[-1].getLabels())
    C.publish_model(model, path, labelled, classes)
    C.load_model(path)
    return spark.createDataFrame([(classes, labelled)], "classes array<string>, labelled long")


def classify_messages(spark: SparkSession, tables_dir: str, path: str | None = None,
                      seed: str = DEFAULT_SEED) -> DataFrame:
    """Trains on the Train part, saves, reloads and classifies every message with text."""
    path = path or run_dir(spark, "classifier")
    train, _ = _train_test(spark, tables_dir, seed)
    model = C.train_classifier(train)
    labelled = label_store(spark, tables_dir).filter(is_labelled()).count()
    C.publish_model(model, path, labelled, list(model.stages[-1].getLabels()))
    loaded = C.load_model(path)
    return (C.classify(_texts(spark, tables_dir).select("path", "message_text"), loaded)
            .select("path", F.col("predicted").alias("category")))


def train_and_classify_job(spark: SparkSession, tables_dir: str, path: str,
                           seed: str = DEFAULT_SEED) -> tuple[DataFrame, DataFrame, bool]:
    """Retrains only when the labelled count changed, then classifies every message.

    Returns the predictions, the held-out metrics of the model in use, and
    whether it was retrained.
    """
    store = label_store(spark, tables_dir)
    labelled = store.filter(is_labelled()).count()
    note = C.saved_note(spark, path)
    retrain = note is None or note.get("labelled") != labelled
    train, test = _train_test(spark, tables_dir, seed)
    if retrain:
        model = C.train_classifier(train)
        C.publish_model(model, path, labelled, list(model.stages[-1].getLabels()))
    model = C.load_model(path)
    predictions = (C.classify(_texts(spark, tables_dir).select("path", "message_text"), model)
                   .select("path", F.col("predicted").alias("category")))
    metrics = C.evaluate(C.classify(test, model))
    return predictions, metrics, retrain


def train_and_classify(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or run_dir(spark, "classifier")
    return train_and_classify_job(spark, tables_dir, path)[0]


def category_distribution(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    predictions = train_and_classify(spark, tables_dir, path)
    return C.category_distribution(predictions, "category")


def label_drift_by_month(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per message month, each predicted category's message count and share of the month.

    Shows how the mix of categories moves over time, a signal for
    retraining beyond the labelled-count rule. Months come from valid days.
    """
    predictions = train_and_classify(spark, tables_dir, path)
    months = chat_messages(spark, tables_dir).select(
        "path", F.trunc(parse_day("message_date"), "month").alias("month"))
    counts = (predictions.join(months, "path").filter(F.col("month").isNotNull())
              .groupBy("month", "category").agg(F.count(F.lit(1)).alias("messages")))
    totals = counts.groupBy("month").agg(F.sum("messages").alias("_month_total"))
    # One row per month: small enough to join back without shuffling the counts twice.
    return (counts.join(F.broadcast(totals), "month")
            .select("month", "category", "messages",
                    (F.col("messages") / F.col("_month_total")).alias("share")))


def embed_messages(spark: SparkSession, tables_dir: str, size: int = 64) -> DataFrame:
    """A fixed-length vector per message, from hashed words weighted by their rarity in the archive."""
    texts = _texts(spark, tables_dir).select("path", "message_text")
    return C.embed(texts, C.fit_encoder(texts), size).select("path", "embedding")


def nearest_messages(spark: SparkSession, tables_dir: str, query: str | None = None, k: int = 3,
                     columns: tuple[str, ...] = ("path", "message_text")) -> DataFrame:
    """The ``k`` messages most like a query text, with the chosen columns and their ``cosine``.

    Without a query text the archive's newest message (then least path) is looked up.
    """
    texts = _texts(spark, tables_dir)
    encoder = C.fit_encoder(texts.select("message_text"))
    if query is None:
        newest = texts.orderBy(parse_day("message_date").desc_nulls_last(), "path").select("message_text").first()
        query = newest[0] if newest else ""
    asked = C.embed(spark.createDataFrame([(query,)], "message_text string"), encoder).first()["embedding"]
    return C.nearest_texts(C.embed(texts, encoder), asked, k).select(*columns, "cosine")
