"""The label store: labelled rows, backlog queueing, label joins and the train/test split.

Rows of the store are ``(dialog, message_date, message_text, user_id, category)``;
the category ``undefined`` marks a queued, not yet labelled message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import file_name_of, hash_fraction
from parley.schemas import UNLABELLED

BACKLOG_KEY = ["dialog", "message_date", "message_text", "user_id"]
# Label sides joined to messages are broadcast only below this many rows.
# Leading and trailing white space, the same class in Java and RE2 patterns.
EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def is_labelled(category: str = "category") -> F.Column:
    """A real label: neither null nor the exact queue marker."""
    return F.col(category).isNotNull() & (F.col(category) != F.lit(UNLABELLED))


def labelled_messages(store: DataFrame) -> DataFrame:
    """Store rows carrying a real label; repeats stay."""
    return store.filter(is_labelled()).select("message_date", "message_text", "category")


def label_pairs(store: DataFrame) -> DataFrame:
    """Distinct ``(message_text, category)`` of labelled rows."""
    return store.filter(is_labelled()).select("message_text", "category").distinct()


def distinct_categories(store: DataFrame) -> DataFrame:
    """Every category value, null and the queue marker included, with its row count."""
    return store.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def label_conflicts(store: DataFrame) -> DataFrame:
    """Labelled texts carrying two or more distinct categories."""
    return (store.filter(is_labelled())
            .groupBy("message_text")
            .agg(F.array_sort(F.collect_set("category")).alias("categories"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.size("categories") >= 2))


def trim_space(c) -> F.Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def orphan_labels(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Labelled ``(text, category)`` pairs whose text matches no message exactly.

    ``trimmed_match`` tells whether the text matches some message once edge
    white space is removed on both sides, the usual result of hand edits.
    """
    texts = messages.filter(F.col("message_text").isNotNull()).select("message_text")
    labels = label_pairs(store)
    # The labels are few: only archive texts that match one of them are worth de-duplicating.
    same = texts.join(labels.select("message_text"), "message_text", "left_semi").distinct()
    orphans = labels.join(same, "message_text", "left_anti")
    wanted = orphans.select(trim_space(F.col("message_text")).alias("_t"))
    trimmed = texts.select(trim_space(F.col("message_text")).alias("_t")).join(wanted, "_t", "left_semi").distinct()
    return (orphans.withColumn("_t", trim_space(F.col("message_text")))
            .join(trimmed.withColumn("_hit", F.lit(True)), "_t", "left")
            .select("message_text", "category",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match")))


def attach_labels(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Messages whose text exactly equals a labelled text, one row per distinct
    ``(message_date, message_text, file_name, category)``.

    A text with two labels gives two rows. Spark broadcasts the labels if their
    bytes are few; else both sides are shuffled by text, and adaptive execution
    splits a hot text's partition.
    """
    labels = label_pairs(store)
    msgs = (messages.filter(F.col("message_text").isNotNull())
            .select("message_date", "message_text", file_name_of("path").alias("file_name")))
    return (msgs.join(labels, "message_text")
            .select("file_name", "category", "message_date", "message_text")
            .distinct())


def sender_message_keys(messages: DataFrame, sender_id: str) -> DataFrame:
    """Distinct ``(dialog, message_date, message_text, user_id)`` of one sender's messages with text."""
    return (messages.filter((F.col("user.id") == F.lit(sender_id))
                            & F.col("message_text").isNotNull())
            .select("dialog", "message_date", "message_text", F.col("user.id").alias("user_id"))
            .distinct())


def unlabelled_backlog(messages: DataFrame, store: DataFrame, sender_id: str) -> DataFrame:
    """The sender's distinct messages without a labelled counterpart, tagged ``undefined``.

    Only labelled rows are subtracted (EXCEPT DISTINCT: nulls compare equal),
    so messages already queued show up again.
    """
    left = (messages.filter(F.col("user.id") == F.lit(sender_id))
            .select("dialog", "message_date", "message_text", F.col("user.id").alias("user_id")))
    # Left rows all carry this sender's id, so only the sender's labelled rows can match.
    right = store.filter(is_labelled() & (F.col("user_id") == F.lit(sender_id))).select(*BACKLOG_KEY)
    return left.subtract(right).withColumn("category", F.lit(UNLABELLED))


def refresh_backlog(messages: DataFrame, store: DataFrame | None, sender_id: str) -> DataFrame:
    """Rows to queue: the sender's distinct messages not yet in the store under any category.

    Appending the result and running again yields nothing, so reruns are safe.
    """
    candidates = sender_message_keys(messages, sender_id)
    if store is not None:
        # Candidates all carry this sender's id, so only the sender's store rows can match.
        present = store.filter(F.col("user_id") == F.lit(sender_id)).select(*BACKLOG_KEY)
        cond = [candidates[k].eqNullSafe(present[k]) for k in BACKLOG_KEY]
        candidates = candidates.join(present, cond, "left_anti")
    return candidates.withColumn("category", F.lit(UNLABELLED))


def label_coverage(messages: DataFrame, store: DataFrame | None, backlog: DataFrame,
                   sender_id: str) -> DataFrame:
    """One row: all messages, the sender's messages, labelled store rows and queued rows."""
    spark = messages.sparkSession
    counts = messages.agg(F.count(F.lit(1)).alias("all_messages"),
                          F.count_if(F.col("user.id") == F.lit(sender_id)).alias("sender_messages")
                          ).first()
    labelled = store.filter(is_labelled()).count() if store is not None else 0
    return spark.createDataFrame(
        [(counts["all_messages"], counts["sender_messages"] or 0, labelled, backlog.count())],
        "all_messages long, sender_messages long, labelled long, backlog long")


def with_dataset(df: DataFrame, seed: str = "45", train: float = 0.7,
                 text_col: str = "message_text") -> DataFrame:
    """Adds ``dataset``: ``Train`` when the seeded text hash falls below ``train``, else ``Test``.

    The split depends only on the text, so copies of a text never straddle it
    and partitioning or row order cannot change it.
    """
    return df.withColumn("dataset", F.when(hash_fraction(text_col, seed) < F.lit(train),
                                           F.lit("Train")).otherwise(F.lit("Test")))


def split_train_test(store: DataFrame, seed: str = "45", train: float = 0.7) -> DataFrame:
    """Distinct labelled ``(message_text, category)`` tagged ``Train`` or ``Test``."""
    return with_dataset(label_pairs(store), seed, train)


def training_set(messages: DataFrame, store: DataFrame, sender_id: str,
                 seed: str = "45") -> DataFrame:
    """The sender's messages joined to labels by exact text, split by text hash."""
    msgs = messages.filter(F.col("user.id") == F.lit(sender_id))
    rows = attach_labels(msgs, store)
    return with_dataset(rows, seed)


def training_manifest(rows: DataFrame, language: str = "uk") -> DataFrame:
    """Manifest entries ``{"location", "language", "dataset", "class": {"category"}}``."""
    entry = F.to_json(F.struct(
        F.col("file_name").alias("location"), F.lit(language).alias("language"),
        F.col("dataset").alias("dataset"),
        F.struct(F.col("category").alias("category")).alias("class")))
    return rows.select(F.col("file_name").alias("location"), "category",
                       F.lit(language).alias("language"), "dataset", entry.alias("entry"))


def needs_retraining(store: DataFrame, previous: int | None) -> DataFrame:
    """One row: the labelled row count, the count saved with the last model, and the decision."""
    spark = store.sparkSession
    labelled = store.filter(is_labelled()).count()
    return spark.createDataFrame(
        [(labelled, previous, previous is None or previous != labelled)],
        "labelled long, previous long, retrain boolean")
