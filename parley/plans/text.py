"""Text jobs: tokens, lemmas, TF-IDF keywords, key phrases, search and term summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions import parse_day, word_tokens
from parley.operators import keywords as K
from parley.operators import text as X
from parley.operators import topics as TP
from parley.operators.partitioning import spread
from parley.plans.messages import DEFAULT_SENDER, chat_messages
from parley.session import materialize, run_dir
from parley.sources import read_input, read_json_lines, write_json, write_table


def lemma_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "lemma_forms")


def message_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, text)`` for every message with text."""
    return X.documents(chat_messages(spark, tables_dir))


def row_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, text)`` spread over the cores, for row-wise text work without a shuffle."""
    return spread(message_documents(spark, tables_dir))


def sender_documents(spark: SparkSession, tables_dir: str, sender_id: str) -> DataFrame:
    """``(path, text)`` for one sender's messages with text."""
    msgs = chat_messages(spark, tables_dir).filter(F.col("user.id") == F.lit(sender_id))
    return X.documents(msgs)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.tokenize_words(row_documents(spark, tables_dir)).select("path", "tokens")


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = K.by_document(message_documents(spark, tables_dir))
    return X.lemmatize(docs, lemma_forms(spark, tables_dir))


def clean_tokens(spark: SparkSession, tables_dir: str, min_length: int = 4) -> DataFrame:
    docs = K.by_document(message_documents(spark, tables_dir))
    return X.clean_tokens(docs, lemma_forms(spark, tables_dir), min_length)


def tf_idf_scores(spark: SparkSession, tables_dir: str, min_doc_freq: int = 0) -> DataFrame:
    scores = K.tf_idf_scores(message_documents(spark, tables_dir),
                             lemma_forms(spark, tables_dir), min_doc_freq)
    return scores.select("path", "term", "tf", "df", "score")


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 5,
                 min_score: float = 3.0) -> DataFrame:
    scores = K.tf_idf_scores(message_documents(spark, tables_dir), lemma_forms(spark, tables_dir))
    return K.top_keywords(scores, k, min_score)


def term_counts(spark: SparkSession, tables_dir: str, min_tf: int = 1, min_df: int = 1,
                max_df: int | None = None) -> DataFrame:
    return K.term_counts(message_documents(spark, tables_dir), lemma_forms(spark, tables_dir),
                         min_tf, min_df, max_df)


KEYWORD_SCHEMA = ("path string, message_date string, tokens array<string>, "
                  "keywords array<string>")


def extract_keywords(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                     k: int = 5, min_score: float = 3.0, min_length: int = 4,
                     out: str | None = None) -> DataFrame:
    """One sender's messages with cleaned lemma tokens and top TF-IDF keywords.

    The corpus is the sender's messages with text. Keyword rows and tokenized
    rows are written as JSON lines; the keyword rows are returned as stored.
    """
    out = out or run_dir(spark, "keywords")
    msgs = chat_messages(spark, tables_dir).filter(
        (F.col("user.id") == F.lit(sender_id)) & F.col("message_text").isNotNull())
    docs = K.by_document(X.documents(msgs))
    n_docs = docs.count()
    dictionary = lemma_forms(spark, tables_dir)
    terms = materialize(X.clean_terms_long(docs, dictionary, min_length))
    scores = K.tf_idf(K.with_term_statistics(K.term_frequencies(terms)), n_docs)
    keywords = K.keyword_arrays(docs, K.top_keywords(scores, k, min_score))
    tokens = X.regroup(terms, docs, F.col("term"), "tokens")
    result = (msgs.select("path", "message_date")
              .join(tokens, "path").join(keywords, "path")
              .select("path", "message_date", "tokens", "keywords"))
    write_json(result, f"{out}/keywords")
    stored = read_json_lines(spark, f"{out}/keywords", KEYWORD_SCHEMA)
    write_json(stored.select("path", "message_date", "tokens"), f"{out}/tokens")
    return stored


def key_phrases(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER,
                k: int = 3) -> DataFrame:
    return K.key_phrases(sender_documents(spark, tables_dir, sender_id), k)


def keyword_report(spark: SparkSession, tables_dir: str, sender_id: str = DEFAULT_SENDER, out: str | None = None) -> DataFrame:
    """One sender's messages with cleaned tokens, keywords and key phrases, stored as JSON lines and read back."""
    out = out or run_dir(spark, "keyword_report")
    keywords = extract_keywords(spark, tables_dir, sender_id)
    report = keywords.join(key_phrases(spark, tables_dir, sender_id), "path").select(
        "path", F.lit(sender_id).alias("user_id"), "message_date", "tokens", F.col("keywords").alias("keywords_tf_idf"), F.col("phrases").alias("key_phrases"))
    write_json(report, out)
    return read_json_lines(spark, out, report.schema)


def search_by_text(spark: SparkSession, tables_dir: str, query_text: str = "Графік на понеділок: 9:00 - робота", k: int = 3,
                   columns: tuple[str, ...] = ("message_text",)) -> DataFrame:
    """The messages most like a text, with the chosen columns of the message table."""
    found = K.similar_documents(message_documents(spark, tables_dir), lemma_forms(spark, tables_dir), query_text, k)
    wanted = chat_messages(spark, tables_dir).select("path", *[c for c in columns if c != "path"])
    return wanted.join(F.broadcast(found), "path").select("rank", "path", "similarity", *[c for c in columns if c != "path"])


def discover_topics(spark: SparkSession, tables_dir: str, topics: int = 5, terms: int = 10, out: str | None = None) -> DataFrame:
    """The typical terms of the archive's main topics; every message's topic is written to ``out``."""
    tokens = materialize(clean_tokens(spark, tables_dir))
    model = TP.train_topics(tokens, topics)
    write_table(TP.with_topic(tokens, model).select("path", "topic"), out or run_dir(spark, "message_topics"))
    return TP.topic_terms(model, terms)


def keyword_search(spark: SparkSession, tables_dir: str,
                   terms: Iterable[str] = ("графік", "зустріч", "школа"), k: int = 10) -> DataFrame:
    return K.keyword_search(message_documents(spark, tables_dir), lemma_forms(spark, tables_dir),
                            terms, k)


def keyword_trends_by_month(spark: SparkSession, tables_dir: str, k: int = 5,
                            min_score: float = 3.0) -> DataFrame:
    """How often each keyword is among its message's top keywords, per message month."""
    msgs = chat_messages(spark, tables_dir)
    scores = K.tf_idf_scores(X.documents(msgs), lemma_forms(spark, tables_dir))
    ranked = K.top_keywords(scores, k, min_score)
    days = msgs.select("path", parse_day("message_date").alias("day"))
    return (ranked.join(days, "path")
            .filter(F.col("day").isNotNull())
            .groupBy(F.trunc("day", "month").alias("month"), "term")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score")))


def top_terms_by_dialog(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each chat's ``k`` most frequent cleaned terms.

    Counts are combined per (chat, term) before any shuffle, so a chat holding
    a large share of all messages only adds partial sums, never raw rows, to
    one task; the ranking window then sees one row per (chat, term).
    """
    msgs = chat_messages(spark, tables_dir).filter(
        F.col("dialog").isNotNull() & F.col("message_text").isNotNull())
    docs = K.by_document(msgs.select("path", "dialog", F.col("message_text").alias("text")))
    terms = X.clean_terms_long(docs, lemma_forms(spark, tables_dir), keep=("dialog",))
    # Per document first (no shuffle: documents are partitioned by path), then per chat.
    per_doc = terms.groupBy("path", "dialog", "term").agg(F.count(F.lit(1)).alias("tf"))
    totals = per_doc.groupBy("dialog", "term").agg(
        F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    order = Window.partitionBy("dialog").orderBy(
        F.col("occurrences").desc(), F.col("documents").desc(), F.col("term").asc())
    return (totals.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= F.lit(k))
            .select("dialog", "rank", "term", "occurrences", "documents"))


def sender_keyword_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each sender's ``k`` most characteristic terms: summed TF-IDF over the sender's messages.

    Scores come from the whole archive (every message with text is a
    document). Term scores are summed per (sender, term) before ranking, so a
    sender with a large share of all messages contributes one row per term to
    its ranking window, never one row per message.
    """
    msgs = chat_messages(spark, tables_dir)
    scores = K.tf_idf_scores(X.documents(msgs), lemma_forms(spark, tables_dir))
    senders = msgs.filter(F.col("user.id").isNotNull()).select(
        "path", F.col("user.id").alias("user_id"))
    totals = (scores.join(senders, "path")
              .groupBy("user_id", "term")
              .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("messages")))
    order = Window.partitionBy("user_id").orderBy(
        F.round("score", 9).desc(), F.col("messages").desc(), F.col("term").asc())
    return (totals.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= F.lit(k))
            .select("user_id", "rank", "term", "score", "messages"))


def remove_stop_words(spark: SparkSession, tables_dir: str, extra: Iterable[str] = ()) -> DataFrame:
    return X.remove_stop_words(row_documents(spark, tables_dir), extra)


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_ngrams(row_documents(spark, tables_dir))


def analyze_text(spark: SparkSession, tables_dir: str, analyzer: str = "standard") -> DataFrame:
    return X.analyze_text(row_documents(spark, tables_dir), analyzer)


def hashed_term_counts(spark: SparkSession, tables_dir: str, num_features: int = 10000) -> DataFrame:
    return X.hashed_term_counts(row_documents(spark, tables_dir), num_features)


# --- invoice descriptions, as the feature studies tokenize them ---------------------

def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "invoice_lines")


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = invoice_lines(spark, tables_dir).filter(F.col("Description").isNotNull())
    return X.tokenize_whitespace(lines, "Description").select(
        "InvoiceNo", "StockCode", "Description", "tokens")


def tokenize_regex(spark: SparkSession, tables_dir: str, pattern: str = " ",
                   lowercase: bool = True) -> DataFrame:
    lines = invoice_lines(spark, tables_dir).filter(F.col("Description").isNotNull())
    return X.tokenize_regex(lines, "Description", pattern, True, lowercase).select(
        "InvoiceNo", "StockCode", "Description", "tokens")


def messages_with_token(spark: SparkSession, tables_dir: str, token: str = "red") -> DataFrame:
    """Invoice lines whose lower-cased white-space tokens hold ``token`` exactly."""
    lines = invoice_lines(spark, tables_dir).filter(F.col("Description").isNotNull())
    tokens = X.tokenize_whitespace(lines, "Description")
    return (tokens.filter(F.array_contains("tokens", token))
            .select("InvoiceNo", "StockCode", "Description"))


def description_tf_idf(spark: SparkSession, tables_dir: str, language: str = "english") -> DataFrame:
    """``description, term, tf, df, score``: what tells each product description from the others.

    Every distinct description is one document; its terms are its lower-cased words
    without the language's stop words.
    """
    lines = invoice_lines(spark, tables_dir).where(F.col("Description").isNotNull()).select("Description").distinct()
    words = X.stop_word_filter(word_tokens(F.lower("Description")), X.stop_words(language))
    tf = materialize(K.term_frequencies(lines.select(F.col("Description").alias("path"), F.explode(words).alias("term"))))
    return K.tf_idf(K.with_term_statistics(tf), lines.count()).select(F.col("path").alias("description"), "term", "tf", "df", "score")
