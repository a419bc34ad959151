"""TF-IDF keywords, key phrases and keyword search in long form.

Term vectors are kept as ``(path, term, tf)`` rows rather than sparse vectors
indexed by a driver-side vocabulary: nothing vocabulary-sized passes through
the driver, and ranking only visits terms a document actually holds.

Documents are repartitioned by ``path`` once; per-document term counts,
keyword ranking and the regrouping into arrays then reuse that partitioning.
The only other exchange is the per-term document-frequency aggregate, which
is combined on each partition before it is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import STOP_WORDS_UK
from parley.operators.joins import bounded_broadcast
from parley.operators.text import clean_terms_long, explode_tokens, lemma_table, lemmatize_long, tokenize_words
from parley.session import materialize

# Term statistics tables broadcast back to the term rows only below this size.
MAX_BROADCAST_TERMS = 2_000_000
DOCUMENTS_PER_PARTITION = 50_000


def by_document(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partitions documents by ``path`` so per-document stages need no further shuffle.

    Without ``partitions``, none holds many more than ``DOCUMENTS_PER_PARTITION``, so a task's
    memory does not grow with the archive. Their number is fixed then, as Spark would otherwise
    merge small partitions by their packed bytes, which say little about the terms in them.
    """
    if partitions is None:
        needed = math.ceil(docs.count() / DOCUMENTS_PER_PARTITION)
        partitions = max(needed, docs.sparkSession.sparkContext.defaultParallelism) if needed > 1 else None
    return docs.repartition(partitions, "path") if partitions else docs.repartition("path")


def term_frequencies(terms_long: DataFrame) -> DataFrame:
    """``(path, term, tf)``: occurrences of each term in each document."""
    return terms_long.groupBy("path", "term").agg(F.count(F.lit(1)).alias("tf"))


def term_statistics(tf: DataFrame) -> DataFrame:
    """``(term, df, occurrences)``: documents holding a term and its corpus-wide count."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occurrences"))


def with_term_statistics(tf: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Joins each ``(path, term, tf)`` row to its term's ``df`` and ``occurrences``."""
    stats = bounded_broadcast(term_statistics(tf), max_broadcast_terms)
    return tf.join(stats, "term")


def tf_idf(tf_stats: DataFrame, n_docs: int, min_doc_freq: int = 0) -> DataFrame:
    """Adds ``score = tf * ln((N + 1) / (df + 1))``; the idf is 0 when ``df < min_doc_freq``."""
    idf = F.when(F.col("df") < F.lit(min_doc_freq), F.lit(0.0)).otherwise(
        F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    return tf_stats.withColumn("score", F.col("tf") * idf)


def tf_idf_scores(docs: DataFrame, dictionary: DataFrame, min_doc_freq: int = 0,
                  min_length: int = 4) -> DataFrame:
    """``(path, term, tf, df, occurrences, score)`` for every cleaned term of every document.

    ``N`` counts every document, also those left without terms.
    """
    docs = by_document(docs)
    n_docs = docs.count()
    # Read twice (term statistics and the join back), so it is computed once.
    tf = materialize(term_frequencies(clean_terms_long(docs, dictionary, min_length)))
    return tf_idf(with_term_statistics(tf), n_docs, min_doc_freq)


def top_keywords(scores: DataFrame, k: int = 5, min_score: float = 3.0) -> DataFrame:
    """``(path, rank, term, score)``: each document's best ``k`` terms scoring at least ``min_score``.

    Ties break by corpus occurrences (descending), then term. The window is
    partitioned by document, and ``rank <= k`` lets Spark keep only ``k`` rows
    per document while sorting.
    """
    order = Window.partitionBy("path").orderBy(
        F.round("score", 9).desc(), F.col("occurrences").desc(), F.col("term").asc())
    return (scores.filter(F.col("score") >= F.lit(min_score))
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= F.lit(k))
            .select("path", "rank", "term", "score"))


def keyword_arrays(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """``(path, keywords)`` in rank order; an empty array for documents without keywords."""
    grouped = ranked.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_k"))
    return (docs.select("path").join(grouped, "path", "left")
            .select("path", F.coalesce(F.transform("_k", lambda s: s["term"]),
                                       F.array().cast("array<string>")).alias("keywords")))


def term_counts(docs: DataFrame, dictionary: DataFrame, min_tf: int = 1, min_df: int = 1,
                max_df: int | None = None, min_length: int = 4) -> DataFrame:
    """``(path, term, tf)`` over a vocabulary bounded by document frequency (document counts)."""
    tf = term_frequencies(clean_terms_long(by_document(docs), dictionary, min_length))
    if min_df <= 1 and max_df is None:
        return tf.filter(F.col("tf") >= F.lit(min_tf)).select("path", "term", "tf")
    tf = materialize(tf)
    stats = term_statistics(tf).filter(F.col("df") >= F.lit(min_df))
    if max_df is not None:
        stats = stats.filter(F.col("df") <= F.lit(max_df))
    return (tf.join(stats.select("term"), "term", "left_semi")
            .filter(F.col("tf") >= F.lit(min_tf))
            .select("path", "term", "tf"))


def keyword_search(docs: DataFrame, dictionary: DataFrame, terms: Iterable[str],
                   k: int = 10) -> DataFrame:
    """``(rank, path, score)``: the ``k`` documents with the highest summed TF-IDF of the query terms.

    Query terms go through the same dictionary and are de-duplicated. Only
    postings of the query terms are counted: their document frequencies need
    nothing else, and ``N`` is a plain document count, so the search never
    aggregates the whole vocabulary.
    """
    docs = by_document(docs)
    n_docs = docs.count()
    wanted = query_terms(dictionary, terms)
    postings = materialize(term_frequencies(clean_terms_long(docs, dictionary).where(F.col("term").isin(wanted))))
    return best_documents(postings, n_docs, k)


def query_terms(dictionary: DataFrame, terms: Iterable[str]) -> list[str]:
    """The distinct lemmas of a query's words."""
    words = list(dict.fromkeys(terms))
    lemmas = dict(dictionary.where(F.col("form").isin(words)).select("form", "lemma").collect())
    return list(dict.fromkeys(lemmas.get(w, w) for w in words))


def best_documents(postings: DataFrame, n_docs: int, k: int) -> DataFrame:
    """``(rank, path, score)``: the ``k`` best of ``n_docs`` documents by the ``postings`` of a query's terms."""
    scores = tf_idf(with_term_statistics(postings), n_docs)
    hits = scores.groupBy("path").agg(F.sum("score").alias("score"))
    best = hits.orderBy(F.round("score", 9).desc(), F.col("path").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    order = Window.orderBy(F.round("score", 9).desc(), F.col("path").asc())
    return best.select(F.row_number().over(order).alias("rank"), "path", "score")


def similar_documents(docs: DataFrame, dictionary: DataFrame, query: str, k: int = 3) -> DataFrame:
    """``(rank, path, similarity)``: the ``k`` documents most like a query text, by the cosine of TF-IDF weights.

    All words count, lower-cased and replaced by their lemmas. Weights are as in
    :func:`tf_idf`, so words of every document weigh nothing. Lengths are worked out
    only for documents that share a word with the query; others have no similarity.
    """
    lemmas = lambda texts: lemmatize_long(explode_tokens(tokenize_words(texts.withColumn("text", F.lower("text")))), lemma_table(dictionary)).withColumnRenamed("lemma", "term")
    docs = by_document(docs)
    n_docs = docs.count()
    tf = materialize(term_frequencies(lemmas(docs)))
    asked = term_frequencies(lemmas(docs.sparkSession.createDataFrame([("", query)], "path string, text string"))).select("term", F.col("tf").alias("asked"))
    shared = tf.join(F.broadcast(asked), "term", "left_semi").select("path").distinct()
    stats = term_statistics(tf)
    weight = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    norm = asked.join(stats, "term").agg(F.sqrt(F.sum((F.col("asked") * weight) ** 2))).first()[0]
    rows = tf.join(shared, "path", "left_semi").join(stats, "term").join(F.broadcast(asked), "term", "left")
    lengths = rows.groupBy("path").agg(F.sum(F.col("tf") * F.col("asked") * weight ** 2).alias("dot"), F.sqrt(F.sum((F.col("tf") * weight) ** 2)).alias("length"))
    near = lengths.select("path", F.try_divide("dot", F.col("length") * F.lit(norm)).alias("similarity")).where("similarity > 0")
    best = near.orderBy(F.round("similarity", 9).desc(), "path").limit(k)
    order = Window.orderBy(F.round("similarity", 9).desc(), "path")  # at most k rows
    return best.select(F.row_number().over(order).alias("rank"), "path", "similarity")


# --- key phrases (RAKE: Rose, Engel, Cramer and Cowley, 2010) ---------------------

PHRASE_WORD = r"[\p{L}\p{M}'’]+"
# Anything but word characters, spaces and tabs ends a candidate phrase.
PHRASE_BREAK = r"[^\p{L}\p{M}'’ \t]+"
_STOP_MARK = "\u0001"


def candidate_phrases(docs: DataFrame, stop_words: Iterable[str] = STOP_WORDS_UK) -> DataFrame:
    """``(path, cand, phrase, n_words, words)``: candidate phrases of each document.

    A candidate is a maximal run of lower-cased words separated only by spaces
    or tabs that holds no stop word.
    """
    stops = F.array(*[F.lit(w) for w in stop_words])
    segments = F.split(F.lower(F.col("text")), PHRASE_BREAK)
    # Stop words become a marker, so splitting each segment at markers leaves the candidates.
    runs = F.flatten(F.transform(segments, lambda seg: F.split(
        F.array_join(F.transform(F.regexp_extract_all(seg, F.lit(PHRASE_WORD), 0),
                                 lambda w: F.when(F.array_contains(stops, w), F.lit(_STOP_MARK))
                                 .otherwise(w)), " "),
        f" ?{_STOP_MARK} ?")))
    phrases = F.filter(runs, lambda p: p != "")
    # Outer generator plus null filter: keeps Catalyst from evaluating the phrase split twice.
    return (docs.select("path", F.posexplode_outer(phrases).alias("cand", "phrase"))
            .filter(F.col("cand").isNotNull())
            .withColumn("words", F.split("phrase", " "))
            .withColumn("n_words", F.size("words")))


def key_phrases(docs: DataFrame, k: int = 3, stop_words: Iterable[str] = STOP_WORDS_UK) -> DataFrame:
    """``(path, phrases)``: each document's best ``k`` distinct phrases by RAKE score.

    Over all candidates of the corpus, a word's frequency counts its occurrences
    and its degree adds up the lengths of the candidates that contain it;
    a phrase scores the sum of degree / frequency over its words. Documents
    without candidates get an empty array.
    """
    docs = by_document(docs)
    cands = materialize(candidate_phrases(docs, stop_words))
    word_rows = cands.select("path", "cand", "phrase", "n_words", "words", F.posexplode("words").alias("at", "word"))
    # A candidate that repeats a word contains it once.
    first = F.array_position("words", F.col("word")) == F.col("at") + 1
    stats = (word_rows.groupBy("word")
             .agg((F.sum(F.when(first, F.col("n_words"))) / F.count(F.lit(1))).alias("ratio")))
    scored_words = word_rows.join(stats, "word")
    phrase_scores = (scored_words.groupBy("path", "cand", "phrase").agg(F.sum("ratio").alias("score"))
                     .groupBy("path", "phrase").agg(F.max("score").alias("score")))
    order = Window.partitionBy("path").orderBy(F.round("score", 9).desc(), F.col("phrase").asc())
    ranked = (phrase_scores.withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= F.lit(k)))
    grouped = ranked.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("rank", "phrase"))).alias("_p"))
    return (docs.select("path").join(grouped, "path", "left")
            .select("path", F.coalesce(F.transform("_p", lambda s: s["phrase"]),
                                       F.array().cast("array<string>")).alias("phrases")))
