"""Tokenizers, dictionary lemmatization, stop words, n-grams and analyzers.

Documents are ``(path, text)`` rows. Array-valued results stay one row per
document; long-form results are one row per token occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import STOP_WORDS_UK, WORD_PATTERN, whitespace_split, word_tokens
from parley.operators.joins import bounded_broadcast

# Characters that white-space analyzers split at (the same set in Java and RE2).
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def documents(df: DataFrame, text_col: str = "message_text") -> DataFrame:
    """``(path, text)`` rows with non-null text."""
    return (df.filter(F.col(text_col).isNotNull())
            .select("path", F.col(text_col).alias("text")))


def tokenize_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Adds ``tokens``: maximal runs of letters, marks and numbers, case kept."""
    return docs.withColumn("tokens", word_tokens("text", pattern))


def tokenize_whitespace(df: DataFrame, col: str) -> DataFrame:
    """MLlib ``Tokenizer``: lower-cases and splits at each white-space character."""
    return Tokenizer(inputCol=col, outputCol="tokens").transform(df)


def tokenize_whitespace_expr(df: DataFrame, col: str) -> DataFrame:
    """The same split as :func:`tokenize_whitespace` as a column expression."""
    return df.withColumn("tokens", whitespace_split(F.lower(F.col(col))))


def tokenize_regex(df: DataFrame, col: str, pattern: str = " ", gaps: bool = True,
                   lowercase: bool = True) -> DataFrame:
    """MLlib ``RegexTokenizer``: splits at ``pattern`` and drops empty tokens."""
    return RegexTokenizer(inputCol=col, outputCol="tokens", pattern=pattern, gaps=gaps,
                          toLowercase=lowercase, minTokenLength=1).transform(df)


def lemma_table(dictionary: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The ``(form, lemma)`` dictionary, broadcast when its row count is within the bound."""
    return bounded_broadcast(dictionary.select("form", "lemma"), max_broadcast_rows)


def lemmatize_long(tokens_long: DataFrame, dictionary: DataFrame,
                   token_col: str = "token") -> DataFrame:
    """Adds ``lemma`` to one-row-per-token data; unknown forms map to themselves."""
    joined = tokens_long.join(dictionary, tokens_long[token_col] == dictionary["form"], "left")
    return joined.withColumn("lemma", F.coalesce(F.col("lemma"), F.col(token_col))).drop("form")


def explode_tokens(docs: DataFrame, tokens_col: str = "tokens", keep: tuple = ()) -> DataFrame:
    """One ``(path, *keep, pos, token)`` row per token occurrence.

    The outer generator plus a null filter is used on purpose: for a plain
    ``posexplode`` Catalyst infers ``size(tokens) > 0`` and pushes it below
    the projection, which would run the tokenizing regex twice per row.
    """
    return (docs.select("path", *keep, F.posexplode_outer(tokens_col).alias("pos", "token"))
            .filter(F.col("pos").isNotNull()))


def regroup(long_df: DataFrame, docs: DataFrame, value: Column, out: str) -> DataFrame:
    """Collects ``value`` back into one array per document, in ``pos`` order.

    Documents without rows get an empty array. When ``docs`` is partitioned
    by path, the aggregation and the join reuse that partitioning.
    """
    grouped = long_df.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), value.alias("v")))).alias("_items"))
    return (docs.select("path").join(grouped, "path", "left")
            .select("path", F.coalesce(F.transform("_items", lambda s: s["v"]),
                                       F.array().cast("array<string>")).alias(out)))


def lemmatize(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(path, lemmas)``: every token replaced by its dictionary lemma, order and count kept."""
    tokens = tokenize_words(docs)
    long_df = lemmatize_long(explode_tokens(tokens), lemma_table(dictionary))
    return regroup(long_df, docs, F.col("lemma"), "lemmas")


def clean_terms_long(docs: DataFrame, dictionary: DataFrame, min_length: int = 4,
                     keep: tuple = ()) -> DataFrame:
    """``(path, *keep, pos, term)`` for cleaned lemmas: long enough and free of ASCII digits.

    The order is tokenize, lemmatize, then filter; length counts code points of
    the lemma. ``keep`` names document columns carried along with each term.
    """
    long_df = lemmatize_long(explode_tokens(tokenize_words(docs), keep=keep), lemma_table(dictionary))
    lemma = F.col("lemma")
    return (long_df.filter((F.length(lemma) >= min_length) & ~lemma.rlike("[0-9]"))
            .select("path", *keep, "pos", lemma.alias("term")))


def clean_tokens(docs: DataFrame, dictionary: DataFrame, min_length: int = 4) -> DataFrame:
    """``(path, tokens)``: the cleaned lemma tokens of each document, order and repeats kept."""
    return regroup(clean_terms_long(docs, dictionary, min_length), docs, F.col("term"), "tokens")


def stop_word_filter(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Removes tokens equal to a stop word ignoring case; order and repeats stay."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, F.lower(t)))


def stop_words(language: str) -> list[str]:
    """Spark's stop words of a language, such as ``english`` or ``german``; ``ukrainian`` ones are this library's own."""
    return list(STOP_WORDS_UK) if language == "ukrainian" else StopWordsRemover.loadDefaultStopWords(language)


def remove_stop_words(docs: DataFrame, extra: Iterable[str] = (),
                      stop_words: Iterable[str] = STOP_WORDS_UK) -> DataFrame:
    """``(path, tokens)``: word tokens without stop words (not a set difference)."""
    words = list(stop_words) + list(extra)
    return docs.select("path", stop_word_filter(word_tokens("text"), words).alias("tokens"))


def ngrams(tokens: Column, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; empty when there are fewer tokens."""
    count = F.size(tokens) - F.lit(n - 1)
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def word_ngrams(docs: DataFrame) -> DataFrame:
    """``(path, bigrams, trigrams)`` after default stop-word removal."""
    base = remove_stop_words(docs)
    return base.select("path", ngrams(F.col("tokens"), 2).alias("bigrams"),
                       ngrams(F.col("tokens"), 3).alias("trigrams"))


ANALYZERS = ("standard", "whitespace", "keyword")


def analyzer_tokens(text: Column, analyzer: str = "standard") -> Column:
    """Token array of a named analyzer preset."""
    if analyzer == "standard":
        return word_tokens(F.lower(text))
    if analyzer == "whitespace":
        return word_tokens(text, "[^ \t\n\x0B\f\r]+")
    if analyzer == "keyword":
        return F.when(F.length(text) > 0, F.array(text)).otherwise(F.array().cast("array<string>"))
    raise ValueError(f"unknown analyzer {analyzer!r}; expected one of {ANALYZERS}")


def analyze_text(docs: DataFrame, analyzer: str = "standard") -> DataFrame:
    """``(path, pos, token)``: position-tagged tokens of a named analyzer."""
    return docs.select("path", F.posexplode(analyzer_tokens(F.col("text"), analyzer))
                       .alias("pos", "token"))


_SPARSE = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def hashed_term_counts(docs: DataFrame, num_features: int = 10000) -> DataFrame:
    """``(path, bucket, count)``: MLlib ``HashingTF`` buckets of lower-cased white-space tokens.

    ``HashingTF`` uses standard MurmurHash3 (x86, 32-bit, seed 42), which SQL
    ``hash()`` does not, so the vector is computed by MLlib and its non-zero
    entries are read back through the vector's JSON form, all inside the JVM.
    """
    tokens = tokenize_whitespace_expr(docs, "text")
    vectors = HashingTF(inputCol="tokens", outputCol="v", numFeatures=num_features).transform(tokens)
    sparse = vectors.select("path", F.from_json(F.to_json(F.struct("v")), _SPARSE).alias("s"))
    return (sparse.select("path", F.explode(F.arrays_zip("s.v.indices", "s.v.values")).alias("e"))
            .select("path", F.col("e.indices").alias("bucket"),
                    F.col("e.values").cast("long").alias("count")))
