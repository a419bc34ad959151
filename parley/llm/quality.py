"""Quality rules: is a text closer to trusted texts than to the raw corpus?

Words and word pairs are hashed to ``buckets`` counters, once over the trusted
texts and once over the whole corpus. A text's score is the log-likelihood ratio
of its own words and pairs under the two multinomials, divided by their number.
Texts at or above one fixed threshold are kept, so equal texts share their fate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import SPACED_WORDS, Block, Hasher, add_up, blocks, mix, ngrams, texts_of

BUCKETS = 1 << 16
#: At most so many trusted texts, those with the lowest id hashes, describe the target.
TRUSTED_ROWS = 20_000
THRESHOLD = -0.12
#: Words and pairs of the corpus that the target is mixed with.
PRIOR = 200_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, score double, kept boolean")


def _features(block: Block, hasher: Hasher, size: int):
    """Words of a block with their texts, and the buckets of all words and pairs with theirs."""
    starts, ends = block.spans(SPACED_WORDS)
    prefix = hasher.prefix(block.data)
    words, owner = hasher.ranges(prefix, starts, ends), block.owners(starts)
    pairs = ngrams(words, owner, 2)
    real = pairs != 0
    bucket = np.concatenate([words, pairs[real]]) % np.uint64(size)
    return prefix, starts, words, owner, bucket.astype(np.int64), np.concatenate([owner, owner[real]])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first in sorted order."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _rules(block: Block, hasher: Hasher, prefix, starts, words, owner) -> dict[str, np.ndarray]:
    """Counts that the fixed rules look at, for each text of the block."""
    count = lambda texts: np.bincount(texts, minlength=block.n)
    salt = mix(np.arange(1, block.n + 1, dtype=np.uint64))
    breaks = np.flatnonzero(block.data == 10)
    line_start, line_end = breaks[:-1] + 1, breaks[1:]
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_owner = block.owners(line_start)
    _, later = _repeats(hasher.ranges(prefix, line_start, line_end) ^ salt[line_owner])
    triples = ngrams(words, owner, 3)
    at = np.flatnonzero(triples)
    again = at[_repeats(triples[at] ^ salt[owner[at]])[0]]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[again + i] = True
    return {
        "n_words": count(owner),
        "word_chars": block.per_text(SPACED_WORDS[block.data] & (block.data & 0xC0 != 0x80)),
        "n_symbols": block.per_text(SYMBOLS[block.data]),
        "n_dup_lines": count(line_owner[later]),
        "n_repeat_words": count(owner[covered]),
    }


def log_ratios(texts: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log of the target's share over the corpus's share of every bucket.

    ``trusted`` is a short list of ids; every row of ``texts`` is counted. The
    target starts from ``PRIOR`` counts dealt like the corpus, so few trusted texts
    move no verdict and none give a score of 0 to every text.
    """
    marked = texts.join(F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches):
        total, hasher = np.zeros((2, buckets), np.int64), Hasher()
        for batch in batches:
            chosen = np.asarray(batch.column("trusted").fill_null(False))
            for block in blocks(batch.column("text")):
                *_, bucket, of = _features(block, hasher, buckets)
                total[1] += np.bincount(bucket, minlength=buckets)
                total[0] += np.bincount(bucket[chosen[block.first_row + of]], minlength=buckets)
        return total

    total = add_up(marked.select("text", "trusted"), count)
    raw = (total[1] + 1) / (total[1] + 1).sum()
    return np.log((total[0] + PRIOR * raw) / (total[0].sum() + PRIOR) / raw)


def _judge(column: pa.Array, hasher: Hasher, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Rule counts, score and verdict for each text of a column."""
    parts = []
    for block in blocks(column):
        prefix, starts, words, owner, bucket, of = _features(block, hasher, len(ratios))
        part = _rules(block, hasher, prefix, starts, words, owner)
        sums = np.bincount(of, weights=ratios[bucket], minlength=block.n)
        part["score"] = sums / np.maximum(np.bincount(of, minlength=block.n), 1)
        part["base_failed"] = (part["n_words"] < 50) | (100 * part["n_repeat_words"] > 50 * part["n_words"])
        part["kept"] = ~part["base_failed"] & (part["score"] >= threshold)
        parts.append(part)
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def _trusted_sample(trusted: DataFrame, rows: int) -> DataFrame:
    return trusted.select(F.col("doc_id").cast("long")).dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def score_quality(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD, buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row for each input row with rule counts, score and verdict.

    ``trusted`` has the ids (``doc_id``) of texts known to be good; at most
    ``trusted_rows`` of them are used, chosen by the hash of the id. Null and
    empty texts have no words and fail the fixed rules with a score of 0.
    Repeated rows are counted and returned as often as they occur. Without
    trusted texts all scores are 0. Other columns of the input are not read.
    """
    texts = texts_of(documents, id_col, text_col)
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(texts, _trusted_sample(trusted, trusted_rows), buckets))

    def judge(batches):
        hasher, names = Hasher(), [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            if out := _judge(batch.column("text"), hasher, ratios.value, threshold):
                out["doc_id"] = batch.column("doc_id")
                yield pa.RecordBatch.from_pydict({k: out[k] for k in names})

    return texts.mapInArrow(judge, SCHEMA)


def keep_good(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              threshold: float = THRESHOLD, buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """The rows of ``documents`` whose text passes, with all their columns; rows never move between tasks."""
    ids = _trusted_sample(trusted, trusted_rows)
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(texts_of(documents, id_col, text_col), ids, buckets))

    def keep(batches):
        hasher = Hasher()
        for batch in batches:
            if out := _judge(batch.column(text_col), hasher, ratios.value, threshold):
                yield batch.filter(pa.array(out["kept"]))

    return documents.mapInArrow(keep, documents.schema)
