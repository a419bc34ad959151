"""Toxicity by the nearest labelled texts under exact TF-IDF cosine.

Whole words are the terms; those whose use differs between toxic and other examples
weigh more. Labelled examples lie in an inverted index: each word has postings, grouped
in blocks of examples with the greatest weight of the word in each block. The most common
words have a weight for nearly every example, so theirs are kept as a plain matrix. What
they give, and the maxima of the other words, bound the cosine with any example of a block;
only blocks that can change the nearest examples are opened, so the result is exact.
The neighbours vote, the nearer the heavier, and a logistic curve, fitted to the votes on
the examples themselves, turns the votes into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import LOWER_BYTES, PLAIN_WORDS, Block, Hasher, blocks, texts_of

EXAMPLES, NEIGHBOURS = 8_192, 9
#: Examples in a block, words kept as a matrix, texts that are looked up together.
BLOCK, COMMON, TOGETHER = 64, 512, 64
#: Sums in single precision differ from exact ones by less than this.
SLACK = 1e-5


def word_counts(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text: text, hash and count, ordered by text and hash."""
    starts, ends = block.spans(PLAIN_WORDS)
    words, owner = hasher.ranges(hasher.prefix(block.data), starts, ends), block.owners(starts)
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (words[1:] != words[:-1]))) if len(order) else order
    return owner[first], words[first], np.diff(np.append(first, len(order)))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    done = np.cumsum(size)
    return np.repeat(first - done + size, size) + np.arange(done[-1] if len(done) else 0)


def ties(term: np.ndarray, with_word: np.ndarray, toxic: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much each word tells about the label: 1, and more by the standard errors between its shares in toxic and other examples."""
    texts = np.maximum(np.bincount(labels, minlength=2), 1)
    in_toxic = np.bincount(term, toxic, len(with_word))
    pooled = (with_word + 1) / (len(labels) + 2)
    gap = np.abs(in_toxic / texts[1] - (with_word - in_toxic) / texts[0])
    return 1 + gap / np.sqrt(pooled * (1 - pooled) * (1 / texts).sum())


class BlockMaxIndex:
    """Postings of examples by word, in blocks of examples with the greatest weight of each word in each block.

    A weight is the root of the word's count times its rarity among the examples and its tie
    to their labels, over the length of the example's vector. Without the tie, texts on one
    subject would be nearest, whatever their tone.
    """

    def __init__(self, owner: np.ndarray, words: np.ndarray, counts: np.ndarray, labels: np.ndarray, common: int = COMMON):
        self.n = n = len(labels)
        # numbers are 32 bits wide wherever they can be, as the driver builds the index
        self.words, with_word = np.unique(words, return_counts=True)
        term = np.concatenate([np.searchsorted(self.words, part).astype(np.int32) for part in np.array_split(words, 32)])
        # the last is that of words in no example
        self.rarity = (1 + np.log((n + 1) / (np.append(with_word, 0) + 1))) * np.append(ties(term, with_word, labels[owner], labels), 1)
        weights = np.sqrt(counts, dtype=np.float32) * self.rarity.astype(np.float32)[term]
        weights /= np.sqrt(np.bincount(owner, weights**2, n)).astype(np.float32)[owner]
        # examples that lean on the same word lie together, which keeps the bounds tight
        heaviest = np.zeros(n, np.int64)
        by_weight = np.argsort(weights, kind="stable").astype(np.int32)
        heaviest[owner[by_weight]] = term[by_weight]
        del by_weight
        self.order = np.argsort(heaviest, kind="stable")
        place = np.empty(n, np.int32)
        place[self.order] = np.arange(n)
        place = place[owner]

        at = np.lexsort((term, place))
        self.terms_of, self.weights_of = term[at], weights[at]
        self.first_of = np.append(0, np.cumsum(np.bincount(place, minlength=n)))
        del at

        self.column = np.full(len(self.words), -1, np.int32)
        frequent = np.argsort(-with_word, kind="stable")[:common]
        self.column[frequent] = np.arange(len(frequent))
        column = self.column[term]
        self.matrix = np.zeros((len(frequent), n), np.float32)
        self.matrix[column[column >= 0], place[column >= 0]] = weights[column >= 0]

        at = np.lexsort((place, term))
        at = at[column[at] < 0]
        term, self.places, self.weights = term[at], place[at], weights[at]
        del at, column, place, weights
        cell = term.astype(np.int64) * (n // BLOCK + 1) + self.places // BLOCK
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else cell
        self.cells = np.append(first, len(cell)).astype(np.int32)
        self.cell_block = self.places[first] // BLOCK
        self.most = np.maximum.reduceat(self.weights, first) if len(first) else np.empty(0, np.float32)
        self.first_cell = np.searchsorted(term[first], np.arange(len(self.words) + 1))

    def nearest(self, texts: int, owner: np.ndarray, words: np.ndarray, counts: np.ndarray, k: int):
        """For each text, the k examples of highest cosine above 0, with it; of equal ones those that were given first."""
        term = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[term] == words if len(self.words) else np.zeros(len(words), bool)
        weights = np.sqrt(counts) * self.rarity[np.where(known, term, -1)]
        weights /= np.sqrt(np.bincount(owner, weights**2, texts))[owner]
        owner, term, weights = owner[known], term[known], weights[known].astype(np.float32)
        cut = np.searchsorted(owner, np.arange(texts + 1))
        for begin in range(0, texts, TOGETHER):
            end = min(begin + TOGETHER, texts)
            part = slice(cut[begin], cut[end])
            column = self.column[term[part]]
            asked = np.zeros((end - begin, len(self.matrix)), np.float32)
            asked[owner[part][column >= 0] - begin, column[column >= 0]] = weights[part][column >= 0]
            for i, found in enumerate(asked @ self.matrix, begin):
                mine = slice(cut[i], cut[i + 1])
                yield self._finish(found, term[mine], weights[mine], k) if cut[i] < cut[i + 1] else (np.empty(0, np.int64), np.empty(0))

    def _finish(self, found: np.ndarray, term: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what the common words add to each cosine."""
        least = lambda: np.partition(found, -k)[-k] - SLACK if self.n > k else -1
        size = self.first_cell[term + 1] - self.first_cell[term]
        cells, by_cell = _ranges(self.first_cell[term], size), np.repeat(weights, size)
        bounds = np.maximum.reduceat(found, np.arange(0, self.n, BLOCK))
        bounds = bounds + np.bincount(self.cell_block[cells], self.most[cells] * by_cell, len(bounds))
        opened = (bounds >= least())[self.cell_block[cells]]
        cells, by_cell = cells[opened], by_cell[opened]
        size = self.cells[cells + 1] - self.cells[cells]
        postings = _ranges(self.cells[cells], size)
        found = found + np.bincount(self.places[postings], self.weights[postings] * np.repeat(by_cell, size), self.n)

        near = np.flatnonzero((found >= least()) & (found > 0))
        size = self.first_of[near + 1] - self.first_of[near]
        postings = _ranges(self.first_of[near], size)
        match = np.minimum(np.searchsorted(term, self.terms_of[postings]), len(term) - 1)
        shared = np.where(term[match] == self.terms_of[postings], weights[match], 0).astype(float) * self.weights_of[postings]
        cosines = np.bincount(np.repeat(np.arange(len(near)), size), shared, len(near))
        best = np.lexsort((self.order[near], -cosines))[:k]
        return self.order[near[best]], cosines[best]


def fit_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to probabilities, by Newton's method.

    Targets are drawn a little towards the middle, so few or well parted examples give
    no certainty. The slope isn't negative: more toxic votes never lower a score.
    """
    toxic = int(labels.sum())
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    x, fit = np.stack([votes, np.ones(len(votes))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(fit @ x)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * fit)
        fit += np.clip(step, -2, 2)
    return max(float(fit[0]), 0.0), float(fit[1])


def score_texts(documents: DataFrame, labelled_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                examples: int = EXAMPLES, k: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, score, evidence`` for each input row; the score is the probability that the text is toxic.

    ``labelled_ids`` has ``doc_id`` and ``label`` (1 toxic, 0 not); their texts are
    looked up in ``documents``, and at most ``examples`` of them, those with the lowest id
    hashes, are the examples. Equal texts are one example, toxic if any of them is.
    ``evidence`` holds the three nearest examples' ids, labels and cosines. A text that
    shares no word with an example, null included, counts as having the examples' share of
    toxic votes, and the score is 0 if nothing is labelled. No text is judged by an
    example of the same text, so equal texts get equal scores, labelled or not.
    Repeated rows are scored one by one.
    """
    texts, spark = texts_of(documents, id_col, text_col).withColumn("digest", F.xxhash64("text")), documents.sparkSession
    ids = labelled_ids.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    ids = ids.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    labelled = texts.join(F.broadcast(ids), "doc_id")

    def represent(batches):
        hasher = Hasher(LOWER_BYTES)
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, words, counts = word_counts(block, hasher)
                cut = np.searchsorted(owner, np.arange(1, block.n))
                rows = [batch.column(c).slice(block.first_row, block.n) for c in ("digest", "doc_id", "label")]
                packed = [pa.array([x.tobytes() for x in np.split(column, cut)], pa.binary()) for column in (words, counts.astype("<i4"))]
                yield pa.RecordBatch.from_arrays([*rows, *packed], ["digest", "doc_id", "label", "words", "counts"])

    rows = (labelled.mapInArrow(represent, "digest long, doc_id long, label int, words binary, counts binary")
            .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"), F.first("words").alias("words"), F.first("counts").alias("counts"))
            .orderBy("digest").limit(examples).collect())
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r["counts"]) // 4 for r in rows])
    labels = np.array([r["label"] for r in rows], np.int64)
    digests, names = (np.array([r[c] for r in rows], np.int64) for c in ("digest", "doc_id"))
    words, counts = np.frombuffer(b"".join(r["words"] for r in rows), np.uint64), np.frombuffer(b"".join(r["counts"] for r in rows), "<i4")
    del rows
    shared = spark.sparkContext.broadcast((digests, names, labels, BlockMaxIndex(owner, words, counts, labels)))
    del owner, words, counts
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))

    def vote(batches):
        hasher, (digests, names, labels, index) = Hasher(LOWER_BYTES), shared.value
        prior = float(labels.mean()) if len(labels) else 0.0
        for batch in batches:
            own = np.asarray(batch.column("digest"))
            for block in blocks(batch.column("text")):
                votes, evidence = [], []
                for i, (near, cosines) in enumerate(index.nearest(block.n, *word_counts(block, hasher), k + 1), block.first_row):
                    others = digests[near] != own[i]
                    near, cosines = near[others][:k], cosines[others][:k]
                    weights = 1 / (np.arccos(np.clip(cosines, -1, 1)) + 0.02)
                    votes.append(float(weights @ labels[near] / weights.sum()) if len(near) else prior)
                    evidence.append([{"doc_id": int(names[j]), "label": int(labels[j]), "cosine": float(c)} for j, c in zip(near[:3], cosines)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first_row, block.n), pa.array(votes, pa.float64()), pa.array(evidence, kind)], ["doc_id", "votes", "evidence"])

    voted = "doc_id long, votes double, evidence array<struct<doc_id:long,label:int,cosine:double>>"
    known = labelled.select("doc_id", "text", "digest").mapInArrow(vote, voted).join(F.broadcast(ids), "doc_id").select("votes", "label").limit(examples).collect() if len(labels) else []
    slope, offset = fit_curve(np.array([r["votes"] for r in known]), np.array([r["label"] for r in known], np.int64))
    score = 1 / (1 + F.exp(-(slope * F.col("votes") + offset))) if known else F.lit(0.0)
    return texts.select("doc_id", "text", "digest").mapInArrow(vote, voted).select("doc_id", score.alias("score"), "evidence")
