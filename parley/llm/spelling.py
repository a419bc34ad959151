"""Spelling variants: words that differ by one letter, and the most frequent form of each.

Words become points: how often each letter occurs in them. One edit moves a point by
at most two steps (L1 distance): a replaced letter takes one away and adds another,
an added letter adds one. So near words are found by range searches in k-d trees,
one for words of equal length and one for words that are a letter longer, and the order
of letters is compared only for points in range. Where many words have the same
length, the upper levels of their tree deal them to several tasks; a word also
visits the tasks whose boxes its range reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import texts_of
from parley.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters are counted in so many groups; letters that share one only widen a range.
GROUPS = 32
LEAF_WORDS = 64
#: About so many words of one length go to one task.
CELL_WORDS = 1 << 15
#: Words per task that the upper splits are chosen by; they affect the balance of tasks alone.
SAMPLED_WORDS = 64
HOME, SAME_LENGTH, SHORTER = 0, 1, 2


def letters_of(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each group of letters occurs in each word, at most 255 times."""
    row, column = np.nonzero(letters)
    cells = row * GROUPS + letters[row, column] % GROUPS
    return np.minimum(np.bincount(cells, minlength=len(letters) * GROUPS), 255).reshape(-1, GROUPS).astype(np.int16)


class Node:
    """A box of a k-d tree with its two halves, or with the rows of ``counts`` that it holds."""

    def __init__(self, counts: np.ndarray, rows: np.ndarray, limit: int, box: tuple[np.ndarray, np.ndarray] | None = None):
        own = counts[rows]
        self.low, self.high = box or (own.min(axis=0), own.max(axis=0))
        self.rows, self.halves = rows, ()
        if len(rows) <= limit:
            return
        cut = own.mean(axis=0).astype(np.int16)
        share = (own <= cut).mean(axis=0)
        k = int(np.abs(share - 0.5).argmin())
        if share[k] == 1:  # all points are equal
            return
        below = own[:, k] <= cut[k]
        boxes = (None, None)
        if box:
            high, low = self.high.copy(), self.low.copy()
            high[k], low[k] = cut[k], cut[k] + 1
            boxes = (self.low, high), (low, self.high)
        self.halves = tuple(Node(counts, rows[side], limit, b) for side, b in zip((below, ~below), boxes))

    def reach(self, counts: np.ndarray, radius: int, rows: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
        """The leaves whose box lies within ``radius`` of rows of ``counts``, with these rows."""
        rows = np.arange(len(counts)) if rows is None else rows
        own = counts[rows]
        rows = rows[np.abs(own - np.clip(own, self.low, self.high)).sum(axis=1) <= radius]
        if len(rows) and not self.halves:
            yield self, rows
        elif len(rows):
            for half in self.halves:
                yield from half.reach(counts, radius, rows)


def _signs(counts: np.ndarray) -> np.ndarray:
    """64 bits for each word: whether each group occurs at all and whether it occurs twice."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_added(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether ``long`` is ``short`` with one more letter: a common start and a common end cover ``short``."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def near_pairs(words: list[str], kind: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words, once each: a word at home here and another one or a visitor."""
    letters = letters_of(words, length)
    counts = letter_counts(letters)
    signs, home = _signs(counts), np.flatnonzero(kind == HOME)
    found = [(home[:0], home[:0])]
    if len(home):
        tree = Node(counts, home, LEAF_WORDS)
        for visitors, radius in ((np.flatnonzero(kind != SHORTER), 2), (np.flatnonzero(kind == SHORTER), 1)):
            for leaf, rows in tree.reach(counts, radius, visitors):
                step = max(1, (1 << 22) // len(leaf.rows))
                for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                    a, b = np.nonzero(np.bitwise_count(signs[leaf.rows][:, None] ^ signs[part]) <= radius)
                    a, b = leaf.rows[a], part[b]
                    if radius == 2:
                        once = (kind[b] != HOME) | (a < b)
                        a, b = a[once], b[once]
                        near = one_replaced(letters[a], letters[b])
                    else:
                        near = one_added(letters[b][:, :-1], letters[a])
                    found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


NEAR_SCHEMA = "word string, n_near long, near_n long, near string"


def _best_near(key: tuple, rows: pa.Table) -> pa.Table:
    """For each word of a group with near words there: their number and the most frequent one."""
    words, n = rows.column("word").to_pylist(), np.asarray(rows.column("n"))
    a, b = near_pairs(words, np.asarray(rows.column("kind")), key[0].as_py())
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = sorted(set(b.tolist()), key=lambda i: (-n[i], words[i]))
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(order))
    np.minimum.at(best, a, rank[b])
    found = np.flatnonzero(best < len(order)).tolist()
    top = [order[i] for i in best[found]]
    return pa.table({"word": pa.array([words[i] for i in found], pa.string()), "n_near": np.bincount(a, minlength=len(words))[found],
                     "near_n": n[top].astype(np.int64), "near": pa.array([words[i] for i in top], pa.string())})


def _cells(words: DataFrame, cell_words: int) -> dict[int, Node]:
    """For each length, the upper levels of its tree; their leaves are numbered and cover all points."""
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    share = min(1.0, SAMPLED_WORDS / cell_words)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).where(F.length("word").isin([k for k, c in sizes.items() if c > cell_words]))
    by_length = {k: [] for k in sizes}
    for r in sample.select("word").toLocalIterator():
        by_length[len(r[0])].append(r[0])
    trees = {}
    for length, chosen in by_length.items():
        counts = letter_counts(letters_of(chosen, length)) if chosen else np.zeros((1, GROUPS), np.int16)
        limits = np.zeros(GROUPS, np.int16), np.full(GROUPS, 255, np.int16)
        trees[length] = Node(counts, np.arange(len(counts)), SAMPLED_WORDS, limits)
        for i, (leaf, _) in enumerate(trees[length].reach(np.zeros((1, GROUPS), np.int16), 1 << 20)):
            leaf.number, leaf.rows = i, None
    return trees


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, n_near, near_n, near`` for every word with near words: how many, and the most frequent of them.

    ``words`` has distinct words and how often each occurs (``word, n``). Two words
    are near if one added, left out or replaced character turns one into the other.
    Ties go to the first word in code-point order.
    """
    trees = words.sparkSession.sparkContext.broadcast(_cells(words, cell_words))

    def deal(batches):
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()])
            for length in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(letters_of(part.column("word").to_pylist(), length))
                at_home = np.zeros(len(counts), np.int64)
                for cell, rows in trees.value[length].reach(counts, 0):
                    at_home[rows] = cell.number
                visits = [(length, HOME, None, np.arange(len(counts)))] if not trees.value[length].halves else []
                if not visits:
                    for cell, rows in trees.value[length].reach(counts, 2):
                        visits += [(length, HOME, cell, rows[at_home[rows] == cell.number]), (length, SAME_LENGTH, cell, rows[at_home[rows] < cell.number])]
                if length + 1 in trees.value:
                    visits += [(length + 1, SHORTER, cell, rows) for cell, rows in trees.value[length + 1].reach(counts, 1)]
                for width, kind, cell, rows in visits:
                    if len(rows):
                        same = lambda v, t: pa.array(np.full(len(rows), v), t)
                        yield pa.RecordBatch.from_arrays([same(width, pa.int32()), same(cell.number if cell else 0, pa.int32()), same(kind, pa.int8()),
                                                          *(part.column(c).take(pa.array(rows)) for c in ("word", "n"))], ["length", "cell", "kind", "word", "n"])

    dealt = words.select("word", F.col("n").cast("long")).mapInArrow(deal, "length int, cell int, kind byte, word string, n long")
    found = dealt.groupBy("length", "cell").applyInArrow(_best_near, NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends.

    ``forms`` has one row (``word, form``) for each word that has a form; chains must
    not be circular. Every round doubles the part of a chain that is behind a word.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.select("word", "root")


def count_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``word, n``: every match of ``pattern`` in the texts, A to Z lower-cased, and how often it occurs. Null has none."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(pattern), 0)
    return texts_of(documents, id_col, text_col).select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of at least ``min_length`` characters and ``min_count`` uses.

    ``words`` is a table of distinct words with their number of uses (``word, n``),
    as :func:`count_words` gives. A word's form is its most frequent near word
    if that is at least twice as frequent as the word; ``root`` follows forms to the
    last. Words without a form are their own root. Null words are left out, other
    columns are not read, and an empty table has no variants.
    """
    chosen = materialize(words.select("word", "n").where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    near = chosen.join(near_words(chosen, cell_words), "word", "left")
    formed = F.col("near_n") >= 2 * F.col("n")
    forms = materialize(near.select("word", F.when(formed, F.col("near")).alias("form"), F.col("n").cast("long").alias("n"),
                                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n")))
    roots = follow_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
