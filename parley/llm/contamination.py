"""Benchmark decontamination with suffix arrays over the training texts.

Each block of training texts is a shard: its words, in lower case, get a suffix
array sorted on the next twelve words. The words from every place in every
benchmark item are then looked up in each shard by binary search. A hit is compared
word by word and followed as far as both texts agree, which gives the longest
verbatim match and its place. The benchmark is sent to the tasks in blocks of
bounded size, one search after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import LOWER_BYTES, PLAIN_WORDS, Block, Hasher, blocks, texts_of

WINDOW = 10
#: Benchmark items that are searched for at once.
ITEMS_PER_BLOCK = 20_000
LEVELS, SYMBOLS = 4, 3
_BITS = np.uint64(21)


def word_hashes(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of a block as hashes, and the text each belongs to."""
    starts, ends = block.spans(PLAIN_WORDS)
    return hasher.ranges(hasher.prefix(block.data), starts, ends), block.owners(starts)


def suffix_keys(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word the next twelve as four sortable numbers; what lies beyond the text is 0."""
    symbols = np.append((words >> np.uint64(44)) + np.uint64(1), np.zeros(LEVELS * SYMBOLS, np.uint64))
    owner = np.append(owner, np.full(LEVELS * SYMBOLS, -1))
    keys = np.zeros((LEVELS, len(words)), np.uint64)
    for i in range(LEVELS * SYMBOLS):
        here = slice(i, i + len(words))
        keys[i // SYMBOLS] = keys[i // SYMBOLS] << _BITS | np.where(owner[here] == owner[: len(words)], symbols[here], np.uint64(0))
    return keys


class SuffixArray:
    def __init__(self, words: np.ndarray, owner: np.ndarray):
        keys = suffix_keys(words, owner)
        self.order = np.argsort(keys[0], kind="stable")
        tied = np.zeros(len(words), bool)
        same = keys[0][self.order[1:]] == keys[0][self.order[:-1]]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        self.order[at] = self.order[at][np.lexsort([keys[i][self.order[at]] for i in range(LEVELS - 1, -1, -1)])]
        self.keys = keys[:, self.order]

    def _bound(self, level: int, a: np.ndarray, b: np.ndarray, goal: np.ndarray, after: bool) -> np.ndarray:
        """Binary searches, each in its own range: the first key not below the goal, or above it if ``after``."""
        while (going := a < b).any():
            middle = np.minimum((a + b) // 2, len(self.order) - 1)
            values = self.keys[level][middle]
            up = going & ((values <= goal) if after else (values < goal))
            a, b = np.where(up, middle + 1, a), np.where(going & ~up, middle, b)
        return a

    def ranges(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes between two keys (one column for each search) begin and end."""
        first, last = np.searchsorted(self.keys[0], low[0]), np.searchsorted(self.keys[0], high[0], "right")
        for level in range(1, LEVELS):
            some = np.flatnonzero(first < last)
            begin, end = first[some], last[some]
            first[some] = self._bound(level, begin, end, low[level][some], False)
            last[some] = self._bound(level, begin, end, high[level][some], True)
        return first, last


class Items:
    """The windows of some benchmark items, ready to be looked up."""

    def __init__(self, names: list[str], texts: list[str | None], window: int):
        self.names = np.array(names, object)
        block = Block([(t or "").encode() for t in texts])
        self.words, self.owner = word_hashes(block, Hasher(LOWER_BYTES))
        sizes = np.bincount(self.owner, minlength=len(names))
        ends = np.cumsum(sizes)[self.owner]
        self.length = np.minimum(sizes[self.owner], window)
        self.starts = np.flatnonzero(np.arange(len(self.words)) + self.length <= ends)
        self.length = self.length[self.starts]
        self.low = suffix_keys(self.words, self.owner)[:, self.starts]
        self.high = np.empty_like(self.low)
        for level in range(LEVELS):
            free = _BITS * np.clip(SYMBOLS * (level + 1) - self.length, 0, SYMBOLS).astype(np.uint64)
            ones = (np.uint64(1) << free) - np.uint64(1)
            self.low[level] &= ~ones
            self.high[level] = self.low[level] | ones

    def search(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences: place in the shard, first word of the item's window, and length of the match in words."""
        if not len(words) or not len(self.starts):
            return (np.empty(0, np.int64),) * 3
        array = SuffixArray(words, owner)
        first, last = array.ranges(self.low, self.high)
        count = np.maximum(last - first, 0)
        query = np.repeat(np.arange(len(count)), count)
        place = array.order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        start, least = self.starts[query], self.length[query]
        length, alive = np.zeros(len(place), np.int64), np.arange(len(place))
        while len(alive):
            p, q = place[alive] + length[alive], start[alive] + length[alive]
            inside = (p < len(words)) & (q < len(self.words))
            p, q = np.minimum(p, len(words) - 1), np.minimum(q, len(self.words) - 1)
            same = inside & (words[p] == self.words[q]) & (owner[p] == owner[place[alive]]) & (self.owner[q] == self.owner[start[alive]])
            alive = alive[same]
            length[alive] += 1
        real = length >= least
        return place[real], start[real], length[real]


def find_items(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """One row for each input row: which benchmark items its text quotes, and how much of it does so.

    A text quotes an item if ``window`` consecutive words of the item (all words of
    a shorter one) occur in it. Returns ``doc_id, n_words, n_hit`` (words inside any
    such occurrence) ``, items`` (ids as text, sorted) and the longest match:
    ``longest`` words of item ``longest_item`` from word ``longest_at`` on. Null and
    empty texts and items have no words. Repeated rows are searched one by one;
    an empty benchmark is quoted by no text. Other columns are not read.
    """
    if not 0 < window <= LEVELS * SYMBOLS:
        raise ValueError(f"window must be from 1 to {LEVELS * SYMBOLS}")
    names = items.select(F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{item_text_col}`").cast("string").alias("item_text"))
    n_blocks = max(1, -(-names.count() // items_per_block))
    state = "n_words long, n_hit long, hit binary, items array<string>, longest long, longest_item string, longest_at long"
    found = texts_of(documents, id_col, text_col).selectExpr(
        "doc_id", "text", "0L AS n_words", "0L AS n_hit", "CAST(NULL AS binary) AS hit", "CAST(array() AS array<string>) AS items", "0L AS longest", "CAST(NULL AS string) AS longest_item", "CAST(NULL AS long) AS longest_at")

    def search_for(shared):
        def search(batches):
            hasher, wanted = Hasher(LOWER_BYTES), Items(*shared.value, window)
            for batch in batches:
                for block in blocks(batch.column("text")):
                    words, owner = word_hashes(block, hasher)
                    place, start, length = wanted.search(words, owner)
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, place, 1)
                    np.add.at(edge, place + length, -1)
                    hit = np.cumsum(edge[:-1]) > 0
                    ends = np.cumsum(np.bincount(owner, minlength=block.n))
                    rows = batch.slice(block.first_row, block.n).to_pylist()
                    order = np.lexsort((-length, owner[place]))
                    place, start, length = place[order], start[order], length[order]
                    cut = np.searchsorted(owner[place], np.arange(block.n + 1)).tolist()
                    for i, row in enumerate(rows):
                        a, b = int(ends[i - 1]) if i else 0, int(ends[i])
                        row["n_words"] = b - a
                        bits = hit[a:b]
                        if row["hit"]:
                            bits = bits | np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=b - a).astype(bool)
                        row["n_hit"] = int(bits.sum())
                        row["hit"] = np.packbits(bits).tobytes() if bits.any() else None
                        if cut[i] < cut[i + 1]:
                            quoted = wanted.names[np.unique(wanted.owner[start[cut[i] : cut[i + 1]]])]
                            row["items"] = sorted({*row["items"], *quoted})
                            if length[cut[i]] > row["longest"]:
                                row |= {"longest": int(length[cut[i]]), "longest_item": wanted.names[wanted.owner[start[cut[i]]]], "longest_at": int(place[cut[i]]) - a}
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)
        return search

    for k in range(n_blocks):
        block = names.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k).collect()
        shared = documents.sparkSession.sparkContext.broadcast(([r["item"] for r in block], [r["item_text"] for r in block]))
        found = found.mapInArrow(search_for(shared), f"doc_id long, text string, {state}")
    return found.drop("text", "hit")


def remove_quoting(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``documents`` without those that quote a benchmark item; rows with a null id stay."""
    quoting = find_items(documents, items, id_col=id_col, **options).where("size(items) > 0").select("doc_id").distinct()
    return documents.join(quoting, documents[id_col] == quoting["doc_id"], "left_anti")
