"""An interpolated modified Kneser-Ney model of words: counted by Spark, stored as sorted hash arrays.

Words are 64-bit hashes. Tasks add up their own n-grams first and deal them by a hash
of the whole n-gram, so frequent words spread over all tasks. The task that
receives a range of hashes stores it as two arrays, ascending hashes and their
counts, and hands on what the next shorter n-grams need: in how many different places each
of them occurs. Scoring tasks map the arrays into memory and search them; nothing
passes through Spark's driver.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import LOWER_BYTES, SPACED_WORDS, Block, Hasher, blocks, mix, texts_of
from parley.llm.idfiles import put_file
from parley.session import qualified, run_dir

#: Stand for a text's end and for what comes before its first word.
END, START = np.uint64(3), np.uint64(5)
#: A task adds up about so many n-grams before it hands them on.
HELD_NGRAMS = 5_000_000
ROWS = "name string, width int, part int, keys binary, counts binary"


def tokens_of(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block's texts, each text followed by ``END``, and the text that each belongs to."""
    starts, ends = block.spans(SPACED_WORDS)
    owner, texts = block.owners(starts), np.arange(block.n)
    last = np.searchsorted(owner, texts, side="right")
    return np.insert(hasher.ranges(hasher.prefix(block.data), starts, ends), last, END), np.insert(owner, last, texts)


def ngram_columns(tokens: np.ndarray, owner: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token its ``order - 1`` predecessors, furthest first, and itself."""
    columns = [tokens]
    for back in range(1, order):
        earlier, same = np.full(len(tokens), START), owner[back:] == owner[:-back]
        earlier[back:][same] = tokens[:-back][same]
        columns.insert(0, earlier)
    return columns


def key_of(columns: list[np.ndarray], n: int) -> np.ndarray:
    """One hash for each of ``n`` rows."""
    key = np.full(n, len(columns), np.uint64)
    for column in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes a key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def add_equal(columns: list[np.ndarray], counts: np.ndarray, parts: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct rows with their summed counts (one row of ``counts`` per kind), ordered by part."""
    part = part_of(key_of(columns, counts.shape[1]), parts)
    order = np.lexsort((*columns[::-1], part))
    part, columns, counts = part[order], [c[order] for c in columns], counts[:, order]
    new = np.ones(len(part), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in (part, *columns)], axis=0)
    first = np.flatnonzero(new)
    return part[first], [c[first] for c in columns], np.add.reduceat(counts, first, axis=1) if len(first) else counts


def packed(name: str, columns: list[np.ndarray], counts: np.ndarray, parts: int) -> pa.Table:
    """Distinct rows as one row of arrays for each part that has any."""
    part, columns, counts = add_equal(columns, counts, parts)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    pieces = [(name, len(columns), int(part[a]), np.stack([c[a:b] for c in columns]).tobytes(), counts.itemsize.to_bytes() + counts[:, a:b].tobytes())
              for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*pieces) if pieces else [()] * 5, (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["name", "width", "part", "keys", "counts"])


def unpacked(rows: pa.Table, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    keys = [np.frombuffer(k, np.uint64).reshape(width, -1) for k in rows.column("keys").to_pylist()]
    counts = [np.frombuffer(c, f"u{c[0]}", offset=1).reshape(-1, k.shape[1]) for c, k in zip(rows.column("counts").to_pylist(), keys)]
    return list(np.concatenate(keys, axis=1)), np.concatenate(counts, axis=1).astype(np.int64)


def as_file(values: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, values)
    return out.getvalue()


def train_model(texts: DataFrame, order: int = 2, folder: str | None = None, text_col: str = "text", parts: int | None = None) -> Model:
    """Counts all n-grams of up to ``order`` words in every text and stores the model in ``folder``.

    ``folder`` must be new and one that all executors reach; by default it lies in the shared
    folder. ``parts`` is the number of ranges that hashes are dealt to; a task holds one
    at a time. Words are separated by white space and lower-cased from A to Z; each
    text ends with an end mark that counts as a word. Null is an empty text. Without
    texts the model knows no word and gives every text probability 1.
    """
    spark = texts.sparkSession
    folder = qualified(spark, folder or run_dir(spark, "language-model"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]):
        hasher, held = Hasher(LOWER_BYTES), []

        def close():
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            once = np.ones((1, len(columns[-1])), np.int64)
            yield from packed("ngrams", columns, once, parts).to_batches()
            yield from packed("words", columns[-1:], once, parts).to_batches()

        for batch in batches:
            for block in blocks(batch.column("text")):
                held.append(ngram_columns(*tokens_of(block, hasher), order))
                if sum(len(c[-1]) for c in held) >= HELD_NGRAMS:
                    yield from close()
        if held:
            yield from close()

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        name, width, part = (k.as_py() for k in key)
        _, columns, counts = add_equal(*unpacked(rows, width), 1)
        keys = key_of(columns, counts.shape[1])
        by_key = np.argsort(keys)
        put_file(folder, f"{name}-{width}-{part}.keys.npy", as_file(keys[by_key]))
        put_file(folder, f"{name}-{width}-{part}.counts.npy", as_file(counts[:, by_key].astype(np.min_scalar_type(counts.max()))))
        found = [packed("none", [keys[:0]], counts[:, :0], parts)]
        if name in ("words", "ngrams"):
            n = counts[0]
            context = key_of(columns[:-1], len(n))
            found.append(packed(f"after-{name}-{width}", [context], np.stack([n, n == 1, n == 2, n > 2]).astype(np.int64), parts))
        if name == "ngrams":
            once = np.ones((1, len(n)), np.int64)
            found.append(packed(f"counts-{width}", [np.minimum(n, 5).astype(np.uint64)], once, parts))
            if width > 1:
                found.append(packed("ngrams", columns[1:], once, parts))
        return pa.concat_tables(found)

    rows = texts_of(texts.withColumn("doc_id", F.lit(None)), "doc_id", text_col).select("text").mapInArrow(count, ROWS)
    for _ in range(order + 1):
        rows = rows.groupBy("name", "width", "part").applyInArrow(store, ROWS)
    rows.count()
    return Model(folder, order, parts)


class Model:
    """A stored model; its arrays are mapped into memory where the folder is part of the local file tree.

    From other file systems one range of hashes at a time is read and let go.
    """

    def __init__(self, folder: str, order: int, parts: int):
        self.folder, self.order, self.parts = folder, order, parts
        self.mapped: dict[str, np.ndarray] = {}

    def array(self, name: str) -> np.ndarray | None:
        """A stored array, or None if no key of its range occurs."""
        if name in self.mapped:
            return self.mapped[name]
        files, base = fs.FileSystem.from_uri(self.folder)
        try:
            if not isinstance(files, fs.LocalFileSystem):
                with files.open_input_file(f"{base}/{name}.npy") as file:
                    return np.load(io.BytesIO(file.read()))
            self.mapped[name] = np.load(f"{base}/{name}.npy", mmap_mode="r").view(np.ndarray)
        except FileNotFoundError:
            self.mapped[name] = None
        return self.mapped[name]

    def counts(self, name: str, keys: np.ndarray, kinds: int = 1) -> np.ndarray:
        """The counts stored for each key, zeros for unknown ones; one row per kind of count."""
        order = np.argsort(keys)
        keys, found = keys[order], np.zeros((kinds, len(keys)), np.int64)
        edges = np.searchsorted(part_of(keys, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(edges)).tolist():
            asked = slice(edges[part], edges[part + 1])
            if (known := self.array(f"{name}-{part}.keys")) is not None:
                at = np.minimum(np.searchsorted(known, keys[asked]), len(known) - 1)
                found[:, order[asked]] = self.array(f"{name}-{part}.counts")[:, at] * (known[at] == keys[asked])
        return found

    def after(self, name: str, contexts: np.ndarray) -> np.ndarray:
        """What follows each context: the sum of all counts, and how many are 1, 2 and more."""
        return self.counts(f"after-{name}-1", key_of([contexts], len(contexts)), 4)

    def totals(self) -> tuple[int, int]:
        """How many words, end marks included, the model has learnt from, and how many different ones."""
        total, *kinds = self.after("words-1", key_of([], 1))[:, 0].tolist()
        return total, sum(kinds)

    def discounts(self, width: int) -> np.ndarray:
        """What is taken from counts of 0, 1, 2 and more; fixed values where the counts are too few to tell."""
        n = self.counts(f"counts-{width}-1", key_of([np.arange(1, 5, dtype=np.uint64)], 4))[0].astype(float)
        if n.all():
            taken = np.arange(1, 4) - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (taken > 0).all():
                return np.append(0, taken)
        return np.array([0, 0.5, 1, 1.5])

    def probabilities(self, columns: list[np.ndarray], discounts: list[np.ndarray], distinct: int) -> np.ndarray:
        """The probability of each n-gram's last word after the others."""
        n = len(columns[-1])
        p = np.full(n, 1 / (distinct + 1))
        for width, taken in enumerate(discounts, 1):
            words = columns[-width:]
            total, *kinds = self.after(f"ngrams-{width}", key_of(words[:-1], n))
            count = self.counts(f"ngrams-{width}", key_of(words, n))[0]
            mixed = (count - taken[np.minimum(count, 3)] + taken[1:] @ np.stack(kinds) * p) / np.maximum(total, 1)
            p = np.where(total > 0, mixed, p)
        return p


def score_texts(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``.

    Scores are log10 probabilities of the whole text with its end mark: ``score`` by the
    model, ``base_score`` by single words with 0.1 added to each count. ``n_known``
    counts the tokens that the model has seen. Null and empty texts consist of
    their end mark. Repeated rows are scored as often as they occur; other columns
    are not read.
    """
    def score(batches):
        own = Model(model.folder, model.order, model.parts)
        (total, distinct), hasher = own.totals(), Hasher(LOWER_BYTES)
        discounts = [own.discounts(width) for width in range(1, own.order + 1)]
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens, owner = tokens_of(block, hasher)
                count = own.counts("words-1", key_of([tokens], len(tokens)))[0]
                base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
                p = own.probabilities(ngram_columns(tokens, owner, own.order), discounts, distinct)
                sums = [np.bincount(owner, w, block.n) for w in (None, count > 0, base, np.log10(p))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[block.first_row : block.first_row + block.n], "n_tokens": sums[0], "n_known": sums[1].astype(np.int64),
                    "train_tokens": np.full(block.n, total), "base_score": sums[2], "score": sums[3], "perplexity": 10 ** (-sums[3] / sums[0])})

    return texts_of(documents, id_col, text_col).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
