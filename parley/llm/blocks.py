"""Blocks of texts as byte arrays: word boundaries, word hashes and hashed totals.

A block joins the UTF-8 bytes of a few texts, with a line break before, between
and after them, so one NumPy pass handles every text and no word crosses texts.
Hashes have 64 bits; equal hashes are taken as equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
_U = np.uint64


def byte_table(excluded: str) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the ASCII characters that do not."""
    table = np.ones(256, bool)
    table[list(excluded.encode("ascii"))] = False
    return table


#: Everything but white space makes words.
SPACED_WORDS = byte_table(" \t\n\v\f\r")
#: Digits, ASCII letters and all other scripts make words; ASCII signs part them.
PLAIN_WORDS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
SAME_BYTES = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and leaves every other byte.
LOWER_BYTES = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def byte_codes(folded: np.ndarray = SAME_BYTES) -> np.ndarray:
    """A fixed random 64-bit code for each byte value after folding."""
    return mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))[folded]


def powers(n: int, base: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of byte ranges of a block, by prefix sums of a polynomial."""

    def __init__(self, folded: np.ndarray = SAME_BYTES):
        self.codes = byte_codes(folded)
        self.up = self.down = np.empty(0, _U)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            n = max(len(data) + 1, BLOCK_BYTES + BLOCK_BYTES // 4)
            self.up = powers(n)
            self.down = powers(n, pow(0x2545F4914F6CDD1D, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, _U)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def ranges(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.down[starts] + (ends - starts).astype(_U))


class Block:
    """Some texts of one batch, in order: ``starts`` and ``ends`` are their byte ranges in ``data``."""

    def __init__(self, texts: list[bytes], first_row: int = 0):
        self.first_row, self.n = first_row, len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.raw = b"\n" + b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(self.raw, np.uint8)
        self.starts = 1 + np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths

    def spans(self, in_span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes whose value is marked in the table ``in_span``."""
        edges = np.flatnonzero(np.diff(in_span[self.data].view(np.int8)))  # starts and ends take turns
        return edges[::2] + 1, edges[1::2] + 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of the ascending positions lies in."""
        counts = np.diff(np.append(np.searchsorted(positions, self.starts), len(positions)))
        return np.repeat(np.arange(self.n), counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.ends] - sums[self.starts]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a text column into blocks of about ``limit`` bytes; a longer text is a block of its own. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    part, size, first = [], 0, 0
    for row, text in enumerate(column.cast(pa.large_binary()) if len(column) else ()):
        text = text.as_py() or b""
        if part and size + len(text) > limit:
            yield Block(part, first)
            part, size, first = [], 0, row
        part.append(text)
        size += len(text)
    if part:
        yield Block(part, first)


def ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words inside a text, at the index of its first word; 0 where the text ends before."""
    out = np.zeros(len(words), _U)
    if len(words) >= n:
        m = len(words) - n + 1
        h = words[:m].copy()
        for i in range(1, n):
            h = h * _U(0x9E3779B97F4A7C15) + words[i : i + m]
        h = mix(h) | _U(1)
        h[owner[:m] != owner[n - 1 :]] = 0
        out[:m] = h
    return out


def add_up(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], slices: int = 32) -> np.ndarray:
    """Sums one fixed-size array of counts over all partitions.

    ``count`` turns a partition into an int64 array whose last axis is a multiple
    of ``slices``. The arrays are summed slice by slice on the executors, so the
    driver receives one array whatever the number of partitions.
    """
    def partial(batches):
        total = count(batches)
        cut = np.split(total, slices, axis=-1)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(slices), pa.int32()), "shape": [list(cut[0].shape)] * slices,
            "counts": [np.ascontiguousarray(c).tobytes() for c in cut]})

    def merge(batches):
        sums, shape = {}, None
        for batch in batches:
            for k, counts, shape in zip(*(batch.column(c).to_pylist() for c in ("slice", "counts", "shape")), strict=True):
                values = np.frombuffer(counts, np.int64)
                sums[k] = sums[k] + values if k in sums else values
        if sums:
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(list(sums), pa.int32()), "shape": [shape] * len(sums),
                "counts": [v.tobytes() for v in sums.values()]})

    schema = "slice int, shape array<long>, counts binary"
    rows = df.mapInArrow(partial, schema).repartition(slices, "slice").mapInArrow(merge, schema).collect()
    if not rows:  # a table without partitions
        return count(iter(()))
    return np.concatenate([np.frombuffer(r["counts"], np.int64).reshape(r["shape"]) for r in sorted(rows, key=lambda r: r["slice"])], axis=-1)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lowers the session's rows per Arrow batch where it has Spark's default."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(rows))


def texts_of(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that text operators need, under fixed names, whatever else the table holds.

    Texts are long, so workers get fewer of them at a time than Spark's default
    of 10,000 rows, unless the session asks for a number of its own.
    """
    small_batches(df.sparkSession)
    return df.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
