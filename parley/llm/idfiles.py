"""Token-id files: one array of ids for many texts, with Elias-Fano coded boundaries.

Layout, all little-endian: the magic bytes, eight 64-bit numbers (texts, ids, bytes
per id, low bits per boundary, select samples, bytes of high bits, bytes of low
bits, 0), the texts' ids as 64-bit integers, the select samples, the high bits, the
low bits, and the token ids. A boundary costs about two bits and its low bits, and
``Boundaries.select`` finds any of them without expanding the others.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.blocks import blocks, texts_of
from parley.llm.encoding import encoder_of, share_tokenizer
from parley.session import qualified

MAGIC = b"TOKENS\x00\x01"
#: A file closes once it has so many ids; only a longer text makes it larger.
IDS_PER_FILE = 8_000_000
SAMPLE_EVERY = 256
NO_ID = np.iinfo(np.int64).min


class Boundaries:
    """Ascending numbers, split into packed low bits and unary high bits."""

    def __init__(self, n: int, low_bits: int, samples: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.n, self.low_bits, self.samples, self.high, self.low = n, low_bits, samples, high, low

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        bits[ones] = True
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, ones[::SAMPLE_EVERY].astype("<i8"), np.packbits(bits, bitorder="little"), np.packbits(low.astype(bool), bitorder="little"))

    def _low(self, i: int) -> int:
        first = i * self.low_bits
        part = self.low[first >> 3 : (first + self.low_bits + 7) >> 3].tobytes()
        return int.from_bytes(part, "little") >> (first & 7) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """The i-th number, found from the nearest sample of the high bits."""
        at, left = int(self.samples[i // SAMPLE_EVERY]), i % SAMPLE_EVERY
        byte = at >> 3
        left += int(self.high[byte] & ((1 << (at & 7)) - 1)).bit_count()
        while left >= (count := int(self.high[byte]).bit_count()):
            left, byte = left - count, byte + 1
        bit = [b for b in range(8) if self.high[byte] >> b & 1][left]
        return (byte * 8 + bit - i) << self.low_bits | self._low(i)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (ones - np.arange(self.n)) << self.low_bits | low @ (1 << np.arange(self.low_bits, dtype=np.int64))


def pack_file(text_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    b = Boundaries.of(ends)
    head = np.array([len(ends), len(ids), ids.itemsize, b.low_bits, len(b.samples), len(b.high), len(b.low), 0], "<i8")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, text_ids.astype("<i8"), b.samples, b.high, b.low, ids))])


def open_file(content: bytes) -> tuple[np.ndarray, Boundaries, np.ndarray]:
    """Text ids, boundaries (where each text ends) and token ids of a file's content."""
    if content[:8] != MAGIC:
        raise ValueError("not a token-id file")
    n, n_ids, size, low_bits, samples, high, low, _ = np.frombuffer(content, "<i8", 8, 8).tolist()
    at, parts = 72, []
    for kind, count in (("<i8", n), ("<i8", samples), ("u1", high), ("u1", low), (f"<u{size}", n_ids)):
        parts.append(np.frombuffer(content, kind, count, at))
        at += parts[-1].nbytes
    return parts[0], Boundaries(n, low_bits, *parts[1:4]), parts[4]


def put_file(folder: str, name: str, content: bytes) -> None:
    """Writes a file whole: under another name first, so a retried task leaves no half file."""
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(folder.replace("file:/", "file:///") if folder.startswith("file:/") and not folder.startswith("file://") else folder)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(part := f"{base}/.{name}-{uuid.uuid4().hex}") as out:
        out.write(content)
    filesystem.move(part, f"{base}/{name}")


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text", partitions: int | None = None, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Encodes every text and writes the ids to files in ``folder``, in ascending order of id.

    ``folder`` must be one that all executors reach. ``end_id`` is added to each
    text. Null and empty texts have only that. Rows with equal ids are all
    written, ordered by a hash of the text; rows without an id come first.
    Returns one row for each file: ``file, n_texts, start``, the last being the
    number of ids in all files before it. An empty table gives one file without texts.
    """
    spark = documents.sparkSession
    folder = qualified(spark, folder)
    shared, last = share_tokenizer(spark, tokenizer_path), [] if end_id is None else [end_id]
    order = ["doc_id", F.xxhash64("text")]
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts_of(documents, id_col, text_col).repartitionByRange(partitions, *order).sortWithinPartitions(*order)

    def write(batches):
        encoder, part, files = encoder_of(shared), TaskContext.get().partitionId(), 0
        held, size = [], 0

        def close():
            text_ids, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            name = f"ids-{part:06d}-{files:06d}.bin"
            put_file(folder, name, pack_file(text_ids, np.cumsum(counts), ids))
            return pa.RecordBatch.from_pydict({"file": [name], "n_texts": [len(counts)], "n_ids": [len(ids)]})

        for batch in batches:
            text_ids = np.asarray(batch.column("doc_id").fill_null(NO_ID))
            for block in blocks(batch.column("text")):
                ids, ends = encoder.encode_block(block)
                ids = np.insert(ids, np.repeat(ends, len(last)), np.tile(np.array(last, ids.dtype), len(ends)))
                counts = np.diff(ends, prepend=0) + len(last)
                held.append((text_ids[block.first_row : block.first_row + block.n], counts, ids))
                size += len(ids)
                if size >= ids_per_file:
                    yield close()
                    held, size, files = [], 0, files + 1
        if held:
            yield close()

    written = ordered.mapInArrow(write, "file string, n_texts long, n_ids long").collect()
    if not written:
        none = np.empty(0, np.int64)
        put_file(folder, name := "ids-000000-000000.bin", pack_file(none, none, none.astype("<u4")))
        written = [(name, 0, 0)]
    files = spark.createDataFrame(written, "file string, n_texts long, n_ids long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "n_texts", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row for each text in the files: its id, place in the whole sequence of ids, length and checksum."""
    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                text_ids, boundaries, ids = open_file(content.as_py())
                ends = np.fromiter(map(boundaries.select, range(boundaries.n)), np.int64, boundaries.n)
                starts = np.append(0, ends)[:-1]
                wide = memoryview(ids.astype("<u4")).cast("B")
                yield pa.RecordBatch.from_pydict({
                    "file": [path.rpartition("/")[2]] * len(ends), "doc_id": pa.array(text_ids, mask=text_ids == NO_ID), "start_in_file": starts,
                    "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(wide[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]})

    texts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "content")
             .mapInArrow(read, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"))
    return texts.join(files.select("file", "start"), "file").select("doc_id", (F.col("start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
