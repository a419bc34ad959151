"""Fill-in-the-middle training texts: a text is cut at two lines and its middle moves to the end.

The three parts are exchanged inside one byte array: sentinels go in at the cuts,
then neighbouring parts swap places by reversing each of them and both together.
The same swaps in opposite order restore the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import small_batches, texts_of

#: Announce the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def swap(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchanges ``data[start:middle]`` and ``data[middle:end]`` in place by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; an unfinished last line counts."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def draws(seed: int, text_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the text's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if text_id is None else text_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def move_middle(text: bytes, first: int, second: int, form: str, sentinels: list[bytes]) -> bytes:
    """The text with its part between the two cuts at the end, each part behind its sentinel."""
    prefix, suffix, middle = sentinels
    data = bytearray(text)
    data[second:second] = suffix
    data[first:first] = middle
    data[0:0] = prefix
    at_middle = first + len(prefix)
    at_suffix = second + len(prefix) + len(middle)
    swap(data, at_middle if form == PREFIX_FIRST else 0, at_suffix, len(data))
    return bytes(data)


def restore_text(output: bytes, form: str, sentinels: list[bytes]) -> bytes:
    """The text that :func:`move_middle` was given, from its output and form."""
    if form == PLAIN:
        return output
    prefix, suffix, middle = sentinels
    data = bytearray(output)
    start = data.index(suffix)  # what stands before the suffix stays there
    end_of_suffix = data.index(middle if form == PREFIX_FIRST else prefix)
    swap(data, start, end_of_suffix, len(data))
    at_suffix = start + len(data) - end_of_suffix
    at_middle = data.index(middle)
    del data[at_suffix : at_suffix + len(suffix)]
    del data[at_middle : at_middle + len(middle)]
    del data[: len(prefix)]
    return bytes(data)


def _characters(part: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))


def _checked(sentinels: tuple[str, str, str]) -> list[bytes]:
    """Sentinels as bytes; one that can begin inside another could not be found again."""
    marks = [s.encode() for s in sentinels]
    overlap = any(a[i:].startswith(b[: len(a) - i]) for j, a in enumerate(marks) for k, b in enumerate(marks) for i in range(j == k, len(a)))
    if not all(marks) or overlap:
        raise ValueError(f"sentinels must be distinct, not empty and not overlap: {sentinels}")
    return marks


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """One row for each input row: ``doc_id, output, form, n, prefix_chars, middle_chars``; ``n`` counts the text's lines.

    Cuts and form are drawn from the seed and the id, so any run gives the same
    output, equal rows included. ``percent`` of the texts are rearranged, and of
    these ``suffix_first_percent`` put the suffix first (``spm``), the others the
    prefix (``psm``). Null and empty texts, and those that hold a sentinel, stay
    as they are (``plain``, without part lengths). A missing id is drawn for as an
    empty one. Other columns of the input are not read.
    """
    marks = _checked(sentinels)

    def rearrange(batches):
        for batch in batches:
            rows = []
            for text_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                text = text or b""
                ends, (h1, h2, h3, h4) = line_ends(text), draws(seed, text_id)
                n = len(ends)
                if not text or h3 % 100 >= percent or any(m in text for m in marks):
                    rows.append((text_id, text, PLAIN, n, None, None))
                    continue
                first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                form = SUFFIX_FIRST if h4 % 100 < suffix_first_percent else PREFIX_FIRST
                rows.append((text_id, move_middle(text, first, second, form, marks), form, n, _characters(text[:first]), _characters(text[first:second])))
            if rows:
                ids, outputs, forms, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(forms),
                                                  *(pa.array(c, pa.int64()) for c in numbers)], ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"])

    return texts_of(documents, id_col, text_col).mapInArrow(rearrange, "doc_id long, output string, form string, n long, prefix_chars long, middle_chars long")


def restore_texts(rearranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Adds ``restored``, the original text, to rows with ``output`` and ``form``; other columns stay."""
    marks = _checked(sentinels)
    small_batches(rearranged.sparkSession)

    def restore(batches):
        for batch in batches:
            texts = [restore_text(o, f, marks) for o, f in zip(batch.column("output").cast(pa.large_binary()).to_pylist(), batch.column("form").to_pylist())]
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    schema = rearranged.withColumn("restored", F.lit("")).schema
    return rearranged.mapInArrow(restore, schema)
