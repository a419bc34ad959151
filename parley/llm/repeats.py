"""Removal of long passages that repeat across texts, by suffix arrays of what surrounds shared anchors.

Every stretch of ``min_bytes`` bytes holds an anchor: the 24-byte string whose hash
is smallest there. Equal stretches hold the same anchor at the same place, so only
anchors that two texts share can lie in a repeat. The work has three steps:

1. Anchors are grouped by hash; those of a single text drop out.
2. What surrounds the others (every stretch around the anchor) is dealt by the anchor.
   Surroundings of a common anchor are dealt twice, by the
   anchor with the bytes before it and by the anchor with those after it: each stretch
   holds one of the two whole, and texts that share little more than the anchor part.
   Each group range gets an enhanced suffix array; a large group is first parted by more bytes. A scan with a stack over its
   common-prefix lengths walks the tree of prefix intervals; an interval whose
   occurrences have different bytes before them is a maximal repeat, and all its
   occurrences are reported, not only neighbours.
3. In each text, occurrences that also start in a text with a smaller id are cut out.

Rows that share a key are merged in each task before they are shuffled, so a passage
that a third of all texts share sends one row from each task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import Block, Hasher, add_up, blocks, mix, small_batches

MIN_BYTES = 50
GRAM = 24
#: Anchors that a task gathers before it hands them on.
GATHERED = 700_000
PACKED = "part int, kind int, a binary, b binary, c binary, d binary"
#: Surroundings in one suffix array.
ARRAY_ROWS = 8_000
#: Anchors are counted in so many groups. Those of a group that occurs more often than
#: ``COMMON`` are dealt twice; in collections so large that every group does, all are.
ANCHOR_GROUPS = 1 << 18
COMMON = 20_000
ANCHOR, FOUND, BEFORE, AFTER, AROUND = 0, 1, 2, 3, 4


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, at the index of the first."""
    span, out = 1, values
    while span * 2 <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return out if span == width else pick(out[: len(out) - (width - span)], out[width - span :])


def anchor_keys(hasher: Hasher, prefix: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of the anchor at each position."""
    return mix((prefix[at + GRAM] - prefix[at]) * hasher.down[at])


def find_anchors(block: Block, hasher: Hasher, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches of ``min_bytes`` bytes of a block's texts."""
    n, width = len(block.data), min_bytes - GRAM + 1
    if n < min_bytes:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    prefix = hasher.prefix(block.data)
    grams = (prefix[GRAM:] - prefix[:-GRAM]) * hasher.down[: n - GRAM + 1]
    order = ((grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    np.maximum(order, 1, out=order)  # 0 marks positions where no stretch starts
    least = _slide(order, width, np.minimum)
    for a, b in zip(block.starts.tolist(), block.ends.tolist()):
        least[max(a, b - min_bytes + 1) : b + 1] = 0  # no stretch starts here
    least[: int(block.starts[0])] = 0
    edge = np.zeros(width - 1, np.uint32)
    top = _slide(np.concatenate([edge, least, edge]), width, np.maximum)
    at = np.flatnonzero(order == top)
    return at, anchor_keys(hasher, prefix, at)


def _press(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values).data.cast("B"), "zstd", asbytes=True) if values.size else b""


def _release(packed: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), dtype) if packed else np.empty(0, dtype)


def _deal(kind: int, part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the part's share of every column as compressed bytes."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    cut = [[_press(x) for x in np.split(c[order], first[1:])] if len(parts) else [] for c in columns]
    cut += [[b""] * len(parts)] * (4 - len(cut))
    return pa.RecordBatch.from_pydict({
        "part": pa.array(parts, pa.int32()), "kind": pa.array([kind] * len(parts), pa.int32()),
        **{name: pa.array(c, pa.binary()) for name, c in zip("abcd", cut, strict=True)}})


def _gather(batches, kinds: dict[int, list]) -> dict[int, list[np.ndarray]]:
    """Joins the columns of all rows of a partition by kind; ``kinds`` has the columns' types."""
    held = {k: [[] for _ in types] for k, types in kinds.items()}
    for batch in batches:
        columns = [batch.column(c) for c in "abcd"]
        for i, kind in enumerate(batch.column("kind").to_pylist()):
            for parts, column, dtype in zip(held[kind], columns, kinds[kind]):
                parts.append(_release(column[i].as_py(), dtype))
    return {k: [np.concatenate(p) if p else np.empty(0, t) for p, t in zip(parts, kinds[k], strict=True)] for k, parts in held.items()}


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of a byte matrix, eight bytes at a time."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    h = np.zeros(len(rows), np.uint64)
    for w in range(words.shape[1]):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + words[:, w])
    return h


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)


def _shared(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, and for each place in it whether two different rows have the key."""
    order = np.argsort(keys)
    first, sorted_rows = _runs(keys[order]), rows[order]
    if not len(first):
        return order, np.empty(0, bool)
    many = np.minimum.reduceat(sorted_rows, first) != np.maximum.reduceat(sorted_rows, first)
    return order, np.repeat(many, np.diff(np.append(first, len(keys))))


def common_anchors(texts: DataFrame, min_bytes: int) -> np.ndarray:
    """Which groups of anchors occur more often than ``COMMON``."""
    def count(batches):
        hasher, total = Hasher(), np.zeros(ANCHOR_GROUPS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += np.bincount((find_anchors(block, hasher, min_bytes)[1] % np.uint64(ANCHOR_GROUPS)).astype(np.int64), minlength=ANCHOR_GROUPS)
        return total

    return add_up(texts.select("text"), count) > COMMON


def shared_anchors(texts: DataFrame, parts: int, min_bytes: int) -> DataFrame:
    """``row_key, anchors``: the places of anchors that also stand in another row, as 32-bit integers."""
    deal_rows = lambda rows, at: _deal(FOUND, (rows.view(np.uint64) % np.uint64(parts)).astype(np.int32), rows, at)

    def find(batches):
        hasher, held, size = Hasher(), [], 0

        def flush():
            keys, rows, at = (np.concatenate(x) for x in zip(*held, strict=True))
            order, many = _shared(keys, rows)
            keys, rows, at = keys[order], rows[order], at[order]
            yield deal_rows(rows[many], at[many])
            once = np.zeros(len(keys), bool)
            once[_runs(keys)] = True
            known = once & many  # a witness for others; its own row knows already
            keep = once | ~many
            keys, rows, at = keys[keep], rows[keep], np.where(known, -1, at)[keep]
            order = np.argsort(rows, kind="stable")
            keys, rows, at = keys[order], rows[order], at[order]
            yield _deal(ANCHOR, (keys % np.uint64(parts)).astype(np.int32), (keys >> np.uint64(32)).astype("<u4"), (keys >> np.uint64(16)).astype("<u2"), rows, at)

        for batch in batches:
            row_keys = np.asarray(batch.column("row_key"))
            for block in blocks(batch.column("text")):
                at, keys = find_anchors(block, hasher, min_bytes)
                owner = block.owners(at)
                held.append((keys, row_keys[block.first_row + owner], (at - block.starts[owner]).astype("<i4")))
                size += len(at)
                if size >= GATHERED:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def match(batches):
        got = _gather(batches, {ANCHOR: ["<u4", "<u2", "<i8", "<i4"], FOUND: ["<i8", "<i4"]})
        high, low, rows, at = got[ANCHOR]
        order, many = _shared(high.astype(np.uint64) << np.uint64(16) | low, rows)
        order = order[many & (at[order] >= 0)]
        found = [np.concatenate(x) for x in zip(got[FOUND], (rows[order], at[order]), strict=True)]
        yield deal_rows(*found)

    def by_row(batches):
        rows, at = _gather(batches, {FOUND: ["<i8", "<i4"]})[FOUND]
        order = np.lexsort((at, rows))
        rows, at = rows[order], at[order]
        first = _runs(rows)
        yield pa.RecordBatch.from_pydict({"row_key": pa.array(rows[first], pa.int64()), "anchors": pa.array([x.tobytes() for x in np.split(at, first[1:])] if len(first) else [], pa.binary())})

    found = texts.select("row_key", "text").mapInArrow(find, PACKED).repartitionById(parts, F.col("part")).mapInArrow(match, PACKED)
    return found.repartitionById(parts, F.col("part")).mapInArrow(by_row, "row_key long, anchors binary")


def suffix_order(rows: np.ndarray) -> np.ndarray:
    """The ascending order of equally long byte strings, eight bytes at a time; only ties are looked at again."""
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    group = np.cumsum(np.append(False, words[order[1:], 0] != words[order[:-1], 0])) if len(order) else order
    for w in range(1, words.shape[1]):
        tied = np.zeros(len(order), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        again = np.lexsort((words[order[at], w], group[at]))
        order[at] = order[at][again]
        split = np.append(False, (group[1:] != group[:-1]) | (words[order[1:], w] != words[order[:-1], w]))
        group = np.cumsum(split)
    return order


def maximal_repeats(common: list[int], before: list[int], least: int) -> list[tuple[int, int, int]]:
    """Intervals ``(first, last, length)`` of a sorted suffix array that are maximal repeats of ``least`` bytes or more.

    ``common[i]`` is the length that suffixes i and i+1 share. ``before[i]`` is the
    byte before suffix i, or -1 at the edge of what is known, which counts as
    different from all others. An interval is reported if the bytes before differ.
    """
    found, stack = [], []  # open intervals: shared length, first suffix, byte before (-1: several)
    for i, shared in enumerate([*common, 0]):
        first, left = i, before[i]
        while stack and stack[-1][0] > shared:
            length, start, byte = stack.pop()
            byte = byte if byte == left else -1
            if byte < 0:
                found.append((start, i, length))
            first, left = start, byte
        if shared >= least:
            if stack and stack[-1][0] == shared:
                if stack[-1][2] != left:
                    stack[-1] = (shared, stack[-1][1], -1)
            else:
                stack.append((shared, first, left))
    return found


def repeated_around(around: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For byte strings around anchors: from and to which byte each repeats in a string with a smaller id.

    ``left`` and ``right`` bound the known bytes of each row of ``around``.
    Strings without such a repeat get an empty range.
    """
    width, (n, size) = around.shape[1] - min_bytes + 1, around.shape
    low, high = np.full(n, size, np.int64), np.zeros(n, np.int64)
    row, offset = np.divmod(np.arange(n * width), width)
    real = (offset >= left[row]) & (offset + min_bytes <= right[row])
    row, offset = row[real], offset[real]
    # only suffixes whose first min_bytes bytes occur again go into the array
    hasher = Hasher()
    prefix = hasher.prefix(around.reshape(-1))
    start = row * size + offset
    keys = hasher.ranges(prefix, start, start + min_bytes)
    order, many = _shared(keys, ids[row])
    chosen = np.sort(order[many])
    row, offset = row[chosen], offset[chosen]
    if not len(row):
        return low, high
    padded = np.pad(np.where(np.arange(size) < right[:, None], around, 0), ((0, 0), (0, width)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, size, axis=1)[row, offset]
    order = suffix_order(suffixes)
    row, offset, suffixes = row[order], offset[order], suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    length = right[row] - offset
    common = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), size), np.minimum(length[1:], length[:-1]))
    before = np.where(offset > left[row], around[row, np.maximum(offset - 1, 0)].astype(np.int64), -1)
    groups = maximal_repeats(common.tolist(), before.tolist(), min_bytes)
    if groups:
        first, last, shared = np.array(groups).T
        count = last - first + 1
        member = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        smallest = np.minimum.reduceat(ids[row[member]], np.cumsum(count) - count)
        later = ids[row[member]] > np.repeat(smallest, count)
        member, shared = member[later], np.repeat(shared, count)[later]
        np.minimum.at(low, row[member], offset[member])
        np.maximum.at(high, row[member], offset[member] + shared)
    return low, high


def repeated_in_parts(around: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``repeated_around`` finds, from suffix arrays of at most ``ARRAY_ROWS`` strings.

    Stretches that start in a range of offsets have their middle bytes in common, so
    strings are grouped by these. The offsets of a group that is too large are halved,
    which leaves more bytes in common, down to one offset, where equal bytes are the repeat.
    """
    n, size = around.shape
    low, high = np.full(n, size, np.int64), np.zeros(n, np.int64)
    todo = [(np.arange(n), 0, size - min_bytes + 1)]
    while todo:
        rows, a, b = todo.pop()
        rows = rows[np.maximum(left[rows], a) + min_bytes <= np.minimum(right[rows], b - 1 + min_bytes)]
        key = _row_hashes(around[rows, b - 1 : a + min_bytes])
        order = np.argsort(key)
        rows, first, begin = rows[order], np.append(_runs(key[order]), len(order)), 0
        if b - a == 1:
            if len(rows):
                later = rows[ids[rows] > np.repeat(np.minimum.reduceat(ids[rows], first[:-1]), np.diff(first))]
                low[later], high[later] = np.minimum(low[later], a), np.maximum(high[later], a + min_bytes)
            continue
        while begin < len(rows):
            end = int(first[max(np.searchsorted(first, begin + ARRAY_ROWS, "right") - 1, np.searchsorted(first, begin, "right"))])
            some, begin = rows[begin:end], end
            if len(some) > ARRAY_ROWS:
                todo += [(some, a, (a + b) // 2), (some, (a + b) // 2, b)]
                continue
            width = b - 1 + min_bytes - a
            start, stop = repeated_around(around[some, a : a + width], np.clip(left[some] - a, 0, width), np.clip(right[some] - a, 0, width), ids[some], min_bytes)
            real = start < stop
            some = some[real]
            low[some], high[some] = np.minimum(low[some], start[real] + a), np.maximum(high[some], stop[real] + a)
    return low, high


def repeated_spans(texts: DataFrame, anchors: DataFrame, parts: int, min_bytes: int) -> DataFrame:
    """``row_key, spans``: the byte ranges of each text that repeat in one with a smaller id, as pairs of 32-bit integers."""
    reach = min_bytes - GRAM
    size = reach + min_bytes
    # the offsets at which stretches start that hold the bytes before the anchor, and those after it
    sides = {BEFORE: (0, reach // 2 + 1), AFTER: (reach // 2 + 1, reach + 1), AROUND: (0, reach + 1)}
    common = texts.sparkSession.sparkContext.broadcast(common_anchors(texts, min_bytes))
    deal_rows = lambda rows, low, high: _deal(FOUND, (rows.view(np.uint64) % np.uint64(parts)).astype(np.int32), rows, np.stack([low, high], 1).astype("<i4"))

    def merge(around, row, ids, where):
        """Of equal surroundings only those with the smallest id stay; the others are repeats as a whole."""
        at, left, right = where.T
        key = _row_hashes(around) ^ mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))
        order = np.lexsort((ids, key))
        first = _runs(key[order])
        smallest = np.repeat(ids[order[first]], np.diff(np.append(first, len(order))))
        again = order[(ids[order] > smallest)]
        whole = again[right[again] - left[again] >= min_bytes]
        return order[ids[order] == smallest], (row[whole], at[whole] + left[whole], at[whole] + right[whole])

    def surround(batches):
        hasher = Hasher()
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows = slice(block.first_row, block.first_row + block.n)
                anchors = [np.frombuffer(x, "<i4") for x in batch.column("anchors")[rows].to_pylist()]
                owner = np.repeat(np.arange(block.n), [len(x) for x in anchors])
                at = block.starts[owner] + np.concatenate(anchors)
                often = common.value[anchor_keys(hasher, hasher.prefix(block.data), at) % np.uint64(ANCHOR_GROUPS)]
                at -= reach
                left = np.maximum(block.starts[owner] - at, 0)
                right = np.minimum(block.ends[owner] - at, size)
                data = np.pad(block.data, (size, size))
                around = np.lib.stride_tricks.sliding_window_view(data, size)[at + size]
                cell = np.arange(size)
                around = np.where((cell >= left[:, None]) & (cell < right[:, None]), around, 0)
                names, ids = (np.asarray(batch.column(c)[rows]) for c in ("row_key", "doc_id"))
                where = np.stack([at - block.starts[owner], left, right], 1).astype("<i4")
                names, ids = names[owner], ids[owner]
                keep, spans = merge(around, names, ids, where)
                yield deal_rows(*spans)
                around, names, ids, where, often = around[keep], names[keep], ids[keep], where[keep], often[keep]
                for side, (a, b) in sides.items():
                    width = b - 1 + min_bytes - a
                    at, left, right = where[:, 0] + a, np.clip(where[:, 1] - a, 0, width), np.clip(where[:, 2] - a, 0, width)
                    some = (right - left >= min_bytes) & (often != (side == AROUND))
                    key = _row_hashes(around[some, b - 1 : a + min_bytes])
                    yield _deal(side, (key % np.uint64(parts)).astype(np.int32), around[some, a : a + width], names[some], ids[some], np.stack([at, left, right], 1)[some].astype("<i4"))

    def compare(batches):
        kinds = ["u1", "<i8", "<i8", "<i4"]
        got = _gather(batches, {**dict.fromkeys(sides, kinds), FOUND: ["<i8", "<i4"]})
        rows, spans = got[FOUND][0], got[FOUND][1].reshape(-1, 2)
        yield deal_rows(rows, spans[:, 0], spans[:, 1])
        for side, (a, b) in sides.items():
            around, names, ids, where = got.pop(side)
            around, where = around.reshape(-1, b - 1 + min_bytes - a), where.reshape(-1, 3)
            if len(around):
                keep, spans = merge(around, names, ids, where)
                yield deal_rows(*spans)
                around, names, ids, where = around[keep], names[keep], ids[keep], where[keep]
                at, left, right = where.T
                low, high = repeated_in_parts(around, left, right, ids, min_bytes)
                real = low < high
                yield deal_rows(names[real], (at + low)[real], (at + high)[real])

    def by_row(batches):
        rows, spans = _gather(batches, {FOUND: ["<i8", "<i4"]})[FOUND]
        spans = spans.reshape(-1, 2)
        order = np.lexsort((spans[:, 0], rows))
        rows, spans = rows[order], spans[order]
        first = _runs(rows)
        yield pa.RecordBatch.from_pydict({"row_key": pa.array(rows[first], pa.int64()), "spans": pa.array([x.tobytes() for x in np.split(spans, first[1:])] if len(first) else [], pa.binary())})

    near = texts.join(anchors, "row_key").mapInArrow(surround, PACKED)
    found = near.repartitionById(parts, F.col("part")).mapInArrow(compare, PACKED)
    return found.repartitionById(parts, F.col("part")).mapInArrow(by_row, "row_key long, spans binary")


def cut_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the given byte ranges, and the ranges once those that touch are joined."""
    joined: list[list[int]] = []
    for a, b in spans.tolist():
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], b)
        else:
            joined.append([a, b])
    edges = [0, *(x for span in joined for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), [tuple(x) for x in joined]


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                   digests: bool = False, parts: int | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row for each input row: its text without what a text with a smaller id also says.

    A byte goes if a string of ``min_bytes`` bytes that covers it also starts in a
    text with a smaller id. All strings are judged on the input. Returns
    ``doc_id, n_bytes, n_removed, spans`` (byte ranges removed) ``, kept``; the
    kept bytes are binary, as a cut may part a character. With ``digests`` the
    number of spans and the SHA-256 of the kept bytes stand in their place.
    Null and empty texts stay empty. Rows without an id are neither cut nor
    compared; rows with equal ids don't affect each other. Other columns are not
    read, but for those named in ``carry``, which come back in the struct ``carried``;
    ``kept`` is then text, without what is left of parted characters.
    """
    if min_bytes < 2 * GRAM:
        raise ValueError(f"min_bytes must be at least {2 * GRAM}")
    small_batches(documents.sparkSession)
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids, text = F.col(f"`{id_col}`").cast("long"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    carried = [F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried")] if carry else []
    texts = documents.select(ids.alias("doc_id"), text.alias("text"), *carried).withColumn("row_key", F.xxhash64("doc_id", "text"))
    known = texts.where("doc_id is not null")
    # of equal texts only the first needs a comparison: the others go as a whole
    digest = known.select("row_key", "doc_id", F.md5("text").alias("digest"))
    first = digest.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = digest.join(first, "digest").where("doc_id > first_id").select("row_key").distinct()
    anchors = shared_anchors(known, parts, min_bytes).join(copies, "row_key", "left_anti")
    spans = repeated_spans(texts, anchors, parts, min_bytes)
    columns = "n_spans long, kept_sha256 string" if digests else f"spans array<struct<start:long,end:long>>, kept {'string' if carry else 'binary'}"

    def cut(batches):
        for batch in batches:
            out = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": []}
            kept, removed = [], []
            for text, spans, copy in zip(*(batch.column(c) for c in ("text", "spans", "copy")), strict=True):
                text, spans = text.as_py().encode(), np.frombuffer(spans.as_py() or b"", "<i4").reshape(-1, 2)
                if copy.as_py() and len(text) >= min_bytes:
                    spans = np.array([[0, len(text)]])
                rest, joined = cut_spans(text, spans)
                out["n_bytes"].append(len(text))
                out["n_removed"].append(len(text) - len(rest))
                removed.append(joined)
                kept.append(hashlib.sha256(rest).hexdigest() if digests else rest)
            if digests:
                out |= {"n_spans": pa.array([len(x) for x in removed], pa.int64()), "kept_sha256": pa.array(kept, pa.string())}
            else:
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                out |= {"spans": pa.array([[{"start": a, "end": b} for a, b in x] for x in removed], pa.list_(span)), "kept": pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if carry else pa.array(kept, pa.binary())}
            out |= {k: pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed")}
            if carry:
                out["carried"] = batch.column("carried")
            yield pa.RecordBatch.from_pydict(out)

    if carry:
        columns += f", carried {texts.schema['carried'].dataType.simpleString()}"
    marked = texts.join(spans, "row_key", "left").join(copies.withColumn("copy", F.lit(True)), "row_key", "left")
    return marked.mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, {columns}")


def cut_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """All rows and columns of ``documents``, with repeated passages cut from the texts.

    Characters of which a cut has left only some bytes go too. Null texts become empty.
    """
    cut = remove_repeats(documents, id_col, text_col, carry=documents.columns, **options)
    return cut.select(*(F.col("kept").alias(c) if c == text_col else F.col(f"carried.`{c}`").alias(c) for c in documents.columns))
