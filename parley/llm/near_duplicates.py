"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A shingle is five words in a row; its weight is its count in the text times the
rarity of its most common word, so one odd word does not outweigh the rest. The
improved consistent weighted sampling scheme draws the same shingle from two texts
with a chance equal to their weighted Jaccard similarity. Three draws make a band;
texts that share one of twelve bands are candidates (two texts of similarity 0.8
share one with a chance of 0.9998). Each candidate is first compared with three
central members of its band, and exact weighted Jaccard decides. Where a band still
holds several components after that, the texts outside its largest component are
compared with all others of the band. Pairs within one component are skipped, for they
could not change a class. Classes are the connected components of the links; equal
texts are one node from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.blocks import LOWER_BYTES, PLAIN_WORDS, Block, Hasher, add_up, blocks, mix, ngrams, texts_of
from parley.llm.components import connected_components
from parley.session import materialize

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_ROWS = 12, 3
#: Counters for how many texts have a word; rarity needs no more.
WORD_BUCKETS = 1 << 16
#: Shingle bytes of one band that a task compares; larger bands are split into blocks that meet in pairs.
BAND_BYTES = 8 << 20


def _words(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = block.spans(PLAIN_WORDS)
    return hasher.ranges(hasher.prefix(block.data), starts, ends), block.owners(starts)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """1 + ln(texts / texts with the word), by hash bucket, over all texts."""
    def count(batches):
        total, hasher = np.zeros((2, WORD_BUCKETS), np.int64), Hasher(LOWER_BYTES)
        for batch in batches:
            total[1, 0] += len(batch.column("text"))
            for block in blocks(batch.column("text")):
                words, owner = _words(block, hasher)
                seen = np.unique(owner * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64))
                total[0] += np.bincount(seen % WORD_BUCKETS, minlength=WORD_BUCKETS)
        return total

    total = add_up(texts.select("text"), count)
    return (1 + np.log((total[1, 0] + 1) / (total[0] + 1))).astype(np.float32)


def weighted_shingles(block: Block, hasher: Hasher, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, hash and weight, ordered by text and hash. A shorter text is one shingle."""
    words, owner = _words(block, hasher)
    sizes = np.bincount(owner, minlength=block.n)
    first = np.cumsum(sizes) - sizes
    shingles = ngrams(words, owner, SHINGLE_WORDS)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):
        part = words[first[i] : first[i] + sizes[i]]
        shingles[first[i]] = ngrams(part, np.zeros(len(part)), len(part))[0]
    rare = rarity[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)]
    least = rare.copy()
    for i in range(1, SHINGLE_WORDS):
        least[:-i] = np.where(owner[i:] == owner[:-i], np.minimum(least[:-i], rare[i:]), least[:-i]) if len(rare) > i else least[:-i]
    at = np.flatnonzero(shingles)
    at = at[np.argsort(shingles[at])]
    at = at[np.argsort(owner[at], kind="stable")]
    owner, shingles, least = owner[at], shingles[at], least[at]
    new = np.append(True, (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])) if len(at) else np.empty(0, bool)
    runs = np.flatnonzero(new)
    count = np.diff(np.append(runs, len(at)))
    return owner[runs], shingles[runs], (least[runs] * count).astype(np.float32)


def band_keys(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text that has shingles, a 64-bit key for each band.

    One draw minimises ln a = ln c - r (t - b + 1) with t = floor(ln w / r + b) over
    the shingles, where r and c follow a gamma distribution with shape 2 and b is
    uniform, all fixed by the shingle and the draw. The minimum itself names the draw.
    """
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, np.int64)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    log_w, unit = np.log(weights), np.float32(2.0**-16)
    part = lambda h, shift: ((h >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.float32) * unit + unit / 2
    for draw in range(BANDS * BAND_ROWS if len(starts) else 0):
        h = (shingles ^ np.uint64(0x9E3779B97F4A7C15 * (draw + 1) & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        r = -np.log(part(h, 48) * part(h, 32))
        c = -np.log(part(h, 16) * part(h ^ (h >> np.uint64(29)), 0))
        b = part(h * np.uint64(0x2545F4914F6CDD1D), 48)
        t = np.floor(log_w / r + b)
        least = np.minimum.reduceat(np.log(c) - r * (t - b + 1), starts)
        band = draw // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + least.view(np.uint32) + np.uint64(draw + 1))
    return owner[starts], keys


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Similarity of two weighted sets given as ascending hashes and their weights."""
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    same = b[at] == a if len(b) else np.zeros(len(a), bool)
    both = float(np.minimum(wa[same], wb[at[same]]).sum())
    return both / max(float(wa.sum()) + float(wb.sum()) - both, 1e-9)


def links_between(table: pa.Table, similarity: float) -> pa.Table:
    """Links of the texts marked ``outside`` to texts of other components, one for each text and component.

    An inverted index over the given texts adds up what each shares with the others.
    A text is passed over if shingles that no other text has make up too much of it.
    """
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    node, component = (table.column(c).to_numpy() for c in ("node", "component"))
    shingles, weights = read("shingles", "<u8"), np.concatenate(read("weights", "<f4"))
    ends = np.cumsum([len(x) for x in shingles])
    owner = np.repeat(np.arange(len(node)), np.diff(ends, prepend=0))
    _, term, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    postings, first = np.argsort(term, kind="stable"), np.cumsum(count) - count
    total = np.bincount(owner, weights, len(node))
    shared = np.bincount(owner, weights * (count[term] > 1), len(node))
    found = []
    for i in np.flatnonzero(table.column("outside").to_numpy() & (shared >= similarity * total)):
        mine = slice(ends[i - 1] if i else 0, ends[i])
        size = count[term[mine]]
        done = np.cumsum(size)
        at = postings[np.repeat(first[term[mine]] - done + size, size) + np.arange(done[-1] if len(done) else 0)]
        both = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weights[mine], size)), len(node))
        similar = np.flatnonzero((both >= similarity * np.maximum(total + total[i] - both, 1e-9)) & (component != component[i]))
        found += [(i, j) for j in similar[np.unique(component[similar], return_index=True)[1]]]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b], "from": component[a], "to": component[b]})


def missing_links(member: DataFrame, leaders: DataFrame, component: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """``a, b, from, to``: links between components that meet in a band but not at its leaders."""
    led = F.array_distinct(F.array("x", "y", "z"))
    # a band with one text besides its leaders has no pair left
    rest = (member.join(leaders, "bucket").where((F.col("size") > F.size(led) + 1) & ~F.array_contains(led, F.col("node"))).select("bucket", "node")
            .join(component, "node", "left").withColumn("component", F.coalesce("component", "node")))
    rest = materialize(rest.join(vectors.select("node", F.octet_length("shingles").alias("bytes")), "node"))
    parts = rest.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    mixed = (parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"),
                                         F.ceil(F.sum("bytes") / BAND_BYTES).cast("int").alias("blocks")).where("parts > 1"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    dealt = (rest.join(mixed, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int")).withColumn("other", other)
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "component", (F.col("component") != F.col("main")).alias("outside")))
    return (dealt.join(vectors, "node").groupBy("bucket", "low", "high")
            .applyInArrow(lambda table: links_between(table, similarity), "a long, b long, from long, to long"))


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_links`` for each input row.

    Rows of a class are linked by equal texts or by texts whose weighted Jaccard
    similarity is at least ``similarity``. ``class_id`` is the smallest id in the
    class and ``n_links`` counts the links to other texts that were verified for it.
    Null and empty texts are equal to each other. Repeated rows are returned as
    often as they occur. A class in which no row has an id has a null class id.
    """
    spark = documents.sparkSession
    texts = texts_of(documents, id_col, text_col).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("node", F.xxhash64("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    def sign(batches):
        hasher = Hasher(LOWER_BYTES)
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, keys = band_keys(*weighted_shingles(block, hasher, rarity.value))
                bands = np.full(block.n, None, object)
                for i, row in zip(owner.tolist(), keys.view(np.int64).tolist(), strict=True):
                    bands[i] = row
                rows = [batch.column(c).slice(block.first_row, block.n) for c in ("doc_id", "node")]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(bands.tolist(), pa.list_(pa.int64()))], ["doc_id", "node", "bands"])

    signed = materialize(texts.mapInArrow(sign, "doc_id long, node long, bands array<long>"))
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    member = nodes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    size = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    member = materialize(member.join(size, "bucket"))
    # the text that meets most others stands in the middle of its group
    central = member.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = member.select("bucket", "node").join(central, "node")
    leaders = ranked.groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("x"), F.min("node").alias("y"), F.min_by("node", F.xxhash64("node")).alias("z"))
    pairs = (member.select("bucket", "node").join(leaders, "bucket").select("node", F.explode(F.array_distinct(F.array("x", "y", "z"))).alias("leader"))
             .where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    pairs = materialize(pairs)

    def weigh(batches):
        hasher = Hasher(LOWER_BYTES)
        for batch in batches:
            for block in blocks(batch.column("text")):
                owner, shingles, weights = weighted_shingles(block, hasher, rarity.value)
                cut = np.searchsorted(owner, np.arange(1, block.n))
                yield pa.RecordBatch.from_pydict({
                    "node": batch.column("node").slice(block.first_row, block.n), "shingles": pa.array([x.tobytes() for x in np.split(shingles, cut)], pa.binary()),
                    "weights": pa.array([x.astype("<f4").tobytes() for x in np.split(weights, cut)], pa.binary())})

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    first_rows = nodes.join(wanted, "node", "left_semi").select("node", "first_id")
    chosen = texts.join(first_rows, (texts["node"] == first_rows["node"]) & texts["doc_id"].eqNullSafe(first_rows["first_id"]), "left_semi")
    vectors = materialize(chosen.select("node", "text").mapInArrow(weigh, "node long, shingles binary, weights binary").dropDuplicates(["node"]))

    def verify(batches):
        for batch in batches:
            similar = []
            for sa, wa, sb, wb in zip(*(batch.column(c) for c in ("sa", "wa", "sb", "wb")), strict=True):
                sets = [np.frombuffer(x.as_buffer(), kind) for x, kind in ((sa, "<u8"), (wa, "<f4"), (sb, "<u8"), (wb, "<f4"))]
                similar.append(weighted_jaccard(*sets) >= similarity)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda end: vectors.select(F.col("node").alias(end), F.col("shingles").alias(f"s{end}"), F.col("weights").alias(f"w{end}"))
    links = materialize(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "wa", "sb", "wb").mapInArrow(verify, "a long, b long"))
    component = connected_components(links)
    more = materialize(missing_links(member, leaders, component, vectors, similarity))
    joined = connected_components(more.select(F.col("from").alias("a"), F.col("to").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    links = links.union(more.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    labelled = (nodes.select("node", "first_id").join(component, "node", "left").join(degree, "node", "left")
                .select("node", "first_id", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
                .join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component")))
    classes = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return signed.select("doc_id", "node").join(labelled.join(classes, "component").select("node", "class_id", "n_links"), "node").select("doc_id", "class_id", "n_links")


def keep_first_of_class(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of each class: that with the smallest id. Rows without an id stay; of rows with equal ids one stays."""
    classes = near_duplicate_classes(documents, id_col=id_col, **options)
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    known = documents.where(F.col(id_col).isNotNull()).join(kept, F.col(id_col) == F.col("_kept_id"), "left_semi").dropDuplicates([id_col])
    return known.unionByName(documents.where(F.col(id_col).isNull()))
