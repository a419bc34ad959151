"""Nearest neighbours by cosine similarity: exact blockwise search and clustered approximate search.

Both searches compare vectors inside bounded groups with NumPy, one group
per task, and emit only the best ``k`` candidates per vector and group; a
final per-vector ranking merges the candidates. No group exceeds a fixed
number of rows, so memory per task does not grow with the data.

* Exact: vectors are hashed into blocks of about ``block_rows``; every pair
  of blocks is one group, so every pair of vectors is compared once.
* Approximate: MLlib k-means clusters the unit vectors, and near clusters form
  blocks; each vector is compared with the blocks that hold its ``probes`` nearest
  clusters. Large clusters are split into chunks so a hot cluster becomes many tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

# Tasks run the NumPy kernels below on executors: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors in a block: about a sixteenth of all, within these bounds. Each vector is sent to
#: as many tasks as there are blocks, so small blocks of many vectors would move more data.
BLOCK_ROWS = 2_048, 16_384

CANDIDATE_SCHEMA = "vec_id long, neighbor_id long, cosine double"


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``(vec_id, vec, dim)``: non-null vectors without null elements and with a non-zero norm."""
    v = F.col(vec_col)
    rows = (df.filter(v.isNotNull() & (F.size(F.filter(v, lambda x: x.isNull())) == 0))
            .select(F.col(id_col).alias("vec_id"),
                    F.transform(v, lambda x: x.cast("double")).alias("vec")))
    norm2 = F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x * x)
    return rows.filter(norm2 > 0).withColumn("dim", F.size("vec"))


def _matrix(series: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dots = a @ b.T
    dots /= np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    return dots


#: Members whose greatest cosine is looked at before the single ones.
STRIP = 64
#: Cosines that a task holds at once.
TILE_CELLS = 1 << 23


def _top(sims: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` greatest values of each row, greatest first (ties: first column).

    The greatest values lie in the ``k`` strips of columns with the greatest maxima.
    """
    whole = sims.shape[1] // STRIP * STRIP
    if whole <= k * STRIP:
        return np.argsort(-sims, axis=1, kind="stable")[:, :k]
    peaks = sims[:, :whole].reshape(len(sims), -1, STRIP).max(axis=2)
    strips = np.sort(np.argsort(-peaks, axis=1, kind="stable")[:, :k], axis=1)
    columns = (strips[:, :, None] * STRIP + np.arange(STRIP)).reshape(len(sims), -1)
    columns = np.hstack([columns, np.broadcast_to(np.arange(whole, sims.shape[1]), (len(sims), sims.shape[1] - whole))])
    order = np.argsort(-np.take_along_axis(sims, columns, axis=1), axis=1, kind="stable")[:, :k]
    return np.take_along_axis(columns, order, axis=1)


def _best(ids_q: np.ndarray, queries: np.ndarray, ids_m: np.ndarray, members: np.ndarray, k: int) -> pd.DataFrame:
    """Top-``k`` members per query (ties: smaller member id), self matches removed."""
    take = min(k, len(ids_m))
    if take == 0 or len(ids_q) == 0:
        return pd.DataFrame({"vec_id": [], "neighbor_id": [], "cosine": []})
    by_id = np.argsort(ids_m, kind="stable")
    ids_m, members = ids_m[by_id], members[by_id]
    first, last = np.searchsorted(ids_m, ids_q), np.searchsorted(ids_m, ids_q, side="right")
    parts, step = [], max(1, TILE_CELLS // len(ids_m))
    for at in range(0, len(ids_q), step):
        sims = _cosines(queries[at:at + step], members)
        for row in np.flatnonzero(last[at:at + step] > first[at:at + step]):
            sims[row, first[at + row]:last[at + row]] = -np.inf
        chosen = _top(sims, take)
        parts.append(pd.DataFrame({"vec_id": np.repeat(ids_q[at:at + step], take), "neighbor_id": ids_m[chosen].ravel(),
                                   "cosine": np.take_along_axis(sims, chosen, axis=1).ravel()}))
    out = pd.concat(parts, ignore_index=True)
    return out[np.isfinite(out["cosine"].to_numpy())]


def _block_pair_kernel(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = pdf["_lo"].iat[0], pdf["_hi"].iat[0]
        a = pdf[pdf["_block"] == lo]
        b = pdf[pdf["_block"] == hi] if hi != lo else a
        ids_a, ids_b = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        vecs_a = _matrix(a["vec"])
        vecs_b = _matrix(b["vec"]) if hi != lo else vecs_a
        parts = [_best(ids_a, vecs_a, ids_b, vecs_b, k)]
        if hi != lo:
            parts.append(_best(ids_b, vecs_b, ids_a, vecs_a, k))
        return pd.concat(parts, ignore_index=True)
    return run


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("vec_id").orderBy(F.col("cosine").desc(), F.col("neighbor_id").asc())
    return (candidates.dropDuplicates(["vec_id", "neighbor_id"])
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= F.lit(k))
            .select("vec_id", "rank", "neighbor_id", "cosine"))


def exact_neighbors(vectors: DataFrame, k: int = 3, block_rows: int | None = None) -> DataFrame:
    """``(vec_id, rank, neighbor_id, cosine)``: the exact ``k`` most similar other vectors.

    Vectors of each length are hashed into ``B = ceil(n / block_rows)`` blocks;
    each vector is sent to the ``B`` block pairs it belongs to, and each pair
    is one task of at most about ``2 * block_rows`` rows.
    """
    return _rank_candidates(exact_candidates(vectors, k, block_rows), k)


def block_counts(vectors: DataFrame, block_rows: int | None = None) -> DataFrame:
    """``(dim, _blocks)``: into how many blocks the vectors of each length are dealt."""
    rows = F.lit(block_rows) if block_rows else F.greatest(F.lit(BLOCK_ROWS[0]), F.least(F.lit(BLOCK_ROWS[1]), F.col("_n") / 16))
    return (vectors.groupBy("dim").agg(F.count(F.lit(1)).alias("_n"))
            .select("dim", F.greatest(F.lit(1), F.ceil(F.col("_n") / rows)).cast("int").alias("_blocks")))


def exact_candidates(vectors: DataFrame, k: int = 3, block_rows: int | None = None) -> DataFrame:
    """Per block pair, the best ``k`` candidates of every vector (before the final ranking)."""
    blocks = block_counts(vectors, block_rows)
    tagged = (vectors.join(F.broadcast(blocks), "dim")
              .withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .withColumn("_lo", F.least("_block", "_other"))
              .withColumn("_hi", F.greatest("_block", "_other")))
    return (tagged.select("dim", "_lo", "_hi", "_block", "vec_id", "vec")
            .groupBy("dim", "_lo", "_hi")
            .applyInPandas(_block_pair_kernel(k), CANDIDATE_SCHEMA))


def _probe_kernel(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["_role"] == "q"]
        members = pdf[pdf["_role"] == "m"]
        # Copies of a row would take the places of other neighbours.
        members = members[~members.assign(vec=[v.tobytes() for v in members["vec"]]).duplicated(["vec_id", "vec"])]
        if queries.empty or members.empty:
            return pd.DataFrame({"vec_id": [], "neighbor_id": [], "cosine": []})
        return _best(queries["vec_id"].to_numpy(), _matrix(queries["vec"]),
                     members["vec_id"].to_numpy(), _matrix(members["vec"]), k)
    return run


#: Vectors that k-means learns the clusters from, those with the lowest id hashes.
FIT_ROWS = 200_000
#: Vectors compared with all centres at once.
PROBE_ROWS = 1_000


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _home_assigner(centres: np.ndarray):
    """Per batch: the cluster whose centre is most similar to each vector, and the angle to it."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                sims = _unit(_matrix(pdf["vec"])) @ centres.T
                home = sims.argmax(axis=1)
                angle = np.arccos(np.clip(sims[np.arange(len(pdf)), home], -1, 1))
                yield pdf.assign(cluster=home.astype("int32"), angle=angle)[["vec_id", "vec", "cluster", "angle"]]
    return run


def _group_clusters(centres: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """A block number for each cluster: near clusters share one of at most ``rows`` vectors, larger ones stand alone."""
    blocks, parts = np.zeros(len(centres), np.int32), [np.arange(len(centres))]
    done = 0
    while parts:
        part = parts.pop()
        if len(part) == 1 or sizes[part].sum() <= rows:
            blocks[part] = done
            done += 1
            continue
        middle = centres[part] - centres[part].mean(axis=0)
        along = part[np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable")]
        parts += [along[:len(part) // 2], along[len(part) // 2:]]
    return blocks


def _probe_assigner(centres: np.ndarray, radii: np.ndarray, blocks: np.ndarray, probes: int, reach: float):
    """Per batch: the blocks of clusters to search for each vector.

    They hold the ``probes`` nearest clusters, and every cluster that may have a vector
    within the angle ``reach``: its centre is no farther than its radius and that.
    """
    by_block = np.argsort(blocks, kind="stable")
    starts = np.flatnonzero(np.diff(blocks[by_block], prepend=-1))

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), PROBE_ROWS):
                part = pdf.iloc[at:at + PROBE_ROWS]
                sims = _unit(_matrix(part["vec"])) @ centres.T
                chosen = np.arccos(np.clip(sims, -1, 1)) <= radii + reach + 1e-6
                near = np.argsort(-sims, axis=1, kind="stable")[:, :probes]
                chosen[np.arange(len(part))[:, None], near] = True
                searched = np.logical_or.reduceat(chosen[:, by_block], starts, axis=1)
                yield part[["vec_id", "vec"]].assign(blocks=[np.flatnonzero(x).astype("int32") for x in searched])
    return run


def _sample_top_k(queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Per batch of candidates: the best ``k`` candidates for each sample query."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            yield _best(query_ids, queries, pdf["vec_id"].to_numpy(), _matrix(pdf["vec"]), k)
    return run


def choose_probes(part: DataFrame, homes: DataFrame, centres: np.ndarray, k: int,
                  target_recall: float, sample_rows: int, seed: int) -> int:
    """The fewest probes whose recall on a sample of queries reaches ``target_recall``.

    The sample's exact neighbours come from one scan that keeps ``k``
    candidates per sample query and partition; a neighbour is found with
    ``p`` probes when its home cluster is among the query's ``p`` nearest
    centres. The sample and the centres are small and bounded.
    """
    sample = (part.withColumn("_h", F.xxhash64("vec_id", F.lit(seed)))
              .orderBy("_h").limit(sample_rows).select("vec_id", "vec").toPandas())
    if sample.empty:
        return 1
    q = _matrix(sample["vec"])
    q_ids = sample["vec_id"].to_numpy()
    exact = (part.select("vec_id", "vec").mapInPandas(_sample_top_k(q, q_ids, k), CANDIDATE_SCHEMA)
             .withColumn("_r", F.row_number().over(Window.partitionBy("vec_id").orderBy(
                 F.col("cosine").desc(), F.col("neighbor_id").asc())))
             .filter(F.col("_r") <= k))
    found = exact.join(homes.select(F.col("vec_id").alias("neighbor_id"), "cluster"), "neighbor_id").select("vec_id", "cluster").toPandas()
    if found.empty:
        return 1
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    order = np.argsort(-(q @ unit.T), axis=1, kind="stable")
    rank_of = {qid: np.argsort(order[i]) for i, qid in enumerate(q_ids)}
    needed = np.sort([rank_of[r.vec_id][r.cluster] + 1 for r in found.itertuples()])
    return int(needed[max(0, math.ceil(target_recall * len(needed)) - 1)])


def approximate_neighbors(vectors: DataFrame, k: int = 3, probes: int | None = None,
                          clusters: int | None = None, chunk_rows: int | None = None,
                          seed: int = 11, target_recall: float = 0.97,
                          sample_rows: int = 256, sure_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, rank, neighbor_id, cosine)`` from a clustered (inverted-file) search.

    Every reported cosine is exact for its pair. A vector is compared with the
    members of its ``probes`` nearest clusters and of every cluster that can hold a
    vector of cosine ``sure_cosine`` or more, so no such neighbour is missed.
    When ``probes`` is not given, it is the fewest that reach ``target_recall`` on
    a sample of queries. There are about as many clusters as the square root of the
    vector count; k-means learns them from at most ``FIT_ROWS`` vectors. Vectors of
    different lengths are searched separately.
    """
    spark, results = vectors.sparkSession, []
    for (dim,) in vectors.select("dim").distinct().collect():
        part = vectors.filter(F.col("dim") == dim)
        n = part.count()
        rows = chunk_rows or max(BLOCK_ROWS[0], min(BLOCK_ROWS[1], n // 16))
        fit = (part.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS)
               .withColumn("_u", array_to_vector(F.transform(
                   "vec", lambda x: x / F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, y: a + y * y))))))
        # Coarse clusters suffice: the probe count is tuned to the recall target afterwards.
        model = KMeans(k=min(clusters or max(1, int(math.sqrt(n))), n), featuresCol="_u", seed=seed, maxIter=5,
                       initMode="random", distanceMeasure="cosine").fit(fit)
        centres = _unit(np.vstack([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()]))
        members = materialize(part.select("vec_id", "vec").mapInPandas(
            _home_assigner(centres), "vec_id long, vec array<double>, cluster int, angle double"))
        radii, sizes = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
        for cluster, radius, size in members.groupBy("cluster").agg(F.max("angle"), F.count(F.lit(1))).collect():
            radii[cluster], sizes[cluster] = radius, size
        p = probes or choose_probes(part, members, centres, k, target_recall, sample_rows, seed)
        blocks = _group_clusters(centres, sizes, rows)
        # A block of one large cluster is cut into chunks of members; queries are cut into chunks alike.
        chunks = spark.createDataFrame(
            [(c, int(b), max(1, math.ceil(int(sizes[c]) / rows)) if (blocks == b).sum() == 1 else 1) for c, b in enumerate(blocks)],
            "cluster int, block int, _mc int")
        queries = (part.select("vec_id", "vec")
                   .mapInPandas(_probe_assigner(centres, radii, blocks, p, math.acos(sure_cosine)),
                                "vec_id long, vec array<double>, blocks array<int>")
                   .select("vec_id", "vec", F.explode("blocks").alias("block")))
        query_chunks = math.ceil(n / rows)
        m_rows = (members.join(F.broadcast(chunks), "cluster")
                  .withColumn("_mchunk", F.pmod(F.xxhash64("vec_id"), F.col("_mc")))
                  .withColumn("_qchunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_chunks - 1).cast("long"))))
                  .withColumn("_role", F.lit("m")))
        q_rows = (queries.join(F.broadcast(chunks.select("block", "_mc").distinct()), "block")
                  .withColumn("_qchunk", F.pmod(F.xxhash64("vec_id"), F.lit(query_chunks).cast("long")))
                  .withColumn("_mchunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_mc").cast("long") - 1)))
                  .withColumn("_role", F.lit("q")))
        cols = ["block", "_mchunk", "_qchunk", "_role", "vec_id", "vec"]
        candidates = (m_rows.select(cols).unionByName(q_rows.select(cols))
                      .groupBy("block", "_mchunk", "_qchunk")
                      .applyInPandas(_probe_kernel(k), CANDIDATE_SCHEMA))
        results.append(candidates)
    if not results:
        return vectors.sparkSession.createDataFrame([], "vec_id long, rank int, neighbor_id long, cosine double")
    merged = results[0]
    for extra in results[1:]:
        merged = merged.unionByName(extra)
    return _rank_candidates(merged, k)
