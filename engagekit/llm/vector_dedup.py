"""Near-duplicate vectors by cross-polytope hashing, multiprobe buckets and exact checks.

Vectors of equal, non-null labels are linked when their cosine is at least the
threshold. A hash turns a vector by three rounds of random signs and a fast
Hadamard transform and takes the axis it then lies closest to; a bucket joins a
few such hashes. A vector is also put into the buckets that it misses by least.
The hashes in a bucket grow with the number of vectors, so buckets stay small,
and the number of tables follows from how often pairs at the threshold share a
bucket, so that such a pair is missed in all of them once in ten thousand times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.blocks import block_pairs, candidate_groups, spanning_links
from engagekit.llm.components import connected_components
from engagekit.llm.hashing import constants, mixed
from engagekit.llm.tables import stored

MISSED = 1e-4


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """The rows of ``x``, padded to a power of two, after a pseudo-random rotation."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    signs = np.where(constants(3 * size, seed=100 + seed) >> np.uint64(63), 1.0, -1.0).reshape(3, size)
    for flips in signs:
        y *= flips
        half = 1
        while half < size:
            pairs = y.reshape(len(x), -1, 2, half)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
    return y


def bucket_keys(x: np.ndarray, hashes: int, table: int) -> np.ndarray:
    """Each vector's buckets in a table: its own, then one with the second-best axis for each hash."""
    best, second = [], []
    for k in range(hashes):
        y = rotated(x, table * hashes + k)
        axes = np.argpartition(np.abs(y), -2, axis=1)[:, -2:]
        size = np.take_along_axis(np.abs(y), axes, axis=1)
        axes = np.take_along_axis(axes, np.argsort(-size, axis=1), axis=1)
        signed = 2 * axes + (np.take_along_axis(y, axes, axis=1) < 0)
        best.append(signed[:, 0])
        second.append(signed[:, 1])
    parts = constants(hashes, seed=6)
    own = sum((mixed(b.astype(np.uint64) + p) * p for b, p in zip(best, parts)), np.uint64(table + 1))
    probes = [own + (mixed(s.astype(np.uint64) + p) - mixed(b.astype(np.uint64) + p)) * p
              for b, s, p in zip(best, second, parts)]
    return mixed(np.stack([own, *probes], axis=1))


@lru_cache(maxsize=64)
def tables_needed(size: int, hashes: int, threshold: float) -> int:
    """Tables in which a pair at the threshold shares no bucket once in 1/MISSED times."""
    random = np.random.default_rng(0)
    x, noise = random.normal(size=(2, 4000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
    y = threshold * x + np.sqrt(1 - threshold ** 2) * noise
    a, b = bucket_keys(x, hashes, 0), bucket_keys(y, hashes, 0)
    met = min((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean(), 0.999)
    return ceil(log(MISSED) / log(1 - met))


def _buckets(hashes: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch["id"].to_numpy(), batch["label_hash"].to_numpy()
            sizes = np.asarray(batch["embedding"].value_lengths())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = batch["embedding"].take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                for table in range(tables_needed(int(size), hashes, threshold)):
                    keys = mixed(bucket_keys(x, hashes, table) + label[at, None].view(np.uint64) + np.uint64(size))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(ids[at], keys.shape[1]))],
                        ["bucket", "id"])
    return buckets


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        """Links of each vector, each pair counted in one group and one task only."""
        ids, own, copies = (group[c].to_numpy() for c in ("id", "own", "copies"))
        center, n, one, two = (group[c][0].as_py() for c in ("center", "n", "one", "two"))
        x = np.stack(group["embedding"].to_numpy())
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        # Vectors of one block meet in every task of the block; the one with the next block counts.
        here = [b for b in {one, two} if n == 1 or {b, (b + 1) % n} == {one, two}]
        counted = linked & ((own[:, None] != own[None, :]) | np.isin(own, here)[:, None])
        # Vectors that share several centers are counted with the smallest.
        lists = group["centers"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
        centers, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        held = np.zeros((len(ids), len(centers)), np.float32)
        held[row, column] = centers[column] < center
        counted &= held @ held.T == 0
        root = ids.copy()
        rows, columns = spanning_links(linked)
        root[rows] = ids[columns]
        return pa.table({"id": ids, "links": counted @ copies, "root": root})
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks the vector that has it.
    Null labels and vectors that are null, empty, zero or hold null or non-finite
    numbers are linked with nothing; vectors of different lengths are never
    linked. Rows with a null vec_id are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    usable = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and "
                    "not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    largest = F.array_max(F.transform("embedding", F.abs))
    # Scaled by the largest number, squares neither overflow nor vanish.
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))).select(
        "vec_id", "usable", F.xxhash64("label").alias("label_hash"),
        F.when(F.col("usable"), F.transform("embedding", lambda x: x / largest)).alias("embedding"))
        .withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), F.reverse("embedding"))}), "vectors")
    # Equal vectors are compared once, by the smallest id that has them.
    same = ["label_hash", "h1", "h2"]
    firsts = rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    of = rows.where("usable").join(firsts.hint("rebalance"), same).select("vec_id", "id", "copies", "embedding", "label_hash")
    first = stored(of.where("vec_id = id").drop("vec_id"), "first-vectors")
    size = first.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(1, ceil(log(max(size[0], 2)) / log(2 * max(size[1] or 2, 2))))
    keys = first.select("id", "label_hash", "embedding").mapInArrow(_buckets(hashes, threshold), "bucket long, id long")
    groups = stored(candidate_groups(stored(keys, "vector-buckets")), "vector-candidates")
    with_centers = first.drop("label_hash").join(groups.groupBy("id").agg(F.collect_list("center").alias("centers")), "id")
    found = stored(block_pairs(groups).join(with_centers, "id").groupBy("center", "one", "two")
                   .applyInArrow(_compare(threshold), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").cast("long").alias("links"))
    components = connected_components(found, "id", "root")
    placed = (of.select("vec_id", "id", "copies").join(links, "id", "left").join(components, "id", "left")
              .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return placed.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
