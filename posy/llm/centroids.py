"""Exact centroid clustering whose rounds scan again only the vectors that may change cluster.

A vector keeps the gap between its distance to the second nearest centroid and that to its
own.  While the centroids have moved less than the gap since it was measured, the vector's
cluster can't change.  How far they have moved is summed up per cluster, and each gap is
stored with the sum at its time added, so one number per cluster tells which gaps have run
out.

Each cluster's vectors lie in files in order of that number: a heap whose next vectors to
expire come first.  A round reads from each heap only what expired since the round before,
compares these vectors with all centroids and writes them to new heaps.  Files are never
changed: a vector that was taken out is known by its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from posy.llm.shared import stored

_REPORT = ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, vector``: each component x as the integer floor(scale * x).

    Vectors that are null, have another size or hold a null or non-finite component are left out.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where((F.size(vector_col) == size) & whole)
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def first_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:id``, in that order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id IS NOT NULL").orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    top = int(max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)))
    if 4 * top * top * centroids.shape[1] < 2**53:  # every step is a whole number that a double holds
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, moved: np.ndarray) -> pa.RecordBatch:
    """The nearest centroid of every vector, and the sum of movements at which that may change."""
    far = _squared(_matrix(batch["vector"]), centroids)
    nearest = far.argmin(1)  # the first of equals
    rows = np.arange(len(far))
    own = np.sqrt(far[rows, nearest])
    far[rows, nearest] = np.iinfo(np.int64).max
    second = np.sqrt(far.min(1)) if len(centroids) > 1 else np.full(len(far), np.inf)
    # A little less than the gap, by more than rounding can add.
    expires = moved[nearest] + (second - own) - 1e-9 * (1 + own + np.where(np.isinf(second), 0, second))
    return pa.RecordBatch.from_arrays(
        [batch["id"], batch["cluster"], pa.array(nearest, pa.int32()), pa.array(expires), batch["vector"]],
        ["id", "old", "cluster", "expires", "vector"])


def _heaps(rows: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Assign ``id, cluster, vector`` anew and store them as one heap per cluster and file."""
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "cluster", "vector").mapInArrow(
        lambda batches: (_assigned(b, centroids, moved) for b in filter(len, batches)),
        f"id {kind}, old int, cluster int, expires double, vector array<bigint>")
    return stored(found.sortWithinPartitions("cluster", "expires"), "cluster_heaps")


def _changed_sums(heaps: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much the rows that changed cluster change each cluster's count and component sums."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, size + 1), np.int64)  # rows that had no cluster come from the last
        for batch in filter(len, batches):
            x = np.column_stack([_matrix(batch["vector"]), np.ones(batch.num_rows, np.int64)])
            np.add.at(sums, batch["cluster"].to_numpy(), x)
            np.subtract.at(sums, batch["old"].to_numpy(), x)
        cells = np.flatnonzero(sums[:k])
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "amount"])

    sums = np.zeros(k * (size + 1), np.int64)
    changed = heaps.where("old <> cluster").select("old", "cluster", "vector")
    for cell, amount in changed.mapInArrow(work, "cell long, amount long").groupBy("cell").agg(F.sum("amount")).collect():
        sums[cell] = amount
    sums = sums.reshape(k, size + 1)
    return sums[:, -1], sums[:, :-1]


def _expired(moved: np.ndarray) -> Column:
    """Rows whose gap has run out; a range per cluster, so that files in heap order are read in part."""
    return F.expr(" OR ".join(f"(cluster = {c} AND expires <= {m!r}D)" for c, m in enumerate(moved.tolist())))


def _drift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much each cluster's gaps shrink: its own centroid's way plus the longest of the others'."""
    way = np.sqrt(((new - old).astype(np.float64) ** 2).sum(1))
    others = [np.delete(way, c).max(initial=0) for c in range(len(way))]
    return way + others


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` for every row of ``vectors`` (``id, vector``), and the final centroids.

    Each round assigns every vector to its nearest centroid (the smaller number if two are as
    near), then moves every centroid that has vectors to the floor of their mean.  A last
    assignment follows.  ``distance`` is squared; it must fit a long.  All arithmetic that
    decides is exact, so the result equals that of comparing every vector with every centroid
    in every round.

    Repeated rows and ids count as often as they occur; a null id is carried along.  The driver
    only holds centroids and their sums.
    """
    k, size = centroids.shape
    moved = np.zeros(k)
    heaps = [_heaps(vectors.select("id", F.lit(-1).cast("int").alias("cluster"), "vector"), centroids, moved)]
    counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
    for step in range(rounds):
        more, change = _changed_sums(heaps[-1], k, size)
        counts, sums = counts + more, sums + change
        new = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        before, moved, centroids = moved, moved + _drift(centroids, new), new
        # What the newest heaps hold was never taken out; of older ones, what had not expired by the last round.
        held = reduce(DataFrame.unionByName, [h.where(~_expired(before)) for h in heaps[:-1]] + heaps[-1:])
        if step < rounds - 1:
            heaps.append(_heaps(held.where(_expired(moved)), centroids, moved))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x, cluster = _matrix(batch["vector"]), batch["cluster"].to_numpy().copy()
            again = np.flatnonzero(batch["expires"].to_numpy() <= moved[cluster])
            cluster[again] = _squared(x[again], centroids).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(cluster), pa.array(((x - centroids[cluster]) ** 2).sum(1))], ["id", "cluster", "distance"])

    if not rounds:
        held = heaps[0]
    kind = vectors.schema["id"].dataType.simpleString()
    return held.mapInArrow(last, f"id {kind}, cluster int, distance long"), centroids


def cluster_report(vectors: DataFrame, k: int, rounds: int, seed: int) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector.

    Clusters start at ``first_vectors``; inertia is the sum of squared distances.  The digest is that of
    the final centroid's components as text, joined by commas.  Without a vector that has an id there are
    no clusters and no rows.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "integer_vectors")
    start = first_vectors(vectors, k, seed)
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return spark.createDataFrame([], f"id {vectors.schema['id'].dataType.simpleString()}, distance long, {schema}").select(*_REPORT)
    found, centroids = cluster_vectors(vectors, start, rounds)
    found = stored(found, "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, total, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    # One row for each cluster, so it can be sent everywhere.
    return (found.join(F.broadcast(spark.createDataFrame(facts, schema)), "cluster")
            .select(*_REPORT))
