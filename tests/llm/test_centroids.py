"""Clusters compared with a loop that measures every distance in every round."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from posy.llm.centroids import cluster_report, integer_vectors

INF, NAN = float("inf"), float("nan")


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int, seed: int) -> dict[int, tuple]:
    first = sorted(vectors, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, held in members.items():
            centroids[n] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for _, n in found.values()}
    return {i: (n, d, inertia[n], sum(inertia.values()), sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for i, (d, n) in found.items()}


@pytest.mark.parametrize(("n", "k", "size", "spread"), [(400, 7, 3, 5.0), (300, 40, 8, 0.3), (5, 9, 2, 1.0), (60, 1, 2, 1.0),
                                                       (200, 6, 4, 300_000.0)])
def test_equals_comparing_everything(spark, n, k, size, spread):
    drawn = np.random.default_rng(n).normal(0, spread, (n, size)).round(2)
    drawn[::5] = drawn[0]  # one vector in a fifth of all rows
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(drawn)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = cluster_report(integer_vectors(table, "vec_id", "embedding", size, 256), k, 5, 2).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    assert {r[0]: tuple(r[1:]) for r in got} == plain_clusters(whole, k, 5, 2)
    assert len(got) == n


def test_unusable_vectors_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [NAN, 0.0]), (6, [0.0, -INF]), (None, [9.0, 9.0]),
            (7, [-0.001, 0.0]), (7, [-0.001, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = cluster_report(integer_vectors(table, "vec_id", "embedding", 2, 256), 2, 1, 2).collect()
    assert sorted((r.id is None, r.id) for r in got) == [(False, 1), (False, 7), (False, 7), (True, None)]
    none = cluster_report(integer_vectors(table.limit(0), "vec_id", "embedding", 2, 256), 2, 1, 2)
    assert none.collect() == [] and none.columns == got[0].__fields__
