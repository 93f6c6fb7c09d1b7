"""Hard negatives and clusters of vectors against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regstream.llm.clustering import cluster_vectors
from regstream.llm.hard_negatives import Block, coded, mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def close_vectors(count: int, dims: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dims))
    vectors = centres[rng.integers(8, size=count)] + rng.normal(scale=0.7, size=(count, dims))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def odd_rows(vector: list, first_id: int) -> list[tuple]:
    """Rows that take no part: nulls and non-finite numbers in every place."""
    size = len(vector)
    bad = [None, [], [None, *vector[1:]], [float("nan"), *vector[1:]], [float("-inf"), *vector[1:]]]
    return [(first_id + i, v, 1, "x") for i, v in enumerate(bad)] + [(first_id + size + 9, vector[:-1], None, None)]


def plain_negatives(rows: dict[int, tuple[np.ndarray, int]], anchors: list[int]) -> set:
    found = set()
    for a in anchors:
        def ranked(some):
            return sorted(((int(rows[a][0] @ rows[i][0]), i) for i in some), key=lambda r: (-r[0], r[1]))
        same = [i for i in rows if i != a and rows[i][1] == rows[a][1]]
        other = ranked(i for i in rows if rows[i][1] != rows[a][1])
        for score, positive in ranked(same)[:5]:
            fit = [(s, i) for s, i in other if 50 * score <= 100 * s <= 95 * score][:3]
            found |= {(a, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("dims, block_rows", [(8, 8192), (70, 40)])
def test_hard_negatives_are_those_of_brute_force(spark, dims, block_rows):
    vectors = close_vectors(150, dims, seed=dims)
    vectors[20:40] = vectors[0]  # ties in score, told apart by id
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *rows[:30], *odd_rows(rows[0][1], 1000), (None, rows[0][1], 1, "x")], VECTORS)
    whole = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label, _ in rows}
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows_found = [tuple(r) for r in found.collect()]
    expected = plain_negatives(whole, [i for i in whole if i % 10 == 0])
    assert len(expected) > 50
    assert sorted(rows_found) == sorted(expected)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(table.where("label = 1"), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("dims", [3, 64, 100])
def test_every_score_lies_in_its_interval(dims):
    vectors = np.floor(close_vectors(400, dims, seed=1) * 256).astype(np.int64)
    vectors[5] = 0
    codes, alignments, decoded, rest = coded(vectors)
    block = Block(pd.DataFrame({
        "id": range(400), "label": "a", "vector": [v.tobytes() for v in vectors], "codes": [c.tobytes() for c in codes],
        "alignments": [a.tobytes() for a in alignments], "decoded": decoded, "rest": rest}))
    for anchor in vectors[:20]:
        lower, upper = block.intervals(anchor)
        scores = vectors @ anchor
        assert (lower <= scores).all() and (scores <= upper).all()
        # The interval is far narrower than what two vectors of these lengths could score.
        if dims > 3 and anchor.any():
            assert np.median(upper - lower) < 0.25 * 2 * 256 ** 2


def plain_clusters(vectors: dict, clusters: int, rounds: int) -> dict:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in ids[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for v, k in [(v, near(v)[1]) for v in vectors.values()] if k == c] for c in range(clusters)]
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    final = {i: near(v) for i, v in vectors.items()}
    total = sum(d for d, _ in final.values())
    return {i: (k, d, sum(e for e, j in final.values() if j == k), total,
                hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in final.items()}


@pytest.mark.parametrize("dims, chunk_rows", [(6, 1 << 16), (5, 7)])
def test_clusters_are_those_of_brute_force(spark, monkeypatch, dims, chunk_rows):
    monkeypatch.setattr("regstream.llm.clustering.CHUNK_ROWS", chunk_rows)
    vectors = close_vectors(120, dims, seed=dims)
    vectors[50:70] = vectors[3]
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *odd_rows(rows[0][1], 1000)], VECTORS)
    found = {r[0]: tuple(r[1:]) for r in cluster_vectors(table, dimensions=dims, clusters=9).collect()}
    whole = {i: [int(x) for x in np.floor(np.array(v) * 64)] for i, v, *_ in rows}
    assert found == plain_clusters(whole, 9, 3)


def test_few_repeated_and_nameless_vectors(spark):
    rows = [(1, [1.0, 2.0], 0, None), (1, [1.0, 2.0], 0, None), (None, [5.0, 5.0], 0, None)]
    table = spark.createDataFrame(rows, VECTORS)
    found = cluster_vectors(table, dimensions=2, clusters=5).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(table.limit(0), dimensions=2).count() == 0
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], 0, None)], VECTORS), dimensions=2)
