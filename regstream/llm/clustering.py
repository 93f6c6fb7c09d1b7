"""K-means over whole-number vectors through dictionaries of subvectors.

Vectors are cut into blocks of two dimensions.  Rounded components take few values,
so a block holds far fewer different subvectors than there are vectors.  Vectors are
kept in chunks, each with a dictionary of the subvectors of every block and the
vectors' codes in it, which loses nothing.  Each round computes the distance between a
subvector and the centroids once per dictionary, and a vector's distance is the sum
over its codes.  All arithmetic is in whole numbers, so results do not depend on how
the rows are split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import all_finite, stored, whole_numbers

#: Vectors in a chunk; their codes fit 16 bits.
CHUNK_ROWS = 1 << 16
#: Distances that a task holds at once; chunks are smaller where there are many clusters.
DISTANCES = 1 << 24


def in_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Join and cut record batches to ``rows`` rows each, the last one shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - sum(map(len, held)))
            held.append(part)
            batch = batch.slice(len(part))
            if sum(map(len, held)) == rows:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def encoded(rows: DataFrame, dimensions: int, scale: int, chunk_rows: int) -> DataFrame:
    """Chunks of (id, vector) rows: ``ids``, and per block its ``subvectors`` and the rows' ``codes``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, chunk_rows):
            matrix = np.zeros((len(chunk), dimensions + dimensions % 2), np.int32)
            components = chunk["vector"].flatten().to_numpy().reshape(len(chunk), dimensions)
            matrix[:, :dimensions] = whole_numbers(components, scale)
            # Two neighbouring 32-bit components seen as one number stand for a subvector.
            blocks = [np.unique(pairs, return_inverse=True) for pairs in matrix.view(np.int64).T]
            ids = pa.ListArray.from_arrays(pa.array([0, len(chunk)], pa.int32()), chunk["id"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([[words.tobytes() for words, _ in blocks]]),
                 pa.array([[codes.astype(np.uint16).tobytes() for _, codes in blocks]])],
                ["ids", "subvectors", "codes"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"ids array<{kind}>, subvectors array<binary>, codes array<binary>")


def blocks_of(chunks: pa.RecordBatch, row: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dictionary (subvectors as rows) and codes of every block of one chunk."""
    return [(np.frombuffer(words, np.int32).reshape(-1, 2).astype(np.int64), np.frombuffer(codes, np.uint16))
            for words, codes in zip(chunks["subvectors"][row].as_py(), chunks["codes"][row].as_py())]


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector, the first of equally near ones, and its squared distance."""
    total = np.zeros((len(blocks[0][1]), len(centroids)), np.int64)
    for block, (words, codes) in enumerate(blocks):
        partial = ((words[:, None] - centroids[None, :, 2 * block:2 * block + 2]) ** 2).sum(2)
        total += partial[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors; those without any stay."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for row in range(len(batch)):
                blocks = blocks_of(batch, row)
                cluster, _ = nearest(blocks, centroids)
                sizes += np.bincount(cluster, minlength=len(centroids))
                for block, (words, codes) in enumerate(blocks):
                    uses = np.bincount(cluster * len(words) + codes, minlength=len(centroids) * len(words))
                    sums[:, 2 * block:2 * block + 2] += uses.reshape(len(centroids), -1) @ words
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))],
                                         ["cluster", "size", "sums"])

    parts = chunks.mapInArrow(tally, "cluster long, size long, sums array<long>")
    totals = (parts.select("cluster", "size", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at").agg(F.sum("size").alias("size"), F.sum("part").alias("total")))
    centroids = centroids.copy()
    for cluster, at, size, total in totals.collect():
        centroids[cluster, at] = total // size
    return centroids


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign vectors of ``dimensions`` components, taken as ``floor(scale * x)``, to the nearest centroid.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``.  Each
    round moves every centroid to the floored mean of its vectors.  Returns one row per
    vector: the id, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` (of the centroid's components, joined by commas).

    Vectors that are null, of another length or with a null or non-finite component are
    left out.  Rows that repeat an id are vectors of their own; rows without an id are
    clustered but start no centroid unless there are too few others.  With fewer vectors
    than clusters each starts one; equal centroids leave the later ones without vectors.
    Other columns are not read, and an empty table gives no rows.  Components too large for
    exact distances raise an error.

    The driver holds the centroids and their sums, never anything that grows with the rows.
    """
    vector = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].alias("id"), vector.alias("vector")) \
                  .where((F.size("vector") == dimensions) & all_finite(F.col("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.zeros((len(first), dimensions + dimensions % 2), np.int64)
    centroids[:, :dimensions] = whole_numbers(np.array([r[0] for r in first]).reshape(-1, dimensions), scale)

    chunks = stored(encoded(rows, dimensions, scale, min(CHUNK_ROWS, max(1, DISTANCES // clusters))), "vector-chunks")
    for _ in range(rounds):
        centroids = moved(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cluster, distance = nearest(blocks_of(batch, row), centroids)
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    assigned = stored(chunks.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c[:dimensions].tolist())).encode()).hexdigest() for c in centroids]
    summary = vectors.sparkSession.createDataFrame(
        [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(summary), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
