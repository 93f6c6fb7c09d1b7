"""Near-duplicate vectors by an exact range join in metric space.

Pivots partition each label's vectors, scaled to length one, into cells, every vector
being at home with its nearest pivot.  Two vectors x and y at home with p and q may only
be within the radius r if x leans to p, and y to q, by no more than r allows:
x.(p - q) + y.(q - p) = (x - y).(p - q) is at most r |p - q|.  So of two cells only the
vectors near their common border are compared.

Vectors are stored once, in blocks of neighbouring cells, and every two blocks of a label
meet in a task.  Nothing else is copied, so storage grows with the table alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import local_roots, stored, whole_groups
from regstream.operators.identity import component_labels

#: Allowance for rounding when cells are compared, in favour of comparing their vectors.
ROUNDING = 1e-9
#: Numbers that a matrix of cosines may hold at once.
MATRIX = 4_000_000
#: What tells vectors apart: their length and label, and two hashes.
KEYS = ["space", "key", "key2"]


def unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    matrix = np.stack(np.asarray(vectors)).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def merged(rows: pd.DataFrame) -> pd.DataFrame:
    """Equal vectors as one row with the smallest id and their number."""
    copies = rows.groupby(KEYS, sort=False)
    return rows.assign(id=copies["id"].transform("min"), n=copies["n"].transform("sum")).drop_duplicates(KEYS)


def choose_pivots(rows: DataFrame, cell_rows: int, max_pivots: int) -> dict[str, np.ndarray]:
    """About one pivot for every ``cell_rows`` vectors of a space, by a hash of the vector.

    At most about ``max_pivots`` in all reach the driver and the tasks; cells then
    grow with the table.
    """
    share = min(1 / cell_rows, max_pivots / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.col("key"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(KEYS)
    return {space: unit(found["vector"]) for space, found in drawn.select("space", "vector").toPandas().groupby("space")}


def in_cells(rows: DataFrame, pivots: dict[str, np.ndarray]) -> DataFrame:
    """Add ``cell``, the number of each vector's nearest pivot; copies in a batch become one row."""

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            for space, found in merged(batch).groupby("space"):
                near = pivots.get(space)
                yield found.assign(cell=0 if near is None else (unit(found["vector"]) @ near.T).argmax(1))

    return rows.withColumn("n", F.lit(1).cast("long")).mapInPandas(
        assigned, f"id long, vector {rows.schema['vector'].dataType.simpleString()}, key long, key2 long, "
                  "space string, n long, cell int")


def in_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Lay neighbouring cells of a space out in blocks: one row with the bytes of its ids, counts, cells and vectors."""

    def block(space: str, parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        return pd.DataFrame({"space": [space], "block": [uuid.uuid4().hex], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                             "n": [rows["n"].to_numpy(np.int64).tobytes()],
                             "cells": [rows["cell"].to_numpy(np.int32).tobytes()],
                             "vectors": [np.stack(rows["vector"].to_numpy()).tobytes()]})

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, size = None, [], 0
        for batch in whole_groups(batches, "key"):
            for space, rows in merged(batch).groupby("space"):
                width = rows["vector"].iloc[0].nbytes
                step = max(1, block_bytes // width)
                for first in range(0, len(rows), step):
                    if parts and (space != current or size >= block_bytes):
                        yield block(current, parts)
                        parts, size = [], 0
                    current = space
                    parts.append(rows.iloc[first:first + step])
                    size += len(parts[-1]) * width
        if parts:
            yield block(current, parts)

    # Ranges end between different vectors, so all copies of one meet, and a full cell is dealt over tasks.
    order = ["space", "cell", "key", "key2"]
    return (members.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(laid_out, "space string, block string, ids binary, n binary, cells binary, vectors binary"))


class Block:
    """The vectors of a block, each cell's in a row."""

    def __init__(self, row: pd.Series, side: str, kind: type):
        self.ids, self.n = (np.frombuffer(row[side + c], np.int64) for c in ("ids", "n"))
        cells = np.frombuffer(row[side + "cells"], np.int32)
        self.exact = unit(np.frombuffer(row[side + "vectors"], kind).reshape(len(cells), -1))
        self.fast = self.exact.astype(np.float32)
        self.links = np.zeros(len(cells), np.int64)
        found, starts = np.unique(cells, return_index=True)
        self.cells = [(c, np.arange(a, b)) for c, a, b in zip(found, starts, [*starts[1:], len(cells)])]


def close_pairs(a: Block, b: Block, left: np.ndarray, right: np.ndarray,
                min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the given rows with at least that cosine, as two arrays of row numbers at a time.

    Single precision decides where its error can't matter, double precision the rest.
    """
    error = 1.2e-7 * (a.fast.shape[1] + 4)
    step = max(1, MATRIX // max(len(right), 1))
    listed = b.fast[right].T
    for first in range(0, len(left) if len(right) else 0, step):
        cosines = (a.fast[left[first:first + step]] @ listed).ravel()
        near = np.flatnonzero(cosines >= min_cosine - error)
        if not len(near):
            continue
        i, j = left[first + near // len(right)], right[near % len(right)]
        hit = cosines[near] > min_cosine + error
        unsure = np.flatnonzero(~hit)
        for part in np.array_split(unsure, len(unsure) * a.exact.shape[1] // MATRIX + 1):
            hit[part] = np.einsum("ij,ij->i", a.exact[i[part]], b.exact[j[part]]) >= min_cosine
        other = hit & (a.ids[i] != b.ids[j])
        yield i[other], j[other]


def joined_blocks(a: Block, b: Block, pivots: np.ndarray | None, min_cosine: float) -> pd.DataFrame:
    """Links between two blocks, or within one: counts per vector and a (node, root) forest."""
    radius = np.sqrt(2 - 2 * min_cosine)
    forest = pd.DataFrame({"node": [], "root": []}, dtype=np.int64)
    for p, left in a.cells:
        for q, right in b.cells:
            if a is b and p > q:
                continue
            if p != q:
                across = pivots[p] - pivots[q]
                most = radius * np.linalg.norm(across) + ROUNDING
                lean_left, lean_right = a.exact[left] @ across, b.exact[right] @ -across
                left_near = left[lean_left + max(lean_right.min(), 0) <= most]
                right_near = right[lean_right + max(lean_left.min(), 0) <= most]
            else:
                left_near, right_near = left, right
            for i, j in close_pairs(a, b, left_near, right_near, min_cosine):
                a.links += np.bincount(i, b.n[j], len(a.ids)).astype(np.int64)
                if a is not b or p != q:  # within a cell every pair comes both ways
                    b.links += np.bincount(j, a.n[i], len(b.ids)).astype(np.int64)
                forest = local_roots(np.concatenate([forest["node"], a.ids[i]]), np.concatenate([forest["root"], b.ids[j]]))
    counts = [pd.DataFrame({"node": x.ids, "root": x.ids, "links": x.links})[x.links > 0] for x in ([a] if a is b else [a, b])]
    return pd.concat([forest.assign(links=0), *counts])


def block_links(blocks: DataFrame, pivots: dict[str, np.ndarray], min_cosine: float, kind: type) -> DataFrame:
    """Join every two blocks of a space, and each with itself: (node, root, links) rows."""
    a, b = (blocks.select([F.col(c).alias(side + c) for c in blocks.columns]) for side in ("a_", "b_"))
    # Tasks read the blocks of two partitions where they are stored, so that none is shuffled.
    pairs = a.join(b.hint("shuffle_replicate_nl"),
                   (F.col("a_space") == F.col("b_space")) & (F.col("a_block") <= F.col("b_block")))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                one = Block(row, "a_", kind)
                two = one if row["a_block"] == row["b_block"] else Block(row, "b_", kind)
                yield joined_blocks(one, two, pivots.get(row["a_space"]), min_cosine)

    return pairs.mapInPandas(join, "node long, root long, links long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", min_cosine: float = 0.98, cell_rows: int = 2000,
                 max_pivots: int = 5000, block_bytes: int = 8_000_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``; group what is linked.

    Returns one row per input row: the id, ``n_links`` (vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept``, true where
    that is the row's own id.

    Equal vectors are joined as one and counted as many.  Vectors of different length
    are never linked.  A vector that is null, empty, zero or holds a null or
    non-finite component, and one without an id or label, links with nothing.
    Repeated rows are vectors of their own, linked with each other.  Columns other
    than the three named ones are not read; an empty table gives no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vector = vectors[vector_col].cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    rows = vectors.select(
        vectors[id_col].alias("id"), (vectors[vector_col] if single else vector).alias("vector"),
        F.xxhash64(vector).alias("key"), F.xxhash64(F.lit(1), vector).alias("key2"),
        F.when(F.coalesce(usable, F.lit(False)) & vectors[id_col].isNotNull(),
               F.concat(F.size(vector).cast("string"), F.lit(":"), vectors[label_col].cast("string"))).alias("space"))
    compared = rows.where("space IS NOT NULL")

    pivots = choose_pivots(compared, cell_rows, max_pivots)
    blocks = stored(in_blocks(in_cells(compared, pivots), block_bytes), "vector-blocks")
    links = stored(block_links(blocks, pivots, min_cosine, np.float32 if single else np.float64), "vector-links")
    groups = component_labels(links.select("node", "root"), node="node", key="root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (compared.groupBy(*KEYS).agg(F.min("id").alias("node"), F.count("*").alias("n"))
             .join(counts, "node", "left").join(groups, "node", "left")
             .select(*KEYS, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("group_id", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return rows.select("id", *KEYS).join(found, KEYS, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
