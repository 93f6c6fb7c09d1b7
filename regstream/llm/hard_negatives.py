"""Hard negatives for anchors, filtered by rotated one-bit codes.

Vectors are rotated, which spreads their length evenly over all dimensions, and coded
by the signs of their components: one bit per dimension.  With the code-vector
alignment (how far the vector reaches along its code) a code gives back most of the
vector; what it misses is coded again, a few times over.  The inner product with an
anchor is then estimated from popcounts of the codes under the bit planes of the
rounded anchor.  By the Cauchy-Schwarz inequality the estimate is off by no more than
the lengths of what was left over, so every score lies in a known interval.  Only rows
whose interval can still matter are scored, in whole numbers, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstream.llm.common import all_finite, stored, whole_numbers

#: Codes per vector; each leaves about 0.6 of the length that the one before it left.
CODES = 4
#: Bits of a rounded anchor component, and what each plane counts for (two's complement).
PLANE_WEIGHTS = np.array([1, 2, 4, 8, 16, 32, 64, -128])
#: Relative allowance for rounding in estimates, in favour of scoring.
ROUNDING = 1e-9
#: Rows scored at a time.
STEP = 256

ENCODED = "id long, label string, dims int, vector binary, codes binary, alignments binary, decoded double, rest double"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    missing = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, missing)])
    return np.packbits(padded, axis=-1).view(np.uint64)


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, their alignments, and the lengths of the decoded vector and of the rest."""
    dims = vectors.shape[1]
    whole = vectors @ rotation(dims).T
    rest = whole.copy()
    codes, alignments = [], []
    for _ in range(CODES):
        positive = rest >= 0
        along = np.abs(rest).sum(1) / np.sqrt(dims)
        rest -= np.where(positive, 1, -1) * (along / np.sqrt(dims))[:, None]
        codes.append(packed(positive))
        alignments.append(along)
    return (np.stack(codes, 1), np.stack(alignments, 1), np.linalg.norm(whole - rest, axis=1),
            np.linalg.norm(rest, axis=1))


def encoded(rows: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with their codes; ``rows`` has id, label and vector."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby(batch["vector"].map(len)):
                vectors = whole_numbers(np.stack(part["vector"].to_numpy()), scale)
                codes, alignments, decoded, rest = coded(vectors)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "dims": dims,
                    "vector": [v.tobytes() for v in vectors], "codes": [c.tobytes() for c in codes],
                    "alignments": [a.tobytes() for a in alignments], "decoded": decoded, "rest": rest})

    return rows.mapInPandas(encode, ENCODED)


class Block:
    """Encoded rows as arrays, ready to be searched."""

    def __init__(self, rows: pd.DataFrame):
        def matrix(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), -1)

        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix("vector", np.int64)
        self.codes = matrix("codes", np.uint64).reshape(len(rows), CODES, -1)
        self.alignments = matrix("alignments", np.float64)
        self.decoded, self.rest = rows["decoded"].to_numpy(), rows["rest"].to_numpy()

    def part(self, which: np.ndarray) -> Block:
        """The block with the chosen rows only."""
        some = object.__new__(Block)
        some.__dict__.update({name: values[which] for name, values in vars(self).items()})
        return some

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of every row's inner product with the anchor."""
        turned = rotation(len(anchor)) @ anchor
        length = np.linalg.norm(turned)
        unit = np.abs(turned).max() / 127 or 1.0
        rounded = np.rint(turned / unit).astype(np.int64)
        planes = packed((rounded[None] >> np.arange(8)[:, None] & 1).astype(bool))
        ones = np.zeros(self.codes.shape[:2], np.int64)
        for weight, plane in zip(PLANE_WEIGHTS, planes):
            ones += weight * np.bitwise_count(self.codes & plane).sum(2, dtype=np.int64)
        along = (2 * ones - rounded.sum()) * (unit / np.sqrt(len(anchor)))
        estimate = (along * self.alignments).sum(1)
        missed = np.linalg.norm(turned - unit * rounded)
        error = missed * self.decoded + length * self.rest + ROUNDING * length * (self.decoded + self.rest)
        return estimate - error, estimate + error

    def best(self, anchor: np.ndarray, lower: np.ndarray, upper: np.ndarray, keep: int,
             least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``keep`` highest-scoring rows from ``least`` to ``most``, ties by id.

        Rows are scored by falling upper bound until no other can be among the best.
        """
        possible = np.flatnonzero((upper >= least) & (lower <= most))
        possible = possible[np.argsort(-upper[possible])]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(possible), STEP):
            if len(scores) == keep and scores[-1] > upper[possible[at]]:
                break
            rows = possible[at:at + STEP]
            new = self.vectors[rows] @ anchor
            inside = (new >= least) & (new <= most)
            ids, scores = np.concatenate([ids, self.ids[rows[inside]]]), np.concatenate([scores, new[inside]])
            order = np.lexsort([ids, -scores])[:keep]
            ids, scores = ids[order], scores[order]
        return ids, scores


def found(rows: list[tuple]) -> pd.DataFrame:
    columns = [part.split()[0] for part in FOUND.split(", ")]
    return pd.DataFrame([dict(zip(columns, row)) for row in rows], columns=columns).astype("int64")


def same_label(anchors: pd.DataFrame, rows: pd.DataFrame, keep: int) -> pd.DataFrame:
    """Each anchor's best other rows of its label within one block."""
    block, results = Block(rows), []
    for label, some in anchors.groupby("label"):
        peers = block.part(block.labels == label)
        for id_, anchor in zip(some["id"], Block(some).vectors):
            others = peers.part(peers.ids != id_)
            for other, score in zip(*others.best(anchor, *others.intervals(anchor), keep)):
                results.append((id_, other, score, other, score))
    return found(results)


def other_label(anchors: pd.DataFrame, rows: pd.DataFrame, keep: int, percent: tuple[int, int]) -> pd.DataFrame:
    """For each positive of each anchor, the best rows of other labels in its range of scores."""
    block, results = Block(rows), []
    for label, some in anchors.groupby("label"):
        others = block.part(block.labels != label)
        for id_, positives, anchor in zip(some["id"], some["positives"], Block(some).vectors):
            lower, upper = others.intervals(anchor)
            for positive in positives:
                score = int(positive["score"])
                least, most = -(-percent[0] * score // 100), percent[1] * score // 100
                for other, other_score in zip(*others.best(anchor, lower, upper, keep, least, most)):
                    results.append((id_, positive["id"], score, other, other_score))
    return found(results)


def searched(anchors: DataFrame, rows: DataFrame, search, parts: tuple[int, int]) -> DataFrame:
    """Run ``search`` on every pair of an anchor block and a row block, each pair a group of its own."""
    def dealt(table: DataFrame, own: str, other: str, own_parts: int, other_parts: int) -> DataFrame:
        # Columns of their own, as both sides may come from the same table.
        return (table.toDF(*table.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<long>"))))

    key = ["dims", "asking", "listed"]
    left = dealt(anchors, "asking", "listed", *parts).groupBy(*key)
    right = dealt(rows, "listed", "asking", *reversed(parts)).groupBy(*key)
    return left.cogroup(right).applyInPandas(search, FOUND)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), block_rows: int = 8192) -> DataFrame:
    """For the rows where ``anchor`` holds: close rows of the same label, and of others that come nearly as close.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``;
    higher scores come first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each, the first ``negatives`` rows of
    another label are returned whose score is from ``percent[0]`` to ``percent[1]`` percent
    of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without an id or a label and vectors that are null, empty or hold a null or
    non-finite component take no part.  Vectors of different length are never compared.
    Rows that repeat an id count as one, the one with the smallest label, then vector.
    Other columns are read by ``anchor`` only.  An empty table, and anchors without
    positives or negatives, give no rows.

    Anchors and rows are compared in blocks of ``block_rows``, whose size bounds the
    memory of a task; no label or vector is held whole anywhere.
    """
    vector = vectors[vector_col].cast("array<double>")
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("string").alias("label"),
                           vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"))
            .where("id IS NOT NULL AND label IS NOT NULL").where(all_finite(F.col("vector")) & (F.size("vector") > 0))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("asks").alias("asks")))
    once = stored(rows.select("id", "row.*", "asks"), "labelled-vectors")
    table = stored(encoded(once.select("id", "label", "vector"), scale), "vector-codes")
    anchors = table.join(once.where("asks").select("id"), "id", "left_semi")
    parts = tuple(max(1, -(-n // block_rows)) for n in (once.where("asks").count(), once.count()))

    def first(rows: DataFrame, key: list[str], keep: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    close = first(searched(anchors, table, lambda a, r: same_label(a, r, positives), parts), ["anchor_id"], positives)
    asked = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    hard = searched(anchors.join(asked, "id"), table, lambda a, r: other_label(a, r, negatives, percent), parts)
    return (first(hard, ["anchor_id", "positive_id"], negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
