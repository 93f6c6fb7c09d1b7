"""Near-duplicate texts by SimHash fingerprints, found through an index of byte positions.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of
their eight bytes, so they are guaranteed to share 8 - d bytes by position.  The
index lists fingerprints under combinations of positional bytes within each half
of the fingerprint: a pair with the guaranteed matches has half of them, rounded
up, in one half, so it meets in at least one list (three bytes for d = 3).  In a
list, shared bytes are tallied per pair, pairs below the guaranteed count are
dropped, and the rest are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regstream.llm.common import carried, local_roots, release_memory, stored, utf8, whole_groups, words
from regstream.operators.identity import connected_components

SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over the hashes of all word shingles, repeats included; 0 without words.

    ASCII letters are lower-cased.  A text shorter than a shingle is one shingle.
    A bit is set if it is set in over half of the hashes.
    """
    found = words(text.lower())
    if not found:
        return 0
    width = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64)
    # Shift s moves bit s of each byte to where its eight counters can be summed as bytes.
    counts = [((hashes >> np.uint64(s)) & LOW_BITS).view(np.uint8).reshape(-1, 8).sum(0)
              for s in range(8)]
    majority = 2 * np.stack(counts, axis=1).ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, carry: list[str], id_col: str, text_col: str,
                 shingle_words: int) -> DataFrame:
    """``doc`` (the carried columns), ``id`` and ``fingerprint`` (as a signed integer) per row."""
    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in utf8(batch)], pa.int64())
        release_memory()

    return docs.select(carried(docs, carry), docs[id_col].cast("long").alias("id"),
                       hashed(docs[text_col].cast("string")).alias("fingerprint"))


def byte_masks(max_bits: int) -> list[int]:
    """Masks of the positional bytes that index entries are made of, as signed integers."""
    shared = -(-(8 - max_bits) // 2)
    masks = []
    for half in (range(4), range(4, 8)):
        for positions in combinations(half, shared):
            mask = sum(0xFF << 8 * p for p in positions)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between fingerprints of equal (sorted) groups, as (node, root) rows."""
    left, right = [], []
    for step in range(1, len(prints)):
        same = np.flatnonzero(group[step:] == group[:-step])
        if not len(same):
            break
        a, b = prints[same], prints[same + step]
        differing = a ^ b
        tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        hit = np.flatnonzero(tally >= 8 - max_bits)
        hit = hit[np.bitwise_count(differing[hit].view(np.uint64)) <= max_bits]
        left.append(a[hit])
        right.append(b[hit])
    none = np.empty(0, np.int64)
    return local_roots(np.concatenate([none, *left]), np.concatenate([none, *right]))


def fingerprint_links(prints: DataFrame, max_bits: int, list_rows: int = 2048) -> DataFrame:
    """(fingerprint, root) rows that connect distinct fingerprints at most ``max_bits`` apart.

    Lists longer than ``list_rows`` are dealt into parts and every two parts are
    compared in a task of their own, so neither memory nor a single task grows
    with the longest list.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("entry"),
                                 F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                        for i, m in enumerate(byte_masks(max_bits))])
    postings = prints.select("fingerprint", F.inline(entries))
    sizes = postings.groupBy("entry", "bytes").count().where("count > 1")
    parts = F.ceil(F.col("count") / list_rows)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (postings.join(sizes, ["entry", "bytes"])
             .select("fingerprint", "entry", "bytes", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("entry", "bytes", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("task")))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "task"):
            links = close_links(rows["fingerprint"].to_numpy(), rows["task"].to_numpy(), max_bits)
            yield links.set_axis(["fingerprint", "root"], axis=1)

    return (dealt.repartition("task").sortWithinPartitions("task")
            .mapInPandas(compared, "fingerprint long, root long"))


def near_duplicates(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc`` (a struct of the ``carry`` columns),
    ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id of the
    group) and ``kept``, true for one row of each group, one with that id.

    Equal fingerprints collapse before any comparison, so a text copied millions
    of times is compared once.  Null and empty texts have fingerprint zero and are
    linked like any other.  Rows without an id come last in their group, whose
    ``component_id`` is null if none has one.  Of repeated rows one is kept.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7")
    rows = stored(fingerprints(docs, carry, id_col, text_col, shingle_words)
                  .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    classes = stored(rows.groupBy("fingerprint").agg(first), "fingerprint-classes")
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    groups = connected_components(links, node="fingerprint", key="root")
    labelled = classes.join(groups, "fingerprint", "left") \
                      .select("fingerprint", "first", F.coalesce("group_id", "fingerprint").alias("label"))
    named = labelled.join(labelled.groupBy("label").agg(F.min("first").alias("best")), "label")
    return (rows.join(named.select("fingerprint", "best"), "fingerprint")
            .select("doc", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("best.id").alias("component_id"), (F.col("row") == F.col("best.row")).alias("kept")))
