"""Steps shared by the corpus operators: words of a text, stored tables, groups and links."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regstream.session import run_folder


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``)."""
    return text.split()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the texts, the number of every word in turn, and where each text's end."""
    lists = pc.ascii_split_whitespace(texts)
    coded = pc.dictionary_encode(lists.flatten())
    word, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())
    # White space at either end of a text leaves an empty word.
    full = word != pc.index(coded.dictionary, "").as_py()
    return coded.dictionary, word[full], np.concatenate([[0], np.cumsum(full)])[ends]


def ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ``values`` one after the other, and where each ends."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def in_runs(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """Cut texts into runs of about ``most`` bytes; only a longer text is a run by itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        behind = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(first, behind - first)
        first = behind


def release_memory() -> None:
    """Give memory that a finished task used back to the system.

    Worker processes live on, and what they hold is missing to the tasks of later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def carried(docs: DataFrame, columns: list[str]) -> Column:
    """The named columns as one struct ``doc``, where their names clash with nothing."""
    return F.struct(*[docs[c] for c in columns]).alias("doc")


def with_doc(rows: DataFrame, columns: str) -> StructType:
    """Schema of the ``doc`` column of ``rows`` followed by new ``columns`` (DDL)."""
    return StructType([StructField("doc", rows.schema["doc"].dataType), *StructType.fromDDL(columns)])


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps that read it several times neither repeat the work behind it nor
    depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut batches sorted by ``key`` so that rows of one key never span two of them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        earlier = np.flatnonzero(keys != keys[-1]) if len(keys) else []
        cut = earlier[-1] + 1 if len(earlier) else 0
        if cut:
            yield batch.iloc[:cut]
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def local_roots(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Components of the links a[i]-b[i], as one (node, root) row per node.

    Thousands of links within a group shrink to one row per node before they
    leave the task.  The root is the smallest node of its component.
    """
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return pd.DataFrame({"node": nodes, "root": nodes[root]})
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def all_finite(vector: Column) -> Column:
    """True for an array without null, NaN or infinite components; null for a null array."""
    return F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as ``floor(scale * x)``; raises where a product of two vectors might not fit 64 bits."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and 4 * scaled.shape[1] * np.abs(scaled).max() ** 2 >= 2.0 ** 62:
        raise ValueError(f"components are too large for exact products at scale {scale}")
    return scaled.astype(np.int64)
