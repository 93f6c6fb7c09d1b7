"""Language identification by words, for texts that may switch language.

The script of a word narrows the languages it can belong to.  Character trigrams
score the word under each of them, and a Viterbi path over the text's words, which
pays a penalty for every switch, labels spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import carried, utf8, with_doc, words

#: Trigrams are hashed into this many counters per language, so the model's size is fixed.
BUCKETS = 1 << 16
#: First code points of ranges that hold one script each, in ascending order.
SCRIPT_STARTS = np.array([0x00, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0xE00, 0x10A0, 0x1100,
                          0x1200, 0x1E00, 0x1F00, 0x2C00, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD7B0])
#: Anything but letters and the marks that belong to them.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")
#: Words whose scores a task remembers.
MEMO_WORDS = 1_000_000


class Model(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log probability per bucket and language
    scripts: np.ndarray  # whether a language uses a script


def letters_of(text: bytes) -> str:
    """A word's letters in lower case; marks alone are no letters."""
    found = NOT_LETTERS.sub("", text.decode())
    return found.lower() if LETTER.search(found) else ""


def trigram_buckets(spelled: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and word of every trigram (one around each letter), and each word's script."""
    points = np.frombuffer(f" {' '.join(spelled)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    inner = np.flatnonzero(points[1:-1] != 32) + 1
    mixed = (points[inner - 1] * np.uint64(0x9E3779B1) + points[inner]) * np.uint64(0x85EBCA77) + points[inner + 1]
    buckets = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    first = np.flatnonzero(points[:-1] == 32) + 1
    scripts = np.searchsorted(SCRIPT_STARTS, points[first[:len(spelled)]], "right") - 1
    return buckets, np.cumsum(points == 32)[inner] - 1, scripts


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", draw: str = "doc_id",
          docs_per_language: int = 2000) -> Model:
    """Fit the model on about ``docs_per_language`` labelled texts of each language.

    Which texts is decided by a hash of the ``draw`` column, so the sample is the same
    in every run.  Its counts are summed by Spark; one row per language and bucket in
    use reaches the driver.  Without labelled letters the model knows no language.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    sizes = labelled.groupBy(lang_col).count().collect()
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_STARTS), 0), bool))
    share = F.create_map(*chain.from_iterable(
        (F.lit(n[0]), F.lit(docs_per_language / n["count"])) for n in sizes))[docs[lang_col]]
    sample = labelled.where(F.pmod(F.xxhash64(docs[draw]), F.lit(1 << 20)) < share * (1 << 20)) \
                     .select(docs[lang_col].alias("lang"), docs[text_col].alias("text"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                spelled = [s for t in texts for w in words(t.encode()) if (s := letters_of(w))]
                if spelled:
                    buckets, _, scripts = trigram_buckets(spelled)
                    found, n = np.unique(np.concatenate([buckets, BUCKETS + scripts]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "bucket": found, "n": n})

    counts = (sample.mapInPandas(counted, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    trigrams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return Model(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


class WordScores:
    """Scores of words per language, remembered: the likeliest language has 0."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def numbers(self, found: list[list[bytes]]) -> np.ndarray:
        if len(self.number) > MEMO_WORDS:
            self.forget()
        new = list(set(chain.from_iterable(found)).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        spelled = [letters_of(w) for w in new]
        scores = np.zeros((len(new), len(self.model.languages)), np.float32)
        some = np.array([i for i, s in enumerate(spelled) if s], np.int64)
        if len(some):
            buckets, owner, scripts = trigram_buckets([spelled[i] for i in some])
            starts = np.searchsorted(owner, np.arange(len(some)))
            sums = np.add.reduceat(self.model.trigrams[buckets], starts, axis=0)
            candidates = self.model.scripts[scripts]
            sums[~candidates & candidates.any(1, keepdims=True)] = -np.inf
            # No single word may outweigh all others.
            scores[some] = np.maximum(sums - sums.max(1, keepdims=True), -20)
        self.scores = np.concatenate([self.scores, scores])
        self.letters = np.concatenate([self.letters, np.array([len(s) for s in spelled], np.int64)])
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(found)), np.int64)


def best_paths(scores: np.ndarray, which: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on each text's best path; texts lie one behind the other.

    All texts advance by a word together, the longest first, so that those still
    running are always the first rows.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    steps = []
    for t, n in enumerate(running.tolist()):
        now = value[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        stays = now >= switched[:, None]
        value[:n] = np.where(stays, now, switched[:, None]) + scores[which[starts[:n] + t]]
        steps.append((stays, best.astype(np.int16)))
    labels = np.zeros(len(which), np.int16)
    state = value.argmax(1).astype(np.int16)
    for t in range(len(steps) - 1, -1, -1):
        stays, best = steps.pop()
        n = len(best)
        labels[starts[:n] + t] = state[:n]
        state[:n] = np.where(stays[np.arange(n), state[:n]], state[:n], best)
    return labels


def identify_languages(docs: DataFrame, carry: list[str | Column], model: Model, text_col: str = "text",
                       penalty: float = 8.0) -> DataFrame:
    """Label the language spans of every text; only the text is read for it.

    Returns per input row: ``doc`` (a struct of the ``carry`` columns), ``lang_pred``
    (the language of most letters, ``und`` without any letter), ``score`` (its share
    of the letters) and ``spans`` (language, first word, words).  Null and empty texts
    are ``und`` with score 0 and no spans; a word whose script no language uses may
    belong to any; repeated rows are labelled alike; an empty table gives no rows.
    With a model that knows no language every text is ``und``.
    """
    rows = docs.select(carried(docs, carry), docs[text_col].cast("string").alias("text"))
    schema = with_doc(rows, "lang_pred string, score double, spans array<struct<lang:string,first:int,words:int>>")
    languages = model.languages
    if not languages:
        none = F.array().cast(schema["spans"].dataType)
        return rows.select("doc", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("spans"))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            found = [words(t) for t in utf8(batch["text"])]
            which = known.numbers(found)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            labels = best_paths(known.scores, which, sizes, penalty)
            letters = known.letters[which]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            totals = np.bincount(owner * len(languages) + labels, letters, len(sizes) * len(languages)) \
                .reshape(len(sizes), -1)
            best, all_ = totals.argmax(1), totals.sum(1)
            # A span starts where the text or the language changes.
            first = np.flatnonzero(np.diff(owner * len(languages) + labels, prepend=-1))
            width = np.diff(first, append=len(labels))
            begins = np.cumsum(sizes) - sizes
            spans = pa.StructArray.from_arrays(
                [pa.array([languages[k] for k in labels[first]], pa.string()),
                 pa.array(first - begins[owner[first]], pa.int32()), pa.array(width, pa.int32())],
                ["lang", "first", "words"])
            offsets = pa.array(np.searchsorted(owner[first], np.arange(len(sizes) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"],
                 pa.array([languages[b] if n else "und" for b, n in zip(best, all_)], pa.string()),
                 pa.array(totals.max(1) / np.maximum(all_, 1), pa.float64()),
                 pa.ListArray.from_arrays(offsets, spans)], schema.names)

    return rows.mapInArrow(labelled, schema)
