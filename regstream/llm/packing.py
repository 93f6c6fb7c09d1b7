"""Packing tokenised documents into fixed-length sequences by their length histogram.

Documents are cut into pieces of at most the sequence length.  Packing works on
the histogram of piece lengths, never on pieces: lengths are placed longest first,
each into the shortest pack that it fits, with packs of equal make-up kept as one
pattern and its count.  The patterns are then joined back to the pieces by rank:
the k-th piece of a length takes the k-th slot for that length.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import in_runs, ranges, release_memory, split_words, stored
from regstream.operators.ordering import positions

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text that are tokenised at once.
RUN_BYTES = 4_000_000
#: A word and punctuation after it, which the vocabulary's own rules always part here.
STEM = r"^((?s:.)*[a-z0-9])([^a-z0-9'\x{80}-\x{10FFFF}]+)$"
SPACE = re.compile(r"[\x20\x09-\x0D]")


class WordTokenizer:
    """Token ids of whole texts, working out each different word once.

    It suits vocabularies that ignore case and treat words apart, so that a text's
    ids are those of its words in turn.  Texts with special tokens are tokenised whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values())
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-cased words may look like special tokens, but are none.
        self.tokenizer.encode_special_tokens = True
        # Lower-case ASCII letters pass normalisation and the byte alphabet unchanged.
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True

    @classmethod
    def on_worker(cls, path: str) -> WordTokenizer:
        """One per worker process, so that the vocabulary is loaded once."""
        kept = vars(sys.modules["__main__"]).setdefault("_word_tokenizers", {})
        if path not in kept:
            kept[path] = cls(path)
        return kept[path]

    def letters(self, new: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words made of letters, and where each word's end, from one running text.

        Each word ends with its only end-of-word id.  Should the counts differ (some
        letters part a word once normalised), words go one by one.
        """
        encoded = tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        return (ids, ends) if len(ends) == len(new) else self.one_by_one(new)

    def one_by_one(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), "<u4"),
                np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))

    def word_ids(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words; where each word's start and how many they are."""
        plain = pc.ascii_is_alpha(new).to_numpy(zero_copy_only=False)
        other = pc.utf8_is_alpha(new).to_numpy(zero_copy_only=False) & ~plain
        starts, sizes = np.zeros((2, len(new)), np.int64)
        ids, before = [], 0
        for rows, encode in ((plain, lambda w: self.letters(w, self.bare)),
                             (other, lambda w: self.letters(w, self.tokenizer)),
                             (~plain & ~other, self.one_by_one)):
            found, ends = encode(new.filter(pa.array(rows)).to_pylist())
            sizes[rows] = np.diff(ends, prepend=0)
            starts[rows] = before + ends - sizes[rows]
            ids.append(found)
            before += len(found)
        return np.concatenate(ids), starts, sizes

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        different, word, text_ends = split_words(pc.ascii_lower(texts))
        parts, part, word_ends = split_words(pc.replace_substring_regex(different, STEM, r"\1 \2"))
        ids, starts, sizes = self.word_ids(parts)
        ids, ends = ranges(ids, starts[part], sizes[part])
        borders = np.concatenate([[0], ends])[np.concatenate([[0], word_ends])]
        ids, ends = ranges(ids, borders[word], np.diff(borders)[word])
        found = np.split(ids, np.concatenate([[0], ends])[text_ends][:-1])
        if self.special:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)):
                found[row] = np.array(self.whole.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
        return found


def sections(text: str, most: int) -> Iterator[str]:
    """Cut a text at white space after every ``most`` characters."""
    first = 0
    while first < len(text):
        space = SPACE.search(text, first + most)
        behind = space.end() if space else len(text)
        yield text[first:behind]
        first = behind


def token_ids(texts: pa.Array, tokenize: WordTokenizer, most: int) -> Iterator[np.ndarray]:
    """Ids of every text, working on about ``most`` bytes at a time."""
    for run in in_runs(texts, most):
        if len(run) == 1 and run[0].is_valid and len(run[0].as_py()) > most:
            yield np.concatenate([tokenize(pa.array([part]))[0] for part in sections(run[0].as_py(), most)])
        else:
            yield from tokenize(run)


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int,
                 id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``length`` ids: id, start, length, ids_crc32, doc_tokens."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ending = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer.on_worker(vocabulary)
        for batch in filter(len, batches):
            pieces = []
            for row, ids in enumerate(token_ids(batch["text"], tokenize, RUN_BYTES)):
                ids = np.concatenate([ids, ending])
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    pieces.append((row, start, len(piece), zlib.crc32(piece), len(ids)))
            row, *columns = (pa.array(c, pa.int64()) for c in zip(*pieces))
            yield pa.RecordBatch.from_arrays([batch["id"].take(row), *columns],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])
        release_memory()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths of a pack) and how many packs follow each, longest length first."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(pattern: tuple[int, ...], packs: int) -> None:
        if packs:
            patterns = open_[room - sum(pattern)]
            patterns[pattern] = patterns.get(pattern, 0) + packs

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = max((r for r in open_ if open_[r]), default=0)
            if free < length:
                # New packs: each stays the shortest until it is full of this length.
                each = room // length
                put((length,) * each, left // each)
                put((length,) * (left % each), 1 if left % each else 0)
                break
            pattern, packs = open_[free].popitem()
            placed = min(packs, left)
            put(pattern, packs - placed)
            put((*pattern, length), placed)
            left -= placed
    return [(pattern, packs) for patterns in open_.values() for pattern, packs in patterns.items()]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """Per length: runs of ranks (first, behind the last), their first sequence and offset."""
    taken: dict[int, int] = defaultdict(int)
    found = defaultdict(list)
    sequence = 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            found[length].append((taken[length], taken[length] + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return found


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` tokens.

    ``vocabulary`` is the path of a word-level tokenizer file, by default the one in
    the folder that the environment variable TOKENIZER_DIR names.  A document's ids
    are those of its text and ``end_id``.  Returns one row per piece: the document's
    id, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Only the histogram reaches the driver: at most ``length`` rows at any size of the
    table, and as many go back with the slots.  A null or empty text is its end id
    alone; repeated rows are packed each; an empty table gives no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stored(token_pieces(docs, vocabulary, length, end_id, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.createDataFrame(
        list(slots(pack_histogram(counts, length)).items()),
        "length long, slots array<struct<first:long, behind:long, sequence:long, offset:long>>")
    ranked = positions(pieces, ["id", "start"], ["length"], name="rank", start=0)
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["behind"]))[0]
    return (ranked.join(F.broadcast(table), "length").withColumn("slot", slot)
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))
