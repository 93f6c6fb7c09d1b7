"""Quality rules from tokenizer fertility: how well public vocabularies fit a text.

Writing needs few tokens, hardly any single bytes and a wide choice of tokens.
Symbols strewn over a text lower its characters per token, unknown scripts and
broken encodings fall back to bytes, and lists or repeated words lower the entropy
of the tokens.  What is usual differs between languages, so each language (or
script, where the language is not given) has its own bands around its median, and a
text outside any band is rejected.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regstream.llm.common import carried, in_runs, ranges, release_memory, split_words, stored, utf8
from regstream.llm.secret_scan import load_encoding

#: A byte-level vocabulary for characters per token and entropy, one with byte fallback.
RANKS, PIECES = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes of text that are measured at once; a longer text goes alone.
RUN_BYTES = 16_000_000

#: Half-width of a band: this many median absolute deviations, and at least this far.
SPREADS = 6.0
LEAST_WIDTH = {"chars_per_token": 0.15, "byte_share": 0.05, "token_entropy": 0.75}
#: Parts that the texts of one language are dealt into where they meet its medians.
PARTS = 256
#: With at most so many languages their bands are sent to every task.
FEW_BANDS = 10_000

SYMBOLS = list(b"#*$%&|<>")
SPACES = list(b" \t\n\v\f\r")
#: Letters and UTF-8 lead bytes by which a text's main script is told.
SCRIPTS = {"Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
           "Greek": [0xCE, 0xCF], "Cyrillic": [*range(0xD0, 0xD4)], "Hebrew": [0xD6, 0xD7],
           "Arabic": [*range(0xD8, 0xDC)], "South Asian": [0xE0], "Han or kana": [*range(0xE3, 0xEA)],
           "Hangul": [*range(0xEA, 0xEE)]}


class Fertility:
    """Measures texts, tokenising each different word of many texts once."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece

        self.encoding = load_encoding(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.opens = np.array([t.startswith(b" ") for t in self.encoding.token_byte_values()])
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    @classmethod
    def on_worker(cls, ranks: str, pieces: str) -> Fertility:
        """One per worker process, so that the vocabularies are loaded once."""
        kept = vars(sys.modules["__main__"]).setdefault("_fertility", {})
        if (ranks, pieces) not in kept:
            kept[ranks, pieces] = cls(ranks, pieces)
        return kept[ranks, pieces]

    def tokens_of(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words, each after a space as in running text, and where each word's start.

        All are encoded as one text, where a token that opens with a space opens a word.
        Should the counts differ (some letters are spaces too), words go one by one.
        """
        ids = self.encoding.encode_to_numpy(" " + " ".join(spelled), disallowed_special=())
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(spelled):
            found = [self.encoding.encode_ordinary(" " + word) for word in spelled]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids, starts = np.fromiter(chain.from_iterable(found), np.int64), np.cumsum(sizes) - sizes
        return ids, starts

    def pieces_of(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each word has, and how many of them are single bytes."""
        pieces = self.pieces.encode(spelled, num_threads=1)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        fallen = np.concatenate([[0], np.cumsum(self.is_byte[np.fromiter(chain.from_iterable(pieces), np.int64)])])
        ends = np.cumsum(sizes)
        return sizes, fallen[ends] - fallen[ends - sizes]

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        """Per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, script and the three measures."""
        texts = pc.fill_null(texts, "")
        different, word, ends = split_words(texts)
        spelled = different.to_pylist()
        ids, starts = self.tokens_of(spelled)
        ids, token_ends = ranges(ids, starts[word], np.diff(starts, append=len(ids))[word])
        token_ends = np.concatenate([[0], token_ends])[ends]
        pieces, fallen = (np.concatenate([[0], np.cumsum(n[word])])[ends] for n in self.pieces_of(spelled))
        per_text = zip(utf8(texts), np.split(word, ends[:-1]), np.split(ids, token_ends[:-1]),
                       np.diff(pieces, prepend=0), np.diff(fallen, prepend=0))
        return (measures(*parts) for parts in per_text)


def measures(text: bytes, words_: np.ndarray, tokens: np.ndarray, pieces: int, fallen: int) -> tuple:
    """The measures of one text from its word numbers, its tokens and its pieces."""
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(len(text) - of[0x80:0xC0].sum() - of[SPACES].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    script = max(SCRIPTS, key=lambda s: of[SCRIPTS[s]].sum())
    basic = (len(words_), chars, int(of[SYMBOLS].sum()), len(lines) - len(set(lines)))
    if not len(words_):
        return *basic, 0, script, None, None, None
    uses = np.unique(tokens, return_counts=True)[1]
    # The second term makes up for tokens that a short text had no room for.
    entropy = np.log2(len(tokens)) - (uses * np.log2(uses)).sum() / len(tokens) \
        + (len(uses) - 1) / (2 * len(tokens) * np.log(2))
    return (*basic, repeated_words(words_), script, chars / len(tokens), float(fallen / max(pieces, 1)), float(entropy))


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside windows of three that occur twice or more in the text."""
    if len(numbers) < 4:
        return 0
    numbers = numbers.astype(np.int64)
    most = int(numbers.max()) + 1
    pairs = numbers[:-2] * most + numbers[1:-1]
    if most >= 1 << 21:
        # Three numbers would not fit 63 bits, so pairs are numbered anew.
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, uses = np.unique(pairs * most + numbers[2:], return_inverse=True, return_counts=True)
    again = uses[which] > 1
    inside = np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def fertility(docs: DataFrame, carry: list[str], ranks: str, pieces: str, lang_col: str,
              text_col: str) -> DataFrame:
    """Counts and fertility measures of every text, beside its language or script."""
    columns = StructType.fromDDL("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, script string, chars_per_token double, "
                                 "byte_share double, token_entropy double")
    types = [*[pa.int64()] * 5, pa.string(), *[pa.float64()] * 3]

    @F.arrow_udf(columns)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Fertility.on_worker(ranks, pieces)
        for batch in batches:
            results = [found for run in in_runs(batch, RUN_BYTES) for found in model(run)]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*results), types)], columns.names)
        release_memory()

    return docs.select(carried(docs, carry), docs[lang_col].cast("string").alias("lang"),
                       measured(docs[text_col].cast("string")).alias("measures")).select("doc", "lang", "measures.*")


def score_quality(docs: DataFrame, carry: list[str], vocabularies: str | None = None, lang_col: str = "lang",
                  text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Judge every text by its length, its repeats and its fertility.

    ``vocabularies`` is the folder of the two vocabulary files, by default the one
    that the environment variable TOKENIZER_DIR names.  Returns per input row:
    ``doc`` (a struct of the ``carry`` columns), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or
    too repetitive), ``kept``, ``script``, ``chars_per_token``, ``byte_share`` and
    ``token_entropy``.

    Bands come from all texts that pass the base rules, copies of a text counting
    once: per language, or per script where the language is null, the median and the
    median distance from it.  Only
    too few characters per token, too many bytes and too little entropy reject.
    Null and empty texts fail the base rules; repeated rows are judged alike; an
    empty table gives no rows.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    measures = stored(
        fertility(docs, carry, os.path.join(folder, RANKS), os.path.join(folder, PIECES), lang_col, text_col)
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumn("writing", F.coalesce("lang", "script")), "fertility")

    names = list(LEAST_WIDTH)
    usual = measures.where("NOT base_failed").select("writing", *names).distinct()
    middle = usual.groupBy("writing").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"{n}_mid") for n in names])
    part = F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int")
    middles = middle.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    spread = usual.withColumn("part", part).join(middles, ["writing", "part"]).groupBy("writing").agg(
        *[F.first(f"{n}_mid").alias(f"{n}_mid") for n in names],
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"{n}_mid")), 0.5, 1000).alias(f"{n}_off") for n in names])
    bands = spread.select("writing", *[
        (F.col(f"{n}_mid") + sign * F.greatest(SPREADS * F.col(f"{n}_off"), F.lit(LEAST_WIDTH[n]))).alias(f"{n}_limit")
        for n, sign in zip(names, (-1, 1, -1))])
    inside = ((F.col("chars_per_token") >= F.col("chars_per_token_limit"))
              & (F.col("byte_share") <= F.col("byte_share_limit"))
              & (F.col("token_entropy") >= F.col("token_entropy_limit")))
    bands = stored(bands, "quality-bands")
    if bands.count() <= FEW_BANDS:
        banded = measures.join(F.broadcast(bands), "writing", "left")
    else:
        dealt = bands.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        banded = measures.withColumn("part", part).join(dealt, ["writing", "part"], "left")
    return banded.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "script", *names)
