"""Source mixing, packing and the whole pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from regstream.llm.mixing import apportion, cycled_weights, mix_sources, share_out, taken_texts
from regstream.llm.packing import VOCABULARY, WordTokenizer, pack_documents, pack_histogram, token_ids


def highest_quotients(votes, seats, most):
    given_ = [0] * len(votes)
    for _ in range(seats):
        open_ = [i for i in range(len(votes)) if given_[i] < most[i] and votes[i] > 0]
        if not open_:
            break
        given_[max(open_, key=lambda i: (votes[i] / (2 * given_[i] + 1), -i))] += 1
    return given_


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), min_size=1, max_size=6), st.integers(0, 60))
def test_apportionment_gives_each_seat_to_the_highest_quotient(parties, seats):
    votes, most = map(list, zip(*parties))
    assert apportion(np.array(votes), seats, np.array(most)).tolist() == highest_quotients(votes, seats, most)


def test_targets_stop_at_three_times_the_source():
    targets = share_out(np.array([10, 100, 1000]), np.array([5, 2, 1]), 3)
    assert targets.tolist() == [30, 300, 780]


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(f"w{k}" for k in range(i % 97)), ["a", "b", "c", None][i % 4 if i % 3 else 0], 7) for i in range(2000)]
        + [(5000, None, "a", 7), (5001, " \n", "z", 7)], "doc_id long, text string, source string, taken int")
    mixed = mix_sources(docs, cycled_weights([5, 2, 1]), carry=docs.columns, shard_words=5000)
    rows = mixed.collect()
    assert len(rows) == 2002 and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", "c", None, "z"):
        own = [r for r in rows if r["doc"]["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    again = mix_sources(docs.repartition(7), cycled_weights([5, 2, 1]), carry=docs.columns, shard_words=5000)
    assert {(r["doc"]["doc_id"], r["taken"]) for r in again.collect()} == {(r["doc"]["doc_id"], r["taken"]) for r in rows}

    texts = taken_texts(mixed).collect()
    words = {r["doc"]["doc_id"]: 0 for r in rows}
    for r in texts:
        words[r["doc"]["doc_id"]] += len(r["taken_text"].split())
        assert r["taken_text"].strip() in r["doc"]["text"]
    assert words == {r["doc"]["doc_id"]: r["taken"] for r in rows}
    assert mix_sources(docs.limit(0), cycled_weights([1])).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=12))
def test_patterns_hold_every_length_once(counts):
    patterns = pack_histogram(counts, 64)
    placed = {}
    for pattern, packs in patterns:
        assert packs > 0 and 0 < sum(pattern) <= 64
        for length in pattern:
            placed[length] = placed.get(length, 0) + packs
    assert placed == counts
    # No two packs could be one.
    room = sorted(64 - sum(p) for p, n in patterns for _ in range(n))
    assert len(room) < 2 or room[-2] + room[-1] < 2 * 64


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def by_word():
    return WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


TEXTS = ["", "Plain words, here.", "Áb É", "x\x00y \x00", "ΣΑΣ ΟΔΟΣ.",
         "don't 'll o're's, a.'s", "a b\x85c\x1cd", "<|endoftext|> a<|endoftext|>", "İ I", "a—, b 12.5%",
         "<|ENDOFTEXT|>x <|startoftext|><|endoftext|>'s don<|endoftext|>'t e<|endoftext|>\u0301 <|endoftext",
         "한글 漢字"]


@pytest.mark.parametrize("text", TEXTS)
def test_word_by_word_ids_are_those_of_the_text(tokenizer, by_word, text):
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert by_word(pa.array([text]))[0].tolist() == whole


@pytest.mark.parametrize("most", [1, 9, 10_000])
def test_texts_cut_at_white_space_keep_their_ids(tokenizer, by_word, most):
    texts = [None, *TEXTS, " edge\n", "never,ending" * 50]
    found = token_ids(pa.array(texts), by_word, most)
    assert [ids.tolist() for ids in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark, tokenizer):
    texts = [None, *TEXTS, *["word another " * n for n in range(1, 300, 7)], "long text " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(1, TEXTS[0], 0)],
                                 "doc_id long, text string, offset int")
    rows = pack_documents(docs, length=512).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(piece) == r["length"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], 0) + r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: len(x) * (2 if i == 1 else 1) for i, x in ids.items()}
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(docs.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
        assert docs.where("n_chars != length(text)").count() == 0
    assert 1000 > counts[0] > counts[1] == counts[2] > 0
    odd = spark.createDataFrame([(None, None, None, None, None)] * 2, docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf001).count() <= 2
        assert stage(spark, odd.limit(0), sf001).count() == 0
