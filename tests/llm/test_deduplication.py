"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from regstream.llm.common import local_roots
from regstream.llm.simhash import byte_masks, fingerprint, near_duplicates
from regstream.llm.vector_join import in_blocks, in_cells, near_vectors, unit


def plain_fingerprint(text: str) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list, linked) -> dict:
    """Smallest reachable id of each id, by search."""
    found = {}
    for start in sorted(ids):
        reach = [start] if start not in found else []
        while reach:
            a = reach.pop()
            found[a] = start
            reach += [b for b in ids if b not in found and linked(a, b)]
    return found


@pytest.mark.parametrize("text", ["", " \t", "One", "Two words", "A b C d É é Σ", "x y z\x1cw v", "a " * 700])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("bits", range(8))
def test_every_close_pair_shares_an_index_entry(bits):
    rng = np.random.default_rng(bits)
    for _ in range(300):
        flips = sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
        assert any(not flips & m % (1 << 64) for m in byte_masks(bits))


def test_documents_group_as_by_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, 80))
        for _ in range(6):
            texts.append(" ".join(base))
            base[int(rng.integers(80))] = "changed"
    texts += [None, "", " \n", "short", "Short"]
    # An extra column with the name of a result, and repeated rows.
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs, docs.columns).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == len(rows)
    for row in found:
        assert int(row["fingerprint"], 16) == prints[row["doc"]["doc_id"]]
        assert row["component_id"] == expected[row["doc"]["doc_id"]]
        assert row["doc"]["fingerprint"] == "x"
    assert sum(r["kept"] for r in found) == len(set(expected.values()))


def test_split_lists_find_the_same_links(spark, monkeypatch):
    from regstream.llm import simhash

    prints = spark.range(0, 40).selectExpr("shiftleft(1L, cast(id AS int)) AS fingerprint")
    whole = simhash.fingerprint_links(prints, 3).toPandas()
    split = simhash.fingerprint_links(prints, 3, list_rows=5).toPandas()
    for links in (whole, split):
        found = local_roots(links["fingerprint"].to_numpy(), links["root"].to_numpy())
        assert len(found) == 40 and found["root"].nunique() == 1


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same text here"), (5, "same text here"), (None, "other")],
                                 "doc_id long, text string")
    rows = near_duplicates(docs, ["doc_id", "text"]).collect()
    assert {(r["doc"]["doc_id"], r["doc"]["text"], r["component_id"], r["kept"]) for r in rows} == {
        (None, "same text here", 5, False), (5, "same text here", 5, True), (None, "other", None, True)}
    assert near_duplicates(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("cell_rows", [10, 2000])
def test_vectors_link_as_by_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 8))
    vectors = [[float(x) for x in c + rng.normal(scale=0.06, size=8)] for c in centres for _ in range(8)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    same = len(rows)
    rows += [(same + i, vectors[0], 0) for i in range(4)]  # equal vectors
    odd = len(rows)
    rows += [(odd, None, 0), (odd + 1, [], 0), (odd + 2, [0.0] * 8, 0), (odd + 3, [None] + [1.0] * 7, 0),
             (odd + 4, [float("nan")] + [1.0] * 7, 0), (odd + 5, [float("inf")] + [1.0] * 7, 0),
             (odd + 6, vectors[0], None), (odd + 7, vectors[0][:7], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, n long")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:odd]}

    def linked(a, b):
        return a != b and a in unit and b in unit and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98

    ids = range(len(rows))
    expected = groups(list(ids), linked)
    found = {r["vec_id"]: r for r in near_vectors(table, cell_rows=cell_rows).collect()}
    assert len(found) == len(rows)
    for i in ids:
        assert found[i]["n_links"] == sum(linked(i, j) for j in ids)
        assert found[i]["component_id"] == expected[i]
        assert found[i]["kept"] == (expected[i] == i)
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_are_stored_once_however_many_cells_and_blocks_there_are(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 16))
    vectors[200:] = vectors[:100] + random.normal(scale=0.03, size=(100, 16))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist(), 1)],
                                  "vec_id long, embedding array<double>, label int")
    rows = table.selectExpr("vec_id id", "embedding vector", "xxhash64(embedding) key", "xxhash64(1, embedding) key2", "'a' space")
    blocks = in_blocks(in_cells(rows, {"a": unit(vectors[:40])}), block_bytes=2000).collect()
    assert len(blocks) > 10
    assert sorted(np.concatenate([np.frombuffer(b["ids"], np.int64) for b in blocks])) == list(range(300))

    expected = near_vectors(table).collect()
    assert sum(r["n_links"] > 0 for r in expected) > 100
    assert sorted(near_vectors(table, cell_rows=10, block_bytes=2000).collect()) == sorted(expected)
