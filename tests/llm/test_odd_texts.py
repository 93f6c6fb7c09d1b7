"""Inputs that crawled data holds and clean tables do not."""

from __future__ import annotations

import gzip
import os
import time
import zlib

import pytest

from regstream.llm import archive, secret_scan
from regstream.llm.html_text import visible_text
from regstream.llm.languages import identify_languages, train


@pytest.mark.parametrize("html, text", [
    ("a<![foo]>b", "ab"), ("a<![>b", "ab"), ("a<![ >b", "ab"), ("a<![CDATA[x]]>b", "ab"),
    ("a<!doctype>b", "ab"), ("<p>a<![if gte IE 9]><b>b</b><![endif]></p>", "ab")])
def test_odd_declarations_are_comments(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("rows, text", [
    ("<th colspan=2>Name and age<th>City<tr><td>Ann<td>31<td>Rome", "Name and age  City\nAnn  31       Rome"),
    ("<td rowspan=2>a<td>b<tr><td>c<td>d<tr><td>e<td>f", "a  b\n   c  d\ne  f"),
    ("<td rowspan=9 colspan=2>a<td>b<tr><td>c", "a  b\n   c"),
    ("<td colspan=1000>a<td>b", "a  b"), ("<td colspan=x rowspan=-1>a<td colspan=0>b<tr><td>cc<td>d", "a   b\ncc  d"),
    ("<td><td>b<tr><td>cc<td>d", "    b\ncc  d"), (f"<td>{'w' * 50}<td>b<tr><td>c<td>d", f"{'w' * 50}  b\nc  d")])
def test_cells_over_several_columns_and_rows(rows, text):
    assert visible_text(f"<table><tr>{rows}</table>") == text


def test_unclosed_elements_take_time_in_proportion():
    start = time.process_time()
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert time.process_time() - start < 5


def converted(headers: str, body: bytes) -> str:
    # Made-up responses.
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    source = {"record_id": "r", "target_uri": None, "date": None, "payload_digest": None, "block": block}
    return archive.derive(source)[1]["block"]


@pytest.mark.parametrize("charset", ["undefined", "idna", "punycode", "rot13", "unicode_escape", "nonsense", "utf-8"])
def test_encodings_that_are_none_are_read_as_utf8(charset):
    assert converted(f"Content-Type: text/plain; charset={charset}", "é".encode()) == "é"


def test_compressed_and_binary_bodies():
    page = "<p>Ein Café</p>".encode("cp1252")
    html = "Content-Type: text/html; charset=windows-1252\r\nContent-Encoding: "
    raw = zlib.compressobj(wbits=-15)
    assert converted(html + "gzip", gzip.compress(page)) == "Ein Café"
    assert converted(html + "deflate", zlib.compress(page)) == "Ein Café"
    assert converted(html + "deflate", raw.compress(page) + raw.flush()) == "Ein Café"
    assert converted(html + "gzip, identity", gzip.compress(page)) == "Ein Café"
    assert converted(html + "gzip", page) == converted(html + "unheard-of", page) == ""
    assert converted("Content-Type: image/png", b"\x89PNG text") == ""
    assert converted("Content-Type: application/json", b'{"a": 1}') == '{"a": 1}'


def test_texts_without_letters_and_untrained_models(spark):
    texts = ["the old mill by the river", "² ½ 12 :-)", "́̂", None, "", "a"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = identify_languages(docs, ["doc_id"], train(docs)).collect()
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: r["doc"]["doc_id"])] == ["en", *["und"] * 4, "en"]
    for labelled in (docs.limit(0), docs.where("doc_id = 1"), docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang")):
        model = train(labelled)
        assert {(r["lang_pred"], r["score"], len(r["spans"])) for r in identify_languages(docs, [], model).collect()} \
            == {("und", 0.0, 0)}
        assert identify_languages(docs.limit(0), ["doc_id"], model).count() == 0


@pytest.fixture(scope="module")
def encoding():
    return secret_scan.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.RANKS))


@pytest.mark.parametrize("text", [
    "2024-06-12T14-30-22-backup-v2", "img_20240612_143022_HDR_edited", "978-3-16-148410-0-978-3-16",
    "sha256-RFWPLDbv2BY+rCkDzsE+0fr8ylGr2R2faWMhq4lfEQc=", "quarterly_report_2023_final_version_2"])
def test_dates_names_and_digests_are_no_secrets(encoding, text):
    assert secret_scan.find_secrets(text, encoding) == []


def test_texts_full_of_keys_take_time_in_proportion(encoding):
    # Made-up keys.
    text = " ".join(f"{i:016x} Zx81Lq0vTn4RbY7wKc2Pd{i}" for i in range(20_000))
    start = time.process_time()
    assert len(secret_scan.find_secrets(text, encoding)) == 40_000
    assert time.process_time() - start < 10
