"""Secrets in texts: assignments, access keys, long hexadecimal strings and random tokens.

Random strings are found by how badly a language vocabulary compresses them: byte
pair encoding spends a token on two characters or fewer, where words, paths and
names take four.  Known digests and identifiers compress as badly but are no
secrets, so they are excluded before the test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regstream.llm.common import carried, release_memory

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before its merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("passw", "secret", "token", "apikey", "api_key")

#: Unbroken strings; every hexadecimal match lies within one.
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
SHORTEST_RANDOM = 20
#: Runs that tell keys from names and dates joined by separators: letters with digits, or many letters.
RUNS = re.compile(r"(?=[0-9]+[A-Za-z]|[A-Za-z]+[0-9])[A-Za-z0-9]{5,}|[A-Za-z]{8,}")
#: Digests (MD5 to SHA-512 in hexadecimal, or in base 64 behind their name), UUIDs and plain numbers.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
                   r"|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:md5|sha[0-9]+)[-=][A-Za-z0-9+/_-]+=*|[0-9_+/=-]+)")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    """Whether letters and digits need more tokens than any writing would.

    A string may be a name, date or path of short parts, whose separators take a token
    each.  So only long runs of letters and digits count, and they must make up half of
    the string.
    """
    if KNOWN.fullmatch(text):
        return False
    parts = RUNS.findall(text)
    size = sum(map(len, parts))
    return 2 * size >= len(text) and size <= chars_per_token * sum(len(encoding.encode_ordinary(p)) for p in parts)


def find_secrets(text: str, encoding: tiktoken.Encoding, chars_per_token: float = 2.0) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in order; ends are exclusive, kinds index ``KINDS``.

    Matches of one kind never overlap.  A random string that lies wholly inside
    another kind's match is not reported again.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    runs = list(LONG.finditer(text))
    found += [(m.start(), 2, m.end()) for run in runs for m in HEX.finditer(text, *run.span())]
    plain, passed, reached = sorted(found), 0, 0
    for m in runs:
        while passed < len(plain) and plain[passed][0] <= m.start():
            reached = max(reached, plain[passed][2])
            passed += 1
        if m.end() > reached and m.end() - m.start() >= SHORTEST_RANDOM \
                and looks_random(m[0], encoding, chars_per_token):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def spans_text(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def redact(text: str, found: list[tuple[int, int, int]]) -> str:
    """Replace each secret by its kind in angle brackets; overlapping ones by the first's."""
    out, at = [], 0
    for start, kind, end in found:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, carry: list[str], ranks: str | None = None, text_col: str = "text",
                 chars_per_token: float = 2.0) -> DataFrame:
    """Find secrets in every text; one row per input row.

    ``ranks`` is the path of the vocabulary's rank file, by default the one in the
    folder that the environment variable TOKENIZER_DIR names.  Returns ``doc`` (a
    struct of the ``carry`` columns), ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``base_sha256`` (SHA-256 of the spans of the first three kinds),
    ``spans`` (``kind:start:end`` in code points, by start, comma-joined) and
    ``redacted``, the text with each secret replaced.  A null text has no secrets and
    stays null; repeated rows are scanned each; an empty table gives no rows.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    columns = StructType.fromDDL("n_assign long, n_access long, n_hex long, n_random long, "
                                 "base_sha256 string, spans string, redacted string")

    @F.arrow_udf(columns)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for batch in batches:
            texts = batch.to_pylist()
            found = [find_secrets(t or "", encoding, chars_per_token) for t in texts]
            base = [spans_text([x for x in f if x[1] < 3]) for f in found]
            counts = [pa.array([sum(x[1] == kind for x in f) for f in found], pa.int64()) for kind in range(4)]
            yield pa.StructArray.from_arrays(
                [*counts, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([spans_text(f) for f in found], pa.string()),
                 pa.array([redact(t, f) if f else t for t, f in zip(texts, found)], pa.string())], columns.names)
        release_memory()

    return docs.select(carried(docs, carry), scan(docs[text_col].cast("string")).alias("found")) \
               .select("doc", "found.*")
