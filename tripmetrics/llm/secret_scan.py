"""Find secrets: by their form, and by how badly they compress into tokens.

A tokenizer's vocabulary covers ordinary text with few tokens, about four
characters each.  Random strings fall apart into tokens of one or two
characters, so a low number of characters per token gives away keys that no
pattern knows.  Digests and identifiers look random too but are no secrets;
they are recognised by their form and left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings worth a token test: letters and digits, or letters without a break.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|[A-Za-z]+\Z")
#: Digests by their usual lengths (MD5, SHA-1, SHA-224 to SHA-512) and UUIDs.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    re.IGNORECASE,
)
MAX_CHARS_PER_TOKEN = 2.2
#: Shorter strings than ``LONG`` vary more, so ordinary words come closer to random ones:
#: this limit takes 1 of 27,000 long words of prose for a secret, 2.2 would take 3,000.
LONG, MAX_CHARS_PER_TOKEN_SHORT = 20, 1.6
#: How vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A .tiktoken vocabulary; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets of known form: (start, kind number, end), in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, known: list[tuple[int, int, int]], encode, limit: float) -> list[tuple[int, int, int]]:
    """Strings outside ``known`` spans with fewer than ``limit`` characters per token.

    Short strings have a limit of their own, if that is lower.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if not MIXED.match(value) or KNOWN.fullmatch(value) or any(s < m.end() and m.start() < e for s, _, e in known):
            continue
        most = limit if len(value) >= LONG else min(limit, MAX_CHARS_PER_TOKEN_SHORT)
        if len(value) < most * len(encode(value)):
            found.append((m.start(), 3, m.end()))
    return found


def secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Secrets of each document, one row per input row.

    Returns ``doc_id``, ``known`` (found by form) and ``spans`` (those and the
    random strings): arrays of (start, kind, end), positions in code points.
    NULL is an empty text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        encode = tiktoken.Encoding("scan", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        for batch in batches:
            known, spans = [], []
            for body in batch["body"]:
                body = body or ""
                known.append(known_spans(body))
                spans.append(sorted(known[-1] + random_spans(body, known[-1], encode, max_chars_per_token)))
            as_rows = lambda found: [[{"start": s, "kind": k, "end": e} for s, k, e in f] for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": as_rows(known), "spans": as_rows(spans)})

    kind = docs.schema[doc_id].dataType.simpleString()
    span = "array<struct<start: int, kind: int, end: int>>"
    return docs.selectExpr(f"`{doc_id}` as doc_id", f"`{text}` as body").mapInPandas(
        scan, f"doc_id {kind}, known {span}, spans {span}"
    )
