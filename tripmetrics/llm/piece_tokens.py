"""Token ids of texts under a SentencePiece BPE vocabulary, and texts from ids.

Byte-pair encoding merges neighbours by rank until nothing more merges, which
takes many passes over a text.  The same pieces are found by walking through it
once.  A row of pieces is the encoding of its text exactly if each two neighbours
are: if merging the characters of both gives the two back.  So the walk takes
the longest piece at each place (from an Aho-Corasick automaton over the
vocabulary) that fits the piece before it.  Where none fits, it goes back and
shortens the piece before; a place that led nowhere is marked, so that no walk
enters it twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripmetrics.llm.words import some_at_a_time

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Ranks before and after all those of a vocabulary.
FIRST, LAST = float("inf"), float("-inf")
#: Words that a Python worker remembers (150 MB): the first ones, among them all frequent ones.
REMEMBERED = 600_000
LONG_WORD = 60


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes as the model's own library does, for BPE models without user-defined symbols."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
        self.ids = {self.model.id_to_piece(i): i for i in range(self.model.vocab_size()) if not special(i)}
        self.ranks = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        unknown = self.model.unk_id()
        self.of_byte = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = unknown not in self.of_byte
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        # Words are encoded by themselves if no piece reaches from one into the next.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else r"(?s:.+)")
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.known_pairs: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.known_ends: dict[str, tuple[list, list] | None] = {}

    def merge(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """The encoding by its definition: the best-ranked neighbours merge, the first of equal ones.

        Also returns what stood at the left and at the right end meanwhile, each with
        the lowest rank that was merged until it went.
        """
        parts, lowest = list(text), [FIRST, FIRST]
        ends: tuple[list, list] = ([], [])
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, LAST) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(ranks)
            if best == LAST:
                break
            at = ranks.index(best)
            for end, touched in enumerate((at == 0, at == len(parts) - 2)):
                lowest[end] = min(lowest[end], best)
                if touched:
                    ends[end].append((parts[-end], lowest[end]))
                    lowest[end] = FIRST
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts, [*ends[0], (parts[0], LAST)], [*ends[1], (parts[-1], LAST)]

    def ends(self, piece: str) -> tuple[list, list] | None:
        """What stands at the ends of a piece while it merges; None if it never comes about."""
        if piece not in self.known_ends:
            if len(self.known_ends) > REMEMBERED:
                self.known_ends.clear()
            parts, left, right = self.merge(piece)
            self.known_ends[piece] = (left, right) if len(parts) == 1 else None
        return self.known_ends[piece]

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before``: merging both again never joins them."""
        mine = self.ends(piece)
        if mine is None or not before:
            return mine is not None
        rights, lefts = self.ends(before)[1], mine[0]
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = rights[i], lefts[j]
            across = self.ranks.get(a + b, LAST)
            if across > until_a and across >= until_b:
                return False
            if until_a == until_b == LAST:
                return True
            if until_a >= until_b:
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """The pieces of a text that has its spaces marked."""
        if self.pairs > REMEMBERED:
            self.known_pairs, self.pairs = {}, 0
        longest, known_pairs = [1] * len(text), self.known_pairs
        for last, length in self.pieces.iter(text):
            if length > longest[last - length + 1]:
                longest[last - length + 1] = length
        failed = None  # a bit for each place that led nowhere
        found: list[str] = []
        at, end, before, length = 0, len(text), "", longest[0] if text else 0
        while at < end:
            known = known_pairs.get(before)
            if known is None:
                known = known_pairs[before] = {}
            while length:
                piece = text[at : at + length]
                fitting = known.get(piece)
                if fitting is None:
                    fitting = known[piece] = (length == 1 or piece in self.ids) and self.fits(before, piece)
                    self.pairs += 1
                if fitting and not (failed and failed[at + length >> 3] >> (at + length & 7) & 1):
                    break
                length -= 1
            if length:
                found.append(piece)
                at, before = at + length, piece
                length = longest[at] if at < end else 0
            else:
                failed = failed or bytearray(end // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                length = len(found.pop())
                at, before = at - length, found[-1] if found else ""
                length -= 1
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        pieces = self.split(word)
        try:
            ids = tuple([self.ids[piece] for piece in pieces])
        except KeyError:  # characters that the vocabulary lacks
            spelled = lambda piece: [self.of_byte[b] for b in piece.encode()] if self.has_bytes else [self.model.unk_id()]
            ids = tuple(chain.from_iterable([self.ids[piece]] if piece in self.ids else spelled(piece) for piece in pieces))
        if len(word) <= LONG_WORD and len(self.known_words) < REMEMBERED:
            self.known_words[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text's pieces and the end id; NULL is an empty text."""
        known = self.known_words
        words = self.words.findall(self.model.normalize(text or ""))
        return [*chain.from_iterable([known.get(w) or self._word(w) for w in words]), self.model.eos_id()]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def encoded_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of each text, and what they decode to.

    Returns per row ``doc_id``, ``ids`` (with the end id, never sampled) and
    ``decoded``.  NULL and empty texts have the end id alone.  ``vocabulary`` is
    the path of a model file on the machine that plans the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": read_model(vocabulary)})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A Python worker has one copy of the shared value for all its tasks, and so one memory of words.
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = PieceEncoder(held["model"])
        encoder = held["encoder"]
        for batch in batches:
            for some in some_at_a_time(iter([batch]), "body", 2 << 20):
                ids = [encoder.encode(body) for body in some["body"]]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [np.array(i, np.int32) for i in ids], "decoded": [encoder.decode(i) for i in ids]})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.selectExpr(f"`{doc_id}` as doc_id", f"`{text}` as body").mapInPandas(encode, f"doc_id {kind}, ids array<int>, decoded string")
