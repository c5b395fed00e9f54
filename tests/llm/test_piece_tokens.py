"""Token ids against the SentencePiece library itself."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmetrics.llm import piece_tokens


@pytest.fixture(scope="module")
def encoder():
    return piece_tokens.PieceEncoder(piece_tokens.read_model())


@settings(deadline=None, max_examples=400)
@given(st.text(max_size=60) | st.text("ab e▁ \n\t-=é日\x00", max_size=60) | st.lists(st.sampled_from(["the", "re", "store", " in", "ing", "  ", "_"])).map("".join))
def test_any_text_is_encoded_as_by_the_library(encoder, text):
    assert encoder.encode(text) == encoder.model.encode(text, add_eos=True)


@pytest.mark.parametrize("text", [" " * 3000, "a" * 5000, "ab" * 3000 + "=" * 500, "日" * 2000])
def test_very_long_words(encoder, text):
    assert encoder.encode(text) == encoder.model.encode(text, add_eos=True)


def test_no_memory_changes_no_result(encoder, monkeypatch):
    monkeypatch.setattr(piece_tokens, "REMEMBERED", 1)
    text = "Internationalisation of the restored theatres"
    assert encoder.encode(text) == encoder.model.encode(text, add_eos=True)


def test_each_document_keeps_its_row(spark, encoder):
    # Made-up rows: NULL, empty, repeated, and an id that is not given.
    rows = [(1, "One text.", 5), (1, "One text.", 5), (2, None, 5), (3, "", 5), (None, "Other  text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r["doc_id"] or 0, r["ids"], r["decoded"]) for r in piece_tokens.encoded_documents(docs).collect())
    assert got == sorted((i or 0, encoder.model.encode(t or "", add_eos=True), t or "") for i, t, _ in rows)
    assert piece_tokens.encoded_documents(docs.limit(0)).collect() == []
