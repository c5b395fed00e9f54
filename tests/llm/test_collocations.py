"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripmetrics.llm import collocations


def made_up_documents() -> list[tuple]:
    """Words that follow each other by habit, in two languages, with odd rows."""
    pick = random.Random(2)
    words = [f"w{i}" for i in range(25)] + ["É", "x_y", "\xa0"]
    rows = []
    for i in range(160):
        text = []
        for _ in range(pick.choice([0, 3, 40, 120])):
            at = pick.randrange(len(words))
            text += words[at : at + pick.choice([1, 1, 2, 3, 4, 5])] + pick.choice([[], [], [], [","], ["\n"], ["\tW1."], ["Rare%d" % i]])
        rows.append((" ".join(text), pick.choice(["en", "en", "de", None])))
    return [*rows, (None, "en"), ("", "fr"), ("one two", "fr"), *[("again and again and again", "und")] * 40]


def by_counting(rows: list[tuple], top: int, least: int) -> set[tuple]:
    f: dict[str, Counter] = {}
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, b in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * b >= 80 * counts[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        found |= {(lang, at, p.decode(), -a, l, r, n, -s) for at, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize(("top", "crowd"), [(2000, 200_000), (20, 40)])
def test_phrases_equal_plain_counting(spark, monkeypatch, top, crowd):
    monkeypatch.setattr(collocations, "CROWD", crowd)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = {tuple(r) for r in collocations.collocations(docs, top=top).collect()}
    assert got == by_counting(rows, top, 30)
    assert len(got) > 20


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string, words int, a int")).collect() == []
