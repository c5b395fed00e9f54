"""The filter audit against running every order of the filters."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tripmetrics.llm import filter_audit


def made_up_documents() -> list[tuple]:
    """Random words, long and short, with copies, capitals, markup and odd rows."""
    pick = random.Random(11)
    rows = []
    for i in range(150):
        n, kinds = pick.choice([5, 199, 200, 260]), pick.choice([60, 4000])
        words = [f"w{pick.randrange(kinds)}" for _ in range(n)]
        if i % 4 == 1:
            words[:60] = [w.upper() for w in words[:60]]
        if i % 5 == 2:
            words[3] = pick.choice("#$%&*|")
        text = pick.choice(rows)[1] if i % 6 == 5 else " ".join(words)
        rows.append((i, text, None if i % 9 == 0 else f"s{i % 3 % 2}"))
    return [*rows, (150, None, ""), (151, "", "s0"), (152, None, None), (None, rows[0][1], "s0"), (7, rows[7][1], "s1")]


def test_audit_equals_running_every_order(spark):
    rows = made_up_documents()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 153, 3)} | {4: (None, 1), 8: (1, None)}
    fails, firsts = [], {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = text.split()
        fails.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": i is not None and firsts[text] < i,
        })
    expected, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [k for k in left if fails[k][name]]
                left = [k for k in left if not fails[k][name]]
                failing = [k for k in mine if fails[k][name]]
                marked = lambda n, gone=gone: sum(labels.get(rows[k][0], (0, 0))[n] == 1 for k in gone)
                expected[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(fails[k].values()) == 1 for k in failing), marked(0), marked(1),
                )
                shapley[part, name] += len(gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.filter_audit(docs, marks).collect()}
    assert got == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in expected.items()}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000, 4097])
def test_bits_are_counted_by_carries(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint64).astype(np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, part string")
    assert filter_audit.filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
