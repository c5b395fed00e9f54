"""Corpus jobs against plain Python on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmetrics.llm import (
    components, decontamination, embedding_links, mixing, passage_repeats, personal_data, quoted_threads,
    secret_scan, sharding, shingle_join, toxicity_votes,
)

DOCS = "doc_id long, text string, source string"


def made_up_texts(n: int = 60) -> list[tuple]:
    """Random words with copies, near copies, shared passages and odd rows."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    passage = [pick.choice(words) for _ in range(30)]
    rows = []
    for i in range(n):
        text = [pick.choice(words) for _ in range(pick.choice([3, 14, 80, 200]))]
        if i % 5 == 1:
            text = rows[-1][1].split() if rows[-1][1] else text
        if i % 10 == 6 and len(text) > 40:
            text[20] = "changed"
        if i in (5, 8, 22, 23):
            text = [*passage, *text, *passage]
        if i % 7 == 3:
            text[2:2] = passage
        rows.append((i, " ".join(text), "hot" if i % 3 else f"s{i % 4}"))
    return [*rows, (n, None, None), (n + 1, "", "hot"), (n + 2, " \n ", "s1")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3)


def test_near_documents_match_brute_force(docs):
    sets = {}
    for i, text, _ in made_up_texts():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("crowd", "letters"), [(20_000, 500_000), (2, 500_000), (2, 25)])
def test_repeated_passages_match_brute_force(docs, monkeypatch, crowd, letters):
    monkeypatch.setattr(passage_repeats, "CROWD", crowd)
    monkeypatch.setattr(passage_repeats, "LETTERS", letters)
    texts = {i: (t or "").split() for i, t, _ in made_up_texts()}
    first: dict[tuple, int] = {}
    for i, w in texts.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in texts.items():
        drop = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(drop), " ".join(x for k, x in enumerate(w) if k not in drop))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in passage_repeats.without_repeats(docs).collect()}
    assert got == expected


def test_benchmark_passages(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    items = spark.createDataFrame([(1, item), (2, "Only three words"), (3, None)], "item_id long, text string")
    rows = [(1, f"before, {item.upper()}! after", ""), (2, "only three words here", ""), (3, item.replace("theta", "x"), ""), (4, None, "")]
    found = decontamination.contamination(decontamination.benchmark_matches(spark.createDataFrame(rows, DOCS), items))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()}
    assert got == {1: (17, 15, ["1"], True), 2: (4, 3, ["2"], True), 3: (15, 0, [], False), 4: (0, 0, [], False)}


def test_personal_data_by_form_and_context(spark):
    # Made-up addresses and numbers; "member" comes before known numbers and an unknown one.
    rows = [(i, f"member +1 (555) 010-{1000 + i} joined", "") for i in range(8)] + [(8, "member QX-77-12 joined", ""), (9, None, "")]
    rows.append((10, "é a.b@mail.example 10.0.0.1 999.1.1.1 x 4111 1111 1111 1111", ""))
    got = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [tuple(s) for s in got[10]["seeds"]] == [(0, 2, 18), (1, 19, 27), (2, 40, 59)]
    assert got[9]["spans"] == []
    assert [tuple(s) for s in got[8]["spans"]] == [(3, 7, 15)]


def test_personal_data_by_form_equals_plain_python(spark):
    # Made-up addresses and numbers, some badly formed, in long and short texts.
    pick = random.Random(8)
    some = ["a.b@mail.example", "x@y", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-1234", "+12", "é", "word", "a@b.c@d.e", "\n"]
    texts = [pick.choice(["", " ", "é "]).join(pick.choice(some) for _ in range(n)) for n in (0, 1, 2, 5, 30, 300, 700) for _ in range(6)]

    def luhn(digits):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0

    def expected(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        rules = [
            (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
        ]
        return [(kind, *m.span()) for kind, (pattern, fits) in enumerate(rules) for m in re.finditer(pattern, text) if fits(m)]

    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["seeds"]] for r in found} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(set(r["seeds"]) <= set(r["spans"]) for r in found)


def test_secrets(spark):
    # Made-up credentials; the long hex string alone is a digest, so only its form is reported.
    rows = [(1, 'token = "abcdef123456XYZ"', ""), (2, "key zQ8xK2vLp0Rj7WmT4bYc9N here", ""), (3, "550e8400-e29b-41d4-a716-446655440000", ""), (4, None, ""),
            (5, "key zQ8xK2vLp0Rj7W here", ""), (6, "key zQxKvLpRjWmTbYcNqHsD here", ""), (7, "key zQxKvLpRjWmTb here", ""), (8, "internationalization of telecommunications", "")]
    got = {r["doc_id"]: [(s["start"], s["kind"]) for s in r["spans"]] for r in secret_scan.secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: [(0, 0)], 2: [(4, 3)], 3: [], 4: [], 5: [(4, 3)], 6: [(4, 3)], 7: [(4, 3)], 8: []}


def test_fair_order_deviates_by_less_than_one_block():
    for shares in ({0: 5, 1: 3, 2: 2}, {0: 1}, {0: 97, 1: 1, 2: 1, 3: 1}, {i: i + 1 for i in range(12)}):
        period = sum(shares.values())
        held = dict.fromkeys(shares, 0)
        for at, s in enumerate(islice(mixing.fair_order(shares), period), 1):
            held[s] += 1
            assert all(abs(held[k] - at * q / period) < 1 for k, q in shares.items())
        assert held == shares


def test_uneven_weights_are_kept_for_many_blocks():
    weights = {0: 0.6, 1: 0.3, 2: 0.0707, 3: 0.02, 4: 0.009, 5: 0.0002, 6: 0.0001}
    places = mixing.place_blocks({s: 20_000 for s in weights}, weights)
    for n in (1, 10, 999, 10_000, 20_000):
        assert all(abs(sum(p < n for p in places[s]) - n * w) < 1 + 1e-6 for s, w in weights.items())


def test_mix_places_every_document_once(docs):
    got = mixing.mixed_order(docs, sharding.text_size("text"), block_bytes=200).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in made_up_texts()]
    assert len({(r["place"], r["within"]) for r in got}) == len(got)
    for source in {r["source"] for r in got}:
        blocks = {(r["block"], r["place"]) for r in got if r["source"] == source}
        assert [b for b, _ in sorted(blocks, key=lambda x: x[1])] == sorted({b for b, _ in blocks})


@pytest.mark.parametrize("most", [3, 2])
def test_small_sources_keep_their_weights(spark, monkeypatch, most):
    monkeypatch.setattr(mixing, "MAX_SOURCES", most)
    weights = {f"s{i}": 3 if i % 2 else 1 for i in range(12)}
    docs = spark.range(1200).selectExpr("id as doc_id", "concat('s', id % 12) as source")
    got = mixing.mixed_order(docs, F.lit(10), weights=weights, block_bytes=30).collect()
    order = [r["source"] for r in sorted(got, key=lambda r: (r["place"], r["within"]))]
    assert sorted(r["doc_id"] for r in got) == list(range(1200))
    assert len({(r["place"], r["within"]) for r in got}) == 1200
    # The weights add up to 24.
    assert all(abs(order[:480].count(s) - 20 * w) <= 8 for s, w in weights.items())


def test_shards_are_even_and_gapless(docs):
    def cut(rows):
        return sharding.range_shards(
            rows, 4, key=F.xxhash64("source"), size=sharding.text_size("text"), tie=F.col("doc_id"), keep={"doc_id": F.col("doc_id")}
        ).collect()

    got = cut(docs)
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in made_up_texts()]
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for shard in range(4):
        held = [r for r in got if r["shard"] == shard]
        assert abs(sum(r["size"] for r in held) - total / 4) <= largest
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
    assert cut(docs.limit(0)) == []


def test_near_vectors_match_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 1) for _ in range(16)]) for i in range(200)]
    rows += [(200 + i, [x + pick.gauss(0, 0.05) for x in rows[i % 5][1]]) for i in range(40)]
    rows += [(240, rows[0][1]), (241, None), (242, [0.0] * 16), (243, [float("nan")] * 16), (244, [])]
    good = {i: v for i, v in rows[:241]}
    norm = {i: sum(x * x for x in v) ** 0.5 for i, v in good.items()}
    links = {i: sum(sum(x * y for x, y in zip(v, w, strict=True)) >= 0.95 * norm[i] * norm[j] for j, w in good.items() if i != j) for i, v in good.items()}
    got = {r["vec_id"]: r for r in embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert {i: got[i]["n_links"] for i in got} == {i: links.get(i, 0) for i in got} and any(links.values())
    assert got[240]["component_id"] == 0 and got[244]["component_id"] == 244


def test_near_vectors_of_many_lists_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "VECTORS_PER_LIST", 4)
    monkeypatch.setattr(embedding_links, "BLOCK", 150)
    monkeypatch.setattr(embedding_links, "QUERIES", 400)
    vectors = np.random.default_rng(4).normal(size=(1200, 3))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    got = {r["vec_id"]: r["n_links"] for r in embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == dict(enumerate(links.tolist()))


def test_of_two_shelves_one_asks_the_other():
    shelves = np.arange(7)
    asks = embedding_links._asks(shelves[:, None], shelves)
    assert asks.diagonal().all() and (asks ^ asks.T | np.eye(7, dtype=bool)).all()


def test_toxicity_separates_held_out_texts(spark):
    # Made-up examples: an insult marks toxic texts.
    pick = random.Random(5)
    text = lambda bad: " ".join([pick.choice("one two three four five six".split()) for _ in range(20)] + ["fool"] * (2 * bad))
    rows = [(i, text(i % 4 == 0), "") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity_votes.toxicity_scores(docs, toxicity_votes.learn(docs, labels), ["doc_id"]).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(200))
    assert 0 <= got[200] < 0.3


def test_rare_telling_words_are_learned(spark):
    # Made-up examples: toxic texts share thousands of frequent words with others; each insult is in a few of them only.
    common = " ".join(chr(97 + i // 676) + chr(97 + i // 26 % 26) + chr(97 + i % 26) for i in range(4500))
    insult = lambda i: f"{'abcdefgh'[i // 4 % 8] * 3}fool"
    rows = [(i, f"{common} {insult(i)}" if i % 4 == 0 else common, "") for i in range(320)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(320)], "doc_id long, toxic int")
    index = toxicity_votes.learn(spark.createDataFrame(rows, DOCS), labels)
    assert {f"{insult(4 * k)} 1" for k in range(8)} <= set(index.terms)
    toxic, clean = index.scores([insult(0), common], {})
    assert toxic[0] > 0.3 > clean[0]


def test_driver_hands_on_the_toxicity_index_unopened(spark):
    # Made-up examples: an insult marks toxic texts.
    docs = spark.createDataFrame([(i, f"plain words {'fool ' * (i % 4 == 0)}", "") for i in range(80)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    index = toxicity_votes.learn(docs, labels)
    scores = toxicity_votes.toxicity_scores(docs, index, ["doc_id"])
    assert {r["doc_id"] for r in scores.where("score >= 0.3").collect()} == set(range(0, 80, 4))
    assert index._index is None


def test_nearest_examples_match_plain_cosines():
    pick = np.random.default_rng(7)
    rows = [np.flatnonzero(pick.random(60) < pick.choice([0.05, 0.5]) * np.linspace(1, 0.1, 60)) for _ in range(400)]
    index = toxicity_votes.NeighbourIndex(rows, 60, np.zeros(400, int))
    held = np.zeros((400, 60))
    for vector, row in zip(held, rows, strict=True):
        vector[row] = np.log(401 / (1 + sum(np.isin(row, r) for r in rows))) + 1
    unit = held / np.maximum(np.linalg.norm(held, axis=1), 1e-9)[:, None]
    for at in [i for i in range(400) if len(rows[i])][:60]:
        ids, found = index.nearest(rows[at], 25, index.by_columns([rows[at]])[0])
        cosines = unit @ unit[at]
        best = np.sort(cosines)[::-1][:25]
        assert np.allclose(found, best[best > 1e-6], atol=1e-5) and np.allclose(cosines[index.order[ids]], found, atol=1e-5)


def test_texts_without_telling_words_are_compared_over_all_words(spark):
    # Made-up examples: an insult marks some toxic texts; others share plain words, too few times to tell by one word.
    pick = random.Random(8)
    names = lambda kind: " ".join(pick.sample([f"{kind}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)], 40))
    kinds = ["bad"] * 30 + ["good"] * 270
    rows = [(i, names(kind), "") for i, kind in enumerate(kinds)] + [(900, names("bad"), ""), (901, names("good"), ""), (902, "12 !", "")]
    labels = spark.createDataFrame([(i, int(kind == "bad")) for i, kind in enumerate(kinds)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in toxicity_votes.toxicity_scores(docs, toxicity_votes.learn(docs, labels), ["doc_id"]).collect()}
    assert got[900]["score"] > 0.3 > got[901]["score"]
    assert all(i < 30 for i in got[900]["evidence"]) and all(30 <= i < 300 for i in got[901]["evidence"])
    assert len(got[900]["evidence"]) == toxicity_votes.SHOWN and got[902]["evidence"] == []


def test_replies_follow_quotes(spark):
    # Made-up chat turns.
    rows = [("a", 1, "Shall we meet?\nAt noon."), ("a", 2, "Yes.\n> Shall we meet?\n> At noon."), ("a", 3, "Good!\n> Yes.\n> > Shall we meet?\n> > At noon."),
            ("a", 4, "Other topic"), ("b", 1, "> never said\nHello"), ("b", 2, None)]
    got = {(r["channel"], r["sent"]): r for r in quoted_threads.conversations(spark.createDataFrame(rows, "c string, t long, x string"), "c", "t", "x").collect()}
    assert [got["a", i]["reply_to"] for i in (1, 2, 3, 4)] == [None, 1, 2, None]
    assert [got["a", i]["conversation"] for i in (1, 2, 3, 4)] == [1, 1, 1, 4]
    assert got["a", 3]["depth"] == 2 and got["a", 3]["text"] == "Good!" and got["b", 1]["text"] == "Hello"


@pytest.mark.parametrize("part", [10_000, 2])
def test_inline_answers_and_repeated_passages(spark, monkeypatch, part):
    monkeypatch.setattr(quoted_threads, "PART", part)
    # Made-up chat turns: 2 quotes one line, 3 a paragraph with other line breaks, 6 and 8 a passage said twice.
    turns = ["Bring tea.\nWhen do we start?\n\nThe room is\nbooked.", "At ten.\n> When do we start?", "Good.\n> The room\n> is booked.",
             "Yes.", "Something else", "Why?\n> Yes.", "Yes.", "Fine.\n> Yes.", "Yes.\n> Yes."]
    rows = [("a", i, text) for i, text in enumerate(turns, 1)]
    got = {r["sent"]: r["reply_to"] for r in quoted_threads.conversations(spark.createDataFrame(rows, "c string, t long, x string"), "c", "t", "x").collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: 4, 7: None, 8: 7, 9: 7}


def test_no_message_is_lost(spark):
    # Made-up chat turns, several at one time, some without a time, one sent twice.
    rows = [("a", 5, "First"), ("a", 5, "Second"), ("a", 5, "Second"), ("a", None, "Late\n> Second"), (None, 1, "Elsewhere"), ("a", 9, "Well\n> First"), ("a", None, None)]
    got = quoted_threads.conversations(spark.createDataFrame(rows, "c string, t long, x string"), "c", "t", "x").collect()
    assert sorted((r["channel"] or "", r["place"], r["sent"], r["text"], r["reply_to_place"], r["conversation_place"]) for r in got) == [
        ("", 0, 1, "Elsewhere", None, 0), ("a", 0, 5, "First", None, 0), ("a", 1, 5, "Second", None, 1), ("a", 2, 5, "Second", None, 2),
        ("a", 3, 9, "Well", 0, 0), ("a", 4, None, "", None, 4), ("a", 5, None, "Late", 2, 2),
    ]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in components.connected_components(links).collect()} == {1}


def test_a_large_group_of_near_copies_is_one_component(spark):
    # Made-up texts: versions of one document, each with changes of its own, among others that share a passage.
    pick = random.Random(9)
    base, rows = [f"b{i}" for i in range(120)], []
    for i in range(300):
        text = list(base)
        for _ in range(pick.choice([0, 1, 2, 3])):
            text[pick.randrange(len(text))] = f"x{i}"
        rows.append((i, " ".join(text if i % 3 else base[:25] + [f"y{i}-{k}" for k in range(pick.choice([40, 95]))]), ""))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t, _ in rows)]
    group = list(range(300))
    for _ in range(4):
        for a in range(300):
            for b in range(300):
                if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict(enumerate(group))


def test_versions_of_a_long_text_meet_in_few_of_their_lists(spark):
    # Documents 1 to 3 share 100 lists, 4 is in two of them only.
    rows = [(i, i, place, 1, place, 1000, 2, *[0] * len(shingle_join.SHORT)) for i in (1, 2, 3, 4) for place in range(100) if i < 4 or place in (50, 60)]
    names = ", ".join(f"{c} long" for c in ("id", "component", "list", "times", "place", "n", "matches", *shingle_join.SHORT))
    met = shingle_join._meetings(shingle_join._with_heads(spark.createDataFrame(rows, names))).groupBy("a", "b").count().collect()
    times = {(r["a"], r["b"]): r["count"] for r in met}
    assert times == {(1, 2): 8, (1, 3): 8, (2, 3): 8, (1, 4): 2, (2, 4): 2, (3, 4): 2}


def test_near_versions_of_long_texts_match_brute_force(spark):
    # Made-up texts: versions of two long documents, changed so much that some are similar and some are not.
    pick = random.Random(4)
    rows = []
    for i in range(40):
        text = [f"{'ab'[i % 2]}{k}" for k in range(600)]
        for _ in range(pick.choice([4, 8, 14, 25])):
            text[pick.randrange(600)] = f"x{pick.randrange(9)}"
        rows.append((i, " ".join(text), ""))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t, _ in rows)]
    group = list(range(40))
    for _ in group:
        for a in range(40):
            for b in range(40):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(set(group)) > 4
    assert got == dict(enumerate(group))


def test_pipeline_keeps_columns_named_like_its_own(spark, tmp_path):
    # Made-up texts: one in five holds an insult, some are copies, one is a benchmark passage.
    pick = random.Random(6)
    item = " ".join(f"q{i}" for i in range(20))
    text = lambda i: item if i == 7 else " ".join([pick.choice("abcdefghij") * pick.randint(1, 4) for _ in range(30)] + ["fool"] * (2 * (i % 5 == 0)))
    rows = [(i, text(i), f"s{i % 3}", 0.5, "x", "y", i, i) for i in range(120)]
    rows += [(200 + i, rows[i][1], "s0", 0.1, None, None, None, None) for i in (1, 2, 3)] + [(300, None, None, 0.1, "", "", 0, 0)]
    names = "doc_id long, text string, source string, score double, evidence string, _text string, _id long, _at long"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == [*[i for i in range(120) if i % 5 and i != 7], 300]
