"""Score toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over terms that tell toxic examples
from others: words, beginnings of words (which carry over to inflected and
compound forms), and how often they occur.  Texts without any such term are
compared over all words of the examples.  The nearest examples by exact cosine
are found in an inverted index whose postings are cut into blocks; the largest
weight in each block bounds what its examples can reach, so most blocks are
never opened.  Neighbours vote by their similarity, and the votes are calibrated
on the examples themselves, each judged by the others.

A task builds the index, and the driver hands it on to the others as compressed
bytes without opening it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.storage import stored
from tripmetrics.llm.words import MULTIPLIER, word_hashes

WORD = re.compile(r"[^\W\d_]+")
STEMS = (5, 6, 7)
LEVELS = (1, 2, 3, 5, 8)
#: Labelled examples that are learned from: a repeatable random choice of so many.
MAX_EXAMPLES = 6_000
#: Longer texts are no examples, so that the index stays small enough to hand to every task.
MAX_CHARS = 50_000
NEIGHBOURS = 25
#: Nearest examples that are named as evidence.
SHOWN = 5
BLOCK = 64
#: Terms in more than one of so many examples have a weight stored for every example.
COMMON = 30
#: Texts that are multiplied with those columns at a time.
TOGETHER = 64


def count_words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def count_terms(words: Counter, wanted: set[str] | None = None) -> Counter:
    """Occurrences of words and of beginnings of words (``stem*``)."""
    counts: Counter = Counter()
    for word, n in words.items():
        if wanted is None or word in wanted:
            counts[word] += n
        for k in STEMS:
            if len(word) <= k:
                break
            stem = word[:k] + "*"
            if wanted is None or stem in wanted:
                counts[stem] += n
    return counts


def leveled(counts: Counter) -> list[str]:
    """A term of its own for each level that a count reaches."""
    return [f"{term} {level}" for term, n in counts.items() for level in LEVELS if n >= level]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to before its end, and which range each is from."""
    n = ends - starts
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - (np.cumsum(n) - n)[of] + starts[of], of


class NeighbourIndex:
    """Exact nearest examples by cosine, with block-wise upper bounds.

    ``rows`` are the numbers of each example's terms, ascending and below ``n_terms``.
    Terms that many examples have are columns of weights instead of lists: adding those
    up for all examples is quicker than following the lists.
    """

    def __init__(self, rows: list[np.ndarray], n_terms: int, labels: np.ndarray):
        df = np.bincount(np.concatenate([*rows, np.array([], int)]), minlength=n_terms)
        self.idf = np.log((1 + len(rows)) / (1 + df)) + 1
        # Alike examples side by side, so that a block's bound is close to what it holds.
        # Bytes of big-endian numbers sort as the numbers do and take less memory than lists.
        order = sorted(range(len(rows)), key=lambda i: (rows[i].astype(">u4").tobytes(), labels[i]))
        self.order = np.array([i for i in order if len(rows[i])], int)
        self.labels = labels[self.order].astype(float)
        held = [rows[i] for i in self.order]
        term, example = np.concatenate([*held, np.array([], int)]), np.repeat(np.arange(len(held)), [len(h) for h in held])
        weight = np.concatenate([*[self.idf[h] / np.linalg.norm(self.idf[h]) for h in held], np.array([])])
        common = df * COMMON > len(rows)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.columns = np.zeros((common.sum(), len(held)), np.float32)
        self.columns[self.column[term[common[term]]], example[common[term]]] = weight[common[term]]
        # Postings of the others by term, then example, cut where a new block of examples begins.
        term, example, weight = (of[~common[term]] for of in (term, example, weight))
        by_term = np.argsort(term, kind="stable")
        term, self.example, self.weight = term[by_term], example[by_term].astype(np.int32), weight[by_term]
        block = self.example // BLOCK
        cuts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])]) if len(term) else np.array([], int)
        self.cuts, self.block = np.r_[cuts, len(term)].astype(np.int32), block[cuts]
        self.most = np.maximum.reduceat(self.weight, cuts) if len(cuts) else np.array([])
        self.first_cut = np.searchsorted(term[cuts], np.arange(n_terms + 1))
        self.steps = (np.array([1.0]), np.array([0.0]))

    def by_columns(self, texts: list[np.ndarray]) -> np.ndarray:
        """What common terms add to the cosines of each text (row) with each example."""
        weights = np.zeros((len(texts), len(self.columns)), np.float32)
        for row, found in zip(weights, texts, strict=True):
            column, query = self.column[found], self.idf[found]
            row[column[column >= 0]] = query[column >= 0] / np.linalg.norm(query)
        return weights @ self.columns

    def nearest(self, found: np.ndarray, k: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines; ties by example order.

        ``shared`` is the text's row of ``by_columns``.
        """
        query = self.idf[found] / np.linalg.norm(self.idf[found])
        cuts, of = _ranges(self.first_cut[found], self.first_cut[found + 1])
        blocks, factor = self.block[cuts], query[of]
        starts = np.arange(0, len(self.labels), BLOCK)
        bounds = np.bincount(blocks, self.most[cuts] * factor, minlength=len(starts))
        if len(starts):
            bounds = bounds + np.maximum.reduceat(shared, starts)
        ids, scores, least = np.array([], int), np.array([]), 0.0
        by_bound = np.argsort(-bounds, kind="stable")
        at, step = 0, 32
        while at < len(by_bound) and bounds[by_bound[at]] > 0 and bounds[by_bound[at]] + 1e-5 >= least:
            chosen = np.zeros(len(bounds), bool)
            chosen[by_bound[at : at + step]] = True
            here = np.flatnonzero(chosen[blocks])
            postings, cut = _ranges(self.cuts[cuts[here]], self.cuts[cuts[here] + 1])
            reached = np.bincount(self.example[postings], self.weight[postings] * factor[here][cut], minlength=len(shared))
            reached = reached + np.repeat(chosen, BLOCK)[: len(shared)] * shared
            opened = np.flatnonzero(reached >= max(least - 1e-5, 1e-9))
            ids, scores = np.concatenate([ids, opened]), np.concatenate([scores, reached[opened].round(6)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = scores[-1] if len(scores) == k else 0.0
            at, step = at + step, step * 2
        return ids, scores

    def votes(self, texts: list[np.ndarray], without: list[int] | None = None) -> Iterator[tuple[float, np.ndarray]]:
        """Share of toxic neighbours, weighted by nearness, and the neighbours, nearest first.

        ``without`` names an example for each text that has no vote on it.
        """
        for start in range(0, len(texts), TOGETHER):
            some = texts[start : start + TOGETHER]
            for at, (found, shared) in enumerate(zip(some, self.by_columns(some), strict=True), start):
                ids, scores = self.nearest(found, NEIGHBOURS + (without is not None), shared)
                keep = (scores > 0) & (ids != (-1 if without is None else without[at]))
                ids, scores = ids[keep], scores[keep]
                nearness = 1 / (1.05 - np.minimum(scores, 1))
                yield float((nearness * self.labels[ids]).sum() / max(nearness.sum(), 1e-9)), ids

    def calibrate(self, rows: list[np.ndarray], judged: np.ndarray, rate: float, doubt: float) -> None:
        """Turn votes into chances: a rising step function fitted to the ``judged`` examples.

        Each step also counts ``doubt`` imagined examples, toxic at ``rate``.
        """
        places = np.flatnonzero(judged[self.order])
        votes = np.array([vote for vote, _ in self.votes([rows[self.order[at]] for at in places], places.tolist())])
        groups: list[list[float]] = []  # toxic, all, highest vote
        for i in np.argsort(votes, kind="stable"):
            groups.append([self.labels[places[i]], 1.0, votes[i]])
            while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
                toxic, n, top = groups.pop()
                groups[-1] = [groups[-1][0] + toxic, groups[-1][1] + n, top]
        if groups:
            self.steps = (np.array([g[2] for g in groups]), np.array([(g[0] + doubt * rate) / (g[1] + doubt) for g in groups]))

    def scores(self, texts: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
        """Chance that a text with these terms is toxic, and its nearest examples."""
        tops, chances = self.steps
        return [(float(chances[min(np.searchsorted(tops, vote), len(tops) - 1)]), self.order[ids[:SHOWN]]) for vote, ids in self.votes(texts)]


def word_terms(counts: Counter) -> np.ndarray:
    """Hashes of words, with one of its own for each level that a count reaches."""
    hashes, n = word_hashes(list(counts)), np.fromiter(counts.values(), int, len(counts))
    return np.unique(np.concatenate([hashes[n >= level] * MULTIPLIER + np.uint64(level) for level in LEVELS]))


class ToxicityIndex:
    """Examples by their telling terms and, for texts without any, by all their words."""

    def __init__(self, terms: list[str], telling: list[list[str]], words: list[np.ndarray], labels: np.ndarray, ids: list):
        self.terms, self.place, self.ids = terms, {t: i for i, t in enumerate(terms)}, ids
        self.wanted = {t.rsplit(" ", 1)[0] for t in terms}
        rows = [np.array(sorted(self.place[t] for t in found), int) for found in telling]
        self.telling = NeighbourIndex(rows, len(terms), labels)
        self.telling.calibrate(rows, np.ones(len(rows), bool), rate=0.1, doubt=1)
        # Chances of texts without telling terms come from examples without them.
        silent = np.array([not len(r) for r in rows], bool)
        self.prior = (labels[silent].sum() + 0.5) / (silent.sum() + 1 + len(rows) / 100)
        self.words = np.unique(np.concatenate([*words, np.array([], np.uint64)]))
        rows = [np.searchsorted(self.words, w) for w in words]
        self.by_word = NeighbourIndex(rows, len(self.words), labels)
        self.by_word.calibrate(rows, silent, rate=self.prior, doubt=NEIGHBOURS)

    def scores(self, texts: Iterable[str | None], seen: dict[tuple, tuple]) -> list[tuple[float, list, str]]:
        """Chance that each text is toxic, its nearest examples, and the telling terms in it."""
        told, silent = [], {}
        for n, text in enumerate(texts):
            counts = count_words(text)
            found = tuple(sorted(self.place[t] for t in leveled(count_terms(counts, self.wanted)) if t in self.place))
            if found and found not in seen:
                seen[found] = self.telling.scores([np.array(found)])[0]
            if not found and len(self.words):
                words = word_terms(counts)
                at = np.searchsorted(self.words, words)
                at = at[np.take(self.words, at, mode="clip") == words]
                if len(at):
                    silent[n] = at
            told.append(found)
        by_word = dict(zip(silent, self.by_word.scores(list(silent.values())), strict=True))
        scored = [seen[found] if found else by_word.get(n, (self.prior, [])) for n, found in enumerate(told)]
        return [(score, [self.ids[i] for i in nearest], ", ".join(self.terms[i] for i in found))
                for (score, nearest), found in zip(scored, told, strict=True)]


class PackedIndex:
    """A ``ToxicityIndex`` as compressed bytes, opened where texts are scored."""

    def __init__(self, packed: bytes, id_type: str):
        self.packed, self.id_type = packed, id_type
        self._index: ToxicityIndex | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_index": None}

    def opened(self) -> ToxicityIndex:
        if self._index is None:
            self._index = cloudpickle.loads(zlib.decompress(self.packed))
        return self._index

    @property
    def terms(self) -> list[str]:
        return self.opened().terms

    def scores(self, texts: Iterable[str | None], seen: dict[tuple, tuple]) -> list[tuple[float, list, str]]:
        return self.opened().scores(texts, seen)


def telling_terms(counts: DataFrame, n: int, n_toxic: int) -> list[str]:
    """Terms likelier in toxic examples than chance explains, most telling first.

    ``counts`` has, per ``term``, the examples with it (``total``) and the toxic
    ones among them (``here``).  The more terms there are, the more a term has to
    tell, so that about one at most is there by chance.
    """
    least = 2 * np.log(max(counts.count(), 1))
    here, total = F.col("here"), F.col("total")
    cells = ((here, total, n_toxic), (total - here, total, n - n_toxic),
             (n_toxic - here, n - total, n_toxic), (n - n_toxic - total + here, n - total, n - n_toxic))
    gain = 2 * sum(F.when(o > 0, o * F.log(o * n / (row * column))).otherwise(0.0) for o, row, column in cells)
    found = counts.where(here * n > total * n_toxic).select("term", gain.alias("gain")).where(F.col("gain") > float(least))
    return [r["term"] for r in found.orderBy(F.desc("gain"), "term").collect()]


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_chars: int = MAX_CHARS) -> PackedIndex:
    """Build the index from at most ``max_examples`` labelled documents of up to ``max_chars`` characters.

    ``labels``: doc_id and toxic (0 or 1); other values and ids without a
    document are passed over.  Without toxic examples every text gets the same
    low score.
    """
    chosen = (
        labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    short = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
    examples = stored(short.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text"), "examples")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                total, here = Counter(), Counter()
                for text, toxic in zip(batch["text"][start : start + 500], batch["toxic"][start : start + 500], strict=True):
                    terms = leveled(count_terms(count_words(text)))
                    total.update(terms)
                    if toxic:
                        here.update(terms)
                yield pd.DataFrame({"term": list(total), "total": list(total.values()), "here": [here[t] for t in total]})

    counts = stored(
        examples.mapInPandas(count, "term string, total long, here long")
        .groupBy("term").agg(F.sum("total").alias("total"), F.sum("here").alias("here")),
        "term-counts",
    )
    n, n_toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    telling = telling_terms(counts, n, n_toxic)
    known, wanted = set(telling), {t.rsplit(" ", 1)[0] for t in telling}

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [count_words(text) for text in batch["text"]]
            found = [[t for t in leveled(count_terms(c, wanted)) if t in known] for c in counts]
            yield batch[["doc_id", "toxic"]].assign(terms=found, words=[word_terms(c).tobytes() for c in counts])

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(*[batch[c].tolist() for c in ("doc_id", "words", "toxic", "terms")], strict=True)]
        rows.sort(key=lambda row: row[:2])
        words = [np.frombuffer(w, np.uint64) for _, w, _, _ in rows]
        index = ToxicityIndex(telling, [t for *_, t in rows], words, np.array([toxic for _, _, toxic, _ in rows], int), [i for i, *_ in rows])
        yield pd.DataFrame({"packed": [zlib.compress(cloudpickle.dumps(index), 1)]})

    if not n:
        return PackedIndex(zlib.compress(cloudpickle.dumps(ToxicityIndex([], [], [], np.zeros(0, int), []))), "long")
    kind = examples.schema["doc_id"].dataType.simpleString()
    rows = examples.mapInPandas(extract, f"doc_id {kind}, toxic int, terms array<string>, words binary")
    # The examples are few, whatever the corpus, so one task can hold them.
    packed = rows.repartition(1).mapInPandas(build, "packed binary").first()["packed"]
    return PackedIndex(bytes(packed), "string" if kind == "string" else "long")


def toxicity_scores(docs: DataFrame, index: PackedIndex, keep: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence`` and ``terms`` to the ``keep`` columns.

    ``evidence`` has the ids of the nearest examples, nearest first, ``terms`` the
    telling terms found.  Every row is scored by its whole ``text`` alone.  NULL and
    empty texts, and those without any word of the examples, have no evidence and get
    the rate of toxic examples without telling terms.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, tuple] = {}
        for batch in batches:
            scored = index.scores(batch["_text"], seen)
            if len(seen) > 100_000:
                seen.clear()
            yield batch.drop(columns="_text").assign(score=[s for s, _, _ in scored], evidence=[e for _, e, _ in scored], terms=[t for _, _, t in scored])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInPandas(scan, f"{layout}, score double, evidence array<{index.id_type}>, terms string")
