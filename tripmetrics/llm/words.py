"""Hashes of words and of runs of words, and their exchange between tasks.

A corpus has about as many runs of words as words.  Sent one by one as rows
they would cost many times their size, so tasks send them in packed arrays: one
row holds all hashes of a batch of documents that fall in one bucket.  A bucket
is a range of hash values, so equal runs meet, and buckets stay even because
hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

PACKED = "bucket int, hashes binary, owners binary, places binary"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, from the words' hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for at in range(length):
        total = total * MULTIPLIER + words[at : at + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def packed(hashes: np.ndarray, owners: np.ndarray, places: np.ndarray, buckets: int) -> pd.DataFrame:
    """Rows of ``PACKED``: the entries of each bucket, in the order given."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    hashes, owners, places = hashes[order], owners[order].astype(np.int64), places[order].astype(np.uint32)
    full = [b for b in range(buckets) if ends[b] < ends[b + 1]]
    cut = lambda values: [values[ends[b] : ends[b + 1]].tobytes() for b in full]
    return pd.DataFrame({"bucket": np.array(full, np.int32), "hashes": cut(hashes), "owners": cut(owners), "places": cut(places)})


def unpacked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, owners and places of a bucket, sorted by hash, then owner, then place."""
    read = lambda column, kind: np.frombuffer(b"".join(group[column]), kind)
    hashes, owners, places = read("hashes", np.uint64), read("owners", np.int64), read("places", np.uint32)
    order = np.lexsort((places, owners, hashes))
    return hashes[order], owners[order], places[order]


def some_at_a_time(batches: Iterator[pd.DataFrame], text: str, most: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """Batches cut so that each holds about ``most`` characters, one row at least."""
    for batch in batches:
        part = (batch[text].str.len().fillna(0).cumsum() // most).to_numpy()
        for start in np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(batch) else []:
            end = np.searchsorted(part, part[start], side="right")
            yield batch.iloc[start:end]
