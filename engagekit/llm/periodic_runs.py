"""Runs of words that repeat periodically within a text, such as looping output or stuttered lists.

A run is a stretch of words whose smallest period q fits at least twice and which no
neighbouring word extends with that period; runs of fewer than LEAST words are left out.

The suffixes of a text are sorted by doubling. Then, from the longest common beginning of
neighbouring suffixes to the shortest, their classes are united, each kept as an ordered
list of positions. Two positions that become neighbours in such a list when a class with
common beginnings of l words is made, at a distance q of at most l words, begin a stretch
of q + l words with the smallest period q. It is a run if the words before them differ, and
every run is met exactly once this way.

Words are runs of characters other than U+0020 and U+0009 to U+000D, compared exactly. Null
and empty texts have no words and no runs. Each row is taken by itself, so repeated rows
give repeated results. A text is handled by one task, in time and memory that follow its
length (times a logarithm).
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from engagekit.llm.hashing import text_runs
from engagekit.llm.tables import documents

LEAST = 12


def suffix_ranks(word: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4, ... words, until none are equal.

    ``end`` is where each position's text ends; words of different texts must differ.
    Each array has one more value, -1, for the place after the last word.
    """
    n, step = len(word), 1
    rank, key, place = np.append(np.zeros(n, np.int64), -1), word, np.arange(n)
    levels = []
    while len(place):
        order = key.argsort(kind="stable")
        place, key = place[order], key[order]
        at, old = np.arange(len(place)), rank[place]
        begins = np.append(True, key[1:] != key[:-1])
        shift = np.maximum.accumulate(np.where(begins, at, 0)) - np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        rank[place] = old + shift
        levels.append(rank.astype(np.int32))
        # Only positions that are still equal to others are sorted further.
        place = place[~(begins & np.append(begins[1:], True))]
        follow = place + step
        key = rank[place] * (n + 1) + np.where(follow < end[place], rank[np.minimum(follow, n)] + 1, 0)
        step *= 2
    return levels


def common_beginnings(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(one, other, words) for neighbouring suffixes with at least that many common first words, most first."""
    order = np.empty(len(levels[-1]) - 1, np.int64)
    order[levels[-1][:-1]] = np.arange(len(order))
    coarse = levels[min(least.bit_length(), len(levels)) - 1]
    alike = np.flatnonzero(coarse[order[1:]] == coarse[order[:-1]])
    one, other = order[alike], order[alike + 1]
    shared = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][one + shared] == levels[k][other + shared]).astype(np.int64) << k
    keep = np.flatnonzero(shared >= least)
    keep = keep[np.argsort(-shared[keep], kind="stable")]
    return one[keep], other[keep], shared[keep]


def runs(word: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in some texts; the words of text k are at bounds[k] to bounds[k + 1]."""
    if not len(word):
        return []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    levels = suffix_ranks(text * (int(word.max()) + 1) + word, bounds[1:][text])
    # A run of n words has n - q common words from its start and from q later, at least half of it.
    edges = common_beginnings(levels, (LEAST + 1) // 2)
    begins = np.zeros(len(word), bool)
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    found, parent, classes = [], {}, {}

    def root(i: int) -> int:
        while (up := parent.get(i, i)) != i:
            parent[i] = parent.get(up, up)
            i = up
        return i

    def seed(i: int, j: int, shared: int) -> None:
        if j - i <= shared and j - i + shared >= LEAST and (begins[i] or word[i - 1] != word[j - 1]):
            found.append((i, j - i + shared, j - i))

    for a, b, shared in zip(*(x.tolist() for x in edges)):
        a, b = root(a), root(b)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            large, small = small, large
        for i, place in enumerate(small):
            at = bisect(large, place)
            if at and not (i and small[i - 1] == large[at - 1]):
                seed(large[at - 1], place, shared)
            if at < len(large) and not (i + 1 < len(small) and small[i + 1] < large[at]):
                seed(place, large[at], shared)
            large.insert(at, place)
        parent[b] = a
        classes[a] = large
    return sorted(found)


def kept_words(n: int, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of n words stay if each run keeps its first period only."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for first, end, data, offsets in text_runs(batch["text"]):
            words = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
            bounds = np.append(0, np.cumsum([len(x) for x in words]))
            numbers = pa.array([w for x in words for w in x], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            own: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for start, length, period in runs(numbers, bounds):
                k = int(np.searchsorted(bounds, start, "right")) - 1
                own[k].append((start - int(bounds[k]), length, period))
            texts = [b" ".join(w for w, keep in zip(x, kept_words(len(x), r)) if keep) if r else b" ".join(x) for x, r in zip(words, own)]
            rows = [[{"start": s, "length": n, "period": q} for s, n, q in r] for r in own]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], pa.array(rows, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for each row.

    ``runs`` has the first word's number from 0, the number of words and the period of each
    run, by start and then period. ``text`` has the words that are left, with single spaces,
    when every run keeps its first period only.
    """
    return documents(docs).mapInArrow(_found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
