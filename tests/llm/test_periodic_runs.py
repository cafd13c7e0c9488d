"""Periodic runs against a plain search that tries every period."""

import re

import numpy as np

from engagekit.llm.periodic_runs import kept_words, periodic_runs, runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs: for each period, the longest stretches with it, unless they have a smaller one."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                # Of several periods of one stretch, the first one tried is the smallest.
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_the_plain_search():
    random = np.random.default_rng(11)
    texts = [random.integers(0, k, n).tolist() for k in (1, 2, 3) for n in (0, 1, 11, 12, 13, 40, 90)]
    for _ in range(60):
        block = random.integers(0, 4, random.integers(1, 15)).tolist()
        inner = (block * 9)[:random.integers(1, 9 * len(block))]
        texts.append(random.integers(0, 4, random.integers(0, 9)).tolist() + inner * random.integers(1, 4) + random.integers(0, 4, random.integers(0, 9)).tolist())
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    found = runs(np.array([w for t in texts for w in t]), bounds)
    assert found == [(a + start, length, q) for a, t in zip(bounds, texts) for start, length, q in plain_runs(t)]
    assert len(found) > 200


def test_runs_of_odd_documents(spark, docs, texts, none):
    # Made-up texts that loop.
    more = [(100, "a  b\tc\n" * 5 + "d"), (101, "x " * 50_000), (102, "Oh oh " * 9), (103, "w\x85 w " * 6 + "é " * 11)]
    long = {12: [(0, 30_000, 180)], 101: [(0, 50_000, 1)]}
    every = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = {r.doc_id: r for r in periodic_runs(every).collect()}
    for i, text in texts + more:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = long.get(i) or plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == expected
        assert found[i].text == " ".join(w for w, keep in zip(words, kept_words(len(words), expected)) if keep)
    assert found[100].text == "a b c d" and found[101].text == "x" and found[102].text == "Oh oh"
    assert periodic_runs(none).count() == 0 and periodic_runs(docs.union(docs)).count() == 2 * len(texts)
