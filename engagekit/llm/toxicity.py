"""Toxic passages by maximum-scoring segments of word log-odds.

A word's score is how much likelier a toxic document has it than a clean one, in
log-odds with a Dirichlet prior at the share of toxic documents, less a fixed cost, so
that ordinary text scores below zero. Only a word's first occurrence in a text can score
above zero. One linear scan finds all maximal segments of a text: none can be made longer
or shorter without losing score.

The best segment of a clean text of n words follows an extreme-value distribution, whose
two parameters are fitted to clean labelled texts, each scored as if its own words had not
been counted. That makes the scores of segments comparable between short and long texts;
several strong segments count together. The chance that a clean text has segments this
strong and the share of toxic documents give the document's score.

Words are runs of letters in up to SLOTS slots by their hash, so the model has a fixed
size. All labelled documents are counted. Documents without words score 0, and so do all
documents if toxic or clean examples are missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.hashing import text_runs, word_hashes
from engagekit.llm.tables import stored

SLOTS = 1 << 20
#: Documents that the prior counts as, for each word.
PRIOR = 3.0
#: What each word costs a segment.
COST = 1.5
#: A segment counts if a clean text of that length has fewer than exp(-EVIDENCE) as strong.
EVIDENCE = 1.0
#: Best segments of clean texts are counted in steps of 1 / STEPS, up to HIGHEST.
STEPS, HIGHEST = 100, 50.0

#: Letters in lower case (all bytes above 127 count as letters); anything else separates words.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


class Counts(NamedTuple):
    """Documents of either kind, in all and with a word of each slot."""

    toxic: int
    clean: int
    with_toxic: np.ndarray
    with_clean: np.ndarray

    def log_odds(self, own_toxic: int = 0, own_clean: int = 0) -> np.ndarray:
        """The score of each slot's words, for a text that is itself counted as toxic or clean."""
        share = self.toxic / (self.toxic + self.clean)
        toxic = np.maximum(self.with_toxic - own_toxic, 0) + PRIOR * share
        clean = np.maximum(self.with_clean - own_clean, 0) + PRIOR * (1 - share)
        return np.log(toxic / clean) - np.log(share / (1 - share)) - COST


class Classifier(NamedTuple):
    """The best segment of a clean text of n words reaches s with the chance 1 - exp(-constant n exp(-rate s))."""

    counts: Counts
    rate: float
    constant: float


class Words(NamedTuple):
    """The words of some texts; those of text k are ``of_text[k]`` to ``of_text[k + 1]``."""

    slot: np.ndarray
    first: np.ndarray
    of_text: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Each word's slot, and whether it is its text's first in that slot."""
    hashes, of_text = word_hashes(LETTERS[data], offsets)
    slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
    first = np.zeros(len(slot), bool)
    first[np.unique(np.repeat(np.arange(len(offsets) - 1), np.diff(of_text)) * SLOTS + slot, return_index=True)[1]] = True
    return Words(slot, first, of_text)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of all maximal segments above zero, in linear time."""
    total = np.append(0.0, np.cumsum(scores))
    found: list[tuple[int, int, float, float]] = []  # start, end, totals before and after
    lower: list[int] = []  # the last segment before it that begins at a lower total
    for k in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = k, k + 1, total[k], total[k + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = lower[j]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((start, end, before, after))
        lower.append(j)
    return [(start, end, float(after - before)) for start, end, before, after in found]


def best_segments(scores: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """The score of each text's best segment of a word or more; minus infinity without words."""
    total = np.append(0.0, np.cumsum(scores))
    return np.array([(total[a + 1:b + 1] - np.minimum.accumulate(total[a:b])).max() if b > a else -np.inf
                     for a, b in zip(of_text[:-1], of_text[1:])])


def word_scores(found: Words, log_odds: np.ndarray) -> np.ndarray:
    scores = log_odds[found.slot]
    return np.where(found.first, scores, np.minimum(scores, -COST))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with_word = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        for first, end, data, offsets in text_runs(batch["text"]):
            found = words(data, offsets)
            kind = np.repeat(toxic[first:end], np.diff(found.of_text))
            for k in (0, 1):
                np.add.at(with_word[k], found.slot[found.first & (kind == k)], 1)
    slot = np.flatnonzero(with_word.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slot, with_word[1, slot], with_word[0, slot])], ["slot", "toxic", "clean"])


def _bests(counts: Counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def bests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_odds = counts.log_odds(own_clean=1)
        for batch in batches:
            for _, _, data, offsets in text_runs(batch["text"]):
                found = words(data, offsets)
                best = np.minimum(best_segments(word_scores(found, log_odds), found.of_text), HIGHEST)
                n = np.diff(found.of_text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.floor(best[n > 0] * STEPS).astype(np.int64)), pa.array(n[n > 0])], ["step", "n"])
    return bests


def extreme_values(step: np.ndarray, texts: np.ndarray, size: np.ndarray) -> tuple[float, float]:
    """The likeliest rate and constant for ``texts`` texts of ``size`` words in all whose best segment is at each step."""
    best, n = (step + 0.5) / STEPS, texts.sum()
    rates = np.geomspace(0.1, 20, 400)
    constants = np.array([n / (size * np.exp(-rate * best)).sum() for rate in rates])
    likeliest = np.argmax(n * np.log(rates * constants) - rates * (texts * best).sum())
    return float(rates[likeliest]), float(constants[likeliest])


def toxicity_classifier(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Learn from all ``docs`` with a row in ``labels`` (doc_id, toxic); null labels are left out.

    None without both toxic and clean documents that have words.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") != 0).alias("toxic"))
    # Labels grow with the documents, so they are merged at every size, never broadcast.
    labelled = stored(docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic"), "labelled-texts")
    n = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    rows = labelled.mapInArrow(_counted, "slot long, toxic long, clean long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    with_word = np.zeros((2, SLOTS), np.int32)
    with_word[:, rows["slot"].to_numpy()] = rows["toxic"].to_numpy(), rows["clean"].to_numpy()
    counts = Counts(n[True], n[False], *with_word)
    bests = (labelled.where("not toxic").mapInArrow(_bests(counts), "step long, n long").groupBy("step")
             .agg(F.count("*").alias("texts"), F.sum("n").alias("n")).toArrow())
    if not len(bests):
        return None
    return Classifier(counts, *extreme_values(*(bests[c].to_numpy() for c in ("step", "texts", "n"))))


def chance_when_clean(evidence: np.ndarray) -> float:
    """The chance that a clean text has segments this strong; ``evidence`` is each one's -log(expected number)."""
    best = -np.expm1(-np.exp(-evidence.max())) if len(evidence) else 1.0
    strong = np.sort(evidence[evidence > EVIDENCE])[::-1]
    if len(strong) < 2:
        return float(best)
    # The tail of the sum of the r best segments, doubled for each r that is tried.
    together, less = np.cumsum(strong), np.arange(len(strong))
    log_factorial = np.append(0.0, np.cumsum(np.log(np.arange(1, len(strong) + 1))))
    tails = less * np.log(2 * together) - together - log_factorial[1:] - log_factorial[:-1]
    return float(min(best, np.exp(min(tails[1:].min(), 0.0))))


def toxic_probability(chance: float, share: float) -> float:
    """The probability of toxic text, from that chance and the share of toxic documents.

    A chance p speaks against clean text by a factor of at most 1 / (-e p log p).
    """
    if chance >= 1 / np.e:
        return share * (1 - chance) / (1 - 1 / np.e)
    return 1 / (1 + (1 - share) / share * -np.e * chance * np.log(max(chance, 1e-300)))


PASSAGES = "array<struct<start:long,end:long,expected:double>>"


def _scored(model: Classifier | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def places(letters: np.ndarray, data: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Code points where the words of the text at a to b begin and end."""
        inside = np.concatenate([[False], letters[a:b] != 32, [False]])
        point = np.append(0, np.cumsum((data[a:b] & 0xC0) != 0x80))
        return point[np.flatnonzero(inside[1:] & ~inside[:-1])], point[np.flatnonzero(inside[:-1] & ~inside[1:])]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_odds = model and model.counts.log_odds()
        for batch in batches:
            scores, passages = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for first, _, data, offsets in text_runs(batch["text"]) if model else ():
                found, letters = words(data, offsets), LETTERS[data]
                scores_of_words = word_scores(found, log_odds)
                best = best_segments(scores_of_words, found.of_text)
                for k, (a, b) in enumerate(zip(found.of_text[:-1], found.of_text[1:])):
                    if a == b:
                        continue
                    hits = segments(scores_of_words[a:b]) if best[k] > 0 else [(0, 0, best[k])]
                    evidence = model.rate * np.array([s for _, _, s in hits]) - np.log(model.constant * (b - a))
                    share = model.counts.toxic / (model.counts.toxic + model.counts.clean)
                    scores[first + k] = toxic_probability(chance_when_clean(evidence), share)
                    if best[k] > 0 and (evidence > EVIDENCE).any():
                        starts, ends = places(letters, data, offsets[k], offsets[k + 1])
                        passages[first + k] = [{"start": int(starts[i]), "end": int(ends[j - 1]), "expected": float(np.exp(-x))}
                                               for (i, j, _), x in zip(hits, evidence) if x > EVIDENCE]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("expected", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(passages, kind)], ["doc_id", "score", "passages"])
    return scored


def toxic_passages(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """(doc_id, score, passages) for each row: the probability of toxic text and where it is.

    ``passages`` are the significant segments, from the code point ``start`` to before
    ``end``, each with how many as strong a clean text of that length has on average.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(_scored(model), f"doc_id long, score double, passages {PASSAGES}")
