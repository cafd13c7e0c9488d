"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language that labelled texts are in gets a Bloom filter of the n-grams (runs
of four UTF-8 bytes, A-Z as a-z) that make up at least a fixed share of its text.
The filters lie side by side, a bit for each language in every slot, so one look-up
returns all languages that have an n-gram. A text's n-grams are counted for each
language, less those that a filter of its density reports falsely, and the language
that has the largest part of the text wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.hashing import constants, mixed, text_runs
from engagekit.llm.tables import documents

#: Share of a language's n-grams that one must have to be kept; so at most 1 / SHARE are.
SHARE = 1e-5
SLOTS = 1 << 20
HASHES = 3
UNKNOWN = "und"


class Filters(NamedTuple):
    """``masks`` has a row for each slot and a bit for each language, 64 in a column."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams as numbers, and for each text (one more than texts) where its own begin."""
    lower = (data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))).astype(np.uint32)
    grams = lower[:-3] | lower[1:-2] << np.uint32(8) | lower[2:-1] << np.uint32(16) | lower[3:] << np.uint32(24)
    inside = np.ones(len(grams), bool)
    for back in range(1, 4):
        ends = offsets[1:] - back
        inside[ends[(ends >= 0) & (ends < len(grams))]] = False
    return grams[inside], np.append(0, np.cumsum(inside))[np.minimum(offsets, len(grams))]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch["text"]):
            grams, bounds = ngrams(data, offsets)
            languages = batch["lang"][first:end].dictionary_encode()
            of = np.repeat(languages.indices.to_numpy(), np.diff(bounds)).astype(np.uint64)
            keys, n = np.unique(of << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [languages.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(mixed(grams.astype(np.uint64) + seed) % np.uint64(SLOTS)).astype(np.int64) for seed in constants(HASHES, seed=7)]


def language_filters(labelled: DataFrame) -> Filters:
    """Filters learned from all rows of (text, lang); rows with a null in either are left out."""
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = (rows.where("text is not null and lang is not null").mapInArrow(_counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).cache()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= SHARE * F.col("total"))
    # At most 1 / SHARE n-grams for each language.
    found = common.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.first("total").alias("total")).collect()
    counts.unpersist()
    found.sort(key=lambda row: (-row["total"], row["lang"]))
    masks = np.zeros((SLOTS, len(found) // 64 + 1), np.uint64)
    false_hits = np.zeros(len(found))
    for k, row in enumerate(found):
        column, bit = masks[:, k // 64], np.uint64(1 << k % 64)
        for at in slots(np.array(row["grams"])):
            column[at] |= bit
        false_hits[k] = np.count_nonzero(column & bit) / SLOTS
    return Filters([row["lang"] for row in found], masks, false_hits ** HASHES)


def _identified(filters: Filters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch["text"]):
                grams, bounds = ngrams(data, offsets)
                one, *more = slots(grams)
                having = filters.masks[one]
                for at in more:
                    having &= filters.masks[at]
                n = np.maximum(np.diff(bounds), 1)
                parts = np.zeros((end - first, max(1, len(filters.languages))))
                for k, false in enumerate(filters.false_hits):
                    hits = np.append(0, np.cumsum(having[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)))[bounds]
                    parts[:, k] = np.clip((np.diff(hits.astype(np.int64)) / n - false) / (1 - false), 0, 1)
                best = parts.argmax(axis=1)
                texts = batch["text"][first:end].to_pylist()
                known = np.array([bool(filters.languages) and any(map(str.isalpha, text or "")) for text in texts])
                names = [filters.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], pa.array(names, pa.string()), pa.array(np.where(known, parts.max(axis=1), 0.0))],
                    ["doc_id", "lang_pred", "score"])
    return identified


def identified_languages(docs: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) for each row; score is the part of the text that the language has.

    Null texts and texts without a letter are ``und`` with a score of 0. Of equal
    scores, the language with more training text wins.
    """
    return documents(docs).mapInArrow(_identified(filters), "doc_id long, lang_pred string, score double")
