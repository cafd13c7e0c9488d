"""Hashes of words and word shingles for whole Arrow batches of texts, in numpy.

A word is a run of characters other than U+0020 and U+0009 to U+000D; A-Z
count as a-z. All hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WIDTH = 5
#: Texts are hashed in runs of about this many bytes, to bound the memory of a task.
RUN_BYTES = 500_000


def mixed(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=64)
def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd pseudo-random multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 40)
    return mixed(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows (first, end, bytes, offsets of rows in the bytes); null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + run_bytes, "right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text (one more than texts) where its words begin."""
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~gap
    begins[1:] &= gap[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[inner] = ~gap[inner]
    starts = np.flatnonzero(begins)
    of_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), of_text
    # The sum over a word of (byte + 1) times the multiplier of its place.
    starts0 = starts - starts[0]
    place = np.arange(len(data) - starts[0]) - np.repeat(starts0, np.diff(np.append(starts, len(data))))
    byte = data[starts[0]:].astype(np.uint64)
    byte[(byte >= 65) & (byte <= 90)] += np.uint64(32)
    byte += np.uint64(1)
    byte[gap[starts[0]:]] = 0
    byte *= constants(1 << int(place.max()).bit_length())[place]
    return mixed(np.add.reduceat(byte, starts0)), of_text


def shingle_hashes(words: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, and where each text's begin.

    A text of one to four words has its whole sequence as one shingle.
    """
    n = np.diff(of_text)
    at, begin, end = np.arange(len(words)), np.repeat(of_text[:-1], n), np.repeat(of_text[1:], n)
    padded = np.append(words, np.zeros(WIDTH, np.uint64))
    total = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(constants(WIDTH, seed=1)):
        total += np.where(at + j < end, padded[j:j + len(words)], np.uint64(0)) * factor
    counts = np.where(n >= WIDTH, n - WIDTH + 1, np.minimum(n, 1))
    return mixed(total[at <= np.maximum(end - WIDTH, begin)]), np.append(0, np.cumsum(counts))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; none for a text without words."""
    for _, _, data, offsets in text_runs(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])
