"""Packing tokenised documents into fixed windows with minimum bin slack.

A document is cut into whole windows and a rest shorter than a window. Only the
number of rests of each length matters for filling windows, and there are fewer
lengths than a window has tokens. So the plan is made from those counts alone:
the longest rest left opens a window, a bitset subset-sum search finds the
multiset of other lengths that fills it closest to capacity, and the same
filling is repeated as often as the counts allow. Documents then look up their
places by their rank among the rests of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.tables import documents, stored
from engagekit.llm.token_ids import encoder, in_parts
from engagekit.operators.ranking import running_position

WINDOW = 2048
ID_BYTES = 4


def closest_filling(counts: Counter[int], room: int) -> Counter[int]:
    """The multiset of lengths, within their counts, whose sum is the largest up to ``room``."""
    inside = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << take * length & inside
            left, take = left - take, take * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= take * length
    return chosen


def fillings(counts: dict[int, int], window: int = WINDOW) -> list[tuple[Counter[int], int]]:
    """Fillings of windows and how often each is used; together they use up the counts."""
    left, found = Counter(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = closest_filling(left, window - longest) + Counter([longest])
        left[longest] += 1
        times = min(left[length] // n for length, n in filling.items())
        left = left - Counter({length: n * times for length, n in filling.items()})
        found.append((filling, times))
    return found


def places(counts: dict[int, int], window: int = WINDOW) -> tuple[np.ndarray, int]:
    """Where rests go by rank in order of length, and the number of windows used.

    A row (rank, length, each, sequence, offset) covers the ranks from its own to
    the next row's: ``each`` of them share a window, from ``offset`` on.
    """
    ranks, rank = {}, 0
    for length in sorted(counts):
        ranks[length], rank = rank, rank + counts[length]
    rows, sequence = [], 0
    for filling, times in fillings(counts, window):
        offset = 0
        for length, each in sorted(filling.items(), reverse=True):
            rows.append((ranks[length], length, each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def _tokenised(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in in_parts(batches):
            ids = list(words.texts(batch["text"], end))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // ID_BYTES for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "doc_tokens", "ids"])
    return tokenised


def _cut(plan: np.ndarray, used: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's pieces: its whole windows, a sequence each, then its rest."""
        for batch in in_parts(batches):
            tokens, rank, windows_before = (batch[c].to_numpy() for c in ("doc_tokens", "rank", "windows_before"))
            whole, rest = np.divmod(tokens, window)
            pieces = whole + (rest > 0)
            row = np.repeat(np.arange(len(tokens)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence, offset = used + windows_before[row] + nth, np.zeros(len(row), np.int64)
            last = np.flatnonzero(nth == whole[row])
            if len(last):
                at = plan[np.searchsorted(plan[:, 0], rank[row[last]], "right") - 1]
                turn, place = np.divmod(rank[row[last]] - at[:, 0], at[:, 2])
                sequence[last], offset[last] = at[:, 3] + turn, at[:, 4] + place * at[:, 1]
            length = np.minimum(window, tokens[row] - nth * window)
            ids = batch["ids"]
            data = [ids[r].as_buffer()[s * window * ID_BYTES:(s * window + n) * ID_BYTES].to_pybytes()
                    for r, s, n in zip(row.tolist(), nth.tolist(), length.tolist())]
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), pa.array(nth * window), pa.array(length), pa.array(data, pa.binary()),
                 batch["doc_tokens"].take(at), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return cut


def packed_sequences(docs: DataFrame, definition: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): a row for each piece.

    ``definition`` is a tokenizer's JSON text; ``end_id`` ends each document.
    ``ids`` are the piece's ids, little-endian unsigned 32-bit; the pieces of a
    sequence follow each other from offset 0 on. A null or empty text has the end
    id alone. Every row is packed, also those whose doc_id is null or repeated.
    """
    tokens = documents(docs).mapInArrow(_tokenised(definition, end_id), "doc_id long, doc_tokens long, ids binary")
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    lengths = tokens.select("row", "doc_id", F.floor(F.col("doc_tokens") / window).alias("windows"),
                            (F.col("doc_tokens") % window).alias("rest"))
    ranked = running_position(lengths, [F.asc("rest"), F.asc("doc_id"), F.asc("row")], "windows", "rank", "windows_until")
    # A row for each length of a rest, so fewer than a window has tokens.
    counts = {row["rest"]: row["count"] for row in lengths.groupBy("rest").count().collect()}
    without_rest = counts.pop(0, 0)
    plan, used = places(counts, window)
    ranked = ranked.select("row", (F.col("rank") - 1 - without_rest).alias("rank"),
                           (F.col("windows_until") - F.col("windows")).alias("windows_before"))
    return tokens.join(ranked, "row").mapInArrow(
        _cut(plan, used, window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
