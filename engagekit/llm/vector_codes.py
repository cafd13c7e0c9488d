"""Product-quantised codes of vectors, with codebooks learned exactly in whole numbers.

A component x becomes floor(256 x), and a vector is cut into equal consecutive parts. For
each part there is a codebook, which starts as that part of the vectors with the smallest
ids. A round assigns every part to its nearest entry and moves each entry to the floored
mean of its parts; parts are assigned a last time after the rounds.

Nearest entries are searched with fixed pivots. The distances of all parts to a few pivots
are computed once and stored. In each round only the pivots' distances to the entries are
new: the difference of the two distances to a pivot is a lower bound for the distance of
part and entry. Entries are evaluated in the order of their bounds, in whole numbers, until
the next bound exceeds the smallest distance found.

Vectors that are null, empty or hold null or non-finite components are left out, as are
vectors of another length than the one with the smallest id. A length that PARTS does not
divide is filled up with zeros. Whole numbers beyond 2**25 count as 2**25, so that no sum
overflows. Rows with equal ids each get a code; a null id comes after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
LARGEST = 1 << 25


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of rows of whole numbers."""
    return ((x - y) ** 2).sum(axis=-1)


def fixed_pivots(book: np.ndarray) -> np.ndarray:
    """For each part, entries that lie far from each other: (part, pivot, component)."""
    found = book[:, :1]
    for _ in range(min(PIVOTS, book.shape[1]) - 1):
        gap = distances(book[:, :, None], found[:, None]).min(axis=2)
        found = np.concatenate([found, np.take_along_axis(book, gap.argmax(axis=1)[:, None, None], axis=1)], axis=1)
    return found


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of several, and its squared distance."""
    known = np.sqrt(distances(pivots[:, None], entries[None]))
    bound = np.abs(to_pivots[:, 0, None] - known[0])
    for k in range(1, len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - known[k]), out=bound)
    # Distances are exact squares or roots rounded once, so this covers all rounding.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    order = bound.argsort(axis=1, kind="stable")
    best, least = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
    open_rows = np.arange(len(x))
    for k in range(len(entries)):
        entry = order[open_rows, k]
        open_rows = open_rows[keep := bound[open_rows, entry] <= least[open_rows]]
        if not len(open_rows):
            break
        entry = entry[keep]
        d = distances(x[open_rows], entries[entry])
        better = (d < least[open_rows]) | ((d == least[open_rows]) & (entry < best[open_rows]))
        best[open_rows[better]], least[open_rows[better]] = entry[better], d[better]
    return best, least


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.reshape(-1)))


def _to_pivots(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["parts"], np.int64).reshape(len(batch), PARTS, 1, -1)
                away = np.sqrt(distances(x, pivots[None])).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(away)], [*batch.schema.names, "to_pivots"])
    return measured


def _assigned(batch: pa.RecordBatch, book: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: the rows' values, their nearest entries and squared distances."""
    x = _matrix(batch["parts"], np.int64).reshape(len(batch), PARTS, -1)
    away = _matrix(batch["to_pivots"], np.float64).reshape(len(batch), PARTS, -1)
    for part in range(PARTS):
        yield x[:, part], *nearest(x[:, part], away[:, part], book[part], pivots[part])


def _sums(book: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(book), np.zeros(book.shape[:2], np.int64)
        for batch in batches:
            for part, (x, entry, _) in enumerate(_assigned(batch, book, pivots) if len(batch) else ()):
                np.add.at(total[part], entry, x)
                count[part] += np.bincount(entry, minlength=book.shape[1])
        used = np.flatnonzero(np.repeat(count.reshape(-1), book.shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.reshape(-1)[used]),
                                          pa.array(count.reshape(-1)[used // book.shape[2]])], ["place", "total", "n"])
    return sums


def _codes(book: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [(entry.astype(np.uint8), d) for _, entry, d in _assigned(batch, book, pivots)]
                code = np.stack([entry for entry, _ in found], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in code], pa.binary()),
                     pa.array(sum(d for _, d in found))], ["vec_id", "label", "code", "error"])
    return codes


def whole_parts(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, parts) of the vectors that can be coded: their components as whole numbers."""
    usable = vectors.where(F.size("embedding") > 0).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * 256))).cast("long"))
    rest = F.pmod(-F.size("embedding"), F.lit(PARTS))
    return usable.select("vec_id", "label", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), rest)).alias("parts"))


def vector_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks (part, entry, component).

    The codes have the columns vec_id, label, code (a byte for each part) and error, the
    squared distance of the vector to what its code stands for.
    """
    rows, order = whole_parts(vectors), [F.asc_nulls_last("vec_id"), "parts"]
    size = next((len(row["parts"]) for row in rows.orderBy(*order).limit(1).collect()), PARTS)
    rows = rows.where(F.size("parts") == size)
    start = [row["parts"] for row in rows.orderBy(*order).limit(ENTRIES).collect()] or [[0] * size]
    book = np.array(start, np.int64).reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
    pivots, keys = fixed_pivots(book), ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:2])
    measured = stored(rows.mapInArrow(_to_pivots(pivots), f"{keys}, parts array<long>, to_pivots array<double>"), "vector-parts")
    for _ in range(ROUNDS):
        # One row at most for each component of the codebooks.
        sums = measured.mapInArrow(_sums(book, pivots), "place long, total long, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        book = book.copy()
        book.reshape(-1)[sums["place"].to_numpy()] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return measured.mapInArrow(_codes(book, pivots), f"{keys}, code binary, error long"), book


def codebook_digest(book: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and place, with commas between them."""
    return sha256(",".join(map(str, book.reshape(-1).tolist())).encode()).hexdigest()
