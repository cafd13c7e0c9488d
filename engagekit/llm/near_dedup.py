"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document's set holds its distinct runs of five words, A-Z counting as a-z;
a shorter document has its whole sequence as one, and one without words has an
empty set and is linked with nothing. Documents are linked when their sets'
intersection is at least three quarters of their union.

The sketch of a set has 128 coordinates. In each round every element is thrown
into one coordinate by a hash of its own, where the least value of the earliest
round stays; rounds go on until every coordinate is filled, and from round 128
on each fills a coordinate of its own, so any set fills its sketch. Two sets
agree in a coordinate with a probability of about their similarity, more evenly
than with independent minima. Bands of four coordinates give 32 buckets, which
a pair at the threshold misses together with a probability of 5 in a million.
All pairs that share a bucket are then checked on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.blocks import block_pairs, candidate_groups, spanning_links
from engagekit.llm.components import connected_components
from engagekit.llm.hashing import constants, mixed, shingle_hashes, shingle_sets, text_runs, word_hashes
from engagekit.llm.tables import documents, stored

COORDINATES = 128
BAND = 4
#: Linked are sets with 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Columns of the table of elements and sets that are compared at a time.
COLUMNS = 1 << 16


def sketches(elements: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """Fast similarity sketches, a row for each set; an element's set is in ``owner``, ascending."""
    sketch = np.full((n_sets, COORDINATES), np.iinfo(np.uint64).max)
    for turn, seed in enumerate(constants(2 * COORDINATES, seed=2)):
        if not len(elements):
            break
        h = mixed(elements ^ seed)
        place = (h & np.uint64(COORDINATES - 1)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(sketch.reshape(-1), owner * COORDINATES + place, (h >> np.uint64(8)) | np.uint64(turn << 56))
        open_ = (sketch == np.iinfo(np.uint64).max).any(axis=1)[owner]
        elements, owner = elements[open_], owner[open_]
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A hash for each band of each sketch; equal only if band and coordinates are."""
    bands = mixed(sketch).reshape(len(sketch), -1, BAND) * constants(BAND, seed=3)
    return mixed(bands.sum(axis=2, dtype=np.uint64) + constants(bands.shape[1], seed=4))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch["text"]):
            hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            # Two sums over a set tell equal sets apart from others, in 128 bits.
            sums = [np.zeros(len(sets), np.uint64) for _ in range(2)]
            for total, seed in zip(sums, constants(2, seed=5)):
                np.add.at(total, owner, mixed(elements ^ seed))
            keys = band_keys(sketches(elements, owner, len(sets))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:end], pa.array(sizes, pa.int64()), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))],
                ["doc_id", "n_shingles", "sum1", "sum2", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each document once for each task that compares it."""
    for batch in batches:
        for row, shingles in enumerate(shingle_sets(batch["text"])):
            tasks = pa.RecordBatch.from_struct_array(batch["tasks"][row].values)
            data = pa.array([shingles.tobytes()] * len(tasks), pa.large_binary())
            yield pa.RecordBatch.from_arrays([*tasks.columns, data], ["center", "id", "one", "two", "shingles"])


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are linked with which, counted on the full sets."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), COLUMNS):
        inside = (column >= first) & (column < first + COLUMNS)
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        held[row[inside], column[inside] - first] = 1
        common += held @ held.T
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    return linked


def _links(group: pa.Table) -> pa.Table:
    ids = group["id"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
    rows, columns = spanning_links(linked_sets(sets))
    return pa.table({"a": ids[rows], "b": ids[columns]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the document that has it. Null or empty texts have no shingles and
    stand alone. Rows with a null doc_id are left out; if a doc_id is repeated,
    its rows count as documents of that id and come back once each.
    """
    docs = documents(docs).where("doc_id is not null")
    sketched = stored(docs.mapInArrow(
        _sketched, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>"), "document-sketches")
    sets = ["n_shingles", "sum1", "sum2"]
    # Equal sets are compared once, by the smallest id that has them.
    firsts = sketched.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("id"))
    # Dealing the first ids anew leaves the join free to split a very large group of copies.
    same = sketched.select("doc_id", *sets).join(firsts.hint("rebalance"), sets).select("doc_id", "id")
    keys = (sketched.join(firsts, (sketched["doc_id"] == firsts["id"]) & (sketched["sum1"] == firsts["sum1"])
                          & (sketched["sum2"] == firsts["sum2"]))
            .select("id", F.explode("bands").alias("bucket")))
    tasks = block_pairs(stored(candidate_groups(keys), "document-candidates"))
    tasks = tasks.groupBy("id").agg(F.collect_list(F.struct("center", "id", "one", "two")).alias("tasks"))
    # The table of tasks grows with the documents, so it is never broadcast.
    compared = (docs.join(tasks.hint("merge"), docs["doc_id"] == tasks["id"]).select("text", "tasks")
                .mapInArrow(_with_sets, "center long, id long, one long, two long, shingles binary"))
    links = compared.groupBy("center", "one", "two").applyInArrow(_links, "a long, b long")
    components = connected_components(links)
    found = same.join(components, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    found = found.groupBy("doc_id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
