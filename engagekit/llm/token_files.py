"""Token files: grammar-compressed blocks of token ids with random access.

A file is Parquet; each row is a block of whole documents in ascending doc_id
order. A block's ids are compressed by replacing frequent pairs: in each round
the pairs that occur often enough become new symbols, whose two parts may be
symbols of earlier rounds, until no pair is frequent. The block stores the remaining sequence, the two parts
of each new symbol and the number of ids it stands for, so any range of ids can
be decoded without the rest of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import documents
from engagekit.llm.token_ids import encoder, in_parts

#: Ids after which a block is closed; a longer document is a block of its own.
BLOCK_IDS = 250_000
#: Times that a pair must occur in a block to become a symbol.
FREQUENT = 16
SLOT_BITS = 16
#: 2 ** 64 over the golden ratio, as a signed number: spreads pairs over the slots.
SPREAD = np.int64(-7046029254386353131)
BLOCK = ("doc_ids array<long>, doc_tokens array<long>, first_symbol int, sequence array<int>, "
         "left array<int>, right array<int>, length array<int>")


def frequent_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where a frequent pair is to be replaced, the number of its pair, and the pairs.

    Pairs are first counted in hashed slots; only those in slots that are frequent as a
    whole are counted by themselves, which takes little memory.
    """
    pairs = sequence[:-1] << 32 | sequence[1:]
    slots = ((pairs * SPREAD).view(np.uint64) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    at = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS) >= FREQUENT)[slots])
    found, number, times = np.unique(pairs[at], return_inverse=True, return_counts=True)
    often = times[number] >= FREQUENT
    at, number = at[often], number[often]
    # Of pairs that overlap in a run, every other one is replaced.
    runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    first = (np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % 2 == 0
    at, number = at[first], number[first]
    used = np.zeros(len(found), bool)
    used[number] = True
    return at, (np.cumsum(used) - 1)[number], found[used]


def compressed(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first new symbol, sequence, left, right, length) for a block's ids."""
    sequence, first_symbol = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    left, right, length = (np.empty(0, np.int64) for _ in range(3))
    while len(sequence) > 1:
        at, number, pairs = frequent_pairs(sequence)
        if not len(at):
            break
        stays = np.ones(len(sequence), bool)
        stays[at + 1] = False
        sequence[at] = first_symbol + len(left) + number
        sequence = sequence[stays]
        one, two, sizes = pairs >> 32, pairs & 0xFFFFFFFF, np.append(np.ones(first_symbol, np.int64), length)
        left, right, length = np.append(left, one), np.append(right, two), np.append(length, sizes[one] + sizes[two])
    return first_symbol, sequence, left, right, length


def expanded(symbols: np.ndarray, first_symbol: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while (new := symbols >= first_symbol).any():
        ends = np.cumsum(1 + new)
        out = np.empty(ends[-1], symbols.dtype)
        out[ends - 1] = np.where(new, right[np.where(new, symbols - first_symbol, 0)], symbols)
        out[ends[new] - 2] = left[symbols[new] - first_symbol]
        symbols = out
    return symbols


def all_ids(sequence: np.ndarray, first_symbol: int, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ids of a whole block: each symbol is expanded once and copied to its places."""
    single = np.arange(first_symbol + len(left), dtype=np.int64)
    table = np.append(single[:first_symbol], expanded(single[first_symbol:], first_symbol, left, right))
    sizes = np.append(np.ones(first_symbol, np.int64), length)
    first, counts = np.cumsum(sizes) - sizes, sizes[sequence]
    ends = np.cumsum(counts)
    return table[np.arange(counts.sum()) + np.repeat(first[sequence] - ends + counts, counts)]


def read_range(block: dict, start: int, count: int) -> np.ndarray:
    """``count`` ids of a block from ``start`` on, decoding only the symbols that hold them."""
    sequence, left, right, length = (np.asarray(block[c], np.int64) for c in ("sequence", "left", "right", "length"))
    new = sequence >= block["first_symbol"]
    sizes = np.ones(len(sequence), np.int64)
    sizes[new] = length[sequence[new] - block["first_symbol"]]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, [start, start + count - 1], "right")
    skipped = start - (ends[first] - sizes[first])
    return expanded(sequence[first:last + 1], block["first_symbol"], left, right)[skipped:skipped + count]


def _blocks(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def block(doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
        first_symbol, *parts = compressed(np.frombuffer(b"".join(ids), "<u4"))
        lists = [pa.array([x], pa.list_(pa.int32())) for x in parts]
        return pa.RecordBatch.from_arrays(
            [pa.array([doc_ids]), pa.array([[len(x) // 4 for x in ids]]), pa.array([first_symbol], pa.int32()), *lists],
            ["doc_ids", "doc_tokens", "first_symbol", "sequence", "left", "right", "length"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        doc_ids, ids, size = [], [], 0
        for batch in in_parts(batches):
            for doc_id, found in zip(batch["doc_id"].to_pylist(), words.texts(batch["text"], end)):
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield block(doc_ids, ids)
    return blocks


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write the ids of all documents to a new folder, files and blocks in ascending doc_id order.

    ``definition`` is a tokenizer's JSON text; ``end_id`` is appended to each
    document. A null or empty text has the end id alone. Rows with a null
    doc_id are left out; repeated rows are written as often as they occur.
    """
    (documents(docs).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_blocks(definition, end_id), BLOCK).write.parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            sequence, *symbols = (batch[c][row].values.to_numpy() for c in ("sequence", "left", "right", "length"))
            doc_ids, sizes = (batch[c][row].values.to_numpy() for c in ("doc_ids", "doc_tokens"))
            ids = all_ids(sequence, batch["first_symbol"][row].as_py(), *symbols).astype("<u4")
            ends = np.cumsum(sizes)
            data = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(np.full(len(sizes), doc_ids[0])), pa.array(ends - sizes), pa.array(sizes),
                 pa.array(data, pa.binary())], ["doc_id", "block", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, block, start, n_tokens, ids): the documents of a folder of token files.

    ``block`` is the first doc_id of the document's block and ``start`` the ids
    before it there; ``ids`` are little-endian unsigned 32-bit numbers.
    """
    return spark.read.schema(BLOCK).parquet(path).mapInArrow(
        _decoded, "doc_id long, block long, start long, n_tokens long, ids binary")
