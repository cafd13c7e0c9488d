"""Removal of lines that recur across documents, by sorted hashes and keep bitmaps.

A line's key is the line without U+0020 and U+0009 to U+000D at its ends, A-Z
as a-z. Keys of at least 20 code points that are in at least three documents
stay only in the largest doc_id that holds them. Hashes of the keys are
range-partitioned together with document and position, so the rows of a very
common line spread over many tasks; each task streams its sorted rows and marks
all but the first document of a group. Groups cut by a partition's edge, two a
partition at most, are settled by a second aggregation. The result is a
compressed bitmap of kept lines for each document; texts move only when the
bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm.tables import stored

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
ENDS = b" \t\n\x0b\x0c\r"
KEY_BYTES = 16


def line_key(line: bytes) -> bytes | None:
    """A hash of the line's key; None if it is too short to be compared."""
    key = line.strip(ENDS).lower()
    if len(key) < MIN_LENGTH or len(key.decode()) < MIN_LENGTH:
        return None
    return blake2b(key, digest_size=KEY_BYTES).digest()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each comparable line, and for each document one without a key that has its number of lines."""
    for batch in batches:
        keys, rows, numbers = [], [], []
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            lines = (text or b"").split(b"\n")
            found = [(key, n) for n, line in enumerate(lines) if (key := line_key(line))]
            keys += [None, *(key for key, _ in found)]
            numbers += [len(lines), *(n for _, n in found)]
            rows += [row] * (len(found) + 1)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), batch["doc_id"].take(at), batch["text_hash"].take(at), pa.array(numbers, pa.int64())],
            ["key", "doc_id", "text_hash", "line"])


def _marked(rows: pa.Table, first: bytes, at_edge: bool) -> pa.RecordBatch:
    """Lines to drop of whole groups, and all lines, with their key, of groups at the partition's edge."""
    key = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint64).reshape(-1, 2)
    doc = rows["doc_id"].to_numpy()
    new_key = np.append(True, (key[1:] != key[:-1]).any(axis=1))
    new_doc = new_key | np.append(True, doc[1:] != doc[:-1])
    group, nth = np.cumsum(new_key) - 1, np.cumsum(new_doc)
    nth -= nth[new_key][group]
    n_docs = np.maximum.reduceat(nth, np.flatnonzero(new_key)) + 1
    edge = (key == np.frombuffer(first, np.uint64)).all(axis=1) | at_edge
    out = edge | ((nth > 0) & (n_docs[group] >= MIN_DOCUMENTS))
    keys = pa.compute.if_else(pa.array(edge), rows["key"].combine_chunks(), pa.scalar(None, pa.binary()))
    return pa.RecordBatch.from_arrays([keys, *(rows[c].combine_chunks() for c in ("doc_id", "text_hash", "line"))],
                                      ["key", "doc_id", "text_hash", "line"]).filter(pa.array(out))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, held = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        first = first or rows["key"][0].as_py()
        last = rows["key"][len(rows) - 1].as_py()
        # The last group may go on in the next batch; the partition's first is settled later anyway.
        cut = len(rows) if last == first else pa.compute.index(rows["key"], last).as_py()
        if cut:
            yield _marked(rows[:cut], first, False)
        held = rows[cut:] if cut < len(rows) else None
    if held:
        yield _marked(held, first, True)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, dropped = [], []
        for n_lines, lines in zip(batch["line"].to_pylist(), batch["lines"]):
            keep = np.ones(n_lines, bool)
            if lines.is_valid:
                keep[lines.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(int(n_lines - keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], batch["line"], pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())],
            ["doc_id", "text_hash", "n_lines", "n_dropped", "keep"])


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_lines, n_dropped, keep) for each document.

    ``keep`` is a compressed bitmap with a one for each line that stays. A null
    or empty text is one empty line. Rows with the same doc_id count as one
    document when documents are counted; ``text_hash`` tells their texts apart.
    Rows with a null doc_id are left out.
    """
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"),
                        F.xxhash64(docs["text"]).alias("text_hash")).where("doc_id is not null")
    lines = stored(keyed.mapInArrow(_lines, "key binary, doc_id long, text_hash long, line long"), "lines")
    order = ["key", F.desc("doc_id"), "text_hash", "line"]
    marks = stored(lines.where("key is not null").repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_repeats, lines.schema), "repeated-lines")
    edges = marks.where("key is not null")
    # At most two groups for each partition of the sort are left to settle here.
    settled = (edges.groupBy("key", "doc_id").agg(F.lit(1)).groupBy("key")
               .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= MIN_DOCUMENTS))
    late = edges.join(F.broadcast(settled), "key").where("doc_id != keeper")
    place = ["doc_id", "text_hash"]
    dropped = (marks.where("key is null").select(*place, "line").union(late.select(*place, "line"))
               .groupBy(*place).agg(F.collect_set("line").alias("lines")))
    return (lines.where("key is null").drop("key").distinct().join(dropped, place, "left")
            .mapInArrow(_bitmaps, "doc_id long, text_hash long, n_lines long, n_dropped long, keep binary"))


@F.pandas_udf(T.StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
        return text if bits.all() else "\n".join(line for line, bit in zip(lines, bits) if bit)
    return pd.Series([kept(*x) for x in zip(text, keep)], dtype=object)


def without_repeated_lines(docs: DataFrame, *, counts: bool = False) -> DataFrame:
    """``docs`` with the text that is left; with ``counts`` also n_lines and n_dropped.

    Null texts stay null, and rows with a null doc_id stay as they are.
    """
    maps = stored(line_bitmaps(docs), "line-bitmaps")
    joined = docs.join(maps, (docs["doc_id"].cast("long") == maps["doc_id"]) & (F.xxhash64(docs["text"]) == maps["text_hash"]), "left")
    columns = [_kept_lines(docs["text"], maps["keep"]).alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, *([maps["n_lines"], maps["n_dropped"]] if counts else []))
