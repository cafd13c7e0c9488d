"""Mixing sources to target weights by systematic sampling.

Each source's share of the mix follows its weight, up to a limit of repeats.
Its documents, in order of size, lie side by side on a line, each as long as
the copies expected of it; from one random offset on, a document is taken once
for each whole number it crosses. Neighbours on the line are of nearly one size,
so a source's words miss its target by little more than one document, and every
document is taken as often as expected of it on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.hashing import text_runs
from engagekit.llm.tables import stored
from engagekit.operators.ranking import running_position

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Expected copies are counted in whole parts of this size, so that sums are exact in any order.
PARTS = 1 << 24


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch["text"]):
            word = ~((data == 32) | ((data >= 9) & (data <= 13)))
            begins = word.copy()
            begins[1:] &= ~word[:-1]
            inner = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[inner] = word[inner]
            sizes = np.diff(np.append(0, np.cumsum(begins))[offsets])
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], batch["source"][first:end], pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", "size"])


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target, parts, before): a row for each source, from (source, size) rows.

    Targets share the size of all documents by weight and stop at ``max_copies``
    times their source's size, the excess going to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.get(listed, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    limit = max_copies * F.col("source_size")
    # With the sources of the lowest limits for their weight at their limit, the
    # rest get so much for each unit of weight. That is most at the right number.
    earlier = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    target = F.least(limit.cast("double"), F.col("weight") * F.max("share").over(everything))
    parts = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * PARTS)).otherwise(0)
    placed = weighed.withColumn("share", share).withColumn("target", target).withColumn("parts", parts)
    before = F.sum(F.col("n") * F.col("parts")).over(by_name.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("source", "source_size", "target", "parts", F.coalesce(before, F.lit(0)).alias("before"))


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each row of (doc_id, text, source).

    ``size`` is the number of words; ``copies`` is how often the mix takes the
    document, 0 to ``max_copies``. A null source is a source of its own, last
    in order; null texts have no words. The same rows give the same mix.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"),
                       docs["source"].cast("string").alias("source"))
    sized = stored(rows.mapInArrow(_sized, "doc_id long, source string, size long"), "document-sizes")
    targets = source_targets(sized, weights, max_copies)
    joined = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = [F.asc_nulls_last("source"), F.asc("size"), F.asc("doc_id")]
    lined = running_position(joined, order, "parts", running_col="until")

    end = F.col("until") - F.col("before") + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(PARTS))
    copies = (F.floor(end / PARTS) - F.floor((end - F.col("parts")) / PARTS)).cast("long")
    return lined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
