"""Vector codes against a plain version that compares every part with every entry."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm.queries import vector_code_table
from engagekit.llm.vector_codes import distances, fixed_pivots, nearest, vector_codes


def plain(rows: list[tuple[int, list[float], int | None]]) -> tuple[dict[int, tuple[str, int]], str]:
    rows = sorted(r for r in rows)
    x = np.floor(np.array([v for _, v, _ in rows], np.float64) * 256).astype(np.int64).reshape(len(rows), 16, -1)
    books = x[:64].copy()
    for step in range(3):
        gap = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        code = gap.argmin(axis=1)
        for part in range(16):
            for entry in range(len(books)) if step < 2 else ():
                own = x[code[:, part] == entry, part]
                if len(own):
                    books[entry, part] = [int(s) // len(own) for s in own.sum(axis=0)]
    error = gap.min(axis=1).sum(axis=1)
    text = ",".join(str(v) for part in range(16) for entry in books for v in entry[part])
    return {r[0]: (bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(rows, code, error)}, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_match_the_plain_version(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").distinct().collect()
    rows = [(r.vec_id, r.embedding, r.label) for r in table if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    expected, digest = plain([(i, v, None) for i, v, _ in rows])
    found = vector_code_table(spark, f"{data_dir}/{folder}").collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and {r.codebooks_sha256 for r in found} == {digest}
    by_label: dict[int | None, int] = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + expected[i][1]
    assert {r.vec_id: r.label_error for r in found} == {i: by_label[label] for i, _, label in rows}


def test_pruning_never_changes_the_nearest_entry():
    random = np.random.default_rng(5)
    for size in (1, 3, 1 << 25):
        x, entries = random.integers(-size, size + 1, (500, 3)), random.integers(-size, size + 1, (64, 3))
        x[:20] = entries[:20]
        pivots = fixed_pivots(entries[None])[0]
        best, least = nearest(x, np.sqrt(distances(x[:, None], pivots[None])), entries, pivots)
        every = distances(x[:, None], entries[None])
        assert (best == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, infinite = float("nan"), float("inf")
    rows = [(1, [0.5] * 20, 1, "a"), (2, [1e30] * 20, None, "b"), (3, [-1e30] * 20, 1, None), (3, [0.5] * 20, 1, "c"), (None, [0.1] * 20, 1, "d"),
            (4, None, 1, "e"), (5, [], 1, "f"), (6, [nan] * 20, 1, "g"), (7, [infinite] * 20, 1, "h"), (8, [None, 1.0], 1, "i"), (9, [0.5] * 16, 1, "j")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    found, book = vector_codes(table)
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 0)]
    assert book.shape == (16, 5, 2)
    assert vector_codes(table.limit(0))[0].count() == 0
    assert vector_codes(table.where("vec_id = 5").withColumn("label", F.lit("x")))[0].count() == 0
