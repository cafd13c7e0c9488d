"""Toxic passages: segments against all stretches, and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm.queries import document_toxicity
from engagekit.llm.toxicity import best_segments, segments, toxic_passages, toxicity_classifier


def maximal(scores: np.ndarray) -> list[tuple[int, int]]:
    """The best stretch, then those of what is left on either side."""
    total = np.append(0, np.cumsum(scores))
    best = max(((total[j] - total[i], i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i, j = best[3:]
    return [*maximal(scores[:i]), (i, j), *((a + j, b + j) for a, b in maximal(scores[j:]))]


def test_segments_match_all_stretches():
    random = np.random.default_rng(3)
    for n in [0, 1, 2, *range(5, 60, 3)]:
        scores = random.normal(-0.3, 1, n)
        found = segments(scores)
        assert [(a, b) for a, b, _ in found] == maximal(scores)
        assert [s for _, _, s in found] == pytest.approx([scores[a:b].sum() for a, b, _ in found])
        if found:
            assert best_segments(scores, np.array([0, n, n]))[0] == pytest.approx(max(s for _, _, s in found))


def test_toxic_documents_outside_the_learned_ones_are_found(spark, data_dir):
    found = document_toxicity(spark, f"{data_dir}/sf0.1")
    assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"] and found.where("score between 0 and 1").count() == 10_000
    rows = found.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.85
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.02


def test_passages_lie_where_the_marked_words_are(spark, docs, texts, none):
    # Made-up labelled texts: "grobian" marks the toxic ones.
    rows = [(i, f"ünd word{i % 7} plain word{i % 5}, text " * 4 + ("Grobian!" if i % 4 == 0 else "end"), i % 4 == 0) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = toxicity_classifier(labelled, labels.union(spark.createDataFrame([(1, None), (None, 1)], labels.schema)))
    found = {r.doc_id: r for r in toxic_passages(labelled.drop("toxic"), model).collect()}
    for i, text, toxic in rows:
        assert [text[p.start:p.end] for p in found[i].passages] == (["Grobian"] if toxic else [])
        assert (found[i].score >= 0.7) == toxic
    odd = toxic_passages(docs.union(docs.limit(3)), model)
    assert odd.count() == len(texts) + 3 and odd.where("score between 0 and 1").count() == len(texts) + 3
    assert odd.where("doc_id in (7, 8, 9) and score != 0").count() == 0
    assert toxic_passages(none, model).count() == 0
    assert toxicity_classifier(labelled, labels.where("toxic = 1")) is None
    assert toxicity_classifier(none, labels) is None and toxic_passages(docs, None).where("score = 0").count() == len(texts)
