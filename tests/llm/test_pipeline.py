"""The corpus pipeline, stage by stage, on the smallest and on the odd tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns and 0.8 * before <= docs.count() <= before
    packed = corpus_pipeline.run(spark, path)
    assert packed.where("offset + length > 2048").count() == 0 and packed.count() > 0


def test_stages_on_repeated_rows_nulls_and_no_rows(spark, data_dir):
    # Made-up rows: one document three times, and others with nulls.
    text = "One line of words that is in this document alone, and so it stays as it is"
    rows = [(1, text, "en", "a", len(text))] * 3 + [(None, text, None, None, None), (2, None, None, "b", None), (3, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    lines, near, mix, pack = list(stages.values())[1:]
    assert lines(spark, docs, "").count() == 6
    assert sorted(r.doc_id for r in near(spark, docs, "").collect()) == [1, 1, 1, 2, 3]
    # Source a has three quarters of the words and is due five sixths: 3.3 copies; the null source 0.7.
    mixed = {r.source: r["count"] for r in mix(spark, docs, "").where("text <> ''").groupBy("source").count().collect()}
    assert mixed["a"] in (3, 4) and mixed.get(None, 0) in (0, 1)
    assert pack(spark, docs, "").count() == 6
    for stage in stages.values():
        assert stage(spark, docs.limit(0), "").count() == 0
