"""Streams with late posts, late repeats, restarts and repeated batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from engagekit.plans.activity import build_activity
from engagekit.sources.files import read_parquet
from engagekit.streaming import jobs
from tests.rows import event, exports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_repeated_batch_and_a_late_repeat_emit_nothing_twice(spark, workdir):
    raw = exports(spark, [], [event(f"E{i}", "P1") for i in range(5)], []).engagement
    write, store = jobs._append_unseen(f"{workdir}/unique"), f"{workdir}/unique"
    write(raw.where("engagement_id < 'E3'"), 0)
    write(raw.where("engagement_id > 'E0'"), 1)
    write(raw.where("engagement_id > 'E0'"), 1)
    write(raw.limit(0), 2)
    write(raw.union(raw), 3)
    found = read_parquet(spark, store)
    assert rows(found.select(*raw.columns)) == rows(raw)
    assert {(r.engagement_id, r.batch) for r in found.collect()} == {("E0", 0), ("E1", 0), ("E2", 0), ("E3", 1), ("E4", 1)}


def test_repeats_and_seen_ids_meet_in_one_shuffle(spark):
    raw = exports(spark, [], [event(f"E{i % 4}", "P1") for i in range(8)], []).engagement
    seen = spark.createDataFrame([("E1",)], "engagement_id string")
    new = jobs.unseen_rows(raw, seen.hint("merge"))
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(r.engagement_id for r in new.collect()) == ["E0", "E2", "E3"]


def test_a_checkpoint_without_earlier_batches_is_refused(spark, workdir):
    batch = exports(spark, [], [event("E1", "P11")], []).engagement.withColumn("file", F.lit("f"))
    with pytest.raises(ValueError, match="new checkpoint folder"):
        jobs.ids_of_earlier_batches(batch, 3, f"{workdir}/spans")
