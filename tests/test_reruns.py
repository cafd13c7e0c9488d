"""Calling a job twice on one folder, and tables that are empty, wider than declared or have colliding ids."""

import pytest
from pyspark.sql import functions as F

from engagekit import queries
from engagekit.plans import cleaning, quality, summaries
from engagekit.plans.activity import activity_totals, build_activity
from engagekit.sources.exports import load_exports
from tests.rows import event, exports, post, user


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_further_columns_are_landed(spark, workdir):
    for table, frame in exports(spark, [post("P1")], [event("E1", "P1")], [user("U1")]).items():
        frame.withColumn("batch", F.lit(7)).write.parquet(f"{workdir}/in/{table}.parquet")
    queries.land_raw_exports(spark, f"{workdir}/in", f"{workdir}/out")
    assert [r.batch for r in spark.read.parquet(f"{workdir}/out/posts").collect()] == [7]


def test_empty_exports(spark):
    raw = exports(spark, [], [], [])
    assert rows(summaries.engagement_rollup(build_activity(raw))) == [("all", None, None, 0, 0)]
    found = quality.column_value_profile(raw).collect()
    assert len(found) == 8 + 7 + 6 and {(r.non_null, r.distinct_values, r.blank, r.max_length) for r in found} == {(0, 0, 0, None)}


def test_events_on_colliding_ids(spark):
    """Two posts whose ids are rewritten alike: totals credit both, defects count each event once."""
    raw = exports(spark, [post("P1001", "U1"), post("P11", "U2", "Art")],
                  [event("E1", "P11", "VIEW", ts="?"), event("E2", "P11", "SHARE"), event("E3", "P11", "LIKE", ts="?")], [])
    posts, events = cleaning.clean_posts(raw.posts), cleaning.clean_engagement(raw.engagement)
    found = {(r.table_name, r.check): r.n for r in quality.data_quality_report(raw, posts, events, cleaning.clean_users(raw.users)).collect()}
    assert (found["engagement", "bad_time"], found["engagement", "unscored"], found["engagement", "orphan"]) == (2, 1, 0)
    totals = activity_totals(raw, ["category"])
    assert rows(summaries.category_type_counts(totals)) == rows(summaries.category_type_counts(build_activity(raw))) == [
        ("ART", 1, 0, 1, 2), ("TECHNOLOGY", 1, 0, 1, 2)]
