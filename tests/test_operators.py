"""Small building blocks: previews, partition reports, materialisation, SQL view."""

from pyspark.sql import functions as F

from engagekit.operators.dedupe import least_row_per_key, require
from engagekit.operators.layout import materialized, partition_report
from engagekit.sources.files import spread
from engagekit.plans.activity import ACTIVITY_VIEW, activity_sql, build_activity
from engagekit.plans.quality import preview
from engagekit.sources.exports import load_exports


def test_preview_is_a_top_n_in_order(spark, small):
    posts = load_exports(spark, small).posts
    got = preview(posts, 5, [F.col("post_id").desc()]).collect()
    expected = sorted((r.post_id for r in posts.select("post_id").collect()), reverse=True)[:5]
    assert [r.post_id for r in got] == expected
    assert preview(posts).count() == 20


def test_partition_report_counts_every_row(spark, small):
    posts = load_exports(spark, small).posts
    report = partition_report(spread(posts, 4)).collect()
    assert len(report) == 4
    assert sum(r.rows for r in report) == posts.count()


def test_materialized_releases_the_cache(spark, small):
    df = load_exports(spark, small).users.select("user_id")
    with materialized(df) as cached:
        assert cached.is_cached
        assert cached.count() == df.count()
    assert not df.is_cached


def test_activity_view_answers_sql(spark, small):
    activity = build_activity(load_exports(spark, small))
    total = activity_sql(spark, activity,
                         f"SELECT sum(engagement_score) AS s FROM {ACTIVITY_VIEW}").first().s
    assert total == activity.agg(F.sum("engagement_score")).first()[0]


def test_require_and_least_row_per_key(spark):
    # Made-up rows: a NULL key, a NULL required value and two versions of one key.
    df = spark.createDataFrame([(None, "a", 1), ("k", None, 2), ("k", "b", 3), ("k", "a", 9)],
                               "key string, name string, n int")
    kept = require(df, ["key", "name"])
    assert sorted(tuple(r) for r in kept.collect()) == [("k", "a", 9), ("k", "b", 3)]
    assert [tuple(r) for r in least_row_per_key(kept, "key", ["name"]).collect()] == [("k", "a", 9)]
