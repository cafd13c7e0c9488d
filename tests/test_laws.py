"""Laws of the reports: repeating or shuffling input rows changes nothing."""

from pyspark.sql import functions as F

from engagekit.plans import activity as act
from engagekit.plans import cleaning, summaries
from engagekit.sources.exports import RawExports, load_exports


def rows(df):
    return sorted(tuple(r) for r in df.fillna("<null>").collect())


def test_repeated_and_shuffled_input_changes_nothing(spark, small):
    raw = load_exports(spark, small)
    noisy = RawExports(raw.posts.unionAll(raw.posts).repartition(5),
                       raw.engagement.unionAll(raw.engagement.sample(0.3, seed=1)).repartition(3),
                       raw.users.unionAll(raw.users).unionAll(raw.users).repartition(7))
    base, other = act.build_activity(raw), act.build_activity(noisy)
    for f in (summaries.category_engagement, summaries.region_engagement,
              summaries.creator_engagement_by_profile):
        assert rows(f(base)) == rows(f(other))
    assert rows(cleaning.clean_users(raw.users)) == rows(cleaning.clean_users(noisy.users))


def test_engagement_ids_unique_unless_post_ids_collide(spark, odd):
    a = act.build_activity(load_exports(spark, odd))
    dup = a.groupBy("engagement_id").agg(F.count_distinct("post_id").alias("p"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1")
    # A repeated engagement id must come from two clean posts sharing a post_id.
    posts = cleaning.clean_posts(load_exports(spark, odd).posts)
    shared = posts.groupBy("post_id").count().where("count > 1").select("post_id")
    bad = a.join(dup.select("engagement_id"), "engagement_id").join(shared, "post_id", "left_anti")
    assert bad.count() == 0
    assert a.where(~F.col("engagement_score").isin(1, 2, 3)).count() == 0


def test_all_summaries_share_one_total(spark, odd):
    a = act.build_activity(load_exports(spark, odd))
    total = a.agg(F.sum("engagement_score")).first()[0]
    assert summaries.category_engagement(a).agg(F.sum("total_engagement_score")).first()[0] == total
    assert summaries.region_engagement(a).agg(F.sum("region_total_engagement")).first()[0] == total
    by_author = summaries.creator_engagement_by_author(a)
    by_profile = summaries.creator_engagement_by_profile(a)
    assert by_author.agg(F.sum("creator_total_engagement")).first()[0] == total
    assert by_profile.agg(F.sum("creator_total_engagement")).first()[0] == total
    assert by_profile.count() <= by_author.count()
