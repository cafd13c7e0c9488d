"""Cleaning, activity and summaries on hand-built rows with odd cases."""

from pyspark.sql import functions as F

from engagekit.plans import activity as act
from engagekit.plans import cleaning, summaries
from tests.rows import event, exports, post, user


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_required_columns_then_one_row_per_key(spark):
    raw = exports(spark, [post("P100000000000001"), post("P100000000000001"),
                          post("P100000000000002", uid=None), post("P100000000000003", category=None)],
                  [], [])
    got = cleaning.clean_posts(raw.posts)
    assert collect(got, "post_id") == [("P1000000000001",)]


def test_incomplete_copy_does_not_hide_complete_row(spark):
    raw = exports(spark, [], [event("E1", "P1x", etype=None), event("E1", "P1x")], [])
    got = cleaning.clean_engagement(raw.engagement)
    assert collect(got, "engagement_id", "engagement_score") == [("E1", 1)]


def test_event_types_and_values(spark):
    raw = exports(spark, [], [
        event("E1", "P", etype=" Like ", value="N/A"), event("E2", "P", etype="comment", value=" 2"),
        event("E3", "P", etype="share ", value="2"), event("E4", "P", etype="VIEW", value="one"),
        event("E5", "P", etype="\tLIKE", value="3000000000")], [])
    got = cleaning.clean_engagement(raw.engagement)
    assert collect(got, "engagement_id", "engagement_type", "engagement_value", "engagement_score") == [
        ("E1", "LIKE", None, 1), ("E2", "COMMENT", 2, 2), ("E3", "SHARE", 2, 3),
        ("E4", "VIEW", None, 0), ("E5", "\tLIKE", None, 0)]


def test_user_survivor_is_least_row_and_deterministic(spark):
    rows = [user("U1", country="france"), user("U1", country="France"),
            user("U1", country=None), user("U1", username=None, country="Aaa"),
            user("U2", username=None), user("U3", followers="12,345")]
    firsts = []
    for order in (rows, list(reversed(rows)), rows * 3):
        raw = exports(spark, [], [], order)
        got = cleaning.clean_users(raw.users.repartition(5))
        firsts.append(collect(got, "creator_user_id", "country", "followers_count"))
    assert firsts[0] == [("U1", None, 500), ("U3", "France", None)]
    assert firsts[0] == firsts[1] == firsts[2]


def test_spaces_only_category_and_padding(spark):
    raw = exports(spark, [post("P100000000000001", category="   "),
                          post("P100000000000002", category=" technology "),
                          post("P100000000000003", category="Technology "),
                          post("P100000000000004", region=None)], [], [])
    got = cleaning.clean_posts(raw.posts)
    assert collect(got, "category") == [("",), ("TECHNOLOGY",), ("TECHNOLOGY",),
                                        ("TECHNOLOGY ",)]


def build(spark, posts, events, users):
    return act.build_activity(exports(spark, posts, events, users))


def test_activity_credits_author_and_drops_unscored(spark):
    a = build(spark,
              [post("P100000000000009", uid="U7"), post("P100000000000010", uid="U8")],
              [event("E1", "P1000000000009", etype="SHARE", value="2", actor="A9"),
               event("E2", "P1000000000009", etype="VIEW"),
               event("E3", "P1000000000099"),
               event("E4", "P1000000000010 ")],
              [user("U7", followers="1000")])
    rows = a.collect()
    assert [(r.post_id, r.user_id, r.engagement_score, r.creator_user_id) for r in rows] == [
        ("P1000000000009", "U7", 3, "U7")]
    assert a.columns == act.ACTIVITY_COLUMNS


def test_colliding_post_ids_count_events_twice(spark):
    a = build(spark, [post("P100200"), post("P1200", uid="U2")], [event("E1", "P1200")], [])
    assert collect(a, "post_id", "user_id", "engagement_id") == [
        ("P1200", "U1", "E1"), ("P1200", "U2", "E1")]


def test_two_creator_summaries_differ_for_missing_profiles(spark):
    a = build(spark, [post("P1001", uid="U1"), post("P1002", uid="U2"), post("P1003", uid="U3")],
              [event("E1", "P11"), event("E2", "P12"), event("E3", "P13", etype="COMMENT")],
              [user("U3")])
    by_author = collect(summaries.creator_engagement_by_author(a), "user_id", "username",
                        "creator_total_engagement")
    by_profile = summaries.creator_engagement_by_profile(a).collect()
    assert by_author == [("U1", None, 1), ("U2", None, 1), ("U3", "alpha_beta_1", 2)]
    assert sorted((r[0] or "", r[2]) for r in by_profile) == [("", 2), ("U3", 2)]


def test_null_region_is_a_group_and_totals_agree(spark):
    a = build(spark, [post("P1001", region=None), post("P1002", region=" europe ")],
              [event("E1", "P11"), event("E2", "P12", etype="SHARE")], [])
    regions = collect(summaries.region_engagement(a).fillna("<null>"), "region",
                      "region_total_engagement")
    assert regions == [("<null>", 1), ("EUROPE", 3)]
    total = a.agg(F.sum("engagement_score")).first()[0]
    for df, col in ((summaries.category_engagement(a), "total_engagement_score"),
                    (summaries.region_engagement(a), "region_total_engagement"),
                    (summaries.creator_engagement_by_author(a), "creator_total_engagement")):
        assert df.agg(F.sum(col)).first()[0] == total


def test_empty_inputs_give_empty_summaries(spark):
    a = build(spark, [], [], [])
    assert summaries.category_engagement(a).count() == 0
    assert summaries.category_engagement(a).columns == ["category", "total_engagement_score"]


def test_top_categories_order_and_ties(spark):
    a = build(spark, [post("P1001", category="b"), post("P1002", category="a"),
                      post("P1003", category="c")],
              [event("E1", "P11"), event("E2", "P12"), event("E3", "P13", etype="SHARE")], [])
    got = [tuple(r) for r in summaries.top_categories(spark, a).collect()]
    assert got == [("C", 3, 1), ("A", 1, 1), ("B", 1, 1)]
