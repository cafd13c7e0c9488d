"""Reports on engaging users, on rows worked out by hand."""

import datetime as dt

from engagekit.plans import audience, cleaning
from tests.rows import event, exports, post


def test_overlap_counts_each_user_once(spark):
    posts = [post("P1001", category=" News"), post("P1002", category="Art"), post("P1003", category="Food"), post("P1004", category="NEWS")]
    events = [event("E1", "P11", actor="A"), event("E2", "P11", actor="A"), event("E3", "P12", actor="A"), event("E4", "P12", actor="B"),
              event("E5", "P14", actor="B"), event("E6", "P13", actor="C"), event("E7", "P12", actor=None), event("E8", "P11", actor="C", etype="VIEW"),
              event("E9", "P11", actor="D"), event("E1", "P11", actor="A")]
    raw = exports(spark, posts, events, [])
    found = audience.category_audience_overlap(cleaning.clean_posts(raw.posts), cleaning.clean_engagement(raw.engagement, unique=False))
    assert [tuple(r) for r in found.collect()] == [("ART", "NEWS", 2, 3, 2, 2 / 3)]


def test_retention_with_a_gap_of_more_than_a_year(spark):
    # 2026-01-04 is a Sunday; the next day begins a week.
    events = [event("E1", "P1", actor="A", ts="2026-01-04 23:59:59"), event("E2", "P1", actor="A", ts="05/01/2026 00:00"),
              event("E3", "P1", actor="B", ts="2025-12-29 00:00:00"), event("E4", "P1", actor="B", ts="2027-06-30 10:00:00"),
              event("E5", "P1", actor="C", ts="2026-01-11 10:00:00"), event("E6", "P1", actor="C", ts="no time"),
              event("E7", "P1", actor=None), event("E8", "P1", actor="D", etype="VIEW"), event("E9", "P1", actor="E", ts="1960-02-29 10:00:00")]
    found = audience.actor_retention_cohorts(cleaning.clean_engagement(exports(spark, [], events + events[:3], []).engagement, unique=False))
    first, second = dt.date(2025, 12, 29), dt.date(2026, 1, 5)
    assert sorted(tuple(r) for r in found.collect()) == [
        (dt.date(1960, 2, 29), 0, 1, 1, 1.0), (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 78, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_repeats_of_one_kind_on_one_post(spark):
    events = [event("E1", "P1", "share", actor="A", ts="x"), event("E2", "P1", " SHARE ", actor="A"), event("E3", "P1", "SHARE", actor="A", ts="2026-01-02 00:00:00"),
              event("E4", "P1", "LIKE", actor="A"), event("E4", "P1", "LIKE", actor="A"), event("E5", "P1 ", "LIKE", actor="A"),
              event("E6", "P2", "VIEW", actor="A"), event("E7", "P2", "VIEW", actor="A"), event("E8", "P2", actor=None), event("E9", "P2", actor=None)]
    found = audience.repeat_engagement_audit(cleaning.clean_engagement(exports(spark, [], events, []).engagement)).collect()
    assert [tuple(r) for r in found] == [("P1", "A", "SHARE", 3, 6, dt.datetime(2026, 1, 1, 11), dt.datetime(2026, 1, 2))]
