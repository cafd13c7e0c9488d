"""Partial summaries and creator changes: any order of days, resent days and stopped runs."""

import datetime as dt

from pyspark.sql import functions as F

from engagekit import queries
from engagekit.plans import cleaning, daily
from engagekit.plans.activity import build_activity
from engagekit.plans.summaries import creator_engagement_by_author
from engagekit.sources.exports import load_exports
from tests.rows import event, exports, post, user

DAYS = [dt.datetime(2026, 1, d, 12) for d in (1, 2, 3)]


def made_up(spark):
    posts = [post("P1001", "U1", "News"), post("P1002", "U2", "Art", region=None), post("P1002", "U2", "Art", region=None)]
    events = [event("E1", "P11", "LIKE", actor="A", exported_at=DAYS[0]), event("E2", "P11", "SHARE", actor="B", exported_at=DAYS[0]),
              event("E3", "P12", "LIKE", actor="A", exported_at=DAYS[1]), event("E3", "P12", "LIKE", actor="A", exported_at=DAYS[1]),
              event("E4", "P11", "COMMENT", actor="A", exported_at=DAYS[2]), event("E5", "P19", "LIKE", exported_at=DAYS[2]),
              event("E6", "P12", "VIEW", exported_at=DAYS[0]), event("E7", "P12", "LIKE", actor=None, exported_at=DAYS[2])]
    return exports(spark, posts, events, [user("U1", "one")])


def summaries(store, spark):
    found = daily.summaries_from_partials(spark.read.parquet(store)).collect()
    return {(r.summary, r.group_key): (r.events, r.total_score, round(r.approx_actors)) for r in found}


def test_nightly_changes_equal_those_of_all_days(spark, workdir):
    raw = made_up(spark)
    posts, users = cleaning.clean_posts(raw.posts), cleaning.clean_users(raw.users)
    events = daily.with_utc_export_day(cleaning.clean_engagement(raw.engagement, keep_export_time=True))
    scores = daily.daily_creator_scores(posts, events)
    every = sorted(tuple(r) for r in daily.creator_daily_changes(scores, users).collect())
    d1, d2, d3 = (d.date() for d in DAYS)
    assert every == [(d1, "U1", "one", "insert", 0, 4), (d2, "U2", None, "insert", 0, 1), (d3, "U1", "one", "update", 4, 6), (d3, "U2", None, "update", 1, 2)]
    store = f"{workdir}/changes"
    daily.store_creator_changes(daily.creator_daily_changes(scores.where(F.col("load_day") == d1), users), store)
    for day in (d2, d3, d3):
        new = daily.next_creator_changes(spark.read.parquet(store), scores.where(F.col("load_day") == day), users)
        daily.store_creator_changes(new, store)
    stored = spark.read.parquet(store).select("load_day", "user_id", "username", "operation", "previous_total", "new_total")
    assert sorted(tuple(r) for r in stored.collect()) == every


def test_applying_all_changes_gives_the_report(spark, small, workdir):
    for _ in range(2):
        changes = queries.creator_report_daily_changes(spark, small, workdir)
    last = changes.groupBy("user_id", "username").agg(F.max("new_total").alias("total"))
    report = creator_engagement_by_author(build_activity(load_exports(spark, small)))
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
