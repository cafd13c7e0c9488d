"""Times without a zone give the same results whatever the session's time zone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from engagekit.functions.times import epoch_micros_of_wall_clock
from engagekit.plans import cleaning, posts
from tests.rows import event, exports, post


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_that_summer_time_skips(spark, zone):
    # 02:30 on this day does not exist in New York.
    row = spark.range(1).select(epoch_micros_of_wall_clock(F.lit("2026-03-08 02:30:00.25").cast("timestamp_ntz"))).first()
    assert row[0] == 1_772_937_000_250_000


def test_first_post_to_first_engagement(spark, zone):
    # Made-up posts and events: an audience on the second post, none at all, and an untimed post.
    raw = exports(spark, [post("P1001", uid="U1", created_at="2026-03-07 02:30:00"), post("P1002", uid="U1", created_at="2026-03-08 01:00:00"),
                          post("P1003", uid="U2", created_at="2026-03-08 01:00:00"), post("P1004", uid="U3", created_at="soon")],
                  [event("E1", "P12", ts="2026-03-08 02:30:00"), event("E2", "P12", ts="2026-03-09 02:30:00"),
                   event("E3", "P13", etype="VIEW", ts="2026-03-08 02:30:00"), event("E4", "P14", ts="2026-03-08 02:30:00")], [])
    found = posts.creator_first_post_to_engagement(cleaning.clean_posts(raw.posts), cleaning.clean_engagement(raw.engagement))
    assert sorted(map(tuple, found.collect())) == [
        ("U1", datetime(2026, 3, 7, 2, 30), datetime(2026, 3, 8, 2, 30), 1.0), ("U2", datetime(2026, 3, 8, 1), None, None)]
