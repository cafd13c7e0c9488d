"""Hand-built raw exports for unit tests.

All ids, names and values here are made up for the tests.
"""

import datetime as dt

from engagekit.sources.exports import RawExports
from engagekit.sources.schemas import ENGAGEMENT_SCHEMA, POSTS_SCHEMA, USERS_SCHEMA

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def post(pid, uid="U1", category="Technology", post_type="video", content_length="10",
         created_at="2026-01-01 10:00:00", region="Europe", title="t"):
    return (pid, uid, category, post_type, content_length, created_at, region, title)


def event(eid, pid, etype="LIKE", value="1", actor="A1", ts="2026-01-01 11:00:00",
          exported_at=T0):
    return (eid, pid, etype, value, actor, ts, exported_at)


def user(uid, username="alpha_beta_1", country="France", account_type="creator",
         followers="500", join_date="2020-01-01"):
    return (uid, username, country, account_type, followers, join_date)


def exports(spark, posts, events, users):
    return RawExports(spark.createDataFrame(posts, POSTS_SCHEMA),
                      spark.createDataFrame(events, ENGAGEMENT_SCHEMA),
                      spark.createDataFrame(users, USERS_SCHEMA))
