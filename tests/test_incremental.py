"""Incremental merges and streaming jobs: reruns, restarts and batch order."""

from engagekit.plans import cleaning, merge
from engagekit.plans.activity import build_activity
from engagekit.sources.exports import load_exports
from engagekit.streaming import jobs


def rows(df):
    return sorted(tuple(r) for r in df.fillna("<null>").collect())


def test_profile_upsert_twice_changes_nothing(spark, small, workdir):
    users = cleaning.clean_users(load_exports(spark, small).users)
    first = rows(merge.upsert_profiles(spark, users, f"{workdir}/dim"))
    second = rows(merge.upsert_profiles(spark, users.repartition(3), f"{workdir}/dim"))
    assert first == second == rows(users)
    assert merge.latest_version(spark, f"{workdir}/dim") == 1
