"""Plan shape: native expressions only, pushed-down scans, bounded rankings."""

import re

import pytest

from engagekit import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, unused", [
    ("category_engagement", ["user_id", "region", "content_length", "timestamp", "username"]),
    ("creator_engagement_by_author", ["category", "region", "content_length", "timestamp", "title"]),
    ("daily_category_engagement", ["user_id", "region", "content_length", "username", "title"])])
def test_sums_shuffle_only_the_columns_they_use(spark, small, name, unused):
    """Events are summed up per post first; only what the report needs is read and moved."""
    plan = getattr(queries, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    join = next(i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line)
    top = plan.splitlines()[join + 1:]
    assert any("Aggregate [post_id" in line for line in top)
    sides = [line for line in top if "Project [" in line or "Aggregate [" in line]
    # Profiles are compared in all columns to pick one row each; posts and events are not.
    moved = " ".join(line for line in sides if "creator_user_id" not in line and "Repartition" not in line)
    outputs = re.findall(r"(?:Project|Aggregate) \[([^\]]*)\]", moved)
    assert not [c for c in unused if any(re.search(rf"\b{c}#\d+(,|$)", o) for o in outputs)]


def test_top_per_group_limits_before_the_shuffle(spark, small):
    text = plan_text(queries.top_posts_per_category(spark, small))
    assert "WindowGroupLimit" in text


def test_hot_post_partition_is_split_when_joins_shuffle(spark, data_dir):
    """With broadcasts off, the event join is a sort-merge join and adaptive
    execution splits the partition holding the hot post.

    A skewed partition is split along map-task boundaries; on this small
    table coalescing would leave one map task upstream, so it is turned off
    to keep the many map tasks a large input has.
    """
    settings = {"spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = queries.activity_table(spark, f"{data_dir}/sf0.01")
        df.collect()
        text = plan_text(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in text
    assert "skew=true" in text
