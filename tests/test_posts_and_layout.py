"""Post reports on rows worked out by hand; samples, stored layouts and database files."""

import pytest
from pyspark.sql import functions as F

from engagekit import queries
from engagekit.operators.layout import interleaved_place, value_places
from engagekit.plans import cleaning, layout
from engagekit.plans.database_export import export_summaries
from engagekit.plans.posts import category_topic_switching, post_engagement_lifetime, weighted_post_preview
from engagekit.plans.publish import CATEGORY_SCHEMA, CREATOR_BY_PROFILE_SCHEMA, REGION_SCHEMA
from tests.rows import event, exports, post


def test_switches_between_and_within_hours(spark):
    posts = [post("P1001", "A", "x", created_at="2026-01-01 10:00:00"), post("P1002", "A", "Y", created_at="2026-01-01 10:00:00"),
             post("P1003", "A", " y", created_at="01/01/2026 10:30"), post("P1004", "A", "X", created_at="2026-01-02 10:00:00"),
             post("P1005", "A", "Z", created_at="?"), post("P1006", "B", "X"), post("P1006", "B", "X")]
    raw = exports(spark, posts, [event("E1", "P11", "SHARE"), event("E2", "P14", ts="?"), event("E3", "P15")], [])
    found = category_topic_switching(cleaning.clean_posts(raw.posts), cleaning.clean_engagement(raw.engagement))
    assert sorted(tuple(r) for r in found.collect()) == [("A", 4, 2, 2 / 3, 4, 1.0), ("B", 1, 0, None, 0, 0.0)]


def test_lifetime_ends_within_an_hour(spark):
    times = ["2026-01-01 09:00:00", "2026-01-01 12:10:00", "2026-01-01 12:10:00", "2026-01-01 12:40:00", "2026-01-03 10:00:00"]
    events = [event(f"E{i}", "P11", kind, ts=ts) for i, (kind, ts) in enumerate(zip(["LIKE", "LIKE", "COMMENT", "SHARE", "SHARE"], times))]
    raw = exports(spark, [post("P1001"), post("P1002"), post("P1003", created_at=None)], events + [event("E8", "P12", ts="2026-01-01 08:30:00"), event("E9", "P13")], [])
    found = post_engagement_lifetime(cleaning.clean_posts(raw.posts), cleaning.clean_engagement(raw.engagement)).collect()
    # Of 10 points, half are there at 12:40 and nine tenths two days after the creation.
    assert sorted((r.post_id, r.total_score, r.hours_to_half, r.hours_to_ninety) for r in found) == [
        ("P11", 10, pytest.approx(2 + 2 / 3), 48.0), ("P12", 1, -1.5, -1.5)]


def test_samples_estimate_totals_without_bias(spark):
    # Made-up posts with very uneven scores, two ninths of them in group "a", and equal rows.
    rows = [(f"P{i // 2}", "U", "a" if i // 2 % 9 < 2 else "b", "t", "r", 1 + (i // 2 * 7919) % 97 ** (1 + i // 2 % 2)) for i in range(1000)] + [("P", "U", "a", "t", "r", 0)]
    summary = spark.createDataFrame(rows, "post_id string, user_id string, category string, post_type string, region string, total_score long").cache()
    exact = {c: sum(r[5] for r in rows if r[2] == c) for c in "ab"}
    drawn = [weighted_post_preview(summary, 50, seed).collect() for seed in range(60)]
    assert all(len(sample) == 50 and all(r.estimated_score >= r.total_score for r in sample) for sample in drawn)
    for c in "ab":
        mean = sum(r.estimated_score for sample in drawn for r in sample if r.category == c) / len(drawn)
        assert mean == pytest.approx(exact[c], rel=0.12)
    assert sorted(weighted_post_preview(summary, 50, 7).collect()) == sorted(weighted_post_preview(summary.repartition(7), 50, 7).collect())
    every = weighted_post_preview(summary, 1000).collect()
    assert len(every) == 1000 and all(r.estimated_score == r.total_score for r in every)


def test_each_filter_reads_few_files(spark, small, workdir):
    activity = queries.activity_table(spark, small)
    for _ in range(2):
        stored = layout.store_for_filters(activity, f"{workdir}/activity")
    assert sorted(map(repr, stored.drop("event_date").collect())) == sorted(map(repr, activity.collect()))
    found = layout.files_by_filter(spark, f"{workdir}/activity").cache()
    for r in found.groupBy("filter_column").agg(F.sum("events").alias("n"), F.avg(F.col("files_matched") / F.col("files_total")).alias("share")).collect():
        assert r.n == activity.count() and r.share < 0.5, r
    assert found.where("files_matched < 1 or files_matched > files_total").count() == 0


def test_partitions_add_up(spark, small):
    found = queries.partition_report(spark, small)
    totals = {r.table_name: r.n for r in found.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert totals == {"activity": queries.activity_table(spark, small).count(), "category": queries.category_engagement(spark, small).count(),
                      "creator": queries.creator_engagement_by_profile(spark, small).count(), "region": queries.region_engagement(spark, small).count()}


def test_database_files_and_script(spark, workdir):
    category = spark.createDataFrame([("", 1), ("a\tb\\n\n\r\x08\x0b\x0c\0é", 2)], CATEGORY_SCHEMA)
    creator = spark.createDataFrame([(None, None, 3), ("U1", "\\N", 4)], CREATOR_BY_PROFILE_SCHEMA)
    for _ in range(2):
        found = export_summaries(spark, category, creator, spark.createDataFrame([], REGION_SCHEMA), workdir)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("category_engagement_summary", "\t1"), ("category_engagement_summary", "a\\tb\\\\n\\n\\r\\b\\v\\fé\t2"),
        ("creator_engagement_summary", "U1\t\\\\N\t4"), ("creator_engagement_summary", "\\N\t\\N\t3")]
    with open(f"{workdir}/load.sql") as file:
        script = file.read().splitlines()
    assert script[1] == "BEGIN;" and script[-1] == "COMMIT;"
    assert "CREATE TABLE IF NOT EXISTS region_engagement_summary (region text, region_total_engagement bigint);" in script
    assert sum(line.startswith("\\copy creator_engagement_summary FROM 'creator_engagement_summary/part-") for line in script) >= 1


def test_placing_rows_moves_none_of_them(spark, workdir):
    rows = spark.range(100).selectExpr("id", "id % 3 as a", "if(id % 5 = 0, null, id % 5) as b")
    value_places(rows, ["a", "b"]).write.parquet(f"{workdir}/places")
    placed = interleaved_place(rows, ["a", "b"], spark.read.parquet(f"{workdir}/places"))
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert placed.count() == 100 and placed.select("place").distinct().count() == 15
