"""Published files: formats, file counts, read-backs and reruns."""

import os

from pyspark.sql import functions as F

from engagekit.plans import publish, summaries
from engagekit.plans.activity import build_activity
from engagekit.sources.exports import MissingColumnsError, load_exports
from engagekit.sources.files import count_files, read_csv, write_csv
from tests.rows import exports, post, event


def rows(df):
    return sorted(tuple(r) for r in df.fillna("<null>").collect())


def test_publish_outputs_layout_and_rerun(spark, small, workdir):
    raw = load_exports(spark, small)
    first = publish.publish_outputs(spark, raw, workdir)
    expected = summaries.creator_engagement_by_profile(build_activity(raw))
    assert rows(first.creator_report) == rows(expected)
    assert count_files(spark, f"{workdir}/csv/category_engagement_summary", ".csv") == 1
    assert count_files(spark, f"{workdir}/csv/creator_engagement_summary", ".csv") == 2
    assert count_files(spark, f"{workdir}/csv/region_engagement_summary", ".csv") == 1
    for name in ("category", "creator", "region"):
        assert count_files(spark, f"{workdir}/parquet/{name}_engagement_summary", ".parquet") <= 2
    again = publish.publish_outputs(spark, raw, workdir)
    assert rows(again.creator_report) == rows(expected)
    assert again.category_readback.schema == publish.CATEGORY_SCHEMA


def test_reporting_run_writes_correct_names_and_replaces(spark, small, workdir):
    raw = load_exports(spark, small)
    for _ in range(2):
        run = publish.engagement_reporting_run(spark, raw, workdir)
        long = run.summaries
    assert sorted(os.listdir(workdir)) == ["activity", "category_engagement_summary",
                                           "creator_engagement_summary", "creator_size_tiers",
                                           "region_engagement_summary", "top_categories"]
    for frame, name in ((run.top_categories, "top_categories"), (run.creator_tiers, "creator_size_tiers")):
        written = spark.read.option("header", True).csv(f"{workdir}/{name}")
        assert written.columns == frame.columns and written.count() == frame.count() > 0
    csv = read_csv(spark, f"{workdir}/category_engagement_summary", publish.CATEGORY_SCHEMA)
    assert rows(csv) == rows(summaries.category_engagement(build_activity(raw)))
    sums = {r.report: r.s for r in long.groupBy("report").agg(F.sum("total").alias("s")).collect()}
    assert len(set(sums.values())) == 1
    assert run.top_categories.columns == ["category", "total_engagement_score", "total_posts"]
    assert spark.catalog.tableExists("social_media_activity")


def test_csv_keeps_empty_text_tabs_and_nulls(spark, workdir):
    # Made-up summary rows with an empty key, a tab-padded key and a NULL key.
    df = spark.createDataFrame([("", 1), ("\tLIFESTYLE", 2), (None, 3), ("A,\"B\"", 4)],
                               publish.CATEGORY_SCHEMA)
    write_csv(df, f"{workdir}/c")
    assert rows(read_csv(spark, f"{workdir}/c", publish.CATEGORY_SCHEMA)) == rows(df)


def test_json_export_keeps_empty_category(spark, workdir):
    raw = exports(spark, [post("P1001", category="   "), post("P1002")],
                  [event("E1", "P11"), event("E2", "P12", etype="SHARE")], [])
    got = publish.json_summary_export(spark, raw, workdir)
    assert rows(got) == [("", 1), ("TECHNOLOGY", 3)]


def test_day_partitioned_write(spark, small, workdir):
    raw = load_exports(spark, small)
    back = publish.activity_day_partitioned_write(spark, raw, workdir)
    folders = os.listdir(f"{workdir}/activity_by_event_date")
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders
    assert back.count() == build_activity(raw).count()
    one_day = back.where(F.col("event_date") == F.lit("2026-03-01").cast("date"))
    scan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan


def test_land_raw_exports_validates_columns(spark, small, workdir, tmp_path):
    got = {r.table_name: r.rows_landed for r in
           publish.land_raw_exports(spark, small, workdir).collect()}
    assert got == {n: spark.read.parquet(f"{small}/{n}.parquet").count()
                   for n in ("posts", "engagement", "users")}
    broken = tmp_path / "broken"
    broken.mkdir()
    for n in ("posts", "engagement", "users"):
        df = spark.read.parquet(f"{small}/{n}.parquet")
        if n == "users":
            df = df.drop("join_date")
        df.write.parquet(str(broken / f"{n}.parquet"))
    try:
        publish.land_raw_exports(spark, str(broken), workdir)
        raised = False
    except MissingColumnsError:
        raised = True
    assert raised


def test_csv_exports_give_the_same_activity(spark, small, workdir):
    from engagekit.sources.exports import load_exports as load

    raw = load(spark, small)
    for name, df in raw.items():
        write_csv(df, f"{workdir}/{name}.csv")
    from_csv = build_activity(load(spark, workdir, fmt="csv", validate=True))
    assert rows(from_csv) == rows(build_activity(raw))
