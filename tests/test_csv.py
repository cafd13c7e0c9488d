"""CSV exports and reports: every text survives, and readers never see half a run."""

import datetime as dt
import glob

import pytest

from engagekit.plans.csv_ingest import ingest_csv_exports
from engagekit.plans.csv_reports import csv_reporting_run, read_manifest
from engagekit.sources.exports import load_exports, read_export
from engagekit.sources.files import write_csv
from tests.rows import event, exports, post, user

#: Made-up values that are easily changed on the way through a CSV file.
ODD = [None, "", " ", " a ", "\t", 'say "x"', '"', '""', "\\", 'a\\"', "a,b", "a\nb", "\r\n", "a\rb", "#", "NULL", " é😀 "]


def save(raw, folder):
    for name, rows in raw.items():
        write_csv(rows, f"{folder}/{name}.csv")


def test_exports_survive_csv(spark, workdir):
    events = [event(f"E{i}", a, b, value=a, exported_at=dt.datetime(2026, 1, 1, 0, 0, 0, i)) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    raw = exports(spark, [post("P1", title=text, category=text) for text in ODD], events, [user("U1", text) for text in ODD])
    save(raw, workdir)
    for (name, rows), (_, found) in zip(raw.items(), load_exports(spark, workdir, "csv", validate=True).items()):
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr), name


def test_a_second_run_replaces_the_first_and_a_failed_one_changes_nothing(spark, workdir):
    posts, users = [post("P1001"), post("P1002", category="", region=None)], [user("U1")]
    save(exports(spark, posts, [event("E1", "P11"), event("E2", "P12", "SHARE")], users), f"{workdir}/first")
    save(exports(spark, posts, [event("E3", "P11", "SHARE")], users), f"{workdir}/second")
    assert read_manifest(spark, f"{workdir}/out") is None
    for folder, total, n in (("first", 4, 2), ("second", 3, 1), ("second", 3, 1)):
        csv_reporting_run(spark, f"{workdir}/{folder}", f"{workdir}/out")
        found = {r.report: r for r in read_manifest(spark, f"{workdir}/out").collect()}
        assert len(found) == 5 and {r.total_score for r in found.values()} == {total, None}
        assert found["creator_size_tiers"].row_count == found["category_engagement_summary"].row_count == n
        assert found["top_categories"].path.endswith("/top_categories")
    with pytest.raises(Exception):
        csv_reporting_run(spark, f"{workdir}/missing", f"{workdir}/out")
    assert {r.total_score for r in read_manifest(spark, f"{workdir}/out").collect()} == {3, None}


def test_malformed_records_are_kept_apart(spark, workdir):
    # Made-up files with broken records.
    head = "engagement_id,post_id,engagement_type,engagement_value,user_id,timestamp,exported_at"
    lines = ['E1,"P,1\n",LIKE,1,"A ""x""",,2026-01-01T00:00:00.000001Z', "E2,P1,LIKE,1,A,", 'E3,"P\n1",LIKE,1,A,,2026-01-01T00:00:00.000001Z,"a,b"',
             'E4,P1,LIKE,"1,",A,"",soon', 'E5,P1,LIKE,1,A,,']
    for name, text in (("posts", "post_id,user_id,category,post_type,content_length,created_at,region,title\n"), ("users", "user_id,username,country,account_type,followers_count,join_date\nU1,a\n"),
                       ("engagement", "\n".join([head, *lines, ""]))):
        with open(f"{workdir}/{name}.csv", "w") as file:
            file.write(text)
    for _ in range(2):
        found = {r.record_key: r for r in ingest_csv_exports(spark, workdir, f"{workdir}/raw").collect()}
    assert {k: r.reason for k, r in found.items()} == {"E2": "missing_field", "E3": "extra_field", "E4": "bad_timestamp", "U1": "missing_field"}
    assert all(found[f"E{i}"].record == lines[i - 1] and found[f"E{i}"].source_file.endswith("engagement.csv") for i in (2, 3, 4))
    landed = spark.read.parquet(f"{workdir}/raw/engagement").collect()
    assert sorted((r.engagement_id, r.post_id, r.user_id, r.exported_at is None) for r in landed) == [("E1", "P,1\n", 'A "x"', False), ("E5", "P1", "A", True)]
    assert spark.read.parquet(f"{workdir}/raw/posts").count() == 0 and read_export(spark, workdir, "posts", "csv").count() == 0


def test_large_tables_are_written_as_several_files(spark, workdir):
    write_csv(spark.range(10).selectExpr("cast(id as string) as a").coalesce(1), f"{workdir}/t", file_records=4)
    sizes = [len(open(f).read().splitlines()) - 1 for f in glob.glob(f"{workdir}/t/*.csv")]
    assert sorted(sizes) == [2, 4, 4]
