"""Column expressions on hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from engagekit.functions import (
    creator_size, engagement_score, event_time_format, is_lenient_int, lenient_int,
    normalize_text, parse_event_time, parse_join_date, repair_post_id, week_start,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int_accepts_signed_padded_digits(spark):
    got = one_col(spark, ["19 ", "+5", " 2", "\t7\n", "-1", "0005", "2147483647", "-2147483648"],
                  lenient_int)
    assert got == [19, 5, 2, 7, -1, 5, 2147483647, -2147483648]


def test_lenient_int_rejects_everything_else(spark):
    bad = ["N/A", "one", "null", "", "1.5", "3000000000", "12,345", "1.2k", " 5",
           "+-1", "1 2", None, "2147483648"]
    assert one_col(spark, bad, lenient_int) == [None] * len(bad)
    assert one_col(spark, ["N/A", None, "3"], is_lenient_int) == [False, None, True]


def test_normalize_trims_only_spaces(spark):
    got = one_col(spark, [" Like ", "\tLIKE", "Travel ", "   ", None], normalize_text)
    assert got == ["LIKE", "\tLIKE", "TRAVEL ", "", None]


def test_repair_post_id_rewrites_every_occurrence_once(spark):
    # The short form may itself contain 'P100', so the rewrite is not
    # idempotent and must never be applied to event ids.
    got = one_col(spark, ["P100000000000009", "P1000000000009", "P100P100", "P1001", "P12"],
                  repair_post_id)
    assert got == ["P1000000000009", "P10000000009", "P1P1", "P11", "P12"]


def test_engagement_score_by_type(spark):
    got = one_col(spark, ["LIKE", "COMMENT", "SHARE", "VIEW", "\tLIKE", None], engagement_score)
    assert got == [1, 2, 3, 0, 0, 0]


def test_creator_size_bounds(spark):
    got = one_col(spark, [None, -1, 999, 1000, 9999, 10000], creator_size, "int")
    assert got == ["UNKNOWN", "SMALL", "SMALL", "MEDIUM", "MEDIUM", "LARGE"]


@pytest.mark.parametrize("text,expected,fmt", [
    ("2026-01-10 18:38:48", dt.datetime(2026, 1, 10, 18, 38, 48), "iso"),
    ("10/01/2026 18:38", dt.datetime(2026, 1, 10, 18, 38), "day_first"),
    ("2026-02-30 10:00:00", None, None),
    ("31/04/2026 10:00", None, None),
    ("2026-01-10 24:00:00", None, None),
    ("2026-01-10 18:38:60", None, None),
    ("2026-01-10T18:38:48Z", None, None),
    (" 2026-01-10 18:38:48", None, None),
    ("2026-01-10 18:38:48\n", None, None),
    ("2026-1-10 18:38:48", None, None),
    ("29/02/2024 00:00", dt.datetime(2024, 2, 29), "day_first"),
    (None, None, None),
])
def test_event_time_parsing(spark, text, expected, fmt):
    assert one_col(spark, [text], parse_event_time) == [expected]
    assert one_col(spark, [text], event_time_format) == [fmt]


def test_event_time_ignores_session_time_zone(spark):
    # 02:30 on this day does not exist in New York; a wall-clock value must not move.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2026-03-08 02:30:00"], parse_event_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2026, 3, 8, 2, 30)]


@pytest.mark.parametrize("text,expected", [
    ("2019-03-24", dt.date(2019, 3, 24)), ("2019/03/24", dt.date(2019, 3, 24)),
    ("24/03/2019", dt.date(2019, 3, 24)), ("24.03.2019", None), ("2019-3-24", None),
    ("2019-02-29", None), ("", None), (None, None),
])
def test_join_date_parsing(spark, text, expected):
    assert one_col(spark, [text], parse_join_date) == [expected]


def test_week_start_is_monday(spark):
    got = one_col(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 4), dt.date(2026, 1, 5)],
                  week_start, "date")
    assert got == [dt.date(2025, 12, 29), dt.date(2025, 12, 29), dt.date(2026, 1, 5)]
