"""Strict parsing of the exported time and date texts.

Times come as ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm``; join dates as
``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``dd/MM/yyyy``. A text parses only when it
matches one form exactly (two-digit fields, 24-hour clock) and names a real
calendar date; anything else gives NULL. Values are wall-clock times without
a zone, so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HH = "([01][0-9]|2[0-3])"
_MM = "[0-5][0-9]"
ISO_TIME = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_HH}:{_MM}:{_MM}\z"
DAY_FIRST_TIME = rf"^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {_HH}:{_MM}\z"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of an event or post time text, else NULL.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` (two-digit
    fields, 24-hour clock) naming a real calendar date. The text is checked
    against each form once and rewritten to ``yyyy-MM-dd HH:mm:ss``; a single
    cast to ``timestamp_ntz`` then rejects impossible dates. No part of the
    expression is repeated, so it stays cheap where the optimizer copies it
    into a filter.
    """
    col = _col(c)
    canonical = (F.when(col.rlike(ISO_TIME), col)
                 .when(col.rlike(DAY_FIRST_TIME),
                       F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 4, 2),
                                F.lit("-"), F.substring(col, 1, 2), F.lit(" "),
                                F.substring(col, 12, 5), F.lit(":00"))))
    return canonical.try_cast("timestamp_ntz")


def event_time_format(c: Column | str) -> Column:
    """'iso' or 'day_first' for a text that parses, NULL otherwise."""
    col = _col(c)
    parsed = parse_event_time(col)
    return (F.when(parsed.isNull(), F.lit(None).cast("string"))
            .when(F.substring(col, 5, 1) == "-", F.lit("iso"))
            .otherwise(F.lit("day_first")))


def parse_join_date(c: Column | str) -> Column:
    """Calendar date of a join date text in one of its three forms, else NULL.

    The text is rewritten to ``yyyy-MM-dd`` when it matches a form exactly,
    and a single cast rejects impossible dates.
    """
    col = _col(c)
    canonical = (F.when(col.rlike(ISO_DATE), col)
                 .when(col.rlike(SLASH_DATE), F.translate(col, "/", "-"))
                 .when(col.rlike(DAY_FIRST_DATE),
                       F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 4, 2),
                                F.lit("-"), F.substring(col, 1, 2))))
    return canonical.try_cast("date")


def epoch_micros_of_wall_clock(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time read as UTC.

    Built from the time's own fields, so the session time zone has no part in it.
    """
    col = _col(c)
    minutes = (F.unix_date(col.cast("date")).cast("bigint") * 24 + F.hour(col)) * 60 + F.minute(col)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint")


def hour_start(c: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``.

    Built from the time's own fields, so no time zone conversion is involved
    (``date_trunc`` would return a zoned timestamp).
    """
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    col = _col(d)
    return F.date_sub(col, F.weekday(col))
