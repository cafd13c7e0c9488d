"""Compare a Spark result with a DuckDB query over the same Parquet exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

EXPORTS = ("posts", "engagement", "users")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, root: str, sql: str, ordered: bool = False) -> str | None:
    """None when the rows match, else a short description of the difference."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(root, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs duckdb {dcols}"
    a, b = normalise(srows, ordered), normalise(drows, ordered)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return (f"rows differ: spark {len(a)} vs duckdb {len(b)}; "
            f"only spark {only_s}; only duckdb {only_d}")
