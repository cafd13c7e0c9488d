"""Reference SQL of the reports, for checking the Spark jobs against DuckDB.

Each report's expected rows are stated as a DuckDB query over the raw
exports registered as views ``posts``, ``engagement`` and ``users``. The
shared prelude (``sql/clean_exports.sql``) restates the cleaning rules and
the activity table; each ``sql/<report>.sql`` holds the final SELECT.
Reports whose result is approximate or random (sketch estimates, quantile
sketches, sampling) have no reference SQL.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("engagekit.plans") / "sql"
_PRELUDE = "clean_exports"


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL_DIR.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB query of report ``name`` (prelude plus final SELECT)."""
    prelude = (_SQL_DIR / f"{_PRELUDE}.sql").read_text()
    body = (_SQL_DIR / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
