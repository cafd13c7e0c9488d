"""Summaries as files that PostgreSQL loads as they are, and the script that loads them.

No database is needed to write them. ``psql -f load.sql``, run in the output folder, creates
the tables if they are missing and replaces their rows in one transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.operators.profile import union_all
from engagekit.plans.publish import CATEGORY_DIR, CREATOR_DIR, REGION_DIR
from engagekit.sources.files import data_files, single_file, write_file

SCRIPT = "load.sql"
TYPES = {T.StringType(): "text", T.LongType(): "bigint"}
#: What PostgreSQL's text format writes for characters that it can't hold as they are.
ESCAPES = {"\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n", "\v": "\\v", "\f": "\\f", "\r": "\\r", "\0": ""}


def copy_field(column: Column) -> Column:
    """A value in PostgreSQL's text format for COPY."""
    text = column.cast("string")
    for character, written in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(written))
    return F.coalesce(text, F.lit("\\N"))


def load_script(files: dict[str, list[str]], schemas: dict[str, T.StructType]) -> str:
    """SQL for psql that creates missing tables and replaces the rows of all of them at once."""
    steps = ["BEGIN;"]
    for table, schema in schemas.items():
        columns = ", ".join(f"{field.name} {TYPES[field.dataType]}" for field in schema.fields)
        steps += [f"CREATE TABLE IF NOT EXISTS {table} ({columns});", f"DELETE FROM {table};",
                  *(f"\\copy {table} FROM '{table}/{name}' WITH (ENCODING 'UTF8')" for name in files[table])]
    return "\n".join(["\\set ON_ERROR_STOP on", *steps, "COMMIT;", ""])


def export_summaries(spark: SparkSession, category: DataFrame, creator: DataFrame, region: DataFrame, out_dir: str) -> DataFrame:
    """Write the three summaries and the script; returns the written lines (table_name, line).

    Each table's files replace those of an earlier export.
    """
    tables = {CATEGORY_DIR: single_file(category), CREATOR_DIR: creator, REGION_DIR: single_file(region)}
    for name, rows in tables.items():
        line = F.concat_ws("\t", *[copy_field(F.col(c)) for c in rows.columns])
        rows.select(line.alias("line")).write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/{name}")
    files = {name: data_files(spark, f"{out_dir}/{name}", ".txt") for name in tables}
    write_file(spark, f"{out_dir}/{SCRIPT}", load_script(files, {name: rows.schema for name, rows in tables.items()}))
    return union_all([spark.read.option("lineSep", "\n").text(f"{out_dir}/{name}").select(F.lit(name).alias("table_name"), F.col("value").alias("line"))
                      for name in tables])
