"""Profiling operators: row counts, schema and NULL profile, value profile.

Each profile is computed by aggregations that Spark runs in parallel; the
per-column results are turned into rows with ``inline`` over the one-row
aggregate, so nothing about the data passes through the Python driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.functions.text import is_blank


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, table row count and NULL count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"_null_{i}")
                   for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_null_{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    return agg.select(F.lit(name).alias("table_name"), "_rows", F.inline(rows)).select(
        "table_name", "column_name", F.col("ordinal").cast("int"), "data_type",
        F.col("_rows").alias("row_count"), "null_count")


def _as_text(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        # Instants as microseconds, so equal texts mean equal instants.
        return F.unix_micros(F.col(field.name)).cast("string")
    return F.col(field.name).cast("string")


def value_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: non-NULL values, exact distinct values, blank texts and
    the text length range (code points); non-text columns report no blanks
    and no lengths.

    The table is unpivoted to (column, value) and counted per distinct value
    first (combined on the map side), then summarised per column: one
    shuffle for all columns instead of one distinct count per column.
    """
    fields = df.schema.fields
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in fields}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value"))
        for f in fields])).alias("_cv")).select("_cv.column_name", "_cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    # Columns of an empty table are listed as well.
    names = F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name")
    per_value = per_value.union(df.sparkSession.range(1).select(names, F.lit(None).cast("string"), F.lit(0).cast("long")))
    text_col = F.col("column_name").isin([n for n, t in is_text.items() if t])
    length = F.when(text_col, F.length("value"))
    summary = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(text_col & is_blank("value"), F.col("_n")).otherwise(0)).alias("blank"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"))
    return summary.select(F.lit(name).alias("table_name"), "column_name",
                          F.col("non_null").cast("bigint"), F.col("distinct_values").cast("bigint"),
                          F.col("blank").cast("bigint"), F.col("min_length").cast("int"),
                          F.col("max_length").cast("int"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
