"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from engagekit.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared work folder and read again.

    Cuts the lineage at a table that every machine can read, so a lost
    executor costs one task's work and not the whole history, and nothing
    upstream is computed twice. The table stays until the folder is cleared.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    return df.sparkSession.read.schema(nullable).parquet(path)


def documents(docs: DataFrame) -> DataFrame:
    """The two columns the operators work on, whatever else ``docs`` has."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
