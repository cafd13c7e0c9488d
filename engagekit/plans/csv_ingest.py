"""Loading CSV exports so that malformed records are kept, not lost.

A record is malformed if it has fewer or more fields than its export's columns, or if its
export time is no time. Such records go, with their text, file and reason, to a table of
rejects; all others land unchanged in one raw table per export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.operators.profile import union_all
from engagekit.sources.exports import EXPORT_NAMES, export_path
from engagekit.sources.files import CSV_READ_OPTIONS, write_parquet
from engagekit.sources.schemas import KEY_COLUMNS, RAW_SCHEMAS

REJECTS = "rejects"
_RECORD = "_record"


def read_records(spark: SparkSession, exports_dir: str, name: str) -> DataFrame:
    """All records of a CSV export, with the text of malformed ones in ``_record``."""
    schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField(_RECORD, T.StringType())])
    return (spark.read.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RECORD)
            .schema(schema).csv(export_path(exports_dir, name, "csv")))


def rejected_records(records: DataFrame, name: str) -> DataFrame:
    """(table_name, record_key, reason, source_file, record) of the malformed records.

    The fields of a record are counted by the commas that are left when its quoted
    parts are taken out.
    """
    bare = F.regexp_replace(_RECORD, r'"[^"]*"', "")
    fields, columns = F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1, len(RAW_SCHEMAS[name].fields)
    reason = F.when(fields < columns, "missing_field").when(fields > columns, "extra_field")
    # Only columns that a query uses are parsed, so a wrong time shows only if the times are looked at.
    for field in RAW_SCHEMAS[name].fields:
        if isinstance(field.dataType, T.TimestampType):
            reason = reason.when(F.col(field.name).isNull(), "bad_timestamp")
    return records.where(F.col(_RECORD).isNotNull()).select(
        F.lit(name).alias("table_name"), F.col(KEY_COLUMNS[name]).alias("record_key"), reason.alias("reason"),
        F.col("_metadata.file_path").alias("source_file"), F.col(_RECORD).alias("record"))


def ingest_csv_exports(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Land the sound records of the three CSV exports and return the rejected ones.

    Writes ``out_dir/posts``, ``engagement``, ``users`` and ``rejects`` as Parquet, each
    replacing an earlier load. The files are parsed once for each of the two outputs, which
    costs less than storing all records in between.
    """
    records = {name: read_records(spark, exports_dir, name) for name in EXPORT_NAMES}
    for name, rows in records.items():
        write_parquet(rows.where(F.col(_RECORD).isNull()).drop(_RECORD), f"{out_dir}/{name}")
    write_parquet(union_all([rejected_records(rows, name) for name, rows in records.items()]), f"{out_dir}/{REJECTS}")
    return spark.read.parquet(f"{out_dir}/{REJECTS}")
