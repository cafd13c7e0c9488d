"""Output sinks and read-backs: CSV, Parquet and JSON lines.

Writers replace the target folder (Spark's overwrite mode), so a rerun
never appends to an earlier output. The number of output files is an
explicit choice: ``single_file`` for tiny summaries, ``spread`` for a fixed
count, otherwise one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Every text survives a round trip: padding stays, quotes are doubled, values with
# separators or line breaks are quoted, NULL is an unquoted and '' a quoted empty field.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""', "nullValue": ""}
# With the default marker "" for NULL, a quoted empty field would be read as NULL too; so
# the marker is a text that no value has. Records may span lines, so a file is read by one
# task: large exports should come as many files.
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "nullValue": "\u0000null\u0000"}


def single_file(df: DataFrame) -> DataFrame:
    """One partition for a small summary; what computes it stays parallel."""
    return df.repartition(1)


def spread(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, so a write makes n files."""
    return df.repartition(n)


#: Most records of a CSV file. One task has to read a whole file, so a large table is more files, not larger ones.
CSV_FILE_RECORDS = 500_000


def write_csv(df: DataFrame, path: str, file_records: int = CSV_FILE_RECORDS) -> None:
    """Write headed CSV, replacing the folder; no file has more than ``file_records`` records."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", file_records).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


#: Codec of tables that a job stores for its own later steps: a third smaller than the default.
STORED_CODEC = "zstd"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, codec: str | None = None) -> None:
    """Write Parquet, replacing the folder."""
    writer = df.write.mode("overwrite")
    if codec:
        writer = writer.option("compression", codec)
    if partition_by:
        # A partitioned folder is replaced as a whole, whatever the session's
        # partition overwrite mode.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON lines (one object per row; NULL fields are left out), replacing the folder."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder, 0 if there is none."""
    if not exists(spark, path):
        return 0
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Names of the data files in an output folder (listed through Hadoop)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = (status.getPath().getName() for status in fs.listStatus(hpath))
    return sorted(name for name in names if name.endswith(suffix) and not name.startswith((".", "_")))


def count_files(spark: SparkSession, path: str, suffix: str) -> int:
    """Number of data files in an output folder."""
    return len(data_files(spark, path, suffix))


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()
