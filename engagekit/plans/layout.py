"""Storing the activity table for several filters at once, and reports on how tables are laid out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.times import parse_event_time
from engagekit.operators.layout import interleaved_place, partition_report, value_places
from engagekit.operators.profile import union_all
from engagekit.sources.files import STORED_CODEC, data_files, write_parquet

FILTERS = ["event_date", "category", "region"]
#: Rows of a file on average, and the fewest files.
FILE_ROWS = 2_000_000
FEWEST_FILES = 64


def store_for_filters(activity: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store activity with its event_date so that filters by day, category or region skip files.

    The number of files follows the table's size unless it is given. Replaces an earlier
    table at ``path``. Returns the stored table.
    """
    spark = activity.sparkSession
    # Placing rows and counting them read the table several times.
    unordered = f"{path}-unordered"
    write_parquet(activity.withColumn("event_date", parse_event_time("timestamp").cast("date")), unordered, codec=STORED_CODEC)
    rows = spark.read.parquet(unordered)
    files = files or max(FEWEST_FILES, rows.count() // FILE_ROWS)
    write_parquet(value_places(rows, FILTERS), f"{path}-places")
    placed = interleaved_place(rows, FILTERS, spark.read.parquet(f"{path}-places"), "_place").repartitionByRange(files, "_place", "engagement_id")
    write_parquet(placed.sortWithinPartitions(*FILTERS).drop("_place"), path, codec=STORED_CODEC)
    return spark.read.parquet(path)


def files_by_filter(spark: SparkSession, path: str) -> DataFrame:
    """For each value of the filter columns: its events, score and the files that hold it."""
    stored = spark.read.parquet(path).select(*FILTERS, "engagement_score", F.col("_metadata.file_name").alias("file"))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("filter_column"), F.col(c).cast("string").alias("filter_value")) for c in FILTERS]))
    per_file = stored.select(values, "engagement_score", "file").groupBy("filter_column", "filter_value", "file").agg(
        F.count(F.lit(1)).alias("events"), F.sum("engagement_score").alias("total_score"))
    return per_file.groupBy("filter_column", "filter_value").agg(
        F.sum("events").alias("events"), F.sum("total_score").alias("total_score"),
        F.lit(len(data_files(spark, path, ".parquet"))).cast("long").alias("files_total"), F.count(F.lit(1)).alias("files_matched"))


def partition_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, partition, rows) for every partition of the tables that has rows."""
    return union_all([partition_report(table).select(F.lit(name).alias("table_name"), F.col("partition_id").alias("partition"), "rows")
                      for name, table in tables.items()])
