"""Publishing runs: clean, build activity once, write summaries, read back.

The three summaries (category, creator, region) come out of one grouping-sets
aggregation over a single activity build: the activity rows are scanned
once and pre-aggregated on the map side, and only the small combined
summary is kept (checkpointed to the shared folder) while it is written out
in several formats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.functions.times import parse_event_time
from engagekit.operators.layout import materialized
from engagekit.plans.activity import ACTIVITY_COLUMNS, build_activity, register_activity
from engagekit.plans.summaries import creator_size_tiers, top_categories
from engagekit.session import checkpoint_root
from engagekit.sources.exports import EXPORT_NAMES, RawExports, read_export
from engagekit.sources.files import (
    STORED_CODEC, read_json, read_parquet, single_file, spread, write_csv, write_json, write_parquet)
from engagekit.sources.schemas import RAW_SCHEMAS

CATEGORY_SCHEMA = T.StructType([T.StructField("category", T.StringType()),
                                T.StructField("total_engagement_score", T.LongType())])
CREATOR_BY_AUTHOR_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                                         T.StructField("username", T.StringType()),
                                         T.StructField("creator_total_engagement", T.LongType())])
CREATOR_BY_PROFILE_SCHEMA = T.StructType([T.StructField("creator_user_id", T.StringType()),
                                          T.StructField("username", T.StringType()),
                                          T.StructField("creator_total_engagement",
                                                        T.LongType())])
REGION_SCHEMA = T.StructType([T.StructField("region", T.StringType()),
                              T.StructField("region_total_engagement", T.LongType())])

#: Output folder names of the three summaries.
CATEGORY_DIR = "category_engagement_summary"
CREATOR_DIR = "creator_engagement_summary"
REGION_DIR = "region_engagement_summary"
TOP_CATEGORIES_DIR = "top_categories"
CREATOR_TIERS_DIR = "creator_size_tiers"


def summary_sets(activity: DataFrame, creator_keys: tuple[str, str]) -> DataFrame:
    """Category, creator and region totals in one aggregation.

    ``creator_keys`` is ("user_id", "username") to credit authors or
    ("creator_user_id", "username") to credit matched profiles. The result
    has a ``report`` column naming the summary each row belongs to.
    """
    cid, cname = creator_keys
    sets = activity.groupingSets(
        [["category"], [cid, cname], ["region"]], "category", cid, cname, "region")
    agg = sets.agg(F.grouping_id("category", cid, cname, "region").alias("_gid"),
                   F.sum("engagement_score").cast("bigint").alias("total"))
    # grouping_id bits (category, id, name, region): 0b0111 category,
    # 0b1001 creator, 0b1110 region.
    report = (F.when(F.col("_gid") == 7, "category").when(F.col("_gid") == 9, "creator")
              .when(F.col("_gid") == 14, "region"))
    return agg.select(report.alias("report"), "category", cid, cname, "region", "total")


def _part(summary: DataFrame, report: str, cols: list[tuple[str, str]]) -> DataFrame:
    return summary.where(F.col("report") == report).select(
        *[F.col(src).alias(dst) for src, dst in cols])


def split_summaries(summary: DataFrame, creator_keys: tuple[str, str]
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    cid, cname = creator_keys
    category = _part(summary, "category", [("category", "category"),
                                           ("total", "total_engagement_score")])
    creator = _part(summary, "creator", [(cid, cid), (cname, "username"),
                                         ("total", "creator_total_engagement")])
    region = _part(summary, "region", [("region", "region"), ("total", "region_total_engagement")])
    return category, creator, region


@dataclass(frozen=True)
class ReportingRun:
    """Outputs of a reporting run: the long summary table and two SQL reports."""

    summaries: DataFrame
    top_categories: DataFrame
    creator_tiers: DataFrame


def engagement_reporting_run(spark: SparkSession, raw: RawExports, out_dir: str) -> ReportingRun:
    """Clean, build activity, write the category, creator-by-author and region
    summaries, the top categories and the creator tiers as headed CSV under
    ``out_dir``. The activity table is built once, into ``out_dir`` as well, and
    registered as the ``social_media_activity`` view.

    The returned long table has one row per summary group: report
    ('category', 'creator', 'region'), group_key, group_name (username on
    creator rows) and total. It is read from a checkpoint of the combined
    summary, so it does not recompute the activity table.
    """
    checkpoint_root(spark)
    write_parquet(build_activity(raw), f"{out_dir}/activity")
    activity = spark.read.parquet(f"{out_dir}/activity")
    register_activity(activity)
    keys = ("user_id", "username")
    combined = summary_sets(activity, keys).checkpoint(eager=True)
    category, creator, region = split_summaries(combined, keys)
    write_csv(single_file(category), f"{out_dir}/{CATEGORY_DIR}")
    write_csv(creator, f"{out_dir}/{CREATOR_DIR}")
    write_csv(single_file(region), f"{out_dir}/{REGION_DIR}")
    long = combined.select(
        "report",
        F.when(F.col("report") == "category", F.col("category"))
        .when(F.col("report") == "creator", F.col("user_id"))
        .otherwise(F.col("region")).alias("group_key"),
        F.when(F.col("report") == "creator", F.col("username")).alias("group_name"),
        "total")
    top, tiers = top_categories(spark, activity), creator_size_tiers(activity)
    write_csv(single_file(top), f"{out_dir}/{TOP_CATEGORIES_DIR}")
    write_csv(tiers, f"{out_dir}/{CREATOR_TIERS_DIR}")
    return ReportingRun(long, top, tiers)


@dataclass(frozen=True)
class PublishedOutputs:
    """Read-backs of a publish run."""

    creator_report: DataFrame
    category_readback: DataFrame


class ReadBackMismatch(RuntimeError):
    """A published table read back differs from what was written."""


def publish_outputs(spark: SparkSession, raw: RawExports, out_dir: str,
                    creator_files: int = 2) -> PublishedOutputs:
    """Build activity once and publish the category, creator-by-profile and
    region summaries as CSV (category and region one file each, creator
    ``creator_files`` files) and Parquet (at most two files each); read the
    category Parquet back and check it; return the creator report read back.
    """
    keys = ("creator_user_id", "username")
    activity = build_activity(raw).select("category", "region", "creator_user_id",
                                          "username", "engagement_score")
    with materialized(summary_sets(activity, keys)) as combined:
        category, creator, region = split_summaries(combined, keys)
        write_csv(single_file(category), f"{out_dir}/csv/{CATEGORY_DIR}")
        write_csv(spread(creator, creator_files), f"{out_dir}/csv/{CREATOR_DIR}")
        write_csv(single_file(region), f"{out_dir}/csv/{REGION_DIR}")
        for frame, name in ((category, CATEGORY_DIR), (creator, CREATOR_DIR),
                            (region, REGION_DIR)):
            write_parquet(spread(frame, 2) if name == CREATOR_DIR else single_file(frame),
                          f"{out_dir}/parquet/{name}")
        readback = read_parquet(spark, f"{out_dir}/parquet/{CATEGORY_DIR}")
        stored = [(f.name, f.dataType) for f in readback.schema.fields]
        if stored != [(f.name, f.dataType) for f in CATEGORY_SCHEMA.fields]:
            raise ReadBackMismatch(f"category schema changed: {readback.schema}")
        # Each side has one row per category, so in their union every row
        # must appear exactly twice: a row missing, altered or repeated on
        # either side shows up with another count. One small job.
        cols = [f.name for f in CATEGORY_SCHEMA.fields]
        differs = (readback.select(*cols).unionByName(category.select(*cols))
                   .groupBy(*cols).count().where(F.col("count") != 2).limit(1).count())
        if differs:
            raise ReadBackMismatch("category summary read back differs from the written rows")
    report = read_parquet(spark, f"{out_dir}/parquet/{CREATOR_DIR}", CREATOR_BY_PROFILE_SCHEMA)
    return PublishedOutputs(report, readback)


def json_summary_export(spark: SparkSession, raw: RawExports, out_dir: str) -> DataFrame:
    """Write the three summaries (creator by profile) as JSON lines and read
    the category summary back with its declared types."""
    checkpoint_root(spark)
    keys = ("creator_user_id", "username")
    combined = summary_sets(build_activity(raw), keys).checkpoint(eager=True)
    category, creator, region = split_summaries(combined, keys)
    write_json(single_file(category), f"{out_dir}/{CATEGORY_DIR}")
    write_json(creator, f"{out_dir}/{CREATOR_DIR}")
    write_json(single_file(region), f"{out_dir}/{REGION_DIR}")
    return read_json(spark, f"{out_dir}/{CATEGORY_DIR}", CATEGORY_SCHEMA)


def activity_day_partitioned_write(spark: SparkSession, raw: RawExports, out_dir: str) -> DataFrame:
    """Write activity as Parquet partitioned by event day and read it back.

    event_date is the date of the parsed engagement time (NULL when it does
    not parse, stored in its own folder). Days are dealt to tasks by their size
    first: a busy day is split among several and quiet days share one.
    """
    activity = build_activity(raw).withColumn(
        "event_date", parse_event_time("timestamp").cast("date"))
    path = f"{out_dir}/activity_by_event_date"
    write_parquet(activity.hint("rebalance", "event_date"),
                  path, partition_by=["event_date"], codec=STORED_CODEC)
    schema = T.StructType(activity.schema.fields)
    return read_parquet(spark, path, schema).select(*ACTIVITY_COLUMNS, "event_date")


def land_raw_exports(spark: SparkSession, root: str, out_dir: str, fmt: str | None = None
                     ) -> DataFrame:
    """Validate and land the three exports unchanged as raw Parquet tables.

    Each export is read with its declared schema after checking that no
    declared column is missing; it is written, repeats, dirt and further columns included,
    to ``out_dir/<name>`` (replacing an earlier landing). Returns the rows
    landed per table, counted from the written tables.
    """
    frames = {name: read_export(spark, root, name, fmt, validate=True, extra=True) for name in EXPORT_NAMES}
    counts = []
    for name, df in frames.items():
        write_parquet(df, f"{out_dir}/{name}")
        landed = read_parquet(spark, f"{out_dir}/{name}", RAW_SCHEMAS[name])
        counts.append(landed.agg(F.count(F.lit(1)).alias("rows_landed"))
                      .select(F.lit(name).alias("table_name"), "rows_landed"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
