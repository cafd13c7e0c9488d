"""Incremental maintenance: daily engagement batches merged into a persistent
activity table, and the creator profile dimension kept by upsert.

Activity target. The target table is Parquet partitioned by export day.
Every copy of an engagement id shares its export time, so all rows that
can match a batch row on (engagement_id, post_id) live in that batch's day
partition: merging a batch rewrites exactly its partitions, each holding
the batch's rows plus any earlier rows of that day whose key the batch does
not have (an upsert; nothing is added twice). Merging a batch again rewrites
identical rows, so reruns never double-count, and batches commute. A merge
log (one row per merged day) lets a restarted run skip the days already
merged.

Profile dimension. Each merge writes a new version folder of the whole
dimension (an outer join of the current version with the cleaned export,
the export winning); readers take the latest complete version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.plans.activity import ACTIVITY_COLUMNS, attach_events, enrich_posts
from engagekit.plans.cleaning import ENGAGEMENT_COLUMNS, USER_COLUMNS, clean_engagement, scored_only
from engagekit.sources.files import STORED_CODEC, exists, folder_bytes, read_parquet
from engagekit.sources.landing import read_landed

LOG_SCHEMA = T.StructType([T.StructField("export_day", T.DateType())])

#: Key of the activity target's upsert.
MERGE_KEY = ["engagement_id", "post_id"]


def _subdirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def landed_days(spark: SparkSession, landing_dir: str, column: str = "export_day") -> list[str]:
    """Days present in a folder partitioned by ``column`` (from its folder names)."""
    prefix = f"{column}="
    return [d[len(prefix):] for d in _subdirs(spark, landing_dir) if d.startswith(prefix)]


def merged_days(spark: SparkSession, log_dir: str) -> list[str]:
    if not exists(spark, log_dir):
        return []
    rows = read_parquet(spark, log_dir, LOG_SCHEMA).distinct().collect()
    return sorted(str(r.export_day) for r in rows)


def save_enriched_posts(posts: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """Write the clean posts joined to profiles once, as the batches' join side."""
    enrich_posts(posts, users).write.mode("overwrite").parquet(path)
    return posts.sparkSession.read.parquet(path)


def merge_engagement_batches(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame,
                             target_dir: str, log_dir: str, days: list[str] | None = None, span: int = 60, span_bytes: int = 0) -> list[str]:
    """Merge pending daily batches into the activity target; return the days merged.

    Pending days are the landed days not yet in the log (or ``days`` when given, merged
    again even if logged). They are merged in order, ``span`` days in one job: each is its
    own partition, so that equals merging them one by one. Each span is logged when it is
    merged, so a stopped run goes on from there. Only landed folders of a span are read.
    Each job deals out all posts anew, so ``span_bytes`` makes spans longer until they hold
    that much: several times the size of the posts keeps that a small part of the work.
    """
    todo = sorted(days) if days is not None else [
        d for d in landed_days(spark, landing_dir) if d not in set(merged_days(spark, log_dir))]
    for chosen in _spans(spark, landing_dir, todo, span, span_bytes):
        _merge_days(spark, landing_dir, enriched_posts, target_dir, log_dir, chosen)
    return todo


def _spans(spark: SparkSession, landing_dir: str, days: list[str], span: int, span_bytes: int) -> Iterator[list[str]]:
    chosen, size = [], 0
    for day in days:
        chosen.append(day)
        size += folder_bytes(spark, f"{landing_dir}/export_day={day}") if span_bytes else 0
        if len(chosen) >= span and size >= span_bytes:
            yield chosen
            chosen, size = [], 0
    if chosen:
        yield chosen


def _merge_days(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame, target_dir: str, log_dir: str, todo: list[str]) -> None:
    chosen = [dt.date.fromisoformat(d) for d in todo]
    batch = read_landed(spark, landing_dir).where(F.col("export_day").isin(chosen))
    events = scored_only(clean_engagement(batch, carry=("export_day",), columns=[c for c in ENGAGEMENT_COLUMNS if c != "user_id"]))
    rows = attach_events(enriched_posts, events).select(*ACTIVITY_COLUMNS, "export_day")
    present = set(landed_days(spark, target_dir, "export_day")) & set(todo)
    if present:
        # Upsert: rows already in these days' partitions stay unless the batch
        # has a row with the same (engagement_id, post_id). The merged days are
        # staged first, because a folder cannot be overwritten while it is read.
        existing = read_parquet(spark, target_dir).where(F.col("export_day").isin(chosen))
        kept = existing.join(rows.select(*MERGE_KEY), MERGE_KEY, "left_anti")
        staging = f"{log_dir}_staging/{uuid.uuid4().hex}"
        kept.select(*ACTIVITY_COLUMNS, "export_day").unionByName(rows).write.parquet(staging)
        rows = read_parquet(spark, staging)
    # Days are dealt to tasks by their size: a busy day is split, quiet ones share a task.
    (rows.hint("rebalance", "export_day").write.mode("overwrite").option("compression", STORED_CODEC).option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_day").parquet(target_dir))
    (spark.createDataFrame([(d,) for d in todo], "export_day string")
     .select(F.col("export_day").cast("date")).write.mode("append").parquet(log_dir))


def read_activity_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged activity table (18 columns)."""
    return spark.read.parquet(target_dir).select(*ACTIVITY_COLUMNS)


# Profile dimension

_VERSION = "version="


def latest_version(spark: SparkSession, dim_dir: str) -> int | None:
    versions = [int(d[len(_VERSION):]) for d in _subdirs(spark, dim_dir)
                if d.startswith(_VERSION) and exists(spark, f"{dim_dir}/{d}/_SUCCESS")]
    return max(versions) if versions else None


def read_dimension(spark: SparkSession, dim_dir: str) -> DataFrame | None:
    v = latest_version(spark, dim_dir)
    return None if v is None else spark.read.parquet(f"{dim_dir}/{_VERSION}{v:06d}")


def upsert_profiles(spark: SparkSession, incoming: DataFrame, dim_dir: str) -> DataFrame:
    """Upsert cleaned profiles into the dimension keyed by creator_user_id.

    ``incoming`` is the cleaned export (one row per key). A key present in
    the export takes the export's row; other keys keep their current row.
    """
    current = read_dimension(spark, dim_dir)
    if current is None:
        merged = incoming.select(*USER_COLUMNS)
    else:
        new = incoming.select(*USER_COLUMNS).withColumn("_new", F.lit(True))
        joined = current.alias("c").join(new.alias("n"), "creator_user_id", "full_outer")
        take_new = F.col("n._new").isNotNull()
        merged = joined.select(
            "creator_user_id",
            *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
              for c in USER_COLUMNS[1:]])
    v = latest_version(spark, dim_dir)
    path = f"{dim_dir}/{_VERSION}{(0 if v is None else v + 1):06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
