"""The reporting run over headed CSV exports, with a manifest of what was written.

Each run writes its reports into a folder of its own below the output folder and, when all
of them are complete, a new version of the manifest. Readers take the reports that the
latest manifest names, so they see either the whole earlier run or the whole new one, also
while a run is on its way or after one that failed. The folders of replaced runs stay until
the owner of the output folder clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.plans import summaries
from engagekit.plans.activity import build_activity
from engagekit.plans.merge import latest_version
from engagekit.plans.publish import (
    CATEGORY_DIR, CATEGORY_SCHEMA, CREATOR_BY_AUTHOR_SCHEMA, CREATOR_DIR, CREATOR_TIERS_DIR, REGION_DIR,
    REGION_SCHEMA, TOP_CATEGORIES_DIR, split_summaries, summary_sets)
from engagekit.sources.exports import load_exports
from engagekit.sources.files import read_csv, single_file, write_csv, write_parquet

TIERS_SCHEMA = T.StructType([T.StructField("creator_user_id", T.StringType()), T.StructField("username", T.StringType()),
                             T.StructField("followers_count", T.IntegerType()), T.StructField("creator_size", T.StringType())])
TOP_SCHEMA = T.StructType([*CATEGORY_SCHEMA.fields, T.StructField("total_posts", T.LongType())])

#: Each report's columns and the column whose sum the manifest states.
REPORTS = {
    CATEGORY_DIR: (CATEGORY_SCHEMA, "total_engagement_score"),
    CREATOR_DIR: (CREATOR_BY_AUTHOR_SCHEMA, "creator_total_engagement"),
    REGION_DIR: (REGION_SCHEMA, "region_total_engagement"),
    TOP_CATEGORIES_DIR: (TOP_SCHEMA, "total_engagement_score"),
    CREATOR_TIERS_DIR: (TIERS_SCHEMA, None),
}

#: What the reports need of the activity table.
_COLUMNS = ["post_id", "user_id", "category", "region", "engagement_score", "creator_user_id", "username", "followers_count"]


def _manifest_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/manifest"


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The reports of the last complete run (report, row_count, total_score, path), or None before the first."""
    version = latest_version(spark, _manifest_dir(out_dir))
    return None if version is None else spark.read.parquet(f"{_manifest_dir(out_dir)}/version={version:06d}")


def csv_reporting_run(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Write the category, creator and region summaries, the top categories and the creator
    tiers of the CSV exports in ``exports_dir`` as headed CSV below ``out_dir``.

    Returns the new manifest: each report's name, rows, summed score (NULL for the creator
    tiers) and path, as read back from the written files. Two runs that end at the same
    moment can't both become the latest: the second fails.
    """
    run_dir = f"{out_dir.rstrip('/')}/runs/{uuid.uuid4().hex}"
    write_parquet(build_activity(load_exports(spark, exports_dir, "csv", validate=True)).select(*_COLUMNS), f"{run_dir}/activity")
    activity = spark.read.parquet(f"{run_dir}/activity")
    keys = ("user_id", "username")
    write_parquet(summary_sets(activity, keys), f"{run_dir}/summaries")
    category, creator, region = split_summaries(spark.read.parquet(f"{run_dir}/summaries"), keys)
    written = {CATEGORY_DIR: single_file(category), CREATOR_DIR: creator, REGION_DIR: single_file(region),
               TOP_CATEGORIES_DIR: summaries.top_categories(spark, activity).coalesce(1),
               CREATOR_TIERS_DIR: summaries.creator_size_tiers(activity)}
    found = []
    for name, (schema, score) in REPORTS.items():
        path = f"{run_dir}/{name}"
        write_csv(written[name], path)
        total = F.coalesce(F.sum(score), F.lit(0)) if score else F.lit(None)
        found.append(read_csv(spark, path, schema).agg(F.count(F.lit(1)).alias("row_count"), total.cast("bigint").alias("total_score"))
                     .select(F.lit(name).alias("report"), "row_count", "total_score", F.lit(path).alias("path")))
    manifest = found[0]
    for rows in found[1:]:
        manifest = manifest.unionByName(rows)
    version = latest_version(spark, _manifest_dir(out_dir))
    single_file(manifest).write.parquet(f"{_manifest_dir(out_dir)}/version={0 if version is None else version + 1:06d}")
    return read_manifest(spark, out_dir)
