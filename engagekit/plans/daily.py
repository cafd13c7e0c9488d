"""Reports kept current day by day: partial summaries and changes to the creator report.

Engagement arrives in one batch per UTC calendar day of its export time. Each day is first
reduced to one row per post, so a viral post is a single row when posts are joined.

Partial summaries. A day's totals per category, creator and region are stored apart, with a
mergeable sketch of the users behind them; the summaries are made from these alone. A day
that is delivered again replaces its own partial results, and a stopped run goes on with
the days that are not stored yet.

Creator changes. Of each day's load, only creators with new engagement are sent to the
reporting database, each as a row to insert or to update. The changes of a day are stored
apart as well, so a day can be sent again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.plans.cleaning import clean_engagement, scored_only
from engagekit.plans.merge import landed_days
from engagekit.sources.landing import read_landed, utc_day

#: Size of a sketch of distinct users (2**12 counters, about 2% error).
SKETCH_SIZE = 12
#: Days that are worked on together; a run that stops loses the work of one span at most.
SPAN = 90
#: A row that each stored day has, also one without engagement.
_STORED = "stored"


def _day_per_post(events: DataFrame, *more) -> DataFrame:
    """Events and score per export day and post."""
    return scored_only(events).groupBy("export_day", "post_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("engagement_score").alias("total_score"), *more)


def daily_partials(posts: DataFrame, events: DataFrame) -> DataFrame:
    """(export_day, summary, group_key, events, total_score, actors) from clean posts and clean
    events with ``export_day``; ``actors`` is a sketch of the distinct users.
    """
    per_post = _day_per_post(events, F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("actors"))
    groups = F.inline(F.array(*[F.struct(F.lit(name).alias("summary"), F.col(column).alias("group_key")) for name, column in
                                (("category", "category"), ("creator", "user_id"), ("region", "region"))]))
    return (per_post.join(posts.select("post_id", "user_id", "category", "region"), "post_id")
            .select("export_day", groups, "events", "total_score", "actors")
            .groupBy("export_day", "summary", "group_key")
            .agg(F.sum("events").alias("events"), F.sum("total_score").alias("total_score"), F.hll_union_agg("actors").alias("actors")))


def store_daily_partials(spark: SparkSession, landing_dir: str, posts: DataFrame, store_dir: str,
                         days: list[str] | None = None, span: int = SPAN) -> list[str]:
    """Store the partial results of the landed days that have none yet, or of ``days`` anew.

    Only the landed files of those days are read. Returns the days stored.
    """
    done = set(landed_days(spark, store_dir))
    todo = sorted(days if days is not None else set(landed_days(spark, landing_dir)) - done)
    for first in range(0, len(todo), span):
        chosen = [dt.date.fromisoformat(day) for day in todo[first:first + span]]
        batch = read_landed(spark, landing_dir).where(F.col("export_day").isin(chosen))
        events = clean_engagement(batch, carry=("export_day",), columns=["post_id", "engagement_type", "user_id"])
        marks = spark.createDataFrame([(day, _STORED) for day in chosen], "export_day date, summary string")
        (daily_partials(posts, events).unionByName(marks, allowMissingColumns=True)
         .hint("rebalance", "export_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("export_day").parquet(store_dir))
    return todo


def summaries_from_partials(partials: DataFrame) -> DataFrame:
    """Events, score and estimated distinct users per (summary, group_key) over all stored days."""
    return partials.where(F.col("summary") != _STORED).groupBy("summary", "group_key").agg(
        F.sum("events").alias("events"), F.sum("total_score").alias("total_score"),
        F.hll_sketch_estimate(F.hll_union_agg("actors")).cast("double").alias("approx_actors"))


def daily_creator_scores(posts: DataFrame, events: DataFrame) -> DataFrame:
    """(load_day, user_id, score) per post author with engagement exported that day."""
    return (_day_per_post(events).join(posts.select("post_id", "user_id"), "post_id")
            .groupBy(F.col("export_day").alias("load_day"), "user_id").agg(F.sum("total_score").alias("score")))


def _changes(scores: DataFrame, users: DataFrame) -> DataFrame:
    """Change rows from daily scores with each author's total before (NULL on the first day)."""
    names = users.select(F.col("creator_user_id").alias("user_id"), "username")
    previous = F.coalesce("previous", F.lit(0))
    return scores.join(names, "user_id", "left").select(
        "load_day", "user_id", "username", F.when(F.col("previous").isNull(), "insert").otherwise("update").alias("operation"),
        previous.cast("long").alias("previous_total"), (previous + F.col("score")).cast("long").alias("new_total"))


def creator_daily_changes(scores: DataFrame, users: DataFrame) -> DataFrame:
    """The changes of all load days, from the authors' daily scores.

    An author has one row a day at most, so the running totals sort few rows for each.
    """
    before = Window.partitionBy("user_id").orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    return _changes(scores.withColumn("previous", F.sum("score").over(before)), users)


def next_creator_changes(stored: DataFrame, scores: DataFrame, users: DataFrame) -> DataFrame:
    """The changes of one new load day, from its scores and the stored changes of earlier days."""
    day = scores.select(F.max("load_day").alias("day"))
    totals = (stored.join(F.broadcast(day), stored["load_day"] < F.col("day")).groupBy("user_id")
              .agg(F.max("new_total").alias("previous")))
    return _changes(scores.join(totals, "user_id", "left"), users)


def store_creator_changes(changes: DataFrame, store_dir: str) -> None:
    """Write changes with one folder per load day; days that are stored already are replaced."""
    (changes.hint("rebalance", "load_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_day").parquet(store_dir))


def with_utc_export_day(events: DataFrame) -> DataFrame:
    """Clean events with the UTC calendar day of their export time."""
    return events.withColumn("export_day", utc_day("exported_at"))
