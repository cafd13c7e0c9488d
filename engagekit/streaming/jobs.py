"""Streaming jobs: engagement read as an unbounded stream of landed files.

Posts and profiles are static snapshots, cleaned and joined once per
micro-batch as the static side of a stream-static join. Every job keeps its
progress and state in a checkpoint folder, so a stopped job restarts where
it left off: files already read are not read again, the deduplication state
remembers every engagement id already emitted, and running totals resume
from their stored state.

Deduplication within a longer stream keeps one state entry per engagement id. The jobs
that only drop repeats or keep sums have no such state: they look ids up in what has been
written or landed before.

Where posts arrive as a stream as well, events wait for their post in the state of a
stream-to-stream join, which is kept on disk (see ``stored_state``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from engagekit.functions.scoring import SCORE_WEIGHTS, engagement_score
from engagekit.functions.text import lenient_int, normalize_text
from engagekit.functions.times import parse_event_time
from engagekit.plans.activity import ACTIVITY_COLUMNS, attach_events
from engagekit.plans.cleaning import ENGAGEMENT_COLUMNS, clean_engagement, clean_posts, scored_only
from engagekit.plans.merge import landed_days
from engagekit.sources.files import STORED_CODEC, exists, read_parquet, write_parquet
from engagekit.sources.landing import with_export_day
from engagekit.sources.schemas import ENGAGEMENT_SCHEMA, POSTS_SCHEMA, REQUIRED_COLUMNS


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its state and how much it reads per batch.

    Whatever a batch reads, it joins the whole static side and commits the state of every
    partition. Give ``max_bytes_per_trigger``, which replaces the number of files, where
    much has landed: the number of batches then does not follow that of the files.
    """

    checkpoint_dir: str
    max_files_per_trigger: int = 4
    max_bytes_per_trigger: int | None = None

    @property
    def read_options(self) -> dict[str, int]:
        if self.max_bytes_per_trigger:
            return {"maxBytesPerTrigger": self.max_bytes_per_trigger}
        return {"maxFilesPerTrigger": self.max_files_per_trigger}


#: Bytes of a batch that outweigh the fixed cost of committing it.
BATCH_BYTES = 1 << 30


def batch_bytes(static_bytes: int = 0) -> int:
    """Bytes to read per batch: several times the static side, so that joining it again in
    each batch adds little to the work on the stream."""
    return max(BATCH_BYTES, 4 * static_bytes)


def read_engagement_stream(spark: SparkSession, landing_dir: str, settings: StreamSettings) -> DataFrame:
    """The landed engagement files as a stream, oldest files first."""
    return (spark.readStream.schema(ENGAGEMENT_SCHEMA)
            .options(**settings.read_options)
            .option("latestFirst", False)
            .parquet(landing_dir))


def dedupe_stream(events: DataFrame, key: str = "engagement_id") -> DataFrame:
    """Emit each ``key`` once over the whole stream (state kept across restarts)."""
    return events.dropDuplicates([key])


def clean_event_stream(events: DataFrame, weights: dict[str, int] = SCORE_WEIGHTS) -> DataFrame:
    """Clean streamed events as the batch cleaning does, keeping exported_at."""
    cleaned = (events.select(*ENGAGEMENT_COLUMNS, "exported_at")
               .withColumn("engagement_value", lenient_int("engagement_value"))
               .dropna(how="any", subset=REQUIRED_COLUMNS["engagement"]))
    deduped = dedupe_stream(cleaned)
    typed = deduped.withColumn("engagement_type", normalize_text("engagement_type"))
    return typed.withColumn("engagement_score", engagement_score("engagement_type", weights))


def activity_stream(events: DataFrame, enriched_posts: DataFrame) -> DataFrame:
    """Scored, enriched activity rows (18 columns plus exported_at) from a stream."""
    cleaned = clean_event_stream(events)
    scored = cleaned.where(F.col("engagement_score") > 0)
    return attach_events(enriched_posts, scored).select(*ACTIVITY_COLUMNS, "exported_at")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_activity(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame,
                    sink_dir: str, settings: StreamSettings) -> None:
    """Append scored activity rows to a Parquet sink until the landed files are consumed."""
    rows = activity_stream(read_engagement_stream(spark, landing_dir, settings), enriched_posts)
    query = (rows.select(*ACTIVITY_COLUMNS).writeStream.format("parquet")
             .option("checkpointLocation", settings.checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start(sink_dir))
    _run(query)


def unseen_rows(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Distinct rows whose engagement_id is not in ``seen``.

    Rows are dealt out once, by id: repeats and ids seen before meet them there.
    """
    new = rows.repartition("engagement_id").distinct()
    return new if seen is None else new.join(seen, "engagement_id", "left_anti")


def _append_unseen(store_dir: str):
    """Write the rows of a batch whose engagement_id no other batch has written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Repeats share their export time, so only the days that a batch has rows of are
        # searched for its ids, and a batch in export order has few days.
        spark, rows = batch.sparkSession, with_export_day(batch)
        days = [row.export_day for row in rows.select("export_day").distinct().collect()]
        seen = None
        if landed_days(spark, store_dir):
            seen = (spark.read.schema(_STORE_SCHEMA).parquet(store_dir)
                    .where(F.col("export_day").isin(days) & (F.col("batch") != batch_id)).select("engagement_id"))
        new = unseen_rows(rows, seen).withColumn("batch", F.lit(batch_id))
        # A batch that is tried again replaces what it wrote before.
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", STORED_CODEC)
         .partitionBy("export_day", "batch").parquet(store_dir))
    return write


_STORE_SCHEMA = T.StructType([*ENGAGEMENT_SCHEMA.fields, T.StructField("export_day", T.DateType()), T.StructField("batch", T.LongType())])


def dedupe_engagement(spark: SparkSession, landing_dir: str, store_dir: str,
                      settings: StreamSettings) -> None:
    """Append each engagement id's first raw row to a Parquet table partitioned by export day.

    The table itself says which ids have been seen, so no memory grows with their number.
    Give each table a checkpoint folder of its own: batches are told apart by its numbers.
    """
    events = read_engagement_stream(spark, landing_dir, settings)
    query = (events.select(*[f.name for f in ENGAGEMENT_SCHEMA.fields]).writeStream
             .option("checkpointLocation", settings.checkpoint_dir)
             .foreachBatch(_append_unseen(store_dir)).trigger(availableNow=True).start())
    _run(query)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def stored_state(spark: SparkSession) -> Iterator[None]:
    """Queries started in the block keep their state on disk (RocksDB), not in executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def ingest_both(spark: SparkSession, posts_dir: str, events_dir: str, users: DataFrame, sink_dir: str, settings: StreamSettings) -> None:
    """Append activity rows while posts and engagement both arrive as files, in any order.

    An event waits for its post, and a post for its events, however long; so the state grows
    with both tables. ``users`` are clean profiles that don't change during the run.
    """
    posts = clean_posts(spark.readStream.schema(POSTS_SCHEMA).options(**settings.read_options).parquet(posts_dir),
                        unique=dedupe_stream)
    events = clean_event_stream(read_engagement_stream(spark, events_dir, settings)).where("engagement_score > 0")
    rows = attach_events(posts, events).join(users, F.col("user_id") == F.col("creator_user_id"), "left")
    with stored_state(spark):
        query = (rows.select(*ACTIVITY_COLUMNS).writeStream.format("parquet")
                 .option("checkpointLocation", settings.checkpoint_dir)
                 .outputMode("append").trigger(availableNow=True).start(sink_dir))
    _run(query)


_SPANS_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("first_us", T.LongType()),
                               T.StructField("last_us", T.LongType()), T.StructField("batch", T.LongType())])


def ids_of_earlier_batches(batch: DataFrame, batch_id: int, spans_dir: str) -> DataFrame | None:
    """Ids in the files of earlier batches that this batch may repeat, None if there are none.

    Stores the span of export time of each ``file`` of the batch. Repeats share their export
    time, so only earlier files whose span meets that of the batch are read again; landed
    files have to stay. A batch that is tried again replaces what it stored before.
    """
    spark, exported = batch.sparkSession, F.unix_micros("exported_at")
    if batch_id > 0 and not exists(spark, f"{spans_dir}/batch={batch_id - 1}"):
        raise ValueError(f"{spans_dir} lacks earlier batches: start again with a new checkpoint folder")
    write_parquet(batch.groupBy("file").agg(F.min(exported).alias("first_us"), F.max(exported).alias("last_us")),
                  f"{spans_dir}/batch={batch_id}")
    if batch_id == 0:
        return None
    spans = read_parquet(spark, spans_dir, _SPANS_SCHEMA)
    first, last = spans.where(F.col("batch") == batch_id).agg(F.min("first_us"), F.max("last_us")).first()
    if first is None:
        return None
    met = spans.where((F.col("batch") < batch_id) & (F.col("last_us") >= first) & (F.col("first_us") <= last))
    files = [unquote(row.file) for row in met.select("file").collect()]
    if not files:
        return None
    earlier = spark.read.schema(ENGAGEMENT_SCHEMA).parquet(*files).where(exported.between(first, last))
    return clean_engagement(earlier, columns=["engagement_id"], unique=False)


def _keep_sums(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame, table_dir: str, settings: StreamSettings,
               columns: Callable[[DataFrame], DataFrame], keys: list[str], sums: dict[str, Column],
               finish: Callable[[DataFrame], DataFrame] = lambda table: table) -> None:
    """Keep a table of ``sums`` of activity per ``keys``, put in its form by ``finish`` and rewritten each batch.

    ``columns`` reduces clean events to engagement_id, post_id and what is summed up, so that
    little is shuffled. No memory grows with the number of ids: repeats are looked up in the
    landed files. The sums of each batch are stored in the checkpoint folder, and the table
    adds them up.
    """
    spans_dir, sums_dir = f"{settings.checkpoint_dir}/file_spans", f"{settings.checkpoint_dir}/sums"
    posts = enriched_posts.select("post_id", "category")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = ids_of_earlier_batches(batch, batch_id, spans_dir)
        events = scored_only(clean_engagement(batch, keep_export_time=True, unique=False))
        rows = attach_events(posts, unseen_rows(columns(events), seen))
        added = rows.groupBy(*keys).agg(*[c.alias(name) for name, c in sums.items()])
        write_parquet(added, f"{sums_dir}/batch={batch_id}")
        stored = read_parquet(spark, sums_dir, T.StructType([*added.schema.fields, T.StructField("batch", T.LongType())]))
        write_parquet(finish(stored.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])), table_dir)

    events = read_engagement_stream(spark, landing_dir, settings).select("*", F.col("_metadata.file_path").alias("file"))
    query = (events.writeStream.option("checkpointLocation", settings.checkpoint_dir)
             .foreachBatch(write).trigger(availableNow=True).start())
    _run(query)


def category_totals(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame,
                    table_dir: str, settings: StreamSettings) -> None:
    """Keep running score totals per category in a table rewritten each batch."""
    _keep_sums(spark, landing_dir, enriched_posts, table_dir, settings,
               lambda events: events.select("engagement_id", "post_id", "engagement_score"), ["category"],
               {"total_engagement_score": F.sum("engagement_score").cast("bigint")})


#: Hours after a window's end during which export time still counts a row.
ALLOWED_LATENESS_HOURS = 48


def hourly_windows(spark: SparkSession, landing_dir: str, enriched_posts: DataFrame,
                   table_dir: str, settings: StreamSettings,
                   lateness_hours: int = ALLOWED_LATENESS_HOURS) -> None:
    """Hourly events and score per category by event time; rows exported after
    the window's end plus ``lateness_hours`` are counted as late, not dropped."""
    def columns(events: DataFrame) -> DataFrame:
        # Hours are counted from 1970 by the wall clock, so a row carries a number and its text is
        # parsed once. Rows without a time share the hour NULL, which ``windows`` leaves out.
        time = F.col("event_time")
        hours = events.withColumn("event_time", parse_event_time("timestamp")).withColumn(
            "hour", F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time))
        closed = (F.col("hour") + 1 + lateness_hours) * 3_600_000_000
        return hours.select("engagement_id", "post_id", "engagement_score", "hour",
                            (F.unix_micros("exported_at") >= closed).alias("late"))

    def windows(table: DataFrame) -> DataFrame:
        day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
        start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod("hour", F.lit(24)).cast("int"), F.lit(0), F.lit(0))
        return table.where(F.col("hour").isNotNull()).select(start.alias("window_start"), "category", *sums)

    late = F.col("late")
    sums = {"events": F.count_if(~late),
            "total_score": F.coalesce(F.sum(F.when(~late, F.col("engagement_score"))), F.lit(0)).cast("bigint"),
            "late_events": F.count_if(late)}
    _keep_sums(spark, landing_dir, enriched_posts, table_dir, settings, columns, ["hour", "category"], sums, windows)
