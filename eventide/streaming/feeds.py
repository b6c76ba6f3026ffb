"""Incremental jobs over landing files, as Structured Streaming queries.

Landing files arrive over time, one file per extract attempt of a day, and
carry the landing columns (``land_day``, ``land_run``, ``land_file``,
``land_time``).  Each job reads the landing folder as a file stream with a
checkpoint, so it can stop after any file and resume where it left off:

* :func:`start_file_feed` loads each new file into staging exactly once (the
  Parquet file sink records committed files in its own log).
* :func:`start_fact_refresh` republishes every day a batch touches from that
  day's latest landing, replacing the day's fact partition; re-running a
  batch recomputes the same days, so replays are harmless.
* :func:`start_event_dedup` emits each event once (copies agree on every
  export column but the batch position), writing each batch's new events to
  its own partition so a replayed batch overwrites rather than repeats.  It
  can maintain per-day event counts and session summaries from the new
  events of each batch.

Days touched by a batch, and for the deduplicating stream its file names, are the
only values brought to the driver; all rows stay in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.events import EVENT_IDENTITY_COLUMNS, param, row_digest
from eventide.operators.flatten import flatten_events
from eventide.plans.reports import daily_event_counts
from eventide.sources.landing import latest_shards, other_day_rows, own_day_rows
from eventide.sources.staging import conform_staging_schema
from eventide.sources.tables import overwrite_partitions, replace_fact_days
from eventide.spec import DEFAULT_SPEC, EXPORT_COLUMNS, FlattenSpec


def landing_stream(spark: SparkSession, landing_root: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """New landing files under ``landing_root`` (any depth), oldest first."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_root)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ staging feed

def start_file_feed(spark: SparkSession, landing_root: str, schema: T.StructType,
                    staging_path: str, checkpoint: str, available_now: bool = True,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Load each newly landed file into the staging table exactly once."""
    staged = conform_staging_schema(landing_stream(spark, landing_root, schema, files_per_batch))
    writer = staged.writeStream.format("parquet").option("path", staging_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------------ fact refresh

@dataclass(frozen=True)
class LandingLayout:
    """Where the landing files of one day live: ``{root}/{day_folder.format(day=...)}``."""

    root: str
    day_folder: str = "{day}"

    def day_path(self, day: str) -> str:
        return f"{self.root.rstrip('/')}/{self.day_folder.format(day=day)}"


def refresh_days(spark: SparkSession, layout: LandingLayout, schema: T.StructType, days,
                 fact_path: str, quarantine_root: str, spec: FlattenSpec = DEFAULT_SPEC) -> None:
    """Republish days from their latest landings in one pass.

    Rows of another day are written to the quarantine (partitioned by
    ``land_day``), the rest are flattened, and the days' fact partitions are
    replaced together; a day left without rows ends with an empty partition.
    """
    days = sorted(set(days))
    landed = (spark.read.schema(schema).option("recursiveFileLookup", "true")
              .parquet(*[layout.day_path(d) for d in days])
              .filter(F.col("land_day").isin(days)))
    latest = latest_shards(landed)
    overwrite_partitions(other_day_rows(latest), quarantine_root, "land_day", days)
    facts = flatten_events(own_day_rows(latest).select(*EXPORT_COLUMNS), spec)
    replace_fact_days(facts, fact_path, days)


def refresh_day(spark: SparkSession, layout: LandingLayout, schema: T.StructType, day: str,
                fact_path: str, quarantine_root: str, spec: FlattenSpec = DEFAULT_SPEC) -> None:
    """Republish one day from its latest landing."""
    refresh_days(spark, layout, schema, [day], fact_path, quarantine_root, spec)


def start_fact_refresh(spark: SparkSession, layout: LandingLayout, schema: T.StructType,
                       fact_path: str, quarantine_root: str, checkpoint: str,
                       spec: FlattenSpec = DEFAULT_SPEC, available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """As files arrive, republish every day they touch from that day's latest landing."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("land_day").distinct().collect()]
        if days:
            refresh_days(spark, layout, schema, days, fact_path, quarantine_root, spec)

    stream = landing_stream(spark, layout.root, schema, files_per_batch).select("land_day")
    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


# ------------------------------------------------------------------ deduplicated events

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]


def session_partials(events: DataFrame) -> DataFrame:
    """Mergeable per-session aggregates of some events of each session."""
    s = events.withColumn("ga_session_id", param("ga_session_id", "int")).filter(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    pv = F.col("event_name") == "page_view"
    page = param("page_location")
    eng_flag = F.coalesce((param("session_engaged") == "1")
                          | (param("engaged_session_event", "int") == 1), F.lit(False))
    return s.groupBy(*SESSION_KEY).agg(
        F.min("event_timestamp").alias("start_us"), F.max("event_timestamp").alias("end_us"),
        F.count(F.lit(1)).alias("events"),
        F.sum(pv.cast("long")).alias("page_views"),
        F.coalesce(F.sum(param("engagement_time_msec", "int")), F.lit(0)).alias("engagement_msec"),
        F.min(F.when(pv, F.struct(F.col("event_timestamp").alias("t"), page.isNull().alias("n"),
                                  page.alias("p")))).alias("entry"),
        F.max(eng_flag).alias("engaged"))


def merge_session_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of the same session into one."""
    return partials.groupBy(*SESSION_KEY).agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
        F.sum("engagement_msec").alias("engagement_msec"), F.min("entry").alias("entry"),
        F.max("engaged").alias("engaged"))


def finish_sessions(partials: DataFrame) -> DataFrame:
    """Session summaries in their published form."""
    return partials.select(
        *SESSION_KEY, F.timestamp_micros("start_us").alias("start_time"),
        F.timestamp_micros("end_us").alias("end_time"), F.col("events").cast("long"),
        F.col("page_views").cast("long"), F.col("engagement_msec").cast("long"),
        F.col("entry.p").alias("entry_page"), F.coalesce("engaged", F.lit(False)).alias("engaged"))


def read_latest_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """The current version of every session: its row from the latest batch that touched it."""
    versions = spark.read.parquet(sessions_path)
    cols = [c for c in versions.columns if c not in SESSION_KEY + ["batch_id", "bucket"]]
    latest = versions.groupBy(*SESSION_KEY).agg(
        F.max_by(F.struct(*cols), "batch_id").alias("v"))
    return latest.select(*SESSION_KEY, "v.*")


@dataclass(frozen=True)
class DedupTables:
    """Output folders of the deduplicating stream and the views it maintains."""

    events_path: str
    schema: T.StructType
    counts_path: str | None = None
    sessions_path: str | None = None
    session_buckets: int = 64

    @property
    def events_schema(self) -> T.StructType:
        """Export columns as landed, the batch that wrote the row and whether it corrects an event."""
        return T.StructType([f for f in self.schema.fields if f.name in EXPORT_COLUMNS]
                            + [T.StructField("corrects", T.BooleanType()), T.StructField("batch_id", T.LongType())])


COUNTS_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("clients", T.LongType()), T.StructField("anonymous_events", T.LongType()),
    T.StructField("event_date", T.StringType())])


def read_emitted(spark: SparkSession, tables: DedupTables) -> DataFrame:
    """Each event as it was first emitted."""
    return spark.read.schema(tables.events_schema).parquet(tables.events_path).where("NOT corrects")


def with_digest(events: DataFrame) -> DataFrame:
    """``events`` with ``event``, equal for rows that agree in every column but the batch position."""
    return events.withColumn("event", row_digest(EVENT_IDENTITY_COLUMNS))


def read_event_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Per-day event counts maintained by the deduplicating stream."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).select(
        "event_date", "event_name", "events", "clients", "anonymous_events")


def landed_files(spark: SparkSession, landing_root: str, schema: T.StructType, files) -> DataFrame:
    """The rows of ``files``, named as in ``_metadata.file_path``; other files aren't opened."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing_root)
            .where(F.col("_metadata.file_path").isin(files)))


def _dedup_batch(spark: SparkSession, landing_root: str, tables: DedupTables):
    def process(batch: DataFrame, batch_id: int) -> None:
        # A batch's columns are all read whichever are asked for, so it has only these two.
        dates, files = batch.agg(F.collect_set("event_date"), F.collect_set("file")).first()
        if not files:
            return
        landed = landed_files(spark, landing_root, tables.schema, files).select(*EXPORT_COLUMNS)
        # Copies and earlier events are found by digest, so the wide rows are shuffled once.
        candidates = with_digest(landed).groupBy("event").agg(
            F.min("batch_event_index").alias("batch_event_index"), *[F.first(c).alias(c) for c in EVENT_IDENTITY_COLUMNS])
        new = candidates.select(*EXPORT_COLUMNS, F.lit(False).alias("corrects"))
        if _exists(spark, tables.events_path):
            seen = (read_emitted(spark, tables)
                    .filter(F.col("event_date").isin(dates) & (F.col("batch_id") != batch_id)))
            seen = with_digest(seen).select("event", F.col("batch_event_index").alias("earlier"), F.lit(True).alias("seen"))
            known = F.col("seen").isNotNull()
            position, earlier = F.col("batch_event_index"), F.col("earlier")
            lower = position.isNotNull() & (earlier.isNull() | (position < earlier))
            new = candidates.join(seen, "event", "left").where(~known | lower).select(*EXPORT_COLUMNS, known.alias("corrects"))
        (new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id")
         .parquet(tables.events_path))
        if tables.counts_path:
            emitted = read_emitted(spark, tables).filter(F.col("event_date").isin(dates))
            (daily_event_counts(emitted).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
             .parquet(tables.counts_path))
        if tables.sessions_path:
            _update_sessions(spark, tables, batch_id, dates)
    return process


def _update_sessions(spark: SparkSession, tables: DedupTables, batch_id: int, dates) -> None:
    added = (read_emitted(spark, tables)
             .filter(F.col("event_date").isin(dates) & (F.col("batch_id") == batch_id)))
    fresh = session_partials(added)
    bucket = F.pmod(F.xxhash64(*SESSION_KEY), F.lit(tables.session_buckets))
    fresh = fresh.withColumn("bucket", bucket)
    merged = fresh
    if _exists(spark, tables.sessions_path):
        buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
        old = (spark.read.parquet(tables.sessions_path)
               .filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id)))
        old_latest = old.groupBy(*SESSION_KEY, "bucket").agg(
            F.max_by(F.struct(*[c for c in fresh.columns if c not in SESSION_KEY + ["bucket"]]),
                     "batch_id").alias("v")).select(*SESSION_KEY, "bucket", "v.*")
        touched = old_latest.join(fresh.select(*SESSION_KEY), SESSION_KEY, "left_semi")
        merged = merge_session_partials(touched.unionByName(fresh).drop("bucket")).withColumn(
            "bucket", bucket)
    (merged.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id")
     .parquet(tables.sessions_path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def start_event_dedup(spark: SparkSession, landing_root: str, schema: T.StructType,
                      tables: DedupTables, checkpoint: str, available_now: bool = True,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Emit each landed event once; optionally maintain daily counts and session summaries.

    Two rows are the same event when they agree on every export column but
    ``batch_event_index``.  A later copy with a lower index is written as a correction,
    which :func:`read_dedup_events` applies; nothing written is changed.  Each batch's new events go to partition ``batch_id`` of their
    day, so a replayed batch replaces its own output and earlier events are
    found by reading only the days the batch touches.
    """
    stream = landing_stream(spark, landing_root, schema, files_per_batch).select(
        "event_date", F.col("_metadata.file_path").alias("file"))
    return _start(stream.writeStream.foreachBatch(_dedup_batch(spark, landing_root, tables)), checkpoint,
                  available_now)


def read_dedup_events(spark: SparkSession, tables: DedupTables) -> DataFrame:
    """The deduplicated events with their 30 export columns and the least batch position of their copies."""
    written = spark.read.schema(tables.events_schema).parquet(tables.events_path)
    lower = with_digest(written.where("corrects")).groupBy("event").agg(F.min("batch_event_index").alias("lowest"))
    position = F.least("batch_event_index", "lowest").alias("batch_event_index")
    return with_digest(read_emitted(spark, tables)).join(lower, "event", "left").select(
        *[position if c == "batch_event_index" else c for c in EXPORT_COLUMNS])
