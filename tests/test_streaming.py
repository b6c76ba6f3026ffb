"""Checkpointed file streams over landing files written by the test, one attempt at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventide.streaming import feeds
from eventide.streaming.feeds import (DedupTables, read_dedup_events,
                                      read_event_counts, start_event_dedup
                                      )


@pytest.fixture(scope="module")
def landed_rows(spark, sf0001):
    """Five complete, distinct events of each of two days, taken from the landed table."""
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    complete = (F.col("geo").isNotNull() & F.col("device").isNotNull()
                & F.col("traffic_source").isNotNull() & (F.size("event_params") > 0)
                & F.col("user_pseudo_id").isNotNull() & (F.col("event_date") == F.col("land_day")))
    pick = {}
    for day in ("20250301", "20250302"):
        rows = (raw.filter(complete & (F.col("land_day") == day))
                .dropDuplicates(["event_timestamp"]).orderBy("event_timestamp").limit(5))
        pick[day] = rows.cache()
        assert pick[day].count() == 5
    return raw.schema, pick


def _land(df, root, day, run):
    (df.withColumn("land_run", F.lit(run))
     .withColumn("land_file", F.lit(f"{root}/{day}/run-{run}/part.parquet"))
     .withColumn("land_time", F.lit(dt.datetime(2025, 3, 3, run)))
     .coalesce(1).write.mode("overwrite").parquet(f"{root}/{day}/run-{run}"))


def test_dedup_counts_each_event_once_across_attempts(spark, scratch, landed_rows):
    schema, pick = landed_rows
    root = f"{scratch}/landing"
    tables = DedupTables(f"{scratch}/events", schema, counts_path=f"{scratch}/counts")

    def run():
        start_event_dedup(spark, root, schema, tables, f"{scratch}/cp").awaitTermination()
        return read_dedup_events(spark, tables).count()

    _land(pick["20250301"], root, "20250301", 1)
    assert run() == 5
    first = read_dedup_events(spark, tables).agg(F.max("batch_event_index")).first()[0]
    # The second attempt repeats the day and re-sends one event with another batch position.
    resent = pick["20250301"].limit(1).withColumn("batch_event_index", F.lit(999).cast("long"))
    _land(pick["20250301"].unionByName(resent), root, "20250301", 2)
    assert run() == 5
    _land(pick["20250302"], root, "20250302", 1)
    assert run() == 10
    counts = read_event_counts(spark, tables.counts_path).agg(F.sum("events")).first()[0]
    assert counts == 10
    # A copy that arrives later with a lower position lowers that of the event.
    _land(pick["20250301"].withColumn("batch_event_index", F.lit(-1).cast("long")), root, "20250301", 3)
    assert first > -1 and run() == 10
    found = read_dedup_events(spark, tables).where("event_date = '20250301'").select("batch_event_index").distinct()
    assert [r[0] for r in found.collect()] == [-1]


def test_dedup_batches_carry_no_records(spark, scratch, landed_rows, monkeypatch):
    """All columns of a batch are read to find its days, so it holds only days and file names."""
    schema, pick = landed_rows
    root, found = f"{scratch}/landed 100%", []
    tables = DedupTables(f"{scratch}/events", schema)
    made = feeds._dedup_batch

    def watched(*args):
        process = made(*args)
        return lambda batch, batch_id: (found.append(batch.columns), process(batch, batch_id))

    monkeypatch.setattr(feeds, "_dedup_batch", watched)
    for day in ("20250301", "20250302"):
        _land(pick[day], root, day, 1)
        start_event_dedup(spark, root, schema, tables, f"{scratch}/cp").awaitTermination()
    assert found == [["event_date", "file"]] * 2
    assert read_dedup_events(spark, tables).count() == 10
