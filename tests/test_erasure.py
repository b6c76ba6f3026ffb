"""Erasure against a plain Python filter, and the functions and view stored for all sessions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventide import jobs
from eventide.functions.epoch import install_epoch_functions
from eventide.spec import FACT_COLUMNS


def plain_denied(raw):
    rows = raw.where("privacy_info.analytics_storage = 'No'").select("user_pseudo_id", "user_id").collect()
    return {r[0] for r in rows if r[0]}, {r[1].strip(" ").lower() for r in rows if r[1] and r[1].strip(" ")}


def test_facts_equal_a_plain_filter(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        clients, members = plain_denied(spark.read.parquet(f"{folder}/raw_events.parquet"))
        history = spark.read.parquet(f"{folder}/fact_history.parquet").select(*FACT_COLUMNS).collect()
        kept = [r for r in history if r["user_pseudo_id"] not in clients
                and (r["member_id_custom"] or "").strip(" ").lower() not in members]
        got = jobs.erase_denied_people(spark, folder).collect()
        assert 0 < len(kept) < len(history)
        assert sorted(map(repr, got)) == sorted(map(repr, kept))


def test_installed_functions_and_view_serve_other_sessions(spark, odd_dir):
    view = jobs.lasting_sql_functions(spark, odd_dir)
    staged = spark.read.parquet(f"{odd_dir}/staged_events.parquet")
    micros = [c for c in ("event_timestamp", "user_first_touch_timestamp")]
    expected = staged.select(*[F.col(c) - 8 * 3_600_000_000 for c in micros], F.col("event_timestamp").alias("clock"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    other = view.sparkSession
    for name in ("America/New_York", zone):
        other.conf.set("spark.sql.session.timeZone", name)
        times = other.table("default.event_times").selectExpr(
            "unix_micros(event_time)", "unix_micros(first_touch_time)", "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', event_clock)")
        assert sorted(map(repr, map(tuple, times.collect()))) == sorted(map(repr, map(tuple, expected.collect())))
    assert install_epoch_functions(spark) == install_epoch_functions(spark)
    assert other.sql("SELECT default.unix_ms_to_timestamp(1) = TIMESTAMP_NTZ'1970-01-01 00:00:00.001'").first()[0]
