"""Landing, staging, fact-table writes and the daily pipeline, on fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from eventide.sources.staging import conform_staging_schema
from eventide.spec import  RECORD_COLUMNS


def _raw(spark, folder):
    return spark.read.parquet(f"{folder}/raw_events.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _parquet_files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_staging_json_round_trips_records(spark, sf001):
    raw = _raw(spark, sf001)
    staged = conform_staging_schema(raw)
    assert dict(staged.dtypes)["event_date"] == "int"
    assert dict(staged.dtypes)["is_active_user"] == "int"
    back = staged.select(*[F.from_json(c, raw.schema[c].dataType).alias(c) for c in RECORD_COLUMNS])
    assert _same(back, raw.select(*RECORD_COLUMNS))
    assert raw.count() == staged.count()
