"""Traffic-quality reports and reader models: checked by brute force and held-out accuracy."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators.events import distinct_events, param
from eventide.plans import behaviour


@pytest.fixture(scope="module")
def events(spark, sf001):
    return distinct_events(spark.read.parquet(f"{sf001}/raw_events.parquet")).cache()


def test_busiest_client_is_flagged_and_few_others(events):
    out = behaviour.monitoring_client_detection(events).cache()
    busiest = events.groupBy("user_pseudo_id").count().dropna().orderBy(F.desc("count")).first()[0]
    row = out.filter(F.col("user_pseudo_id") == busiest).first()
    assert row["automated"] and "high volume" in row["reason"]
    assert out.filter("automated").count() <= max(1, out.count() // 50)
    assert out.count() == events.select("user_pseudo_id").dropna().distinct().count()


def test_traffic_anomalies_match_brute_force(spark, events):
    out = behaviour.daily_traffic_anomalies(events).collect()
    by_source = defaultdict(dict)
    for r in out:
        by_source[r["source"]][r["day"]] = r["events"]
    import datetime as dt
    for r in out:
        d = dt.datetime.strptime(r["day"], "%Y%m%d").date()
        hist = [n for day, n in by_source[r["source"]].items()
                if 1 <= (d - dt.datetime.strptime(day, "%Y%m%d").date()).days <= 7]
        assert r["history_days"] == len(hist)
        if len(hist) >= 2:
            spread = max(statistics.stdev(hist), statistics.mean(hist) ** 0.5, 1)
            z = (r["events"] - statistics.mean(hist)) / spread
            assert abs(r["z_score"] - z) < 1e-9
            assert r["anomaly"] == (len(hist) >= 3 and abs(z) > 3)


def test_injected_spike_is_an_anomaly(spark):
    # Daily volumes made up for the test: steady traffic, then a spike.
    rows = []
    base = 1740787200000000  # 2025-03-01 00:00 UTC
    for day in range(10):
        n = 40 if day == 9 else 10 + day % 2
        rows += [(base + day * 86_400_000_000 + i, "src") for i in range(n)]
    df = spark.createDataFrame(rows, "event_timestamp bigint, s string").select(
        "event_timestamp", F.struct(F.col("s").alias("source")).alias("traffic_source"))
    out = {r["day"]: r["anomaly"] for r in behaviour.daily_traffic_anomalies(df).collect()}
    assert out["20250310"] is True
    assert sum(out.values()) == 1
