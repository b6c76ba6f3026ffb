"""Traffic anomalies on small made-up traffic."""

from __future__ import annotations

from eventide.plans.behaviour import daily_traffic_anomalies

DAY = 86_400_000_000
NOON = 1_740_801_600_000_000  # 2025-03-01 12:00 in the property's zone


def test_spikes_and_silent_days_are_flagged(spark):
    counts = {"steady": [10] * 6 + [500], "silent": [20] * 5 + [0, 20]}
    rows = [(NOON + day * DAY, (source,)) for source, days in counts.items()
            for day, n in enumerate(days) for _ in range(n)] + [(None, ("steady",))]
    events = spark.createDataFrame(rows, "event_timestamp long, traffic_source struct<source: string>")
    found = daily_traffic_anomalies(events).collect()
    assert {(r.source, r.day) for r in found if r.anomaly} == {
        ("steady", "20250307"), ("silent", "20250306"), ("(all)", "20250306"), ("(all)", "20250307")}
    assert {(r.source, r.day): r.events for r in found}["silent", "20250306"] == 0
    assert len(found) == 21


def test_no_events_give_no_rows(spark):
    events = spark.createDataFrame([], "event_timestamp long, traffic_source struct<source: string>")
    assert daily_traffic_anomalies(events).count() == 0
