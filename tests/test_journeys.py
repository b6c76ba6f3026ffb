"""Time sweeps against plain Python, with buckets so small that all stitching is used.

The sessions, readers and conversions here are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.running import running_totals
from eventide.plans.journeys import article_paths, conversion_attribution, peak_concurrent_sessions
from eventide.sources.lookup import add_days_for_lookup, client_history, latest_buyer
from eventide.spec import FACT_COLUMNS

HOUR = 3_600_000_000
PARAMS = "array<struct<key string, value struct<string_value string, int_value long>>>"
EVENT = (f"user_pseudo_id string, event_name string, event_timestamp long, event_params {PARAMS}, event_value_in_usd double, "
         "collected_traffic_source struct<manual_source string, manual_medium string>, "
         "session_traffic_source_last_click struct<source string, medium string>")


def event(client, session, name, at, article=None, source=None, value=None):
    params = [("ga_session_id", (None, session)), ("post_id_custom", (article, None))]
    return client, name, at, params, value, (source, "web") if source else None, None


def test_totals_do_not_depend_on_the_buckets(spark):
    rng = random.Random(3)
    rows = [("a" if rng.random() < 0.8 else "b", i, rng.randrange(9)) for i in range(400)]
    frame = spark.createDataFrame(rows, "k string, at long, v long")
    for backwards in (False, True):
        expected, sums = {}, Counter()
        for k, at, v in reversed(rows) if backwards else rows:
            sums[k] += v
            expected[at] = sums[k]
        for size in (1, 7, 1000):
            got = running_totals(frame.withColumn("b", F.floor(F.col("at") / size)), ["k"], "b", ["at"], {"total": F.col("v")}, backwards)
            assert {r["at"]: r["total"] for r in got.collect()} == expected


def test_peak_with_one_very_busy_hour(spark):
    rng = random.Random(5)
    noon = 1_741_000_000_000_000
    spans = [(noon + rng.randrange(HOUR // 60), rng.randrange(HOUR)) for _ in range(1500)]
    spans += [(noon + rng.randrange(-20 * HOUR, 20 * HOUR), rng.choice([0, 30 * HOUR, 50 * HOUR])) for _ in range(100)]
    frame = spark.createDataFrame([(a, a + n) for a, n in spans], "a long, b long")
    got = peak_concurrent_sessions(frame.select(F.timestamp_micros("a").alias("start_time"), F.timestamp_micros("b").alias("end_time")))
    days = defaultdict(list)
    for a, n in spans:
        for day in range((a + 8 * HOUR) // (24 * HOUR), (a + n + 8 * HOUR) // (24 * HOUR) + 1):
            midnight = day * 24 * HOUR - 8 * HOUR
            days[day].append((max(a, midnight), min(a + n, midnight + 24 * HOUR - 1)))
    expected = set()
    for sessions in days.values():
        most = max((sum(a <= t <= b for a, b in sessions), -t) for t, _ in sessions)
        expected.add((len(sessions), most[0], -most[1]))
    rows = got.select("sessions", "peak_sessions", F.unix_micros("peak_time"), "day").collect()
    assert {tuple(r)[:3] for r in rows} == expected and len(rows) == len(days)


@pytest.mark.parametrize("chunk", [3, 10_000])
def test_paths_of_one_very_long_session(spark, chunk):
    rng = random.Random(9)
    reads = [("c", 1, i * HOUR // 50, rng.choice("ABCD")) for i in range(900)]
    reads += [(rng.choice("xyz"), rng.randrange(4), rng.randrange(40) * HOUR, rng.choice(["A", "B", "", None])) for _ in range(300)]
    frame = spark.createDataFrame([event(c, s, "page_view", t, a) for c, s, t, a in reads], EVENT)
    sessions, times, seen, clients = defaultdict(list), Counter(), defaultdict(set), defaultdict(set)
    for c, s, t, a in reads:
        if a:
            sessions[c, s].append((t, a))
    for key, views in sessions.items():
        found = [a for _, a in sorted(views)]
        found = [a for i, a in enumerate(found) if not i or a != found[i - 1]]
        for path in zip(found, found[1:], found[2:]):
            times[path] += 1
            seen[path].add(key)
            clients[path].add(key[0])
    expected = {p: (n, len(seen[p]), len(clients[p])) for p, n in times.items()}
    got = article_paths(frame, bucket_micros=HOUR, chunk=chunk).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_credit_adds_up_for_a_client_with_half_the_rows(spark):
    rng = random.Random(11)
    events, touches, conversions = [], defaultdict(list), []
    for i in range(800):
        client, at = ("big" if i % 2 else f"c{i % 90}"), rng.randrange(400) * HOUR // 4
        if rng.random() < 0.6:
            source = rng.choice(["news", "mail", "(direct)", None])
            events.append(event(client, i, "session_start", at, source=source))
            if source and source != "(direct)":
                touches[client].append((at, i, source))
        else:
            name, value = rng.choice(["sign_up", "purchase"]), rng.choice([None, 5.0, 12.5])
            events.append(event(client, None, name, at, value=value))
            conversions.append((client, name, at, value or 0))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for client, name, at, value in conversions:
        path = [s for t, _, s in sorted(touches[client]) if t <= at] or ["(direct)"]
        expected[name, path[0]][0] += 1
        expected[name, path[-1]][1] += 1
        for source in path:
            expected[name, source][2] += 1 / len(path)
            expected[name, source][3] += value / len(path)
    got = conversion_attribution(spark.createDataFrame(events, EVENT), bucket_micros=HOUR).collect()
    assert {(r[0], r[1]): list(r)[3:] for r in got} == {k: pytest.approx(v) for k, v in expected.items()}
    for kind in ("sign_up", "purchase"):
        n = sum(c[1] == kind for c in conversions)
        assert [sum(r[i] for r in got if r[0] == kind) for i in (3, 4, 5)] == [n, n, pytest.approx(n)]


def test_a_lookup_needs_few_row_groups(spark, sf001, scratch):
    facts = spark.read.parquet(f"{sf001}/fact_history.parquet").select(*FACT_COLUMNS)
    many = facts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("copy")
    later = facts.agg(F.max("event_date")).first()[0]
    add_days_for_lookup(many.where(F.col("event_date") != later), scratch, row_group_bytes=4096)
    add_days_for_lookup(many.where(F.col("event_date") == later), scratch, row_group_bytes=4096)
    client = latest_buyer(facts)
    expected = many.where(F.col("user_pseudo_id") == client)
    got = client_history(spark, scratch, client)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty() and client_history(spark, scratch, "none").isEmpty()
    files = [r[0].removeprefix("file://") for r in spark.read.parquet(scratch).select(F.input_file_name()).distinct().collect()]
    holding = total = 0
    for path in files:
        meta = pq.ParquetFile(path).metadata
        column = next(i for i in range(meta.num_columns) if meta.schema.column(i).name == "user_pseudo_id")
        for group in range(meta.num_row_groups):
            found = meta.row_group(group).column(column).statistics
            total += 1
            holding += found is None or not found.has_min_max or found.min <= client <= found.max
    assert total >= 100 and holding < total / 5
