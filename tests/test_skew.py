"""One client holding a third of all rows: results stay exact against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans.reports import INACTIVITY_GAP_MICROS, session_summary, sessionize_by_inactivity

PARAMS = "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"


@pytest.fixture(scope="module")
def skewed(spark):
    # Events made up for the test: gaps just under, at and over 30 minutes, long idle spells
    # and equal timestamps; the client "hot" has as many rows as all others together.
    rng = random.Random(11)
    gaps = [0, 1_000_000, 60_000_000, INACTIVITY_GAP_MICROS - 1, INACTIVITY_GAP_MICROS,
            INACTIVITY_GAP_MICROS + 1, 5 * 3_600_000_000]
    rows = []
    for client, n in [("hot", 3000)] + [(f"c{i}", 150) for i in range(20)]:
        t = 1740787200000000 + rng.randrange(3_600_000_000)
        for _ in range(n):
            t += rng.choice(gaps) if rng.random() < 0.3 else rng.randrange(1, 600_000_000)
            sid = t // 86_400_000_000
            name = rng.choice(["page_view", "scroll", "click"])
            rows.append((client, t, name, [("ga_session_id", (None, int(sid)))]))
    return spark.createDataFrame(
        rows, f"user_pseudo_id string, event_timestamp bigint, event_name string, event_params {PARAMS}")


def _by_client(df):
    out = defaultdict(list)
    for r in df.select("user_pseudo_id", "event_timestamp", "event_name",
                       F.col("event_params")[0]["value"]["int_value"].alias("sid")).collect():
        out[r[0]].append((r[1], r[2], r[3]))
    return out


def test_inactivity_sessions_exact_under_skew(skewed):
    want = {}
    for client, evs in _by_client(skewed).items():
        evs.sort()
        idx, prev, sessions = 0, None, defaultdict(list)
        for t, _, sid in evs:
            if prev is None or t - prev > INACTIVITY_GAP_MICROS:
                idx += 1
            sessions[idx].append((t, sid))
            prev = t
        for i, s in sessions.items():
            want[(client, i)] = (min(t for t, _ in s), max(t for t, _ in s), len(s),
                                 len({sid for _, sid in s}))
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in sessionize_by_inactivity(skewed).select(
        "user_pseudo_id", "session_index", F.unix_micros("start_time"), F.unix_micros("end_time"),
        "events", "reported_ids").collect()}
    assert got == want
    assert sum(1 for k in got if k[0] == "hot") > 10


def test_session_summary_exact_under_skew(skewed):
    want = defaultdict(lambda: [None, None, 0, 0])
    for client, evs in _by_client(skewed).items():
        for t, name, sid in evs:
            w = want[(client, sid)]
            w[0] = t if w[0] is None else min(w[0], t)
            w[1] = t if w[1] is None else max(w[1], t)
            w[2] += 1
            w[3] += name == "page_view"
    got = {(r[0], r[1]): [r[2], r[3], r[4], r[5]] for r in session_summary(skewed).select(
        "user_pseudo_id", "ga_session_id", F.unix_micros("start_time"), F.unix_micros("end_time"),
        "events", "page_views").collect()}
    assert got == dict(want)
