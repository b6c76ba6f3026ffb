"""Session attribution against a plain-Python statement of the rule, with one hot client."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.plans.attribution import UNINFORMATIVE_SOURCES, session_attribution

PARAMS = "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"
SCHEMA = (f"user_pseudo_id string, event_timestamp bigint, event_name string, "
          f"event_params {PARAMS}, "
          "collected_traffic_source struct<manual_campaign_name:string,manual_source:string,"
          "manual_medium:string,gclid:string>, "
          "session_traffic_source_last_click struct<campaign_name:string,source:string,"
          "medium:string,source_platform:string>")
DAY = 86_400_000_000
LOOKBACK = 90 * DAY


def _informative(s):
    return s is not None and s.lower() not in UNINFORMATIVE_SOURCES


def _touch(cs, lc):
    # Both records are (campaign, source, medium, extra); the collected one wins.
    for rec in (cs, lc):
        if rec and _informative(rec[1]):
            return (rec[1].lower(), (rec[2] or "").lower() or "(not set)", rec[0] or "(not set)")
    return None


def _expected(rows):
    sessions = {}
    for client, t, _, params, cs, lc in rows:
        sid = params[0][1][1]
        s = sessions.setdefault((client, sid), {"start": t, "own": None})
        s["start"] = min(s["start"], t)
        touch = _touch(cs, lc)
        if touch and (s["own"] is None or (t,) + touch < s["own"]):
            s["own"] = (t,) + touch
    out = {}
    by_client = {}
    for (client, sid), s in sessions.items():
        by_client.setdefault(client, []).append((s["start"], sid, s["own"]))
    for client, ss in by_client.items():
        ss.sort()
        prev = None
        for start, sid, own in ss:
            if own:
                out[(client, sid)] = (start,) + own[1:] + ("session",)
                prev = (start,) + own[1:]
            elif prev and start - prev[0] <= LOOKBACK:
                out[(client, sid)] = (start,) + prev[1:] + ("carried",)
            else:
                out[(client, sid)] = (start, "(direct)", "(none)", "(direct)", "direct")
    return out


def test_attribution_matches_rule_under_skew(spark):
    # Visits made up for the test: sources in mixed case, placeholder values, empty media,
    # gaps shorter and longer than the lookback, and a client with as many sessions as
    # all others together, most of them without a source of their own.
    rng = random.Random(5)
    sources = [None, "", "(direct)", "(not set)", "(data deleted)", "Search.Alpha",
               "search.alpha", "newsletter", "social.beta.example"]
    media = [None, "", "CPC", "cpc", "email", "referral"]
    rows = []
    for client, n in [("hot", 2400)] + [(f"c{i}", 120) for i in range(20)]:
        t = 1740787200000000 + rng.randrange(DAY)
        sid = 0
        for _ in range(n):
            r = rng.random()
            t += (rng.randrange(1, 3_000_000_000) if r < 0.8
                  else rng.choice([DAY, 30 * DAY, LOOKBACK, LOOKBACK + 1, 200 * DAY]))
            if rng.random() < 0.6:
                sid += 1
            cs = None
            if rng.random() < 0.1:
                cs = (rng.choice(["spring", None, ""]), rng.choice(sources), rng.choice(media),
                      None)
            lc = None
            if rng.random() < 0.3:
                lc = (rng.choice(["promo", None]), rng.choice(sources), rng.choice(media), None)
            rows.append((client, t, "page_view", [("ga_session_id", (None, sid))], cs, lc))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r[0], r[1]): tuple(r[2:]) for r in session_attribution(df).select(
        "user_pseudo_id", "ga_session_id", F.unix_micros("session_start"), "source", "medium",
        "campaign", "attribution").collect()}
    want = _expected(rows)
    assert got == want
    kinds = [v[-1] for k, v in got.items() if k[0] == "hot"]
    assert {"session", "carried", "direct"} <= set(kinds)
