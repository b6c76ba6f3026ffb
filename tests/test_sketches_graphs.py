"""Approximate reports against exact answers, and graph jobs against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventide import jobs
from eventide.operators.events import distinct_events, param
from eventide.plans.graphs import identity_stitching, pagerank
from eventide.plans.sketches import misra_gries


def test_daily_clients_within_three_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy("event_date").agg(
        F.count(F.lit(1)), F.countDistinct("user_pseudo_id")).collect()}
    for r in jobs.approx_daily_clients(spark, sf001).collect():
        rows, clients = exact[r["event_date"]]
        assert r["rows"] == rows
        assert abs(r["clients_estimate"] - clients) <= 0.03 * clients


def test_engagement_quantiles_rank_within_one_percent(spark, sf001):
    events = distinct_events(spark.read.parquet(f"{sf001}/raw_events.parquet"))
    vals = defaultdict(list)
    for r in events.filter("event_name = 'user_engagement'").select(
            "event_date", param("engagement_time_msec", "int").alias("v")).collect():
        if r["v"] is not None:
            vals[r["event_date"]].append(r["v"])
    got = jobs.approx_engagement_quantiles(spark, sf001).collect()
    assert {r["event_date"] for r in got} == set(vals)
    for r in got:
        v = sorted(vals[r["event_date"]])
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_top_pages_meet_share_bounds(spark, sf001):
    events = distinct_events(spark.read.parquet(f"{sf001}/raw_events.parquet"))
    pages = events.filter("event_name = 'page_view'").select(param("page_location").alias("p")) \
        .filter("p is not null").groupBy("p").count().collect()
    exact = {r["p"]: r["count"] for r in pages}
    total = sum(exact.values())
    got = {r["page"]: r["views_estimate"] for r in jobs.approx_top_pages(spark, sf001).collect()}
    for page, n in exact.items():
        if n >= 0.01 * total:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= 0.005 * total
        assert abs(est - exact[page]) <= 0.005 * total


def test_misra_gries_merge_bound_with_tiny_summaries(spark):
    # Skewed values made up for the test; 3 counters over 16 partitions.
    values = [("a",)] * 400 + [("b",)] * 200 + [(f"x{i}",) for i in range(300)]
    df = spark.createDataFrame(values, "v string").repartition(16)
    rows = misra_gries(df, "v", k=3, fan_in=4).collect()
    total = [r["total"] for r in rows if r["item"] is None][0]
    est = {r["item"]: r["cnt"] for r in rows if r["item"] is not None}
    assert total == 900 and len(est) <= 3
    for item, true in (("a", 400), ("b", 200)):
        assert true - total / 4 <= est.get(item, 0) <= true


def test_distinct_param_values(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    el = raw.select(F.explode("event_params").alias("p"))
    exact = {r[0]: (r[1], r[2]) for r in el.groupBy("p.key").agg(
        F.count(F.lit(1)), F.countDistinct("p.value.string_value")).collect()}
    for r in jobs.approx_distinct_param_values(spark, sf001).collect():
        elements, distinct = exact[r["key"]]
        assert r["elements"] == elements
        if distinct < 1000:
            assert r["distinct_estimate"] == distinct
        else:
            assert abs(r["distinct_estimate"] - distinct) <= 0.03 * distinct


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, m in pairs:
        parent[find(("c", c))] = find(("m", m))
    return find


def test_identity_stitching_matches_union_find(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    pairs = {(r[0], r[1]) for r in raw.select("user_pseudo_id", "user_id")
             .dropna().distinct().collect()}
    find = _components(pairs)
    members, clients = defaultdict(set), defaultdict(set)
    for c, m in pairs:
        members[find(("c", c))].add(m)
        clients[find(("c", c))].add(c)
    got = {r["user_pseudo_id"]: r for r in jobs.identity_stitching(spark, sf001).collect()}
    assert set(got) == {c for c, _ in pairs}
    for c, r in got.items():
        root = find(("c", c))
        assert r["person_key"] == min(members[root])
        assert (r["clients"], r["members"]) == (len(clients[root]), len(members[root]))


def test_identity_chain_needs_several_rounds(spark):
    # A chain c1-m5-c2-m4-c3-m3-c4-m2-c5-m1, made up for the test.
    rows = [("c1", "m5"), ("c2", "m5"), ("c2", "m4"), ("c3", "m4"), ("c3", "m3"), ("c4", "m3"),
            ("c4", "m2"), ("c5", "m2"), ("c5", "m1"), ("lone", None)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_id string")
    got = {r[0]: tuple(r[1:]) for r in identity_stitching(df).collect()}
    assert got == {f"c{i}": ("m1", 5, 5) for i in range(1, 6)}


def test_long_identity_chain_is_one_person(spark):
    # 300 clients, each sharing a member with the next.
    rows = [(f"c{i}", f"m{j}") for i in range(300) for j in (i, i + 1)]
    got = identity_stitching(spark.createDataFrame(rows, "user_pseudo_id string, user_id string")).collect()
    assert len(got) == 300
    assert {tuple(r)[1:] for r in got} == {("m0", 300, 301)}


def _pagerank_dense(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w / out[s]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = (1 - d) / n + d * (m @ r + dangling @ r / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_solution(spark, sf001):
    trans = jobs.referrer_transitions(spark, sf001).select("referrer", "page", "transitions")
    edges = [tuple(r) for r in trans.collect()]
    want = _pagerank_dense(edges)
    got = {r["page"]: r["rank"] for r in jobs.navigation_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, v in want.items():
        assert abs(got[p] - v) <= 1e-6 * v


def test_pagerank_small_graph_with_dangling_node(spark):
    # Three pages made up for the test; "c" has no outgoing link.
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _pagerank_dense(edges)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_weekly_clients_from_sketch_unions(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    week = F.date_trunc("week", F.to_date("event_date", "yyyyMMdd")).cast("date")
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy(week).agg(
        F.count(F.lit(1)), F.countDistinct("user_pseudo_id")).collect()}
    got = jobs.weekly_active_clients(spark, sf001).collect()
    assert {r["week_start"] for r in got} == set(exact)
    for r in got:
        rows, clients = exact[r["week_start"]]
        assert r["rows"] == rows and abs(r["clients_estimate"] - clients) <= 0.03 * clients


def test_rolling_clients_match_exact_windows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet").select(
        F.to_date("event_date", "yyyyMMdd").alias("day"), "user_pseudo_id").collect()
    days = sorted({r["day"] for r in raw})
    got = {(r["event_date"], r["window_days"]): r for r in jobs.rolling_active_clients(
        spark, sf001).collect()}
    assert len(got) == 2 * len(days)
    for end in days:
        for w in (7, 28):
            inside = [r for r in raw if 0 <= (end - r["day"]).days < w]
            clients = len({r["user_pseudo_id"] for r in inside if r["user_pseudo_id"] is not None})
            g = got[(end.strftime("%Y%m%d"), w)]
            assert g["rows"] == len(inside)
            assert g["days"] == len({r["day"] for r in inside})
            assert abs(g["clients_estimate"] - clients) <= 0.03 * clients
