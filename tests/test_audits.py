"""Audits without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from eventide import jobs
from eventide.spec import ARRAY_RECORD_COLUMNS, RECORD_COLUMNS


def _load(text):
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return ValueError


def test_record_field_drift_matches_python(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/staged_events.parquet").select(*RECORD_COLUMNS).collect()
    rows, null_rows = Counter(), Counter()
    for r in staged:
        for col in RECORD_COLUMNS:
            text = r[col]
            if text is None:
                continue
            doc = _load(text)
            if col in ARRAY_RECORD_COLUMNS:
                objs = [e for e in doc if isinstance(e, dict)] if isinstance(doc, list) else []
            else:
                objs = [doc] if isinstance(doc, dict) else []
            seen = defaultdict(lambda: True)
            for o in objs:
                for k, v in o.items():
                    seen[k] = seen[k] and v is None
            for k, all_null in seen.items():
                rows[(col, k)] += 1
                null_rows[(col, k)] += all_null
    got = {(r["record"], r["field"]): (r["rows"], r["null_rows"])
           for r in jobs.record_field_drift(spark, odd_dir).collect()}
    assert got == {k: (rows[k], null_rows[k]) for k in rows}


def test_json_quarantine_matches_python(spark, odd_dir):
    staged = spark.read.parquet(f"{odd_dir}/staged_events.parquet").collect()
    want = Counter((r["event_timestamp"], col, r[col]) for r in staged for col in RECORD_COLUMNS
                   if r[col] is not None and _load(r[col]) is ValueError)
    got = Counter((r["event_timestamp"], r["bad_column"], r["bad_text"])
                  for r in jobs.staging_json_quarantine(spark, odd_dir).collect())
    assert got == want and sum(want.values()) > 0


def test_reports_read_the_same_from_the_event_table(spark, sf001, scratch):
    from eventide.operators.events import distinct_events, read_event_table, write_event_table
    from eventide.plans import reports
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    write_event_table(raw, f"{scratch}/events")
    table = read_event_table(spark, f"{scratch}/events", raw.schema)
    direct = distinct_events(raw)
    assert table.count() == direct.count()
    for report in (reports.daily_event_counts, reports.session_summary, reports.page_performance):
        a, b = report(table), report(direct)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = reports.daily_event_counts(table.filter("event_date = '20250305'"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
