"""Wide landed rows are compared by digest and stay where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.events import distinct_events, row_digest
from eventide.plans import audits
from eventide.spec import EXPORT_COLUMNS


def landed(spark):
    """Rows made up for the test: three events, one of them twice, in two attempts of a day."""
    rows = spark.range(4).select(F.least("id", F.lit(2)).alias("n"), F.explode(F.array(F.lit(1), F.lit(2))).alias("land_run"))
    nested = {"event_params": F.array(F.struct(F.lit("k").alias("key"), F.struct(F.col("n").cast("string").alias("string_value")).alias("value"))),
              "event_timestamp": F.col("n"), "batch_event_index": F.lit(1)}
    return rows.select(*[nested.get(c, F.lit("20250301")).alias(c) for c in EXPORT_COLUMNS], F.lit("20250301").alias("land_day"), "land_run")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_digests_are_equal_exactly_for_equal_rows(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        ('a', NULL, named_struct('x', 0.0D, 's', 'b')), ('a', NULL, named_struct('x', -0.0D, 's', 'b')),
        (NULL, 'a', named_struct('x', 0.0D, 's', 'b')), ('a', '', named_struct('x', 0.0D, 's', 'b')),
        ('a', NULL, named_struct('x', NULL, 's', '":0.0,')), ('a', NULL, named_struct('x', NULL, 's', '":-0.0,')),
        ('a', NULL, NULL), ('a', NULL, named_struct('x', NULL, 's', NULL)) AS t(p, q, r)""")
    assert rows.select(row_digest(["p", "q", "r"])).distinct().count() == rows.distinct().count() == 7


def test_distinct_events_shuffle_no_unused_records(spark):
    events = distinct_events(landed(spark))
    assert events.count() == 3
    exchanges = [line for line in plan(events.select("event_timestamp")).splitlines() if "Exchange" in line]
    assert exchanges and not any("event_params" in line for line in exchanges)


def test_distinct_events_take_only_named_columns_along(spark):
    rows = landed(spark).withColumn("device", F.struct(F.lit("mobile").alias("category"), F.lit("x").alias("language")))
    rows = rows.withColumn("event_params", F.concat("event_params", F.transform("event_params", lambda p: p.withField("key", F.lit("other")))))
    events = distinct_events(rows, ["event_timestamp", "device.category"], ["k"])
    assert sorted((r[0], r[1].asDict(), [p["key"] for p in r[2]]) for r in events.collect()) == [(n, {"category": "mobile"}, ["k"]) for n in range(3)]
    assert distinct_events(rows, ["event_date"]).count() == 3
    assert "SortAggregate" not in plan(events)


def test_duplicate_audit_groups_by_digest(spark):
    found = audits.duplicate_event_audit(landed(spark))
    assert [tuple(r) for r in found.collect()] == [("20250301", 4, 3, 1, 3, 0)]
    assert "sha2(" in plan(found)


def test_late_events_are_grouped_by_digest(spark):
    assert "sha2(" in plan(audits.late_event_report(landed(spark)))


def test_attempts_are_compared_by_digest(spark):
    found = audits.relanding_diff(landed(spark))
    assert sorted(tuple(r) for r in found.collect()) == [("20250301", 1, 4, 4, 0), ("20250301", 2, 4, 0, 0)]
    assert "sha2(" in plan(found)
