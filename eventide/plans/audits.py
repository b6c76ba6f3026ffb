"""Data-quality audits of landed files, staging and the published fact table.

These reports answer operational questions: what did each landing bring,
which rows belong to another day, what changed between attempts of a day,
what arrived late, what repeats, which staged records are broken or would be
dropped, which text is too wide, which parameter keys and record fields
occur, and whether the published partitions are still what the latest
landing would publish.

Multiset comparisons (a row present twice counts twice) are written as one
grouping of tagged rows rather than joins on wide keys, so NULL fields
compare equal and no row pair is ever formed.  Landed rows are grouped by
their digests, so their nested records are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.records import parse_record
from eventide.operators.events import EVENT_IDENTITY_COLUMNS, count_if, row_digest
from eventide.operators.flatten import flatten_events
from eventide.sources.landing import latest_shards, other_day_rows, own_day_rows
from eventide.spec import (ARRAY_RECORD_COLUMNS, DEFAULT_SPEC, EXPORT_COLUMNS, FACT_COLUMNS,
                           RECORD_COLUMNS, SCALAR_EXPORT_COLUMNS)


def landing_file_manifest(landed: DataFrame) -> DataFrame:
    """One row per landed file: day, attempt, arrival, rows, time range, rows of another day."""
    other = ~F.col("event_date").eqNullSafe(F.col("land_day"))
    return landed.groupBy("land_file").agg(
        F.max("land_day").alias("land_day"), F.max("land_run").alias("land_run"),
        F.max("land_time").alias("land_time"), F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
        count_if(other).alias("other_day_rows"))


QUARANTINE_COLUMNS = SCALAR_EXPORT_COLUMNS + ["land_day", "land_run", "land_file", "land_time"]


def shard_day_quarantine(landed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Landed rows whose ``event_date`` is not the day their extract asked for.

    If ``quarantine_path`` is given, the rows are written there with all
    their columns (nested records included), apart from staging.
    """
    bad = other_day_rows(landed)
    if quarantine_path is not None:
        bad.write.mode("overwrite").parquet(quarantine_path)
        bad = landed.sparkSession.read.parquet(quarantine_path)
    return bad.select(*QUARANTINE_COLUMNS)


def _row(cols) -> Column:
    return F.struct(*cols).alias("row")


def relanding_diff(landed: DataFrame) -> DataFrame:
    """Rows added and lost by each extract attempt of a day, compared with the attempt before.

    Each row of attempt r is tagged once as "current" for r and once as
    "previous" for the next attempt of its day; grouping the tagged rows by
    (day, attempt, row) gives both multiplicities at once.
    """
    runs = landed.select("land_day", "land_run").distinct()
    nxt = runs.withColumn("next_run", F.lead("land_run").over(
        Window.partitionBy("land_day").orderBy("land_run")))
    rows = landed.select("land_day", "land_run", row_digest(EXPORT_COLUMNS).alias("row")).join(
        F.broadcast(nxt), ["land_day", "land_run"])
    cur = rows.select("land_day", "land_run", "row", F.lit(1).alias("c"), F.lit(0).alias("p"))
    prev = rows.filter(F.col("next_run").isNotNull()).select(
        "land_day", F.col("next_run").alias("land_run"), "row",
        F.lit(0).alias("c"), F.lit(1).alias("p"))
    per_row = cur.unionByName(prev).groupBy("land_day", "land_run", "row").agg(
        F.sum("c").alias("c"), F.sum("p").alias("p"))
    return per_row.groupBy("land_day", "land_run").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).cast("bigint").alias("removed")
    ).filter(F.col("rows") > 0)


def _day_start_micros(day_text_col: Column, offset_hours: int = 8) -> Column:
    day = F.to_date(day_text_col, "yyyyMMdd")
    return (F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)
            - F.lit(offset_hours * 3_600_000_000))


def late_event_report(landed: DataFrame) -> DataFrame:
    """Per landed day: distinct events of its latest shard logged before the day began
    (UTC+8), the largest delay in hours, and how many were absent from the first attempt."""
    latest = latest_shards(landed)
    starts = _day_start_micros(F.col("land_day"))
    late_rows = (latest.select("land_day", row_digest(EXPORT_COLUMNS).alias("row"), "event_timestamp",
                               starts.alias("day_start"))
                 .filter(F.col("event_timestamp") < F.col("day_start")))
    first_run = landed.groupBy("land_day").agg(F.min("land_run").alias("land_run"))
    first_rows = landed.join(F.broadcast(first_run), ["land_day", "land_run"], "left_semi").select(
        "land_day", row_digest(EXPORT_COLUMNS).alias("row"))
    tagged = (late_rows.select("land_day", "row",
                               ((F.col("day_start") - F.col("event_timestamp")) / 3.6e9)
                               .alias("delay"), F.lit(1).alias("late"), F.lit(0).alias("first"))
              .unionByName(first_rows.select("land_day", "row", F.lit(None).cast("double")
                                             .alias("delay"), F.lit(0).alias("late"),
                                             F.lit(1).alias("first"))))
    per_row = tagged.groupBy("land_day", "row").agg(
        F.max("late").alias("late"), F.max("first").alias("first"), F.max("delay").alias("delay"))
    late = per_row.filter(F.col("late") == 1).groupBy("land_day").agg(
        F.count(F.lit(1)).alias("late_events"), F.max("delay").alias("max_delay_hours"),
        count_if(F.col("first") == 0).alias("only_in_later_attempts"))
    days = landed.select("land_day").distinct()
    return days.join(late, "land_day", "left").select(
        "land_day", F.coalesce("late_events", F.lit(0)).cast("bigint").alias("late_events"),
        "max_delay_hours",
        F.coalesce("only_in_later_attempts", F.lit(0)).cast("bigint")
        .alias("only_in_later_attempts"))


def duplicate_event_audit(landed: DataFrame) -> DataFrame:
    """Per landed day, in its latest shard: rows, distinct rows, exact repeats,
    distinct events (ignoring the batch position) and re-sent repeats."""
    copies = latest_shards(landed).select(
        "land_day", "batch_event_index", row_digest(EVENT_IDENTITY_COLUMNS).alias("event")
    ).groupBy("land_day", "event", "batch_event_index").agg(F.count(F.lit(1)).alias("n"))
    per_event = copies.groupBy("land_day", "event").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    per_day = per_event.groupBy("land_day").agg(
        F.sum("n").alias("rows"), F.sum("variants").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_events"))
    return per_day.select(
        "land_day", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"), "distinct_events",
        (F.col("distinct_rows") - F.col("distinct_events")).alias("resent_repeats"))


def _missing(text_col: str) -> Column:
    v = parse_record(text_col)
    return v.isNull() | F.is_variant_null(v)


def incomplete_event_audit(staged: DataFrame) -> DataFrame:
    """Per staged day: rows, rows missing each record (NULL, unparsable or JSON null),
    rows with an empty parameter array, and rows the flatten drops."""
    p = parse_record("event_params")
    empty = F.coalesce(F.size(F.try_variant_get(p, "$", "array<variant>")) == 0, F.lit(False))
    flags = staged.select(
        "event_date",
        _missing("geo").alias("g"), _missing("device").alias("d"),
        _missing("traffic_source").alias("t"), _missing("event_params").alias("p"),
        empty.alias("e"))
    return flags.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("g")).alias("null_geo"),
        count_if(F.col("d")).alias("null_device"),
        count_if(F.col("t")).alias("null_traffic_source"),
        count_if(F.col("p")).alias("null_params"), count_if(F.col("e")).alias("empty_params"),
        count_if(F.col("g") | F.col("d") | F.col("t") | F.col("p") | F.col("e")).alias("dropped"))


# Fields the fact table keeps as text, with their widths in characters.
OVERFLOW_FIELDS = (
    ("traffic_source.name", 128), ("traffic_source.medium", 128), ("traffic_source.source", 32),
    ("param.page_location", 4000), ("param.page_referrer", 4000),
    ("param.article_title", 4000), ("param.campaign", 4000),
)


def text_overflow_audit(landed: DataFrame, fields=OVERFLOW_FIELDS) -> DataFrame:
    """Per text field: values, values over its width and the longest length (code points).

    One pass: parameter fields are measured on each event's own array.
    """
    aggs = []
    for i, (name, width) in enumerate(fields):
        if name.startswith("param."):
            key = name.split(".", 1)[1]
            vals = F.transform(F.filter("event_params", lambda p: (p["key"] == F.lit(key))
                                        & p["value"]["string_value"].isNotNull()),
                               lambda p: F.length(p["value"]["string_value"]))
            n = F.coalesce(F.size(vals), F.lit(0))
            over = F.coalesce(F.size(F.filter(vals, lambda x: x > width)), F.lit(0))
            longest = F.array_max(vals)
        else:
            length = F.length(F.col(name))
            n = F.col(name).isNotNull().cast("int")
            over = F.coalesce((length > width).cast("int"), F.lit(0))
            longest = length
        aggs += [F.sum(n).alias(f"n{i}"), F.sum(over).alias(f"o{i}"), F.max(longest).alias(f"m{i}")]
    wide = landed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("field"), F.lit(width).alias("width"),
                              F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("values"),
                              F.coalesce(F.col(f"o{i}"), F.lit(0)).cast("bigint").alias("over_width"),
                              F.col(f"m{i}").cast("int").alias("max_length"))
                     for i, (name, width) in enumerate(fields)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def param_key_profile(events: DataFrame) -> DataFrame:
    """Per parameter key: events having it, occurrences, filled slots, events repeating
    it, and distinct text values."""
    per_event = events.select(F.explode(F.transform(
        F.array_distinct(F.transform("event_params", lambda p: p["key"])),
        lambda k: F.struct(
            k.alias("key"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(k))).alias("occ"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(k)
                            & p["value"]["string_value"].isNotNull())).alias("s"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(k)
                            & p["value"]["int_value"].isNotNull())).alias("i"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(k)
                            & p["value"]["double_value"].isNotNull())).alias("d"))
    )).alias("k")).select("k.*")
    profile = per_event.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"), F.sum("occ").cast("bigint").alias("occurrences"),
        F.sum("s").cast("bigint").alias("string_values"),
        F.sum("i").cast("bigint").alias("int_values"),
        F.sum("d").cast("bigint").alias("double_values"),
        count_if(F.col("occ") > 1).alias("repeated_in_event"))
    strings = (events.select(F.explode("event_params").alias("p"))
               .groupBy(F.col("p.key").alias("key"))
               .agg(F.countDistinct("p.value.string_value").alias("distinct_strings")))
    return profile.join(strings, profile["key"].eqNullSafe(strings["key"]), "left").select(
        profile["key"], "events", "occurrences", "string_values", "int_values", "double_values",
        "repeated_in_event", F.coalesce("distinct_strings", F.lit(0)).alias("distinct_strings"))


def _field_entries(record: str, all_keys: Column, filled: Column) -> Column:
    def entry(k):
        return F.struct(F.lit(record).alias("record"), k.alias("field"),
                        (~F.array_contains(filled, k)).alias("all_null"))
    return F.transform(all_keys, entry)


def record_field_drift(staged: DataFrame, records=RECORD_COLUMNS) -> DataFrame:
    """Top-level field names of each JSON record column, with the rows holding each
    field and the rows where every occurrence is JSON null."""
    entries = []
    for r in records:
        v = parse_record(r)
        if r in ARRAY_RECORD_COLUMNS:
            maps = F.try_variant_get(v, "$", "array<map<string,variant>>")
        else:
            maps = F.array(F.try_variant_get(v, "$", "map<string,variant>"))
        maps = F.filter(F.coalesce(maps, F.array()), lambda m: m.isNotNull())
        all_keys = F.array_distinct(F.flatten(F.transform(maps, lambda m: F.map_keys(m))))
        filled = F.array_distinct(F.flatten(F.transform(maps, lambda m: F.map_keys(
            F.map_filter(m, lambda k, x: ~F.is_variant_null(x))))))
        entries.append(_field_entries(r, all_keys, filled))
    per_row = staged.select(F.explode(F.flatten(F.array(*entries))).alias("f")).select("f.*")
    return per_row.groupBy("record", "field").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("all_null")).alias("null_rows"))


JSON_QUARANTINE_IDS = ["event_date", "event_timestamp", "user_pseudo_id",
                       "event_bundle_sequence_id", "batch_event_index"]


def staging_json_quarantine(staged: DataFrame, quarantine_path: str | None = None,
                            records=RECORD_COLUMNS) -> DataFrame:
    """One row per staged row and record column holding text that is not valid JSON."""
    bad = F.filter(F.array(*[F.struct(F.lit(r).alias("bad_column"), F.col(r).alias("bad_text"))
                             for r in records]),
                   lambda x: x["bad_text"].isNotNull() & parse_record(x["bad_text"]).isNull())
    out = staged.select(*JSON_QUARANTINE_IDS, F.explode(bad).alias("b")).select(
        *JSON_QUARANTINE_IDS, "b.bad_column", "b.bad_text")
    if quarantine_path is not None:
        out.write.mode("overwrite").parquet(quarantine_path)
        out = staged.sparkSession.read.parquet(quarantine_path)
    return out


def fact_partition_profile(fact: DataFrame) -> DataFrame:
    """Per fact day: rows, repeated rows, clients, sessions, rows without a client,
    and total engagement time."""
    by_row = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return by_row.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.countDistinct("user_pseudo_id").alias("clients"),
        F.countDistinct("user_pseudo_id", "ga_session_id").alias("sessions"),
        F.sum(F.when(F.col("user_pseudo_id").isNull(), F.col("n")).otherwise(0))
        .cast("bigint").alias("null_client_rows"),
        F.sum(F.col("n") * F.coalesce("engagement_time_msec", F.lit(0))).cast("bigint")
        .alias("engagement_msec"))


def fresh_fact_rows(landed: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """The fact rows a daily run would publish now, for every landed day at once.

    Each day's latest shard minus rows of other days, flattened; rows of
    different days never merge, so flattening all days together equals
    flattening each day alone.
    """
    return flatten_events(own_day_rows(latest_shards(landed)).select(*EXPORT_COLUMNS), spec)


def reconcile_landing_to_fact(landed: DataFrame, fact: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Per day: published rows, rows the latest landing would publish, and rows missing
    from or stale in the published partition (39-column multisets)."""
    fresh = fresh_fact_rows(landed, spec).select(_row(FACT_COLUMNS), F.lit(1).alias("f"),
                                                 F.lit(0).alias("p"))
    published = fact.select(_row(FACT_COLUMNS), F.lit(0).alias("f"), F.lit(1).alias("p"))
    per_row = fresh.unionByName(published).groupBy("row").agg(
        F.sum("f").alias("f"), F.sum("p").alias("p"))
    per_day = per_row.groupBy(F.col("row.event_date").alias("event_date")).agg(
        F.sum("p").cast("bigint").alias("published_rows"),
        F.sum("f").cast("bigint").alias("fresh_rows"),
        F.sum(F.greatest(F.col("f") - F.col("p"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("p") - F.col("f"), F.lit(0))).cast("bigint").alias("stale_rows"))
    days = (landed.select(F.col("land_day").try_cast("int").alias("event_date"))
            .unionByName(fact.select("event_date")).distinct())
    zero = F.lit(0).cast("bigint")
    return days.join(per_day, "event_date", "left").select(
        "event_date", *[F.coalesce(c, zero).alias(c) for c in
                        ("published_rows", "fresh_rows", "missing_rows", "stale_rows")])
