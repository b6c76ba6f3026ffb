"""Traffic-source attribution of sessions: the last non-direct click.

A session's source is the earliest informative source among its own events:
the collected (manually tagged) source when an event carries one, else the
session's last-click source.  ``(direct)``, ``(not set)``, ``(none)``,
``(data deleted)`` and empty values carry no information.  A session without
an informative source of its own inherits the source of the client's latest
earlier session that had one, if that session started at most
``lookback_days`` before; otherwise it is direct.  Sources and media are
compared in lower case, so ``Search.Alpha / CPC`` and ``search.alpha / cpc``
are one source.

Sessions are aggregated first (partial aggregation, so a hot client is
combined inside each input split).  The carry-forward is split by hour
buckets of the session start: the ordered scan runs within each
(client, hour), and each bucket looks up the latest touched session of the
client's earlier buckets in a small per-client series of bucket summaries.
No task holds a whole client's sessions.  The session rows are checkpointed
to the shared checkpoint folder, since both levels read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.epoch import MICROS_PER_HOUR, floor_div
from eventide.operators.events import property_day_key, sessions

# Source values that say nothing about where a visit came from.
UNINFORMATIVE_SOURCES = ["", "(direct)", "(not set)", "(none)", "(data deleted)"]
DEFAULT_LOOKBACK_DAYS = 90
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _informative(source: Column) -> Column:
    return source.isNotNull() & ~F.lower(source).isin(UNINFORMATIVE_SOURCES)


def _or_not_set(c: Column) -> Column:
    return F.coalesce(F.when(c != "", c), F.lit("(not set)"))


def event_touch(events: DataFrame) -> DataFrame:
    """Session events with the informative source each carries (NULL when none)."""
    cs, lc = F.col("collected_traffic_source"), F.col("session_traffic_source_last_click")
    use_cs = _informative(cs["manual_source"])
    use_lc = ~use_cs & _informative(lc["source"])
    source = (F.when(use_cs, F.lower(cs["manual_source"]))
              .when(use_lc, F.lower(lc["source"])))
    medium = (F.when(use_cs, _or_not_set(F.lower(cs["manual_medium"])))
              .when(use_lc, _or_not_set(F.lower(lc["medium"]))))
    campaign = (F.when(use_cs, _or_not_set(cs["manual_campaign_name"]))
                .when(use_lc, _or_not_set(lc["campaign_name"])))
    return sessions(events).select("user_pseudo_id", "ga_session_id", "event_timestamp",
                                   source.alias("source"), medium.alias("medium"),
                                   campaign.alias("campaign"))


def session_attribution(events: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                        bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per (client, session id): start, source, medium, campaign and how the
    source was found (``session``, ``carried`` or ``direct``)."""
    lookback = lookback_days * MICROS_PER_DAY
    touch = F.when(F.col("source").isNotNull(),
                   F.struct(F.col("event_timestamp").alias("t"), "source", "medium", "campaign"))
    per_session = event_touch(events).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_timestamp").alias("start_us"), F.min(touch).alias("own"))
    # Both levels of the carry-forward read the sessions; checkpointing them (far fewer
    # rows than events) keeps the events from being scanned and aggregated twice.
    s = per_session.withColumn("bucket", floor_div("start_us", bucket_micros)).checkpoint()
    # The session's own touch, keyed by its start, as a carry-forward candidate.
    mark = F.when(F.col("own").isNotNull(), F.struct(
        F.col("start_us").alias("start_us"), F.col("ga_session_id").alias("sid"),
        F.col("own")["source"].alias("source"), F.col("own")["medium"].alias("medium"),
        F.col("own")["campaign"].alias("campaign")))
    s = s.withColumn("mark", mark)
    in_bucket = (Window.partitionBy("user_pseudo_id", "bucket").orderBy("start_us", "ga_session_id")
                 .rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("prev_in_bucket", F.last("mark", ignorenulls=True).over(in_bucket))
    # Latest touched session of each bucket; max orders by start, then session id.
    buckets = s.groupBy("user_pseudo_id", "bucket").agg(F.max("mark").alias("last_mark"))
    per_client = (Window.partitionBy("user_pseudo_id").orderBy("bucket")
                  .rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.withColumn("prev_bucket_mark",
                                 F.last("last_mark", ignorenulls=True).over(per_client))
    s = s.join(buckets.select("user_pseudo_id", "bucket", "prev_bucket_mark"),
               ["user_pseudo_id", "bucket"])
    prev = F.coalesce("prev_in_bucket", "prev_bucket_mark")
    carried = prev.isNotNull() & (F.col("start_us") - prev["start_us"] <= lookback)
    own = F.col("own").isNotNull()

    def pick(field: str, direct: str) -> Column:
        return (F.when(own, F.col("own")[field]).when(carried, prev[field])
                .otherwise(F.lit(direct)))

    return s.select(
        "user_pseudo_id", "ga_session_id",
        F.timestamp_micros("start_us").alias("session_start"),
        pick("source", "(direct)").alias("source"),
        pick("medium", "(none)").alias("medium"),
        pick("campaign", "(direct)").alias("campaign"),
        F.when(own, "session").when(carried, "carried").otherwise("direct").alias("attribution"))


def attributed_sessions_daily(attributed: DataFrame) -> DataFrame:
    """Per property-zone day of session start, source and medium: sessions, clients and
    the sessions whose source was carried from an earlier session."""
    day = property_day_key(F.unix_micros("session_start"))
    by_day = attributed.withColumn("session_day", day)
    return by_day.groupBy("session_day", "source", "medium").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_pseudo_id").alias("clients"),
        F.sum(F.when(F.col("attribution") == "carried", 1).otherwise(0)).cast("bigint")
        .alias("carried_sessions"))
