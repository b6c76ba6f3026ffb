"""Traffic-quality reports: automated clients and anomalous traffic volumes.

Both are built from per-group aggregates and robust statistics (medians and
median absolute deviations from ``percentile_approx``), so one very busy
client or source is measured against the rest without ever being gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.events import param, property_day_key
from eventide.functions.epoch import local_hour_of_micros
from eventide.operators.events import PROPERTY_UTC_OFFSET_HOURS


def client_activity_profile(events: DataFrame) -> DataFrame:
    """Per client: volume, spread over days and hours, variety of events and pages,
    and engagement, from partial aggregations only."""
    e = events.filter(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_date", "event_name",
        local_hour_of_micros("event_timestamp", PROPERTY_UTC_OFFSET_HOURS).alias("hour"),
        param("page_location").alias("page"),
        param("engagement_time_msec", "int").alias("eng"))
    return e.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct("hour").alias("hours_of_day"),
        F.countDistinct("event_date", "hour").alias("active_hours"),
        F.countDistinct("event_name").alias("event_names"),
        F.countDistinct("page").alias("pages"),
        F.coalesce(F.sum("eng"), F.lit(0)).cast("bigint").alias("engagement_msec"))


def monitoring_client_detection(events: DataFrame, z_threshold: float = 3.0,
                                min_hours_per_day: float = 8.0) -> DataFrame:
    """Flag clients whose traffic looks automated, with the reason.

    A client is automated when its events per active day lie far above the
    typical client (robust z-score over log volume above ``z_threshold``)
    and its traffic is machine-like: active in at least
    ``min_hours_per_day`` distinct hours of an average active day, or using
    at most two event names or pages without any engagement time.  Every client gets one row, so
    dashboards can join and exclude the flagged ones.
    """
    p = client_activity_profile(events).withColumn(
        "events_per_day", F.col("events") / F.col("active_days")).withColumn(
        "hours_per_day", F.col("active_hours") / F.col("active_days")).withColumn(
        "log_rate", F.log1p("events_per_day"))
    # Two numbers (median and median absolute deviation) come back to the driver.
    p = p.checkpoint()
    med = p.agg(F.percentile_approx("log_rate", 0.5, 10_000)).first()[0] or 0.0
    mad = p.agg(F.percentile_approx(F.abs(F.col("log_rate") - F.lit(med)), 0.5, 10_000)
                ).first()[0] or 0.0
    scale = max(mad * 1.4826, 1e-9)
    p = p.withColumn("volume_z", (F.col("log_rate") - F.lit(med)) / F.lit(scale))
    round_clock = F.col("hours_per_day") >= min_hours_per_day
    monotone = (((F.col("event_names") <= 2) | (F.col("pages") <= 2))
                & (F.col("engagement_msec") == 0))
    busy = F.col("volume_z") > z_threshold
    automated = busy & (round_clock | monotone)
    reason = F.when(~automated, F.lit(None)).otherwise(F.concat_ws(
        ", ", F.lit("high volume"), F.when(round_clock, F.lit("round the clock")),
        F.when(monotone, F.lit("repetitive"))))
    return p.select("user_pseudo_id", "events", "active_days", "events_per_day",
                    "hours_per_day", "event_names", "pages", "engagement_msec",
                    F.round("volume_z", 3).alias("volume_z"), automated.alias("automated"),
                    reason.alias("reason"))


def daily_traffic_anomalies(events: DataFrame, window_days: int = 7, z_threshold: float = 3.0,
                            min_history: int = 3) -> DataFrame:
    """Days and traffic sources whose event volume departs from their recent norm.

    For each (day, source) the norm is the mean and standard deviation of
    the source's daily events over the previous ``window_days`` days; a day
    is anomalous when its z-score exceeds ``z_threshold`` in either
    direction (with at least ``min_history`` earlier days).  The deviation
    counts as the mean's square root at least, so a spike after constant
    traffic stands out.  From its first day on, a source has a row for every
    day, also for those without traffic; ``(all)`` is all sources together.
    Days are property-zone dates of the event time; events without one are
    left out.
    """
    counts = events.where("event_timestamp is not null").select(
        F.unix_date(F.to_date(property_day_key("event_timestamp"), "yyyyMMdd")).alias("day_n"),
        F.coalesce(F.col("traffic_source.source"), F.lit("(none)")).alias("source")
    ).groupBy("day_n", "source").agg(F.count(F.lit(1)).alias("events"))
    counts = counts.checkpoint()
    counts = counts.unionByName(counts.groupBy("day_n").agg(F.sum("events").alias("events"))
                                .withColumn("source", F.lit("(all)")))
    last = counts.agg(F.max("day_n")).first()[0]
    calendar = counts.groupBy("source").agg(F.min("day_n").alias("first")).select(
        "source", F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("day_n"))
    daily = calendar.join(counts, ["source", "day_n"], "left").select(
        F.date_format(F.date_from_unix_date("day_n"), "yyyyMMdd").alias("day"), "day_n", "source",
        F.coalesce("events", F.lit(0)).alias("events"))
    w = (Window.partitionBy("source").orderBy("day_n")
         .rangeBetween(-window_days, -1))
    out = (daily.withColumn("history_days", F.count("events").over(w))
           .withColumn("baseline_mean", F.avg("events").over(w))
           .withColumn("baseline_std", F.stddev_samp("events").over(w)))
    spread = F.greatest("baseline_std", F.sqrt("baseline_mean"))
    z = (F.col("events") - F.col("baseline_mean")) / F.greatest(spread, F.lit(1.0))
    out = out.withColumn("z_score", z)
    anomaly = (F.col("history_days") >= min_history) & (F.abs(F.col("z_score")) > z_threshold)
    return out.select("day", "source", "events", "history_days", "baseline_mean", "baseline_std",
                      "z_score", F.coalesce(anomaly, F.lit(False)).alias("anomaly"))
