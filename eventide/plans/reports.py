"""Dashboard reports over landed events.

Each report takes the distinct events (see
:func:`eventide.operators.events.distinct_events`) and returns a small
aggregate.  All aggregates are algebraic (counts, sums, minima, maxima,
distinct counts), so Spark computes them with a partial aggregation before
the shuffle: a client holding a large share of all rows never lands whole in
one task.  Parameters are read from each event's own array without an
explode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.events import (count_distinct_where, count_if, param, property_date,
                                       property_day_key, sessions)
from eventide.functions.epoch import MICROS_PER_HOUR, floor_div, local_hour_of_micros
from eventide.operators.events import PROPERTY_UTC_OFFSET_HOURS

def _is_pv():
    return F.col("event_name") == "page_view"


def _anonymous() -> F.Column:
    return count_if(F.col("user_pseudo_id").isNull()).alias("anonymous_events")


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events, distinct clients and anonymous events per day and event name."""
    return events.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_pseudo_id").alias("clients"),
        _anonymous())


def daily_active_clients(events: DataFrame) -> DataFrame:
    """Clients seen, active clients and signed-in members per day."""
    return events.groupBy("event_date").agg(
        F.countDistinct("user_pseudo_id").alias("clients"),
        count_distinct_where(F.coalesce(F.col("is_active_user"), F.lit(False)),
                             "user_pseudo_id").alias("active_clients"),
        F.countDistinct("user_id").alias("members"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (client, session id): start, end, events, page views, engagement,
    entry page and whether the session was engaged."""
    s = sessions(events).select(
        "user_pseudo_id", "ga_session_id", "event_timestamp", "event_name",
        param("engagement_time_msec", "int").alias("eng"),
        param("page_location", "string").alias("page"),
        ((param("session_engaged", "string") == "1")
         | (param("engaged_session_event", "int") == 1)).alias("eng_flag"))
    pv = F.col("event_name") == "page_view"
    first_pv = F.min(F.when(pv, F.struct(F.col("event_timestamp").alias("t"),
                                         F.col("page").isNull().alias("n"),
                                         F.col("page").alias("p"))))
    return s.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("start_time"),
        F.timestamp_micros(F.max("event_timestamp")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        count_if(pv).alias("page_views"),
        F.coalesce(F.sum("eng"), F.lit(0)).cast("bigint").alias("engagement_msec"),
        first_pv["p"].alias("entry_page"),
        F.coalesce(F.max(F.coalesce("eng_flag", F.lit(False))), F.lit(False)).alias("engaged"))


def daily_session_metrics(summary: DataFrame) -> DataFrame:
    """Sessions, engaged sessions, engagement rate, mean engagement and single-page
    sessions per property-zone day of the session start."""
    day = property_day_key(F.unix_micros("start_time"))
    return summary.withColumn("session_day", day).groupBy("session_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("engaged")).alias("engaged_sessions"),
        (count_if(F.col("engaged")) / F.count(F.lit(1))).alias("engagement_rate"),
        F.avg(F.col("engagement_msec") / 1000.0).alias("mean_engagement_sec"),
        count_if(F.col("page_views") == 1).alias("single_page_sessions"))


def landing_page_report(summary: DataFrame) -> DataFrame:
    """Sessions entering on each page, single-page ones, engaged ones and the bounce rate."""
    return summary.filter(F.col("entry_page").isNotNull()).groupBy("entry_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("page_views") == 1).alias("single_page"),
        count_if(F.col("engaged")).alias("engaged"),
        (count_if(F.col("page_views") == 1) / F.count(F.lit(1))).alias("bounce_rate"))


def page_performance(events: DataFrame) -> DataFrame:
    """Views, readers, entrances and engagement time per page, over the whole period."""
    e = events.select("event_name", "user_pseudo_id",
                      param("page_location").alias("page"),
                      param("entrances", "int").alias("ent"),
                      param("engagement_time_msec", "int").alias("eng")
                      ).filter(F.col("page").isNotNull())
    return e.groupBy("page").agg(
        count_if(_is_pv()).alias("views"),
        count_distinct_where(_is_pv(), "user_pseudo_id").alias("clients"),
        F.coalesce(F.sum("ent"), F.lit(0)).cast("bigint").alias("entrances"),
        F.sum("eng").cast("bigint").alias("engagement_msec"))


def category_daily_views(events: DataFrame) -> DataFrame:
    """Page views and readers per day, content category and sub-category."""
    e = events.filter(_is_pv()).select(
        "event_date", "user_pseudo_id",
        param("main_category_custom").alias("main_category"),
        param("sub_category_custom").alias("sub_category"))
    return e.groupBy("event_date", "main_category", "sub_category").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_pseudo_id").alias("readers"))


def traffic_source_report(events: DataFrame, first_day: dt.date = dt.date(2025, 3, 1),
                          last_day: dt.date = dt.date(2025, 3, 28)) -> DataFrame:
    """Clients, new clients, sessions and events per first-acquisition traffic source.

    A client is new when its first touch falls within ``first_day`` to
    ``last_day`` (property-zone dates).
    """
    ftt_day = property_date("user_first_touch_timestamp")
    new = ftt_day.between(F.lit(first_day), F.lit(last_day))
    e = events.select(
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("name"),
        "user_pseudo_id", new.alias("is_new"),
        param("ga_session_id", "int").alias("sid"))
    return e.groupBy("source", "medium", "name").agg(
        F.countDistinct("user_pseudo_id").alias("clients"),
        count_distinct_where(F.coalesce("is_new", F.lit(False)), "user_pseudo_id").alias("new_clients"),
        F.countDistinct("user_pseudo_id", "sid").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def campaign_report(events: DataFrame) -> DataFrame:
    """Sessions, clients, sign-ups and purchases per tagged campaign.

    A session's campaign is the greatest ``campaign`` parameter among its events.
    """
    per_session = sessions(events).select(
        "user_pseudo_id", "ga_session_id", "event_name",
        param("campaign").alias("campaign")
    ).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.max("campaign").alias("campaign"),
        count_if(F.col("event_name") == "sign_up").alias("sign_ups"),
        count_if(F.col("event_name") == "purchase").alias("purchases"))
    return per_session.filter(F.col("campaign").isNotNull()).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("clients"),
        F.sum("sign_ups").cast("bigint").alias("sign_ups"),
        F.sum("purchases").cast("bigint").alias("purchases"))


def device_breakdown(events: DataFrame) -> DataFrame:
    """Clients and events per day, device category, operating system and browser."""
    return events.select(
        "event_date", F.col("device.category").alias("category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.browser").alias("browser"), "user_pseudo_id"
    ).groupBy("event_date", "category", "operating_system", "browser").agg(
        F.countDistinct("user_pseudo_id").alias("clients"), F.count(F.lit(1)).alias("events"))


def geo_breakdown(events: DataFrame) -> DataFrame:
    """Clients, sessions and events per continent and country."""
    return events.select(
        F.col("geo.continent").alias("continent"), F.col("geo.country").alias("country"),
        "user_pseudo_id", param("ga_session_id", "int").alias("sid")
    ).groupBy("continent", "country").agg(
        F.countDistinct("user_pseudo_id").alias("clients"),
        F.countDistinct("user_pseudo_id", "sid").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def new_vs_returning_clients(events: DataFrame) -> DataFrame:
    """Each day's clients split into first seen that day and returning ones."""
    per_client = events.filter(F.col("user_pseudo_id").isNotNull()).groupBy(
        "event_date", "user_pseudo_id").agg(F.min("user_first_touch_timestamp").alias("ftt"))
    is_new = F.coalesce(property_day_key("ftt") == F.col("event_date"), F.lit(False))
    return per_client.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("clients"),
        count_if(is_new).alias("new_clients"),
        count_if(~is_new).alias("returning_clients"))


def first_touch_retention(events: DataFrame, start: dt.date = dt.date(2025, 3, 1),
                          weeks: int = 4) -> DataFrame:
    """Weekly retention of clients by the week of their first visit.

    Weeks are 7-day blocks of property-zone dates from ``start``; a client's
    cohort is the week of its least first-touch time.  Each cohort gets a row
    for every week offset up to the last week, also when no client returned.
    """
    def week_of(date_col):
        return F.floor(F.datediff(date_col, F.lit(start)) / 7).cast("int")

    clients = events.filter(F.col("user_pseudo_id").isNotNull())
    cohorts = (clients.groupBy("user_pseudo_id")
               .agg(F.min("user_first_touch_timestamp").alias("ftt"))
               .select("user_pseudo_id", week_of(property_date("ftt")).alias("cohort_week"))
               .filter(F.col("cohort_week").between(0, weeks - 1)))
    active = (clients.select("user_pseudo_id",
                             week_of(F.to_date("event_date", "yyyyMMdd")).alias("week"))
              .filter(F.col("week").between(0, weeks - 1)).distinct())
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1) - F.col("cohort_week")))
                        .alias("week_offset"))
    returned = (cohorts.join(active, "user_pseudo_id")
                .withColumn("week_offset", F.col("week") - F.col("cohort_week"))
                .filter(F.col("week_offset") >= 0)
                .groupBy("cohort_week", "week_offset")
                .agg(F.countDistinct("user_pseudo_id").alias("active_clients")))
    return (grid.join(returned, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                    F.col("cohort_size").cast("bigint").alias("cohort_size"),
                    F.coalesce("active_clients", F.lit(0)).cast("bigint").alias("active_clients")))


def referrer_transitions(events: DataFrame) -> DataFrame:
    """Navigation steps from referring page to viewed page: the site's click-graph edges."""
    e = events.filter(_is_pv()).select(
        param("page_referrer").alias("referrer"), param("page_location").alias("page"),
        "user_pseudo_id")
    e = e.filter((F.length("referrer") > 0) & (F.length("page") > 0))
    return e.groupBy("referrer", "page").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_pseudo_id").alias("clients"))


def member_activity(events: DataFrame) -> DataFrame:
    """Active days, sessions, clients, distinct articles read and last visit per member."""
    e = events.filter(F.col("user_id").isNotNull()).select(
        "user_id", "event_date", "user_pseudo_id", "event_timestamp",
        param("ga_session_id", "int").alias("sid"),
        F.when(_is_pv(), param("post_id_custom")).alias("article"))
    return e.groupBy("user_id").agg(
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct("user_pseudo_id", "sid").alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("clients"),
        F.countDistinct("article").alias("articles"),
        F.timestamp_micros(F.max("event_timestamp")).alias("last_seen"))


FUNNEL_STEPS = ("session_start", "page_view", "scroll", "sign_up")


def conversion_funnel(events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Sessions per day reaching each step of an ordered funnel.

    A session reaches step k+1 with an event of the next name logged at or
    after its earliest qualifying event of step k.  Each step is one partial
    aggregation of that step's events joined to the sessions that reached the
    step before; no session's events are gathered into one place.
    """
    # Every step reads the same narrow session events; checkpointing them once
    # keeps the steps from recomputing the event deduplication.
    s = sessions(events).select("user_pseudo_id", "ga_session_id", "event_name",
                                "event_timestamp").checkpoint()
    key = ["user_pseudo_id", "ga_session_id"]
    start = s.groupBy(*key).agg(F.min("event_timestamp").alias("start_ts"))
    reached = None
    result = start.select(*key, property_day_key("start_ts").alias("session_day"))
    for i, name in enumerate(steps, start=1):
        step = s.filter(F.col("event_name") == name)
        if reached is not None:
            step = step.join(reached, key).filter(F.col("event_timestamp") >= F.col("t_prev"))
        reached = step.groupBy(*key).agg(F.min("event_timestamp").alias("t_prev"))
        result = result.join(reached.select(*key, F.lit(True).alias(f"s{i}")), key, "left")
    return result.groupBy("session_day").agg(
        *[count_if(F.coalesce(F.col(f"s{i}"), F.lit(False))).alias(f"step{i}")
          for i in range(1, len(steps) + 1)])


def _null_aware_sum(arr, field, type_name):
    """SQL SUM over one field of an array's elements: NULLs skipped, NULL if none."""
    return F.aggregate(arr, F.lit(None).cast(type_name),
                       lambda acc, x: F.when(x[field].isNull(), acc)
                       .when(acc.isNull(), x[field]).otherwise(acc + x[field]))


def purchase_revenue_daily(events: DataFrame) -> DataFrame:
    """Purchases, buyers, units and revenue in US dollars per day."""
    p = events.filter(F.col("event_name") == "purchase").select(
        "event_date", "user_pseudo_id", "event_value_in_usd",
        _null_aware_sum(F.col("items"), "quantity", "bigint").alias("units"),
        _null_aware_sum(F.col("items"), "item_revenue_in_usd", "double").alias("item_revenue"))
    return p.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("user_pseudo_id").alias("buyers"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.coalesce("event_value_in_usd", F.lit(0.0))).alias("revenue_usd"),
        F.sum("item_revenue").alias("item_revenue_usd"))


def plan_sales(events: DataFrame) -> DataFrame:
    """Units, revenue and orders per purchased item across the period."""
    items = events.select(F.col("ecommerce.transaction_id").alias("tx"),
                          F.explode("items").alias("it"))
    return items.groupBy(F.col("it.item_id").alias("item_id"),
                         F.col("it.item_name").alias("item_name")).agg(
        F.sum("it.quantity").cast("bigint").alias("units"),
        F.sum("it.item_revenue_in_usd").alias("revenue_usd"),
        F.countDistinct("tx").alias("orders"))


def consent_share_daily(events: DataFrame) -> DataFrame:
    """Share of events collected without analytics consent, per day."""
    denied = F.col("privacy_info.analytics_storage") == "No"
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        count_if(denied).alias("denied_events"),
        (count_if(denied) / F.count(F.lit(1))).alias("denied_share"),
        _anonymous())


def member_tier_latest(landed: DataFrame) -> DataFrame:
    """Each member's latest membership tier and newsletter choice from user properties."""
    props = landed.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.explode("user_properties").alias("p")
    ).filter(F.col("p.key").isin("membership_tier", "newsletter_opt_in"))
    tier = F.col("p.key") == "membership_tier"
    news = F.col("p.key") == "newsletter_opt_in"
    ts = F.col("p.value.set_timestamp_micros")
    latest = props.groupBy("user_id").agg(
        F.max(F.when(tier, F.struct(ts.alias("t"), F.col("p.value.string_value").alias("v")))
              ).alias("tier"),
        F.max(F.when(news, F.struct(ts.alias("t"), F.col("p.value.int_value").alias("v")))
              ).alias("news"))
    return latest.select("user_id", F.col("tier.v").alias("tier"),
                         F.col("tier.t").alias("tier_set_at"),
                         F.col("news.v").alias("newsletter"),
                         F.col("news.t").alias("newsletter_set_at"))


def top_articles_daily(events: DataFrame, top: int = 10) -> DataFrame:
    """Each day's most viewed articles (views descending, then title)."""
    counts = events.filter(_is_pv()).select(
        "event_date", "user_pseudo_id", param("article_title").alias("article_title")
    ).filter(F.col("article_title").isNotNull()).groupBy("event_date", "article_title").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_pseudo_id").alias("readers"))
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("article_title"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("event_date", F.col("rank").cast("int").alias("rank"), "article_title",
                    "views", "readers"))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events, clients and days per property-zone hour of day and platform."""
    return events.select(
        local_hour_of_micros("event_timestamp", PROPERTY_UTC_OFFSET_HOURS).alias("hour"),
        "platform", "user_pseudo_id", "event_date"
    ).groupBy("hour", "platform").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_pseudo_id").alias("clients"),
        F.countDistinct("event_date").alias("days"))


def search_terms_report(events: DataFrame) -> DataFrame:
    """What readers search for: searches and clients per trimmed, lower-cased term."""
    term = F.lower(F.regexp_replace(param("search_term"), r"^\s+|\s+$", ""))
    e = events.filter(F.col("event_name") == "view_search_results").select(
        term.alias("term"), "user_pseudo_id").filter(F.col("term").isNotNull())
    return e.groupBy("term").agg(F.count(F.lit(1)).alias("searches"),
                                 F.countDistinct("user_pseudo_id").alias("clients"))


INACTIVITY_GAP_MICROS = 30 * 60 * 1_000_000


def sessionize_by_inactivity(events: DataFrame, gap_micros: int = INACTIVITY_GAP_MICROS,
                             bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sessions derived from gaps of inactivity in each client's event stream.

    A new session starts when more than ``gap_micros`` passed since the
    client's previous event.  The ordered scan is split into time buckets of
    ``bucket_micros`` per client, so that a client with a large share of all
    events is spread over many tasks: gaps are found within each bucket, the
    first event of a bucket is compared with the last event of the client's
    previous non-empty bucket, and session numbers are offset by the starts
    counted in earlier buckets (a small per-client series of bucket rows).
    """
    base = events.filter(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", param("ga_session_id", "int").alias("sid"),
        floor_div("event_timestamp", bucket_micros).alias("bucket"))
    in_bucket = Window.partitionBy("user_pseudo_id", "bucket").orderBy("event_timestamp")
    gap_before = F.col("event_timestamp") - F.lag("event_timestamp").over(in_bucket)
    inner = base.withColumn("starts_here", F.coalesce((gap_before > gap_micros).cast("int"),
                                                      F.lit(0)))
    buckets = inner.groupBy("user_pseudo_id", "bucket").agg(
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"),
        F.sum("starts_here").alias("inner_starts"))
    per_client = Window.partitionBy("user_pseudo_id").orderBy("bucket")
    buckets = buckets.withColumn("prev_last", F.lag("last_ts").over(per_client))
    buckets = buckets.withColumn(
        "first_starts", (F.col("prev_last").isNull()
                         | (F.col("first_ts") - F.col("prev_last") > gap_micros)).cast("int"))
    buckets = buckets.withColumn(
        "offset", F.coalesce(F.sum(F.col("inner_starts") + F.col("first_starts")).over(
            per_client.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    e = base.join(buckets.select("user_pseudo_id", "bucket", "first_starts", "offset"),
                  ["user_pseudo_id", "bucket"])
    # The start flag and the running count are computed over one sort of the
    # bucket, so events with equal timestamps are ordered the same way in both.
    e = e.withColumn("gap", gap_before)
    e = e.withColumn("flag", F.when(F.col("gap").isNull(), F.col("first_starts"))
                     .otherwise((F.col("gap") > gap_micros).cast("int")))
    running = F.sum("flag").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    e = e.withColumn("session_index", (F.col("offset") + running).cast("int"))
    return e.groupBy("user_pseudo_id", "session_index").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("start_time"),
        F.timestamp_micros(F.max("event_timestamp")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("sid").alias("reported_ids"))
