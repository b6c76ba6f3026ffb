"""Reports that follow sessions and clients through time.

* :func:`peak_concurrent_sessions`: how many sessions are open at once, at most, per day;
* :func:`conversion_attribution`: credit for sign-ups and purchases, shared among all earlier
  traffic sources of the client;
* :func:`article_paths`: which articles are read one after another.

Each sweeps over events in the order of time with running totals, so one busy hour, client or
session never has to fit in one task, and no path is collected into an array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.epoch import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div
from eventide.operators.events import PROPERTY_UTC_OFFSET_HOURS, param, sessions
from eventide.operators.running import CHUNK, running_totals, with_previous

SESSION = ["user_pseudo_id", "ga_session_id"]
CONVERSIONS = ("sign_up", "purchase")
SWEEP_BUCKET_MICROS = 10_000_000


def peak_concurrent_sessions(summary: DataFrame) -> DataFrame:
    """Per property-zone day: sessions open on it, the most open at one instant, and when first.

    A session is open from its first to its last event, on every day between them.  The count
    at an instant includes sessions that start or end there.
    """
    offset = PROPERTY_UTC_OFFSET_HOURS * MICROS_PER_HOUR
    local = summary.select((F.unix_micros("start_time") + offset).alias("start"), (F.unix_micros("end_time") + offset).alias("end"))
    days = F.sequence(floor_div("start", MICROS_PER_DAY), floor_div("end", MICROS_PER_DAY))
    midnight = F.col("day") * MICROS_PER_DAY
    opened = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.least("end", midnight + MICROS_PER_DAY - 1).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    steps = (local.select("start", "end", F.explode(days).alias("day"))
             .select("day", F.explode(F.array(opened, closed)).alias("step"))
             .groupBy("day", "step.at").agg(F.sum("step.opened").alias("opened"), F.sum("step.closed").alias("closed"))
             .withColumn("bucket", floor_div("at", SWEEP_BUCKET_MICROS)))
    still_open = running_totals(steps, ["day"], "bucket", ["at"], {"after": F.col("opened") - F.col("closed")})
    peak = F.max(F.struct((F.col("after") + F.col("closed")).alias("sessions"), (-F.col("at")).alias("before")))
    return still_open.groupBy("day").agg(F.sum("opened").alias("sessions"), peak.alias("peak")).select(
        F.date_format(F.date_from_unix_date(F.col("day").cast("int")), "yyyyMMdd").alias("day"), "sessions",
        F.col("peak.sessions").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.before") - offset).alias("peak_time"))


def session_touches(events: DataFrame) -> DataFrame:
    """The traffic source that brought each session, for sessions that name one other than direct.

    That is the source collected with the session's earliest event that has one, or else its
    last-click source.
    """
    def earliest(source: Column, medium: Column) -> Column:
        return F.min(F.when(source.isNotNull(), F.struct(
            F.col("event_timestamp").alias("at"), source.alias("source"), medium.alias("medium"))))
    collected, click = F.col("collected_traffic_source"), F.col("session_traffic_source_last_click")
    found = sessions(events).groupBy(*SESSION).agg(
        F.min("event_timestamp").alias("at"), earliest(collected["manual_source"], collected["manual_medium"]).alias("own"),
        earliest(click["source"], click["medium"]).alias("click"))
    touch = F.coalesce("own", "click")
    return found.select(*SESSION, "at", touch["source"].alias("source"), touch["medium"].alias("medium")).where(
        "source != '(direct)'")


def conversion_attribution(events: DataFrame, conversions: tuple[str, ...] = CONVERSIONS,
                           bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per kind of conversion and traffic source: conversions that it began, ended and shared in.

    ``linear`` and ``revenue_usd`` split each conversion and its value equally over the client's
    earlier touches.  A conversion without any counts for ``(direct)``.
    """
    touches = session_touches(events).withColumns({"kind": F.lit(0), "touch": F.lit(1)})
    converted = events.where(F.col("event_name").isin(*conversions) & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_name", F.col("event_timestamp").alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("touch"),
        F.coalesce("event_value_in_usd", F.lit(0.0)).alias("value"))
    timeline = touches.unionByName(converted, allowMissingColumns=True).withColumn("bucket", floor_div("at", bucket_micros))
    # For a touch, n is its place on every later path; for a conversion, the length of its path.
    client, order = ["user_pseudo_id"], ["at", "kind", "ga_session_id"]
    placed = running_totals(timeline, client, "bucket", order, {"n": F.col("touch")}).checkpoint()

    def of(name: str, value: Column) -> Column:
        return F.when((F.col("event_name") == name) & (F.col("n") > 0), value).otherwise(F.lit(0))
    later = {}
    for i, name in enumerate(conversions):
        later |= {f"count{i}": of(name, F.lit(1)), f"linear{i}": of(name, 1 / F.col("n")),
                  f"revenue{i}": of(name, F.col("value") / F.col("n"))}
    credited = running_totals(placed, client, "bucket", order, later, backwards=True).where("kind = 0")
    shares = F.array(*[F.struct(
        F.lit(name).alias("event_name"), F.when(F.col("n") == 1, F.col(f"count{i}")).otherwise(0).alias("first_touch"),
        F.lit(0).cast("long").alias("last_touch"), F.col(f"linear{i}").alias("linear"), F.col(f"revenue{i}").alias("revenue_usd"),
        F.col(f"count{i}").alias("conversions")) for i, name in enumerate(conversions)])
    spread = credited.select("source", "medium", F.explode(shares).alias("share")).select("source", "medium", "share.*").where(
        "conversions > 0").drop("conversions")

    ended = placed.where("kind = 1 AND n > 0").groupBy("user_pseudo_id", "event_name", "n").agg(F.count(F.lit(1)).alias("last_touch"))
    last = placed.where("kind = 0").select("user_pseudo_id", "n", "source", "medium").join(ended, ["user_pseudo_id", "n"]).select(
        "source", "medium", "event_name", "last_touch")
    direct = placed.where("kind = 1 AND n = 0").select(
        F.lit("(direct)").alias("source"), F.lit("(none)").alias("medium"), "event_name", F.lit(1).alias("first_touch"),
        F.lit(1).alias("last_touch"), F.lit(1.0).alias("linear"), F.col("value").alias("revenue_usd"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (spread, last, direct))
    return parts.groupBy("event_name", "source", "medium").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
            ("first_touch", "long"), ("last_touch", "long"), ("linear", "double"), ("revenue_usd", "double"))])


def article_paths(events: DataFrame, bucket_micros: int = MICROS_PER_HOUR, chunk: int = CHUNK) -> DataFrame:
    """Every three articles read one after another in a session, with how often and by how many.

    Repeated views of one article in a row count once, and other pages in between don't matter.
    """
    views = sessions(events.where("event_name = 'page_view'")).select(
        *SESSION, F.col("event_timestamp").alias("at"), param("post_id_custom").alias("article")).where("article != ''")

    def numbered(rows: DataFrame) -> DataFrame:
        bucketed = rows.withColumn("bucket", floor_div("at", bucket_micros))
        return running_totals(bucketed, SESSION, "bucket", ["at", "article"], {"n": F.lit(1)}).drop("bucket")
    seen = with_previous(numbered(views), SESSION, "n", "article", ["previous"], chunk)
    # Both levels of the next numbering read these rows.
    changes = seen.where("previous IS NULL OR previous != article").select(*SESSION, "at", "article").checkpoint()
    paths = with_previous(numbered(changes), SESSION, "n", "article", ["second", "first"], chunk).where("first IS NOT NULL")
    path = ["first", "second", F.col("article").alias("third")]
    by_session = paths.groupBy(*path, *SESSION).agg(F.count(F.lit(1)).alias("times"))
    by_client = by_session.groupBy("first", "second", "third", "user_pseudo_id").agg(
        F.sum("times").alias("times"), F.count(F.lit(1)).alias("sessions"))
    return by_client.groupBy("first", "second", "third").agg(
        F.sum("times").alias("times"), F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("clients"))
