"""Precomputed figures for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.spec import FACT_COLUMNS

DIMENSIONS = ["event_date", "platform", "device_category", "geo_country"]
MEASURES = ["events", "page_views", "engagement_msec"]


def dashboard_cube(fact: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Audience figures for every combination of the dimensions and for all their totals.

    ``level`` has a bit for each totalled dimension, the first one highest, and so tells a total
    from a NULL value.  Repeated fact rows count once.

    Distinct clients and sessions are counted by grouping, not by distinct aggregates: rows are
    first reduced to one per session and cell, then totalled per level and client.  So even the
    grand total is counted by many tasks.
    """
    cells = fact.select(*FACT_COLUMNS).distinct().groupBy("user_pseudo_id", "ga_session_id", *dimensions).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).alias("engagement_msec"))
    always = ["user_pseudo_id", "ga_session_id"]
    sets = [[*always, *kept] for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    totals = [F.sum(m).alias(m) for m in MEASURES]
    by_session = cells.groupingSets(sets, *always, *dimensions).agg(F.grouping_id().alias("level"), *totals)
    named = F.col("user_pseudo_id").isNotNull()
    by_client = by_session.groupBy("level", *dimensions, "user_pseudo_id").agg(
        F.count_if(named & F.col("ga_session_id").isNotNull()).alias("sessions"), *totals)
    return by_client.groupBy("level", *dimensions).agg(
        F.count("user_pseudo_id").alias("clients"), F.sum("sessions").alias("sessions"), *totals).select(
        "level", *dimensions, "events", "page_views", "clients", "sessions", "engagement_msec")
