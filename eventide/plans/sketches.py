"""Approximate reports with small, mergeable summaries.

* Distinct clients per day: a HyperLogLog sketch per day
  (``hll_sketch_agg``); the sketches can be stored and unioned later
  (``hll_union_agg``) for weekly or monthly uniques without rescanning events.
* Engagement quantiles: ``percentile_approx`` (a Greenwald-Khanna summary
  per group, merged across partitions), which returns values present in the
  data.
* Heavy-hitter pages: a Misra-Gries summary of at most ``k`` counters per
  partition, merged up a tree of bounded fan-in.  Counts are underestimated
  by at most ``T / (k + 1)`` for ``T`` page views, so a page with at least
  1% of views is always reported and one under 0.5% never is.
* Distinct text values per parameter key: HyperLogLog, made exact for keys
  whose estimate is small by counting those keys' values directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.events import param

HLL_LG_K = 16  # 65,536 buckets: relative standard error about 0.4%


def daily_client_sketches(landed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: exact row count and a HyperLogLog sketch of its client ids (binary)."""
    return landed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("user_pseudo_id", lg_k).alias("clients_sketch"))


def approx_daily_clients(landed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: exact rows and the estimated number of distinct clients."""
    return daily_client_sketches(landed, lg_k).select(
        "event_date", "rows",
        F.hll_sketch_estimate("clients_sketch").cast("double").alias("clients_estimate"))


def approx_engagement_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: count, median, 90th and 99th percentile of reported engagement time."""
    v = events.filter(F.col("event_name") == "user_engagement").select(
        "event_date", param("engagement_time_msec", "int").alias("v")
    ).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "event_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# ------------------------------------------------------------------ heavy hitters

SUMMARY_SCHEMA = "item string, cnt long, total long"


def _summary_functions(k: int):
    """The per-partition summary and the merge step, as self-contained functions.

    They only use pandas, so Python workers can run them without importing
    this package.
    """
    import pandas as pd

    def prune(counts):
        # Misra-Gries merge step: keep at most k counters.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def frame(counts, total):
        return pd.DataFrame({"item": list(counts.index) + [None],
                             "cnt": list(counts.astype("int64").values) + [0],
                             "total": [0] * len(counts) + [int(total)]})

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            batch = pdf["item"].value_counts()
            total += int(batch.sum())
            counts = prune(counts.add(batch, fill_value=0).astype("int64"))
        yield frame(counts, total)

    def merge_group(key, pdf):
        items = pdf[pdf["item"].notna()]
        counts = items.groupby("item")["cnt"].sum().astype("int64")
        return frame(prune(counts), int(pdf["total"].sum())).assign(grp=int(key[0]))

    return summarize, merge_group


def misra_gries(items: DataFrame, column: str, k: int = 1000, fan_in: int = 64) -> DataFrame:
    """Mergeable Misra-Gries summary of a column: ``(item, cnt)`` for at most ``k`` items,
    plus one row with a NULL item carrying the exact number of values in ``total``.

    Each partition is summarised in one pass over its Arrow batches; summaries
    are merged in groups of ``fan_in`` until one remains, so no task ever holds
    more than ``fan_in * k`` counters.
    """
    df = items.select(F.col(column).alias("item")).filter(F.col("item").isNotNull())
    summarize, merge_group = _summary_functions(k)
    level = df.mapInPandas(summarize, SUMMARY_SCHEMA).withColumn(
        "grp", F.spark_partition_id().cast("long"))
    groups = max(df.rdd.getNumPartitions(), 1)
    while groups > 1:
        level = (level.withColumn("grp", F.floor(F.col("grp") / fan_in).cast("long"))
                 .groupBy("grp").applyInPandas(merge_group, SUMMARY_SCHEMA + ", grp long"))
        groups = (groups + fan_in - 1) // fan_in
    return level.drop("grp")


def approx_top_pages(events: DataFrame, k: int = 1000, report_share: float = 0.0075) -> DataFrame:
    """Pages whose estimated page views reach ``report_share`` of all page views.

    With ``k`` counters the estimate is below the true count by at most
    ``T / (k + 1)``; the default reports every page with at least 1% of views
    and none with under 0.5%.
    """
    pages = events.filter(F.col("event_name") == "page_view").select(
        param("page_location").alias("page"))
    # The merged summary has at most k + 1 rows, so one window over it is small.
    summary = misra_gries(pages, "page", k).withColumn(
        "t", F.sum("total").over(Window.partitionBy()))
    return summary.filter(F.col("item").isNotNull() & (F.col("cnt") >= F.col("t") * report_share)
                          ).select(F.col("item").alias("page"),
                                   F.col("cnt").alias("views_estimate"))


def approx_distinct_param_values(landed: DataFrame, lg_k: int = HLL_LG_K,
                                 exact_below: int = 2000) -> DataFrame:
    """Per parameter key: exact element count and estimated distinct text values.

    Keys whose estimate is under ``exact_below`` get an exact distinct count,
    computed only over those keys' values.
    """
    el = landed.select(F.explode("event_params").alias("p")).select(
        F.col("p.key").alias("key"), F.col("p.value.string_value").alias("sv"))
    est = el.groupBy("key").agg(
        F.count(F.lit(1)).alias("elements"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sv", lg_k)).cast("double").alias("est"))
    small = est.filter(F.col("est") < exact_below).select(F.col("key").alias("small_key"))
    exact = (el.join(small, el["key"].eqNullSafe(small["small_key"]), "left_semi")
             .groupBy("key").agg(F.countDistinct("sv").cast("double").alias("exact")))
    return est.join(exact, est["key"].eqNullSafe(exact["key"]), "left").select(
        est["key"], "elements", F.coalesce("exact", "est").alias("distinct_estimate"))


def weekly_active_clients(landed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients per week (weeks start on Monday), by unioning the daily
    client sketches instead of rescanning events; exact row counts alongside."""
    daily = daily_client_sketches(landed, lg_k).withColumn(
        "week_start", F.date_trunc("week", F.to_date("event_date", "yyyyMMdd")).cast("date"))
    return daily.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("days"), F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("clients_sketch")).cast("double")
        .alias("clients_estimate"))


ROLLING_WINDOWS = (7, 28)


def rolling_active_clients(landed: DataFrame, windows: tuple[int, ...] = ROLLING_WINDOWS,
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day with data and window length ``w``: the days with data among the ``w`` days
    ending that day, their exact rows, and the estimated distinct clients over them.

    Each daily sketch is sent to the ``w`` window ends it belongs to and the
    copies are unioned per end; the shuffled volume is days times window
    length, whatever the number of events.
    """
    daily = daily_client_sketches(landed, lg_k).withColumn(
        "day", F.to_date("event_date", "yyyyMMdd"))
    ends = F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.lit(k).alias("k"))
                               for w in windows for k in range(w)])).alias("end")
    copies = daily.select("day", "rows", "clients_sketch", ends).select(
        F.date_add("day", F.col("end.k")).alias("end_day"), F.col("end.window_days"),
        (F.col("end.k") == 0).alias("is_end"), "rows", "clients_sketch")
    return copies.groupBy("end_day", "window_days").agg(
        F.max("is_end").alias("has_data"), F.count(F.lit(1)).alias("days"),
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("clients_sketch")).cast("double")
        .alias("clients_estimate")
    ).filter("has_data").select(
        F.date_format("end_day", "yyyyMMdd").alias("event_date"), "window_days", "days", "rows",
        "clients_estimate")
