"""Jobs over a folder of tables.

Each job takes a session and the folder holding the input tables as Parquet
(``raw_events``, ``staged_events``, ``fact_history``, ``run_requests``, one
``<name>.parquet`` each) and returns the job's result as a DataFrame.  Jobs
that publish tables write them under a fresh folder inside the cluster's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import epoch
from eventide.operators.events import distinct_events
from eventide.plans import attribution, audits, behaviour, dashboards, erasure, graphs, journeys, models, reports, sketches
from eventide.operators.flatten import flatten_events as flatten
from eventide.plans.pipeline import (DayPaths, backfill_day_range as backfill,
                                     daily_run as run_day, extract_day, resolve_extract_days)
from eventide.session import new_work_dir, spread
from eventide.sources import lookup
from eventide.sources.records import record_fields, write_record_store
from eventide.sources.staging import load_staging
from eventide.sources.tables import (DEFAULT_ROWS_PER_FILE, append_fact as append_rows,
                                     compact_fact, create_event_tables as declare,
                                     create_event_times_view,
                                     fact_file_profile,
                                     read_fact, read_staging_table, write_day_partitioned)
from eventide.spec import DEFAULT_SPEC, FACT_SCHEMA, SCALAR_EXPORT_COLUMNS, STAGING_SCHEMA

# Days used by the day-specific jobs when run over the bundled tables.
EXTRACT_DAY = "20250305"
RUN_DAY = "20250303"
BACKFILL_FIRST, BACKFILL_LAST = "20250301", "20250307"
PROPERTY_ZONE = DEFAULT_SPEC.zone


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; coarse inputs are spread over the cluster's cores."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


# ------------------------------------------------------------------ flatten

def flatten_events(spark, tables_dir):
    """Staged events flattened into the 39 fact columns (the published rules)."""
    return flatten(table(spark, tables_dir, "staged_events"))


def flatten_events_keep_incomplete(spark, tables_dir):
    """As flatten_events, keeping events with a missing record or no parameters."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(keep_incomplete=True))


def flatten_events_uncollapsed(spark, tables_dir):
    """As flatten_events, one row per surviving event (no merging)."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(collapse=False))


def flatten_events_true_instant(spark, tables_dir):
    """As flatten_events, keeping the true instant of each epoch."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(zone_mode="convert"))


def flatten_events_truncate_text(spark, tables_dir):
    """As flatten_events, cutting over-wide text to its width instead of dropping it."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(overflow="truncate"))


def flatten_events_session_either(spark, tables_dir):
    """As flatten_events, building user_session from the integer session id when no text id exists."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(session_slot="either"))


def flatten_events_web_info(spark, tables_dir):
    """As flatten_events, reading the device web fields from ``device.web_info``."""
    return flatten(table(spark, tables_dir, "staged_events"),
                   DEFAULT_SPEC.with_options(web_info_field="web_info"))


def flatten_raw_events(spark, tables_dir):
    """Landed export rows (nested structs) flattened under the same rules."""
    return flatten(table(spark, tables_dir, "raw_events"))


def unnest_event_params(spark, tables_dir):
    """One row per parameter of every landed event, with its position and typed slots."""
    raw = table(spark, tables_dir, "raw_events")
    ids = ["land_file", "event_date", "event_timestamp", "user_pseudo_id", "event_name",
           "event_bundle_sequence_id", "batch_event_index"]
    return (raw.select(*ids, F.posexplode("event_params").alias("pos", "p"))
            .select(*ids, (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("p.key").alias("key"),
                    F.col("p.value.string_value").alias("string_value"),
                    F.col("p.value.int_value").alias("int_value"),
                    F.col("p.value.double_value").alias("double_value")))


# ------------------------------------------------------------------ epochs

def _event_times(spark, tables_dir) -> DataFrame:
    raw = table(spark, tables_dir, "raw_events")
    return raw.select("event_timestamp").filter(F.col("event_timestamp").isNotNull()).distinct()


def epoch_micros_to_timestamp(spark, tables_dir):
    """Each distinct event time as a zoneless UTC clock and as a property-zone relabelled instant."""
    return _event_times(spark, tables_dir).select(
        "event_timestamp",
        epoch.epoch_micros_to_timestamp("event_timestamp").alias("utc_clock"),
        epoch.epoch_micros_to_zoned("event_timestamp", PROPERTY_ZONE, "relabel")
        .alias("zone_relabelled"))


def epoch_millis_to_timestamp(spark, tables_dir):
    """Each distinct event time in milliseconds as a zoneless UTC clock."""
    raw = table(spark, tables_dir, "raw_events")
    ms = (raw.filter(F.col("event_timestamp").isNotNull())
          .select(epoch.epoch_micros_to_millis("event_timestamp").alias("epoch_millis")).distinct())
    return ms.select("epoch_millis",
                     epoch.epoch_millis_to_timestamp("epoch_millis").alias("utc_clock"))


EPOCH_FUNCTIONS_QUERY = """
SELECT event_timestamp,
       unix_micro_to_timestamp(event_timestamp) AS micro_clock,
       unix_ms_to_timestamp((event_timestamp - pmod(event_timestamp, 1000)) div 1000) AS milli_clock,
       unix_micro_to_timestamp_tz(event_timestamp) AS tz_default,
       unix_micro_to_timestamp_tz(event_timestamp, 'Asia/Hong_Kong') AS tz_hk
FROM eventide_event_times
"""


def sql_epoch_functions(spark, tables_dir):
    """Register the three epoch functions for SQL and apply them to every distinct event time."""
    epoch.register_epoch_functions(spark)
    _event_times(spark, tables_dir).createOrReplaceTempView("eventide_event_times")
    return spark.sql(EPOCH_FUNCTIONS_QUERY)


def lasting_sql_functions(spark, tables_dir):
    """Install the epoch functions and a view of event times; return the view as another session reads it."""
    epoch.install_epoch_functions(spark)
    view = create_event_times_view(spark, f"{tables_dir.rstrip('/')}/staged_events.parquet", PROPERTY_ZONE)
    return spark.newSession().table(view)


# ------------------------------------------------------------------ tables and loads

def create_event_tables(spark, tables_dir):
    """Declare the commented staging and fact tables from the schemas of the given tables."""
    staged = spark.read.parquet(f"{tables_dir.rstrip('/')}/staged_events.parquet")
    fact = spark.read.parquet(f"{tables_dir.rstrip('/')}/fact_history.parquet")
    db = "eventide_" + new_work_dir(spark, "db").rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return declare(spark, new_work_dir(spark, "tables"), database=db,
                   staging_schema=staged.schema, fact_schema=fact.schema)


def staging_load_job(spark, tables_dir):
    """Load every landed row into the 30-column staging table and return the table written."""
    path = new_work_dir(spark, "staging")
    load_staging(table(spark, tables_dir, "raw_events"), path, mode="overwrite")
    return read_staging_table(spark, path)


def typed_record_store(spark, tables_dir):
    """Store staged records parsed, and list every field path and type in them."""
    path = new_work_dir(spark, "records")
    return record_fields(write_record_store(table(spark, tables_dir, "staged_events"), path))


def _published_fact(spark, tables_dir, work: str) -> str:
    """Copy the published fact rows into a writable fact table under ``work``."""
    fact_path = f"{work}/fact"
    write_day_partitioned(table(spark, tables_dir, "fact_history"), fact_path, mode="overwrite")
    return fact_path


def append_fact(spark, tables_dir):
    """Append flatten_events' rows to the published fact table (by name) and return the table."""
    work = new_work_dir(spark, "append")
    fact_path = _published_fact(spark, tables_dir, work)
    append_rows(flatten(table(spark, tables_dir, "staged_events")), fact_path)
    return read_fact(spark, fact_path)


def fact_compaction(spark, tables_dir, rows_per_file: int = DEFAULT_ROWS_PER_FILE):
    """Rewrite a copy of the published fact table into files of at most ``rows_per_file``
    rows; per day, the rows and files before and after (rows must not change)."""
    work = new_work_dir(spark, "compaction")
    fact_path = _published_fact(spark, tables_dir, work)
    compact_fact(spark, fact_path, f"{work}/fact_compacted", rows_per_file)
    before = fact_file_profile(spark, fact_path).alias("b")
    after = fact_file_profile(spark, f"{work}/fact_compacted").alias("a")
    return before.join(after, "event_date", "full").select(
        "event_date", F.col("b.rows").alias("rows_before"), F.col("a.rows").alias("rows_after"),
        F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"),
        F.col("a.largest_file_rows").alias("largest_file_rows"))


def resolve_extract_day(spark, tables_dir):
    """The day each distinct extract request asks for, and whether it is valid."""
    return resolve_extract_days(table(spark, tables_dir, "run_requests"))


def daily_extract_job(spark, tables_dir, day: str = EXTRACT_DAY):
    """Land one day's latest shard as a single Parquet file; return the landed rows."""
    paths = DayPaths.under(new_work_dir(spark, "extract"))
    folder = extract_day(table(spark, tables_dir, "raw_events"), day, paths)
    return spark.read.parquet(folder).select(*SCALAR_EXPORT_COLUMNS)


def daily_run(spark, tables_dir, day: str = RUN_DAY):
    """Publish one day end to end into a copy of the fact table; return the whole table."""
    work = new_work_dir(spark, "daily")
    paths = DayPaths.under(work, _published_fact(spark, tables_dir, work))
    run_day(spark, table(spark, tables_dir, "raw_events"), paths, day=day)
    return read_fact(spark, paths.fact_path)


def backfill_day_range(spark, tables_dir, first: str = BACKFILL_FIRST,
                       last: str = BACKFILL_LAST):
    """Re-publish a range of days into a copy of the fact table; return the whole table."""
    work = new_work_dir(spark, "backfill")
    paths = DayPaths.under(work, _published_fact(spark, tables_dir, work))
    backfill(spark, table(spark, tables_dir, "raw_events"), paths, first, last)
    return read_fact(spark, paths.fact_path)


def erase_denied_people(spark, tables_dir):
    """Erase everyone who denied consent from copies of the facts, staging and landed events;
    return the facts that remain."""
    work = new_work_dir(spark, "erasure")
    raw = table(spark, tables_dir, "raw_events")
    tables = {"landed": (raw.schema, "land_day"), "staging": (STAGING_SCHEMA, "event_date"), "fact": (FACT_SCHEMA, "event_date")}
    raw.hint("rebalance", "land_day").write.partitionBy("land_day").parquet(f"{work}/landed")
    table(spark, tables_dir, "staged_events").hint("rebalance", "event_date").write.partitionBy("event_date").parquet(
        f"{work}/staging")
    _published_fact(spark, tables_dir, work)
    # The ids are read before the landed events that name them are erased.
    people = [stored_ids.checkpoint() for stored_ids in erasure.denied_people(raw)]
    for name, (schema, day) in tables.items():
        erasure.erase_people(spark, f"{work}/{name}", schema, day, *people)
    return read_fact(spark, f"{work}/fact")


# ------------------------------------------------------------------ reports

def _events(spark, tables_dir, columns: str | None = None, params: str = "") -> DataFrame:
    """The distinct landed events, with only the named columns and parameters that a report reads."""
    return distinct_events(table(spark, tables_dir, "raw_events"), columns and columns.split(), params.split())


def _session_events(spark, tables_dir) -> DataFrame:
    return _events(spark, tables_dir, "user_pseudo_id event_timestamp event_name",
                   "ga_session_id engagement_time_msec page_location session_engaged engaged_session_event")


def _attributed_events(spark, tables_dir) -> DataFrame:
    sources = ["collected_traffic_source." + c for c in ("manual_source", "manual_medium", "manual_campaign_name")]
    sources += ["session_traffic_source_last_click." + c for c in ("source", "medium", "campaign_name")]
    return _events(spark, tables_dir, " ".join(["user_pseudo_id event_timestamp", *sources]), "ga_session_id")


def daily_event_counts(spark, tables_dir):
    """Events, clients and anonymous events per day and event name."""
    return reports.daily_event_counts(_events(
        spark, tables_dir, "event_date event_name user_pseudo_id"))


def daily_active_clients(spark, tables_dir):
    """Clients, active clients and members per day."""
    return reports.daily_active_clients(_events(
        spark, tables_dir, "event_date is_active_user user_pseudo_id user_id"))


def session_summary(spark, tables_dir):
    """One row per reported session."""
    return reports.session_summary(_session_events(spark, tables_dir))


def daily_session_metrics(spark, tables_dir):
    """Session metrics per day of session start."""
    return reports.daily_session_metrics(reports.session_summary(_session_events(spark, tables_dir)))


def landing_page_report(spark, tables_dir):
    """Sessions, single-page sessions and bounce rate per entry page."""
    return reports.landing_page_report(reports.session_summary(_session_events(spark, tables_dir)))


def page_performance(spark, tables_dir):
    """Views, readers, entrances and engagement per page."""
    return reports.page_performance(_events(
        spark, tables_dir, "event_name user_pseudo_id",
        "page_location entrances engagement_time_msec"))


def category_daily_views(spark, tables_dir):
    """Page views and readers per day and content category."""
    return reports.category_daily_views(_events(
        spark, tables_dir, "event_date event_name user_pseudo_id",
        "main_category_custom sub_category_custom"))


def traffic_source_report(spark, tables_dir):
    """Clients, new clients, sessions and events per acquisition source."""
    return reports.traffic_source_report(_events(
        spark, tables_dir, "traffic_source.source traffic_source.medium traffic_source.name user_pseudo_id "
        "user_first_touch_timestamp",
        "ga_session_id"))


def campaign_report(spark, tables_dir):
    """Sessions, clients, sign-ups and purchases per campaign."""
    return reports.campaign_report(_events(
        spark, tables_dir, "user_pseudo_id event_name",
        "ga_session_id campaign"))


def device_breakdown(spark, tables_dir):
    """Clients and events per day and device."""
    return reports.device_breakdown(_events(
        spark, tables_dir, "event_date device.category device.operating_system device.browser user_pseudo_id"))


def geo_breakdown(spark, tables_dir):
    """Clients, sessions and events per continent and country."""
    return reports.geo_breakdown(_events(
        spark, tables_dir, "geo.continent geo.country user_pseudo_id",
        "ga_session_id"))


def new_vs_returning_clients(spark, tables_dir):
    """New and returning clients per day."""
    return reports.new_vs_returning_clients(_events(
        spark, tables_dir, "event_date user_pseudo_id user_first_touch_timestamp"))


def first_touch_retention(spark, tables_dir):
    """Weekly retention by first-visit cohort."""
    return reports.first_touch_retention(_events(
        spark, tables_dir, "event_date user_pseudo_id user_first_touch_timestamp"))


def referrer_transitions(spark, tables_dir):
    """Referrer-to-page navigation counts."""
    return reports.referrer_transitions(_events(
        spark, tables_dir, "event_name user_pseudo_id",
        "page_referrer page_location"))


def member_activity(spark, tables_dir):
    """Activity summary per signed-in member."""
    return reports.member_activity(_events(
        spark, tables_dir, "user_id event_date user_pseudo_id event_timestamp event_name",
        "ga_session_id post_id_custom"))


def conversion_funnel(spark, tables_dir):
    """Sessions per day reaching each funnel step in order."""
    return reports.conversion_funnel(_events(
        spark, tables_dir, "user_pseudo_id event_name event_timestamp",
        "ga_session_id"))


def purchase_revenue_daily(spark, tables_dir):
    """Purchases, buyers, units and revenue per day."""
    return reports.purchase_revenue_daily(_events(
        spark, tables_dir, "event_date event_name user_pseudo_id event_value_in_usd items"))


def plan_sales(spark, tables_dir):
    """Units, revenue and orders per purchased item."""
    return reports.plan_sales(_events(spark, tables_dir, "ecommerce.transaction_id items"))


def consent_share_daily(spark, tables_dir):
    """Share of events without analytics consent per day."""
    return reports.consent_share_daily(_events(
        spark, tables_dir, "event_date privacy_info.analytics_storage user_pseudo_id"))


def member_tier_latest(spark, tables_dir):
    """Latest membership tier and newsletter choice per member."""
    return reports.member_tier_latest(table(spark, tables_dir, "raw_events"))


def top_articles_daily(spark, tables_dir):
    """Each day's ten most viewed articles."""
    return reports.top_articles_daily(_events(
        spark, tables_dir, "event_date event_name user_pseudo_id",
        "article_title"))


def hourly_traffic_profile(spark, tables_dir):
    """Traffic per property-zone hour and platform."""
    return reports.hourly_traffic_profile(_events(
        spark, tables_dir, "event_timestamp platform user_pseudo_id event_date"))


def search_terms_report(spark, tables_dir):
    """Searches and clients per normalised search term."""
    return reports.search_terms_report(_events(
        spark, tables_dir, "event_name user_pseudo_id",
        "search_term"))


def sessionize_by_inactivity(spark, tables_dir):
    """Sessions derived from 30-minute inactivity gaps."""
    return reports.sessionize_by_inactivity(_events(
        spark, tables_dir, "user_pseudo_id event_timestamp",
        "ga_session_id"))


def peak_concurrent_sessions(spark, tables_dir):
    """The most sessions open at once on each day, and when."""
    return journeys.peak_concurrent_sessions(reports.session_summary(_session_events(spark, tables_dir)))


def conversion_attribution(spark, tables_dir):
    """Credit for sign-ups and purchases, shared among the client's earlier traffic sources."""
    return journeys.conversion_attribution(_events(
        spark, tables_dir, "user_pseudo_id event_name event_timestamp event_value_in_usd "
        "collected_traffic_source.manual_source collected_traffic_source.manual_medium "
        "session_traffic_source_last_click.source session_traffic_source_last_click.medium",
        "ga_session_id"))


def article_paths(spark, tables_dir):
    """Articles that are read one after another within a session."""
    return journeys.article_paths(_events(
        spark, tables_dir, "user_pseudo_id event_name event_timestamp",
        "ga_session_id post_id_custom"))


def dashboard_cube(spark, tables_dir):
    """Audience figures of the published facts at every level of day, platform, device and country."""
    return dashboards.dashboard_cube(table(spark, tables_dir, "fact_history"))


def client_history_lookup(spark, tables_dir, client: str | None = None):
    """All published facts of one client, by default the latest buyer, read from the copy for lookups."""
    facts, path = table(spark, tables_dir, "fact_history"), f"{new_work_dir(spark, 'lookup')}/fact"
    lookup.add_days_for_lookup(facts, path)
    return lookup.client_history(spark, path, client or lookup.latest_buyer(facts))


# ------------------------------------------------------------------ audits

def landing_file_manifest(spark, tables_dir):
    """One row per landed file."""
    return audits.landing_file_manifest(table(spark, tables_dir, "raw_events"))


def shard_day_quarantine(spark, tables_dir):
    """Landed rows of another day, written to a quarantine table and returned."""
    path = new_work_dir(spark, "quarantine")
    return audits.shard_day_quarantine(table(spark, tables_dir, "raw_events"), path)


def relanding_diff(spark, tables_dir):
    """Rows added and lost by each extract attempt."""
    return audits.relanding_diff(table(spark, tables_dir, "raw_events"))


def late_event_report(spark, tables_dir):
    """Late-arriving events per landed day."""
    return audits.late_event_report(table(spark, tables_dir, "raw_events"))


def duplicate_event_audit(spark, tables_dir):
    """Exact and re-sent repeats per landed day."""
    return audits.duplicate_event_audit(table(spark, tables_dir, "raw_events"))


def incomplete_event_audit(spark, tables_dir):
    """Staged events the flatten drops, by missing record, per day."""
    return audits.incomplete_event_audit(table(spark, tables_dir, "staged_events"))


def text_overflow_audit(spark, tables_dir):
    """Text fields exceeding their fact-table widths."""
    return audits.text_overflow_audit(table(spark, tables_dir, "raw_events"))


def param_key_profile(spark, tables_dir):
    """Profile of every parameter key in landed events."""
    return audits.param_key_profile(_events(spark, tables_dir))


def record_field_drift(spark, tables_dir):
    """Top-level fields present in each staged JSON record column."""
    return audits.record_field_drift(table(spark, tables_dir, "staged_events"))


def staging_json_quarantine(spark, tables_dir):
    """Staged rows with unparsable JSON records, written to a quarantine table and returned."""
    path = new_work_dir(spark, "json-quarantine")
    return audits.staging_json_quarantine(table(spark, tables_dir, "staged_events"), path)


def fact_partition_profile(spark, tables_dir):
    """Profile of each day partition of the published fact table."""
    return audits.fact_partition_profile(table(spark, tables_dir, "fact_history"))


def reconcile_landing_to_fact(spark, tables_dir):
    """Published fact rows against what the latest landing would publish, per day."""
    return audits.reconcile_landing_to_fact(table(spark, tables_dir, "raw_events"),
                                            table(spark, tables_dir, "fact_history"))


# ------------------------------------------------------------------ sketches and graphs

def approx_daily_clients(spark, tables_dir):
    """Rows and estimated distinct clients per day, from a mergeable sketch."""
    return sketches.approx_daily_clients(table(spark, tables_dir, "raw_events"))


def approx_engagement_quantiles(spark, tables_dir):
    """Approximate engagement-time quantiles per day."""
    return sketches.approx_engagement_quantiles(_events(
        spark, tables_dir, "event_date event_name",
        "engagement_time_msec"))


def approx_top_pages(spark, tables_dir):
    """Heavy-hitter pages by page views with approximate counts."""
    return sketches.approx_top_pages(_events(spark, tables_dir, "event_name", "page_location"))


def approx_distinct_param_values(spark, tables_dir):
    """Estimated distinct text values per parameter key."""
    return sketches.approx_distinct_param_values(table(spark, tables_dir, "raw_events"))


def identity_stitching(spark, tables_dir):
    """Clients linked into people through shared signed-in members."""
    return graphs.identity_stitching(table(spark, tables_dir, "raw_events"))


def navigation_pagerank(spark, tables_dir):
    """PageRank of pages over the navigation graph."""
    return graphs.navigation_pagerank(reports.referrer_transitions(_events(
        spark, tables_dir, "event_name user_pseudo_id",
        "page_referrer page_location")))


# ------------------------------------------------------------------ traffic quality and models

def monitoring_client_detection(spark, tables_dir):
    """Clients whose traffic looks automated, flagged with the reason."""
    return behaviour.monitoring_client_detection(_events(
        spark, tables_dir, "user_pseudo_id event_date event_name event_timestamp",
        "page_location engagement_time_msec"))


def daily_traffic_anomalies(spark, tables_dir):
    """Days and traffic sources whose volume departs from their recent norm."""
    return behaviour.daily_traffic_anomalies(_events(
        spark, tables_dir, "event_timestamp traffic_source.source"))


def reader_segments(spark, tables_dir):
    """Reader segments of clients from k-means on reading features."""
    return models.reader_segments(_events(
        spark, tables_dir, "user_pseudo_id event_date event_name event_timestamp",
        "main_category_custom engagement_time_msec ga_session_id"))


def article_recommendations(spark, tables_dir):
    """Unread articles recommended to each member from co-reading patterns."""
    return models.article_recommendations(_events(
        spark, tables_dir, "event_name user_id",
        "post_id_custom"))


def active_client_propensity(spark, tables_dir):
    """Probability that a client is active on a day, from its first minutes that day."""
    return models.active_client_propensity(_events(
        spark, tables_dir, "user_pseudo_id event_date event_timestamp event_name is_active_user "
        "user_first_touch_timestamp platform device.category traffic_source.medium",
        "engagement_time_msec session_engaged engaged_session_event"))


def weekly_active_clients(spark, tables_dir):
    """Estimated distinct clients per week from unions of daily sketches."""
    return sketches.weekly_active_clients(table(spark, tables_dir, "raw_events"))


def session_attribution(spark, tables_dir):
    """Each session's traffic source by last non-direct click, with how it was found."""
    return attribution.session_attribution(_attributed_events(spark, tables_dir))


def rolling_active_clients(spark, tables_dir):
    """Estimated distinct clients over trailing 7 and 28 days, from unions of daily sketches."""
    return sketches.rolling_active_clients(table(spark, tables_dir, "raw_events"))


def attributed_sessions_daily(spark, tables_dir):
    """Sessions and clients per day and attributed source and medium."""
    return attribution.attributed_sessions_daily(
        attribution.session_attribution(_attributed_events(spark, tables_dir)))
