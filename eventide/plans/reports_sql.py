"""The reports and audits stated as plain SQL (DuckDB dialect), as independent checks.

Each constant computes what the report of the same name in
:mod:`eventide.plans.reports` or :mod:`eventide.plans.audits` returns, over
the tables registered under their names (``raw_events``, ``staged_events``,
``fact_history``).  They are written the relational way (unnest, join,
window) rather than following the Spark plans.
"""

from __future__ import annotations


def _p(key: str, slot: str = "string_value", arr: str = "event_params") -> str:
    """Greatest value of one parameter key in one slot within an event."""
    return (f"list_max(list_transform(list_filter({arr}, lambda x: x.key = '{key}'), "
            f"lambda x: x.value.{slot}))")


_EVENTS = ("ev AS (SELECT DISTINCT * EXCLUDE (batch_event_index, land_day, land_run, "
           "land_file, land_time) FROM raw_events)")
_SESSIONS = (f"s AS (SELECT *, {_p('ga_session_id', 'int_value')} AS sid FROM ev "
             f"WHERE user_pseudo_id IS NOT NULL AND {_p('ga_session_id', 'int_value')} IS NOT NULL)")
_SUMMARY = f"""summary AS (
  SELECT user_pseudo_id, sid AS ga_session_id,
    min(event_timestamp) AS start_us, max(event_timestamp) AS end_us,
    count(*) AS events,
    count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
    coalesce(sum({_p('engagement_time_msec', 'int_value')}), 0) AS engagement_msec,
    (SELECT NULL) AS _,
    bool_or(coalesce({_p('session_engaged')} = '1', false)
            OR coalesce({_p('engaged_session_event', 'int_value')} = 1, false)) AS engaged
  FROM s GROUP BY ALL
),
entry AS (
  SELECT user_pseudo_id, sid AS ga_session_id, page AS entry_page FROM (
    SELECT user_pseudo_id, sid, {_p('page_location')} AS page,
      row_number() OVER (PARTITION BY user_pseudo_id, sid
                         ORDER BY event_timestamp, {_p('page_location')} IS NULL,
                                  {_p('page_location')}) AS rn
    FROM s WHERE event_name = 'page_view') WHERE rn = 1
),
sessions AS (
  SELECT summary.* EXCLUDE (_), entry.entry_page FROM summary
  LEFT JOIN entry USING (user_pseudo_id, ga_session_id)
)"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH {_EVENTS}
SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS clients,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS anonymous_events
FROM ev GROUP BY ALL
"""

DAILY_ACTIVE_CLIENTS_SQL = f"""
WITH {_EVENTS}
SELECT event_date, count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT user_pseudo_id) FILTER (WHERE is_active_user) AS active_clients,
  count(DISTINCT user_id) AS members
FROM ev GROUP BY ALL
"""

SESSION_SUMMARY_SQL = f"""
WITH {_EVENTS}, {_SESSIONS}, {_SUMMARY}
SELECT user_pseudo_id, ga_session_id, make_timestamp(start_us) AS start_time,
  make_timestamp(end_us) AS end_time, events, page_views, engagement_msec, entry_page, engaged
FROM sessions
"""

DAILY_SESSION_METRICS_SQL = f"""
WITH {_EVENTS}, {_SESSIONS}, {_SUMMARY}
SELECT strftime(make_timestamp(start_us + 28800000000), '%Y%m%d') AS session_day,
  count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged_sessions,
  (count(*) FILTER (WHERE engaged)) / count(*) AS engagement_rate,
  avg(engagement_msec / 1000.0) AS mean_engagement_sec,
  count(*) FILTER (WHERE page_views = 1) AS single_page_sessions
FROM sessions GROUP BY ALL
"""

LANDING_PAGE_REPORT_SQL = f"""
WITH {_EVENTS}, {_SESSIONS}, {_SUMMARY}
SELECT entry_page, count(*) AS sessions, count(*) FILTER (WHERE page_views = 1) AS single_page,
  count(*) FILTER (WHERE engaged) AS engaged,
  (count(*) FILTER (WHERE page_views = 1)) / count(*) AS bounce_rate
FROM sessions WHERE entry_page IS NOT NULL GROUP BY ALL
"""

PAGE_PERFORMANCE_SQL = f"""
WITH {_EVENTS},
e AS (SELECT *, {_p('page_location')} AS page FROM ev)
SELECT page, count(*) FILTER (WHERE event_name = 'page_view') AS views,
  count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'page_view') AS clients,
  coalesce(sum({_p('entrances', 'int_value')}), 0) AS entrances,
  sum({_p('engagement_time_msec', 'int_value')}) AS engagement_msec
FROM e WHERE page IS NOT NULL GROUP BY ALL
"""

CATEGORY_DAILY_VIEWS_SQL = f"""
WITH {_EVENTS}
SELECT event_date, {_p('main_category_custom')} AS main_category,
  {_p('sub_category_custom')} AS sub_category,
  count(*) AS views, count(DISTINCT user_pseudo_id) AS readers
FROM ev WHERE event_name = 'page_view' GROUP BY ALL
"""

TRAFFIC_SOURCE_REPORT_SQL = f"""
WITH {_EVENTS},
e AS (SELECT traffic_source.source AS source, traffic_source.medium AS medium,
        traffic_source.name AS name, user_pseudo_id,
        {_p('ga_session_id', 'int_value')} AS sid,
        CAST(make_timestamp(user_first_touch_timestamp + 28800000000) AS DATE)
          BETWEEN DATE '2025-03-01' AND DATE '2025-03-28' AS is_new
      FROM ev)
SELECT source, medium, name, count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT user_pseudo_id) FILTER (WHERE is_new) AS new_clients,
  count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL
                                                 AND sid IS NOT NULL) AS sessions,
  count(*) AS events
FROM e GROUP BY ALL
"""

CAMPAIGN_REPORT_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
per_session AS (
  SELECT user_pseudo_id, sid, max({_p('campaign')}) AS campaign,
    count(*) FILTER (WHERE event_name = 'sign_up') AS sign_ups,
    count(*) FILTER (WHERE event_name = 'purchase') AS purchases
  FROM s GROUP BY ALL)
SELECT campaign, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS clients,
  sum(sign_ups) AS sign_ups, sum(purchases) AS purchases
FROM per_session WHERE campaign IS NOT NULL GROUP BY ALL
"""

DEVICE_BREAKDOWN_SQL = f"""
WITH {_EVENTS}
SELECT event_date, device.category AS category, device.operating_system AS operating_system,
  device.browser AS browser, count(DISTINCT user_pseudo_id) AS clients, count(*) AS events
FROM ev GROUP BY ALL
"""

GEO_BREAKDOWN_SQL = f"""
WITH {_EVENTS},
e AS (SELECT geo.continent AS continent, geo.country AS country, user_pseudo_id,
        {_p('ga_session_id', 'int_value')} AS sid FROM ev)
SELECT continent, country, count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL
                                                 AND sid IS NOT NULL) AS sessions,
  count(*) AS events
FROM e GROUP BY ALL
"""

NEW_VS_RETURNING_CLIENTS_SQL = f"""
WITH {_EVENTS},
c AS (SELECT event_date, user_pseudo_id, min(user_first_touch_timestamp) AS ftt
      FROM ev WHERE user_pseudo_id IS NOT NULL GROUP BY ALL),
f AS (SELECT *, coalesce(strftime(make_timestamp(ftt + 28800000000), '%Y%m%d') = event_date,
                         false) AS is_new FROM c)
SELECT event_date, count(*) AS clients, count(*) FILTER (WHERE is_new) AS new_clients,
  count(*) FILTER (WHERE NOT is_new) AS returning_clients
FROM f GROUP BY ALL
"""

FIRST_TOUCH_RETENTION_SQL = f"""
WITH {_EVENTS},
cohort AS (
  SELECT user_pseudo_id,
    CAST(floor(date_diff('day', DATE '2025-03-01',
      CAST(make_timestamp(min(user_first_touch_timestamp) + 28800000000) AS DATE)) / 7) AS INTEGER)
      AS cohort_week
  FROM ev WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id),
cohorts AS (SELECT * FROM cohort WHERE cohort_week BETWEEN 0 AND 3),
active AS (
  SELECT DISTINCT user_pseudo_id,
    CAST(floor(date_diff('day', DATE '2025-03-01', strptime(event_date, '%Y%m%d')::DATE) / 7)
         AS INTEGER) AS week
  FROM ev WHERE user_pseudo_id IS NOT NULL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
grid AS (SELECT cohort_week, cohort_size, o AS week_offset
         FROM sizes, range(0, 4) r(o) WHERE cohort_week + o <= 3)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.cohort_size,
  (SELECT count(DISTINCT c.user_pseudo_id) FROM cohorts c JOIN active a USING (user_pseudo_id)
   WHERE c.cohort_week = g.cohort_week AND a.week = g.cohort_week + g.week_offset) AS active_clients
FROM grid g
"""

REFERRER_TRANSITIONS_SQL = f"""
WITH {_EVENTS},
e AS (SELECT {_p('page_referrer')} AS referrer, {_p('page_location')} AS page, user_pseudo_id
      FROM ev WHERE event_name = 'page_view')
SELECT referrer, page, count(*) AS transitions, count(DISTINCT user_pseudo_id) AS clients
FROM e WHERE referrer <> '' AND page <> '' GROUP BY ALL
"""

MEMBER_ACTIVITY_SQL = f"""
WITH {_EVENTS},
e AS (SELECT user_id, event_date, user_pseudo_id, event_timestamp,
        {_p('ga_session_id', 'int_value')} AS sid,
        CASE WHEN event_name = 'page_view' THEN {_p('post_id_custom')} END AS article
      FROM ev WHERE user_id IS NOT NULL)
SELECT user_id, count(DISTINCT event_date) AS active_days,
  count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL
                                                 AND sid IS NOT NULL) AS sessions,
  count(DISTINCT user_pseudo_id) AS clients, count(DISTINCT article) AS articles,
  make_timestamp(max(event_timestamp)) AS last_seen
FROM e GROUP BY ALL
"""

CONVERSION_FUNNEL_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
st AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_us FROM s GROUP BY ALL),
t1 AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS t FROM s
       WHERE event_name = 'session_start' GROUP BY ALL),
t2 AS (SELECT s.user_pseudo_id, s.sid, min(event_timestamp) AS t FROM s JOIN t1 USING (user_pseudo_id, sid)
       WHERE event_name = 'page_view' AND event_timestamp >= t1.t GROUP BY ALL),
t3 AS (SELECT s.user_pseudo_id, s.sid, min(event_timestamp) AS t FROM s JOIN t2 USING (user_pseudo_id, sid)
       WHERE event_name = 'scroll' AND event_timestamp >= t2.t GROUP BY ALL),
t4 AS (SELECT s.user_pseudo_id, s.sid, min(event_timestamp) AS t FROM s JOIN t3 USING (user_pseudo_id, sid)
       WHERE event_name = 'sign_up' AND event_timestamp >= t3.t GROUP BY ALL)
SELECT strftime(make_timestamp(st.start_us + 28800000000), '%Y%m%d') AS session_day,
  count(t1.t) AS step1, count(t2.t) AS step2, count(t3.t) AS step3, count(t4.t) AS step4
FROM st LEFT JOIN t1 USING (user_pseudo_id, sid) LEFT JOIN t2 USING (user_pseudo_id, sid)
  LEFT JOIN t3 USING (user_pseudo_id, sid) LEFT JOIN t4 USING (user_pseudo_id, sid)
GROUP BY ALL
"""

PURCHASE_REVENUE_DAILY_SQL = f"""
WITH {_EVENTS},
p AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE event_name = 'purchase'),
it AS (SELECT rid, unnest(items) AS i FROM p),
per_event AS (SELECT rid, sum(i.quantity) AS units, sum(i.item_revenue_in_usd) AS item_revenue
              FROM it GROUP BY rid)
SELECT event_date, count(*) AS purchases, count(DISTINCT user_pseudo_id) AS buyers,
  CAST(sum(units) AS BIGINT) AS units, sum(coalesce(event_value_in_usd, 0)) AS revenue_usd,
  sum(item_revenue) AS item_revenue_usd
FROM p LEFT JOIN per_event USING (rid) GROUP BY event_date
"""

PLAN_SALES_SQL = f"""
WITH {_EVENTS},
it AS (SELECT ecommerce.transaction_id AS tx, unnest(items) AS i FROM ev)
SELECT i.item_id AS item_id, i.item_name AS item_name, CAST(sum(i.quantity) AS BIGINT) AS units,
  sum(i.item_revenue_in_usd) AS revenue_usd, count(DISTINCT tx) AS orders
FROM it GROUP BY ALL
"""

CONSENT_SHARE_DAILY_SQL = f"""
WITH {_EVENTS}
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE privacy_info.analytics_storage = 'No') AS denied_events,
  (count(*) FILTER (WHERE privacy_info.analytics_storage = 'No')) / count(*) AS denied_share,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS anonymous_events
FROM ev GROUP BY ALL
"""

MEMBER_TIER_LATEST_SQL = """
WITH up AS (SELECT user_id, unnest(user_properties) AS p FROM raw_events WHERE user_id IS NOT NULL),
tier AS (SELECT user_id, p.value.string_value AS v, p.value.set_timestamp_micros AS t,
           row_number() OVER (PARTITION BY user_id ORDER BY p.value.set_timestamp_micros DESC NULLS LAST,
                                                       p.value.string_value DESC NULLS LAST) AS rn
         FROM up WHERE p.key = 'membership_tier'),
news AS (SELECT user_id, p.value.int_value AS v, p.value.set_timestamp_micros AS t,
           row_number() OVER (PARTITION BY user_id ORDER BY p.value.set_timestamp_micros DESC NULLS LAST,
                                                       p.value.int_value DESC NULLS LAST) AS rn
         FROM up WHERE p.key = 'newsletter_opt_in'),
members AS (SELECT DISTINCT user_id FROM up WHERE p.key IN ('membership_tier', 'newsletter_opt_in'))
SELECT m.user_id, tier.v AS tier, tier.t AS tier_set_at, news.v AS newsletter,
  news.t AS newsletter_set_at
FROM members m LEFT JOIN tier ON tier.user_id = m.user_id AND tier.rn = 1
  LEFT JOIN news ON news.user_id = m.user_id AND news.rn = 1
"""

TOP_ARTICLES_DAILY_SQL = f"""
WITH {_EVENTS},
c AS (SELECT event_date, {_p('article_title')} AS article_title, count(*) AS views,
        count(DISTINCT user_pseudo_id) AS readers
      FROM ev WHERE event_name = 'page_view' AND {_p('article_title')} IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, article_title)
        AS rank FROM c)
SELECT event_date, CAST(rank AS INTEGER) AS rank, article_title, views, readers FROM r
WHERE rank <= 10
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH {_EVENTS}
SELECT CAST(hour(make_timestamp(event_timestamp + 28800000000)) AS INTEGER) AS hour, platform,
  count(*) AS events, count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT event_date) AS days
FROM ev GROUP BY ALL
"""

SEARCH_TERMS_REPORT_SQL = f"""
WITH {_EVENTS},
e AS (SELECT lower(regexp_replace({_p('search_term')}, '^\\s+|\\s+$', '', 'g')) AS term,
        user_pseudo_id FROM ev WHERE event_name = 'view_search_results')
SELECT term, count(*) AS searches, count(DISTINCT user_pseudo_id) AS clients
FROM e WHERE term IS NOT NULL GROUP BY ALL
"""

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH {_EVENTS},
e AS (SELECT user_pseudo_id, event_timestamp, {_p('ga_session_id', 'int_value')} AS sid,
        CASE WHEN event_timestamp - lag(event_timestamp) OVER w > 1800000000
               OR lag(event_timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS starts
      FROM ev WHERE user_pseudo_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                                  ROWS UNBOUNDED PRECEDING) AS session_index FROM e)
SELECT user_pseudo_id, CAST(session_index AS INTEGER) AS session_index,
  make_timestamp(min(event_timestamp)) AS start_time, make_timestamp(max(event_timestamp)) AS end_time,
  count(*) AS events, count(DISTINCT sid) AS reported_ids
FROM n GROUP BY ALL
"""

LANDING_FILE_MANIFEST_SQL = """
SELECT land_file, max(land_day) AS land_day, max(land_run) AS land_run,
  max(land_time) AS land_time, count(*) AS rows,
  min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp,
  count(*) FILTER (WHERE event_date IS DISTINCT FROM land_day) AS other_day_rows
FROM raw_events GROUP BY land_file
"""

SHARD_DAY_QUARANTINE_SQL = """
SELECT event_date, event_timestamp, event_name, event_previous_timestamp, event_value_in_usd,
  event_bundle_sequence_id, event_server_timestamp_offset, user_id, user_pseudo_id,
  user_first_touch_timestamp, stream_id, platform, is_active_user, batch_event_index,
  batch_page_id, batch_ordering_id, land_day, land_run, land_file, land_time
FROM raw_events WHERE event_date IS DISTINCT FROM land_day
"""

_EXPORT = ("event_date, event_timestamp, event_name, event_params, event_previous_timestamp, "
           "event_value_in_usd, event_bundle_sequence_id, event_server_timestamp_offset, user_id, "
           "user_pseudo_id, privacy_info, user_properties, user_first_touch_timestamp, user_ltv, "
           "device, geo, app_info, traffic_source, stream_id, platform, event_dimensions, "
           "ecommerce, items, collected_traffic_source, is_active_user, batch_event_index, "
           "batch_page_id, batch_ordering_id, session_traffic_source_last_click, publisher")

RELANDING_DIFF_SQL = f"""
WITH runs AS (SELECT DISTINCT land_day, land_run FROM raw_events),
prev AS (SELECT land_day, land_run, lag(land_run) OVER (PARTITION BY land_day ORDER BY land_run)
           AS prev_run FROM runs),
counts AS (SELECT land_day, land_run, {_EXPORT}, count(*) AS n FROM raw_events GROUP BY ALL),
cmp AS (
  SELECT p.land_day, p.land_run, c.n AS cur_n, o.n AS prev_n
  FROM prev p JOIN counts c ON c.land_day = p.land_day AND c.land_run = p.land_run
  LEFT JOIN counts o ON o.land_day = p.land_day AND o.land_run = p.prev_run
    AND (o.event_date, o.event_timestamp, o.event_name, o.event_params, o.event_previous_timestamp,
         o.event_value_in_usd, o.event_bundle_sequence_id, o.event_server_timestamp_offset,
         o.user_id, o.user_pseudo_id, o.privacy_info, o.user_properties,
         o.user_first_touch_timestamp, o.user_ltv, o.device, o.geo, o.app_info,
         o.traffic_source, o.stream_id, o.platform, o.event_dimensions, o.ecommerce, o.items,
         o.collected_traffic_source, o.is_active_user, o.batch_event_index, o.batch_page_id,
         o.batch_ordering_id, o.session_traffic_source_last_click, o.publisher)
      IS NOT DISTINCT FROM
        (c.event_date, c.event_timestamp, c.event_name, c.event_params, c.event_previous_timestamp,
         c.event_value_in_usd, c.event_bundle_sequence_id, c.event_server_timestamp_offset,
         c.user_id, c.user_pseudo_id, c.privacy_info, c.user_properties,
         c.user_first_touch_timestamp, c.user_ltv, c.device, c.geo, c.app_info,
         c.traffic_source, c.stream_id, c.platform, c.event_dimensions, c.ecommerce, c.items,
         c.collected_traffic_source, c.is_active_user, c.batch_event_index, c.batch_page_id,
         c.batch_ordering_id, c.session_traffic_source_last_click, c.publisher)
),
added AS (SELECT land_day, land_run, sum(cur_n) AS rows,
            sum(greatest(cur_n - coalesce(prev_n, 0), 0)) AS added,
            sum(least(cur_n, coalesce(prev_n, 0))) AS kept
          FROM cmp GROUP BY ALL),
prev_rows AS (SELECT p.land_day, p.land_run, coalesce(sum(o.n), 0) AS prev_total
              FROM prev p LEFT JOIN counts o ON o.land_day = p.land_day AND o.land_run = p.prev_run
              GROUP BY ALL)
SELECT a.land_day, a.land_run, CAST(a.rows AS BIGINT) AS rows, CAST(a.added AS BIGINT) AS added,
  CAST(pr.prev_total - a.kept AS BIGINT) AS removed
FROM added a JOIN prev_rows pr USING (land_day, land_run)
"""

DUPLICATE_EVENT_AUDIT_SQL = f"""
WITH latest AS (SELECT * FROM raw_events r
                WHERE land_run = (SELECT max(land_run) FROM raw_events x WHERE x.land_day = r.land_day)),
a AS (SELECT land_day, count(*) AS rows FROM latest GROUP BY ALL),
b AS (SELECT land_day, count(*) AS distinct_rows FROM (SELECT DISTINCT land_day, {_EXPORT} FROM latest)
      GROUP BY ALL),
c AS (SELECT land_day, count(*) AS distinct_events FROM (
        SELECT DISTINCT land_day, * EXCLUDE (land_day, batch_event_index, land_run, land_file, land_time)
        FROM latest) GROUP BY ALL)
SELECT land_day, rows, distinct_rows, rows - distinct_rows AS exact_repeats, distinct_events,
  distinct_rows - distinct_events AS resent_repeats
FROM a JOIN b USING (land_day) JOIN c USING (land_day)
"""

_ROW = "{" + ", ".join(f"'{c.strip()}': {c.strip()}" for c in _EXPORT.split(",")) + "}"

LATE_EVENT_REPORT_SQL = f"""
WITH latest AS (SELECT * FROM raw_events r
                WHERE land_run = (SELECT max(land_run) FROM raw_events x WHERE x.land_day = r.land_day)),
firsts AS (SELECT DISTINCT land_day, {_ROW} AS r FROM raw_events x
           WHERE land_run = (SELECT min(land_run) FROM raw_events y WHERE y.land_day = x.land_day)),
bounds AS (SELECT DISTINCT land_day,
             epoch_us(strptime(land_day, '%Y%m%d')) - 28800000000 AS day_start FROM raw_events),
late AS (SELECT DISTINCT l.land_day, l.event_timestamp, {_ROW} AS r
         FROM latest l JOIN bounds b USING (land_day) WHERE l.event_timestamp < b.day_start),
scored AS (SELECT late.land_day, b.day_start - late.event_timestamp AS delay,
             EXISTS (SELECT 1 FROM firsts f WHERE f.land_day = late.land_day
                     AND f.r IS NOT DISTINCT FROM late.r) AS in_first
           FROM late JOIN bounds b USING (land_day))
SELECT b.land_day, count(s.land_day) AS late_events, max(s.delay) / 3600000000.0 AS max_delay_hours,
  count(s.land_day) FILTER (WHERE NOT s.in_first) AS only_in_later_attempts
FROM bounds b LEFT JOIN scored s USING (land_day) GROUP BY b.land_day
"""

TEXT_OVERFLOW_AUDIT_SQL = """
WITH fields AS (
  SELECT 'traffic_source.name' AS field, 128 AS width, traffic_source.name AS v FROM raw_events
  UNION ALL SELECT 'traffic_source.medium', 128, traffic_source.medium FROM raw_events
  UNION ALL SELECT 'traffic_source.source', 32, traffic_source.source FROM raw_events
  UNION ALL SELECT 'param.' || p.key, 4000, p.value.string_value
    FROM (SELECT unnest(event_params) AS p FROM raw_events)
    WHERE p.key IN ('page_location', 'page_referrer', 'article_title', 'campaign')),
names AS (SELECT * FROM (VALUES ('traffic_source.name', 128), ('traffic_source.medium', 128),
  ('traffic_source.source', 32), ('param.page_location', 4000), ('param.page_referrer', 4000),
  ('param.article_title', 4000), ('param.campaign', 4000)) t(field, width))
SELECT n.field, CAST(n.width AS INTEGER) AS width, count(f.v) AS values,
  count(f.v) FILTER (WHERE length(f.v) > n.width) AS over_width,
  CAST(max(length(f.v)) AS INTEGER) AS max_length
FROM names n LEFT JOIN fields f USING (field) GROUP BY n.field, n.width
"""

PARAM_KEY_PROFILE_SQL = f"""
WITH {_EVENTS},
e AS (SELECT row_number() OVER () AS rid, event_params FROM ev),
el AS (SELECT rid, unnest(event_params) AS p FROM e),
per AS (SELECT rid, p.key AS key, count(*) AS occ FROM el GROUP BY ALL)
SELECT k.key, k.events, k.occurrences, s.string_values, s.int_values, s.double_values,
  k.repeated_in_event, s.distinct_strings
FROM (SELECT key, count(*) AS events, sum(occ) AS occurrences,
        count(*) FILTER (WHERE occ > 1) AS repeated_in_event FROM per GROUP BY ALL) k
JOIN (SELECT p.key AS key, count(p.value.string_value) AS string_values,
        count(p.value.int_value) AS int_values, count(p.value.double_value) AS double_values,
        count(DISTINCT p.value.string_value) AS distinct_strings FROM el GROUP BY ALL) s
  ON k.key IS NOT DISTINCT FROM s.key
"""

FACT_PARTITION_PROFILE_SQL = """
SELECT event_date, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_history d
                                    WHERE d.event_date = f.event_date)) AS repeated_rows,
  count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL
                                                           AND ga_session_id IS NOT NULL) AS sessions,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_client_rows,
  CAST(sum(coalesce(engagement_time_msec, 0)) AS BIGINT) AS engagement_msec
FROM fact_history f GROUP BY event_date
"""

def _json_missing(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL THEN true WHEN NOT json_valid({col}) THEN true "
            f"ELSE json_type({col}) = 'NULL' END)")


INCOMPLETE_EVENT_AUDIT_SQL = f"""
WITH f AS (
  SELECT event_date,
    {_json_missing('geo')} AS g, {_json_missing('device')} AS d,
    {_json_missing('traffic_source')} AS t, {_json_missing('event_params')} AS p,
    (CASE WHEN json_valid(event_params) THEN json_type(event_params) = 'ARRAY'
          AND json_array_length(event_params) = 0 ELSE false END) AS e
  FROM staged_events)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE g) AS null_geo,
  count(*) FILTER (WHERE d) AS null_device, count(*) FILTER (WHERE t) AS null_traffic_source,
  count(*) FILTER (WHERE p) AS null_params, count(*) FILTER (WHERE coalesce(e, false)) AS empty_params,
  count(*) FILTER (WHERE g OR d OR t OR p OR coalesce(e, false)) AS dropped
FROM f GROUP BY event_date
"""

UNNEST_EVENT_PARAMS_SQL = """
SELECT land_file, event_date, event_timestamp, user_pseudo_id, event_name,
  event_bundle_sequence_id, batch_event_index, CAST(pos AS INTEGER) AS position,
  p.key AS key, p.value.string_value AS string_value, p.value.int_value AS int_value,
  p.value.double_value AS double_value
FROM (SELECT *, unnest(event_params) AS p, unnest(range(1, len(event_params) + 1)) AS pos
      FROM raw_events)
"""

RESOLVE_EXTRACT_DAY_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, auto_flag, manual_date FROM run_requests),
d AS (SELECT request_id,
        CASE WHEN auto_flag IS NOT DISTINCT FROM 'False' THEN 'manual' ELSE 'auto' END AS mode,
        CASE WHEN auto_flag IS NOT DISTINCT FROM 'False' THEN
               CASE WHEN regexp_full_match(manual_date, '[0-9]{8}')
                         AND try_strptime(manual_date, '%Y%m%d') IS NOT NULL
                         AND strftime(try_strptime(manual_date, '%Y%m%d'), '%Y%m%d') = manual_date
                    THEN manual_date END
             ELSE strftime(CAST(make_timestamp(epoch_us(requested_at)) AS DATE) - 1, '%Y%m%d') END
          AS extract_day
      FROM r)
SELECT request_id, mode, extract_day, extract_day IS NOT NULL AS valid FROM d
"""

EPOCH_MICROS_TO_TIMESTAMP_SQL = """
SELECT DISTINCT event_timestamp, make_timestamp(event_timestamp) AS utc_clock,
  make_timestamp(event_timestamp - 28800000000) AS zone_relabelled
FROM raw_events WHERE event_timestamp IS NOT NULL
"""

EPOCH_MILLIS_TO_TIMESTAMP_SQL = """
SELECT DISTINCT CAST(floor(event_timestamp / 1000) AS BIGINT) AS epoch_millis,
  make_timestamp(CAST(floor(event_timestamp / 1000) AS BIGINT) * 1000) AS utc_clock
FROM raw_events WHERE event_timestamp IS NOT NULL
"""


def _informative_sql(column: str) -> str:
    return (f"({column} IS NOT NULL AND lower({column}) NOT IN "
            "('', '(direct)', '(not set)', '(none)', '(data deleted)'))")


_CS, _LC = "collected_traffic_source", "session_traffic_source_last_click"
_CS_OK, _LC_OK = _informative_sql(f"{_CS}.manual_source"), _informative_sql(f"{_LC}.source")
_LOOKBACK_US = 90 * 86_400_000_000

SESSION_ATTRIBUTION_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
t AS (
  SELECT user_pseudo_id, sid, event_timestamp,
    CASE WHEN {_CS_OK} THEN lower({_CS}.manual_source)
         WHEN {_LC_OK} THEN lower({_LC}.source) END AS source,
    CASE WHEN {_CS_OK} THEN coalesce(nullif(lower({_CS}.manual_medium), ''), '(not set)')
         WHEN {_LC_OK} THEN coalesce(nullif(lower({_LC}.medium), ''), '(not set)') END AS medium,
    CASE WHEN {_CS_OK} THEN coalesce(nullif({_CS}.manual_campaign_name, ''), '(not set)')
         WHEN {_LC_OK} THEN coalesce(nullif({_LC}.campaign_name, ''), '(not set)') END AS campaign
  FROM s),
sess AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_us FROM t GROUP BY ALL),
own AS (
  SELECT user_pseudo_id, sid, source, medium, campaign FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, sid
                                 ORDER BY event_timestamp, source, medium, campaign) AS rn
    FROM t WHERE source IS NOT NULL) WHERE rn = 1),
j AS (SELECT sess.*, own.source, own.medium, own.campaign
      FROM sess LEFT JOIN own USING (user_pseudo_id, sid)),
c AS (
  SELECT *, last_value(CASE WHEN source IS NOT NULL THEN
                         {{'start_us': start_us, 'source': source, 'medium': medium,
                          'campaign': campaign}} END IGNORE NULLS)
            OVER (PARTITION BY user_pseudo_id ORDER BY start_us, sid
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM j),
k AS (SELECT *, coalesce(start_us - prev.start_us <= {_LOOKBACK_US}, false) AS carried FROM c)
SELECT user_pseudo_id, sid AS ga_session_id, make_timestamp(start_us) AS session_start,
  CASE WHEN source IS NOT NULL THEN source WHEN carried THEN prev.source ELSE '(direct)' END
    AS source,
  CASE WHEN source IS NOT NULL THEN medium WHEN carried THEN prev.medium ELSE '(none)' END
    AS medium,
  CASE WHEN source IS NOT NULL THEN campaign WHEN carried THEN prev.campaign ELSE '(direct)' END
    AS campaign,
  CASE WHEN source IS NOT NULL THEN 'session' WHEN carried THEN 'carried' ELSE 'direct' END
    AS attribution
FROM k
"""

ATTRIBUTED_SESSIONS_DAILY_SQL = f"""
WITH a AS ({SESSION_ATTRIBUTION_SQL})
SELECT strftime(session_start + INTERVAL 8 HOUR, '%Y%m%d') AS session_day, source, medium,
  count(*) AS sessions, count(DISTINCT user_pseudo_id) AS clients,
  count(*) FILTER (WHERE attribution = 'carried') AS carried_sessions
FROM a GROUP BY ALL
"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
local AS (SELECT min(event_timestamp) + 28800000000 AS a, max(event_timestamp) + 28800000000 AS b
          FROM s GROUP BY user_pseudo_id, sid),
daily AS (SELECT day, greatest(a, day * 86400000000) AS a, least(b, day * 86400000000 + 86399999999) AS b
          FROM (SELECT a, b, unnest(range(a // 86400000000, b // 86400000000 + 1)) AS day FROM local)),
at_start AS (SELECT x.day, x.a, count(*) AS open FROM (SELECT DISTINCT day, a FROM daily) x
             JOIN daily y ON x.day = y.day AND y.a <= x.a AND x.a <= y.b GROUP BY ALL),
peak AS (SELECT day, a, open FROM at_start
         QUALIFY row_number() OVER (PARTITION BY day ORDER BY open DESC, a) = 1)
SELECT strftime(make_timestamp(day * 86400000000), '%Y%m%d') AS day,
  (SELECT count(*) FROM daily WHERE daily.day = peak.day) AS sessions, open AS peak_sessions,
  make_timestamp(a - 28800000000) AS peak_time
FROM peak
"""

CONVERSION_ATTRIBUTION_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
own AS (SELECT user_pseudo_id, sid, {_CS}.manual_source AS source, {_CS}.manual_medium AS medium
        FROM s WHERE {_CS}.manual_source IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, sid
                                   ORDER BY event_timestamp, source, medium NULLS FIRST) = 1),
click AS (SELECT user_pseudo_id, sid, {_LC}.source AS source, {_LC}.medium AS medium
          FROM s WHERE {_LC}.source IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, sid
                                     ORDER BY event_timestamp, source, medium NULLS FIRST) = 1),
touch AS (
  SELECT * FROM (
    SELECT user_pseudo_id, sid, start_us,
      CASE WHEN own.source IS NOT NULL THEN own.source ELSE click.source END AS source,
      CASE WHEN own.source IS NOT NULL THEN own.medium ELSE click.medium END AS medium
    FROM (SELECT user_pseudo_id, sid, min(event_timestamp) AS start_us FROM s GROUP BY ALL)
    LEFT JOIN own USING (user_pseudo_id, sid) LEFT JOIN click USING (user_pseudo_id, sid))
  WHERE source <> '(direct)'),
conv AS (SELECT row_number() OVER () AS id, event_name, user_pseudo_id, event_timestamp,
           coalesce(event_value_in_usd, 0) AS value
         FROM ev WHERE event_name IN ('sign_up', 'purchase') AND user_pseudo_id IS NOT NULL),
path AS (
  SELECT id, event_name, value, coalesce(source, '(direct)') AS source,
    CASE WHEN source IS NULL THEN '(none)' ELSE medium END AS medium, count(*) OVER p AS n,
    row_number() OVER (PARTITION BY id ORDER BY start_us, sid) AS k
  FROM conv LEFT JOIN touch ON touch.user_pseudo_id = conv.user_pseudo_id AND start_us <= event_timestamp
  WINDOW p AS (PARTITION BY id))
SELECT event_name, source, medium, count(*) FILTER (WHERE k = 1) AS first_touch,
  count(*) FILTER (WHERE k = n) AS last_touch, sum(1.0::DOUBLE / n) AS linear, sum(value / n) AS revenue_usd
FROM path GROUP BY ALL
"""

ARTICLE_PATHS_SQL = f"""
WITH {_EVENTS}, {_SESSIONS},
views AS (SELECT user_pseudo_id, sid, event_timestamp AS t, {_p('post_id_custom')} AS article
          FROM s WHERE event_name = 'page_view'),
changed AS (SELECT * FROM views WHERE article <> ''
            QUALIFY lag(article) OVER (PARTITION BY user_pseudo_id, sid ORDER BY t, article) IS DISTINCT FROM article),
path AS (SELECT user_pseudo_id, sid, lag(article, 2) OVER w AS first, lag(article) OVER w AS second, article AS third
         FROM changed WINDOW w AS (PARTITION BY user_pseudo_id, sid ORDER BY t, article))
SELECT first, second, third, count(*) AS times, count(DISTINCT (user_pseudo_id, sid)) AS sessions,
  count(DISTINCT user_pseudo_id) AS clients
FROM path WHERE first IS NOT NULL GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = """
SELECT grouping(event_date, platform, device_category, geo_country) AS level,
  event_date, platform, device_category, geo_country, count(*) AS events,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views, count(DISTINCT user_pseudo_id) AS clients,
  count(DISTINCT (user_pseudo_id, ga_session_id))
    FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL) AS sessions,
  coalesce(sum(engagement_time_msec), 0) AS engagement_msec
FROM (SELECT DISTINCT * FROM fact_history)
GROUP BY CUBE (event_date, platform, device_category, geo_country)
"""

CLIENT_HISTORY_LOOKUP_SQL = """
SELECT * FROM fact_history WHERE user_pseudo_id = (
  SELECT user_pseudo_id FROM fact_history WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
  ORDER BY event_time DESC, user_pseudo_id LIMIT 1)
"""
