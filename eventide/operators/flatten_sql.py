"""The flatten stated as plain SQL (DuckDB dialect), as an independent check.

The Spark flatten pivots each event's parameter array before grouping; these
queries state the same rules the relational way: unnest every parameter,
join it to its event, and group on the 24 key columns with conditional
maxima.  They are built from the same spec (paths, widths, pivots), so they
check the Spark plan, not the spec.
"""

from __future__ import annotations

from eventide.spec import DEFAULT_SPEC, FlattenSpec

_SCALAR_JSON_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"
_HOURS_8 = 8 * 3_600_000_000


def _width(expr: str, width: int, overflow: str = "null") -> str:
    if overflow == "truncate":
        return f"CASE WHEN length({expr}) > 0 THEN substring({expr}, 1, {width}) END"
    if overflow == "keep":
        return f"nullif({expr}, '')"
    return f"CASE WHEN length({expr}) BETWEEN 1 AND {width} THEN {expr} END"


def _json_text(doc: str, path) -> str:
    p = "$." + ".".join(path)
    return (f"CASE WHEN json_type({doc}, '{p}') IN {_SCALAR_JSON_TYPES} "
            f"THEN json_extract_string({doc}, '{p}') END")


def _json_int(doc: str, path) -> str:
    p = "$." + ".".join(path)
    return (f"CASE WHEN json_type({doc}, '{p}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{p}') AS BIGINT) "
            f"WHEN json_type({doc}, '{p}') = 'DOUBLE' "
            f"THEN TRY_CAST(trunc(TRY_CAST(json_extract_string({doc}, '{p}') AS DOUBLE)) AS BIGINT) END")


def _doc(col: str) -> str:
    return f"CASE WHEN json_valid({col}) AND json_type({col}) <> 'NULL' THEN {col}::JSON END"


def _aggregates(spec: FlattenSpec) -> list[str]:
    aggs = []
    for p in spec.pivots:
        slot = "sv" if p.slot == "string" else "iv"
        aggs.append(f"max(CASE WHEN e.key = '{p.key}' THEN e.{slot} END) AS {p.name}")
    aggs.append(f"max(CASE WHEN e.key = '{spec.session_key}' THEN e.sv END) AS session_sv")
    aggs.append(f"max(CASE WHEN e.key = '{spec.session_key}' THEN e.iv END) AS session_iv")
    return aggs


def _finish(spec: FlattenSpec, keys: list[str]) -> str:
    shift = f" - {_HOURS_8}" if spec.zone_mode == "relabel" else ""
    cols = ["event_date",
            f"make_timestamp(event_timestamp{shift}) AS event_time",
            f"make_timestamp(user_first_touch_timestamp{shift}) AS user_first_touch_timestamp"]
    cols += keys[3:]
    cols += [p.name for p in spec.pivots]
    session = ("coalesce(session_sv, CAST(session_iv AS VARCHAR))"
               if spec.session_slot == "either" else "session_sv")
    cols.append(f"nullif(concat_ws('', user_pseudo_id, {session}), '') AS user_session")
    return ",\n  ".join(cols)


def _grouping(spec: FlattenSpec, keys: list[str]) -> tuple[str, str]:
    """Grouping columns and join type: events keep their own row when not collapsed."""
    group = ", ".join((["rid"] if not spec.collapse else []) + keys)
    join = "LEFT JOIN" if spec.keep_incomplete else "JOIN"
    return group, join


def flatten_staged_events_sql(spec: FlattenSpec = DEFAULT_SPEC, table: str = "staged_events") -> str:
    """Flatten of staging (records as JSON text) with the default rules."""
    o = spec.overflow
    scalars = [f"{_width(c, spec.text_width, o)} AS {c}" for c in spec.scalar_columns]
    extracts = [f"{_width(_json_text(e.record[0] + '_doc', e.path), e.width, o)} AS {e.name}"
                for e in spec.extracts]
    keys = (["event_date", "event_timestamp", "user_first_touch_timestamp"]
            + list(spec.scalar_columns) + [e.name for e in spec.extracts])
    w = spec.text_width
    group, join = _grouping(spec, keys)
    keep = ("" if spec.keep_incomplete else
            "WHERE g_doc IS NOT NULL AND d_doc IS NOT NULL AND t_doc IS NOT NULL AND p_doc IS NOT NULL")
    return f"""
WITH docs AS (
  SELECT row_number() OVER () AS rid, event_date, event_timestamp, user_first_touch_timestamp,
    {', '.join(spec.scalar_columns)},
    {_doc('geo')} AS g_doc, {_doc('device')} AS d_doc,
    {_doc('traffic_source')} AS t_doc, {_doc('event_params')} AS p_doc
  FROM {table}
),
events AS (
  SELECT rid, event_date, event_timestamp, user_first_touch_timestamp,
    {', '.join(scalars)},
    {', '.join(extracts)}
  FROM docs
  {keep}
),
elements AS (
  SELECT rid, unnest(CASE WHEN json_type(p_doc) = 'ARRAY' THEN json_extract(p_doc, '$[*]')
                          ELSE [p_doc] END) AS el
  FROM docs WHERE p_doc IS NOT NULL
),
params AS (
  SELECT rid,
    {_width(_json_text('el', ('key',)), w, o)} AS key,
    {_width(_json_text('el', ('value', 'string_value')), w, o)} AS sv,
    {_json_int('el', ('value', 'int_value'))} AS iv
  FROM elements
),
grouped AS (
  SELECT {group},
    {', '.join(_aggregates(spec))}
  FROM events {join} params e USING (rid)
  GROUP BY {group}
)
SELECT
  {_finish(spec, keys)}
FROM grouped
"""


def flatten_raw_events_sql(spec: FlattenSpec = DEFAULT_SPEC, table: str = "raw_events",
                           device_fields=("category", "mobile_brand_name", "mobile_model_name",
                                          "operating_system", "operating_system_version",
                                          "language", "is_limited_ad_tracking", "browser",
                                          "browser_version")) -> str:
    """Flatten of landed rows (records as structs) with the default rules.

    The landed device record has no ``webinfo`` field, so the three web
    columns are NULL, as the default spec reads that name.
    """
    w = spec.text_width

    def struct_text(e) -> str:
        if e.record == "device" and (len(e.path) > 1 or e.path[0] not in device_fields):
            return "CAST(NULL AS VARCHAR)"
        return f"{e.record}.{'.'.join(e.path)}"

    scalars = [f"{_width(c, w)} AS {c}" for c in spec.scalar_columns]
    extracts = [f"{_width(struct_text(e), e.width)} AS {e.name}" for e in spec.extracts]
    keys = (["event_date", "event_timestamp", "user_first_touch_timestamp"]
            + list(spec.scalar_columns) + [e.name for e in spec.extracts])
    return f"""
WITH base AS (
  SELECT row_number() OVER () AS rid, * FROM {table}
),
events AS (
  SELECT rid, TRY_CAST(event_date AS INTEGER) AS event_date, event_timestamp,
    user_first_touch_timestamp,
    {', '.join(scalars)},
    {', '.join(extracts)}
  FROM base
  WHERE geo IS NOT NULL AND device IS NOT NULL AND traffic_source IS NOT NULL
    AND event_params IS NOT NULL AND len(event_params) > 0
),
params AS (
  SELECT rid, {_width('el.key', w)} AS key, {_width('el.value.string_value', w)} AS sv,
    el.value.int_value AS iv
  FROM (SELECT rid, unnest(event_params) AS el FROM base)
),
grouped AS (
  SELECT {', '.join(keys)},
    {', '.join(_aggregates(spec))}
  FROM events JOIN params e USING (rid)
  GROUP BY ALL
)
SELECT
  {_finish(spec, keys)}
FROM grouped
"""


FLATTEN_STAGED_EVENTS_SQL = flatten_staged_events_sql()
FLATTEN_KEEP_INCOMPLETE_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(keep_incomplete=True))
FLATTEN_UNCOLLAPSED_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(collapse=False))
FLATTEN_TRUE_INSTANT_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(zone_mode="convert"))
FLATTEN_TRUNCATE_TEXT_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(overflow="truncate"))
FLATTEN_SESSION_EITHER_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(session_slot="either"))
FLATTEN_WEB_INFO_SQL = flatten_staged_events_sql(DEFAULT_SPEC.with_options(web_info_field="web_info"))
FLATTEN_RAW_EVENTS_SQL = flatten_raw_events_sql()
