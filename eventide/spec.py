"""Table schemas and the flatten spec.

The staging table holds one row per loaded export event with its 14 nested
records as JSON text; the fact table holds one row per merged event with the
records and the parameter bag flattened into 39 typed columns.  The flatten
rules (field paths, text widths, the parameter pivot, the zone and the
behaviour switches) live in :class:`FlattenSpec`, whose defaults describe the
news site this library was first built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# The 30 columns of a daily export shard, in export order.
EXPORT_COLUMNS = [
    "event_date", "event_timestamp", "event_name", "event_params",
    "event_previous_timestamp", "event_value_in_usd", "event_bundle_sequence_id",
    "event_server_timestamp_offset", "user_id", "user_pseudo_id", "privacy_info",
    "user_properties", "user_first_touch_timestamp", "user_ltv", "device", "geo",
    "app_info", "traffic_source", "stream_id", "platform", "event_dimensions",
    "ecommerce", "items", "collected_traffic_source", "is_active_user",
    "batch_event_index", "batch_page_id", "batch_ordering_id",
    "session_traffic_source_last_click", "publisher",
]

# The 14 nested record columns, stored as JSON text in staging.
RECORD_COLUMNS = [
    "event_params", "privacy_info", "user_properties", "user_ltv", "device", "geo",
    "app_info", "traffic_source", "event_dimensions", "ecommerce", "items",
    "collected_traffic_source", "session_traffic_source_last_click", "publisher",
]

# Record columns whose JSON is an array of objects rather than one object.
ARRAY_RECORD_COLUMNS = ["event_params", "user_properties", "items"]

# The 16 scalar export columns, in export order.
SCALAR_EXPORT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in RECORD_COLUMNS]

# Columns added by the landing step to describe the file a row came from.
LANDING_COLUMNS = ["land_day", "land_run", "land_file", "land_time"]

# Columns that tell two copies of one event apart without making them
# different events: the batch position and the landing file.
NON_IDENTITY_COLUMNS = ["batch_event_index"] + LANDING_COLUMNS

STAGING_SCHEMA = T.StructType([
    T.StructField("event_date", T.IntegerType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.StringType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_value_in_usd", T.DoubleType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("privacy_info", T.StringType()),
    T.StructField("user_properties", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("user_ltv", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("app_info", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("event_dimensions", T.StringType()),
    T.StructField("ecommerce", T.StringType()),
    T.StructField("items", T.StringType()),
    T.StructField("collected_traffic_source", T.StringType()),
    T.StructField("is_active_user", T.IntegerType()),
    T.StructField("batch_event_index", T.LongType()),
    T.StructField("batch_page_id", T.LongType()),
    T.StructField("batch_ordering_id", T.LongType()),
    T.StructField("session_traffic_source_last_click", T.StringType()),
    T.StructField("publisher", T.StringType()),
])

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

FACT_SCHEMA = T.StructType(
    [T.StructField("event_date", T.IntegerType()),
     T.StructField("event_time", _TS),
     T.StructField("user_first_touch_timestamp", _TS)]
    + [T.StructField(c, _S) for c in [
        "event_name", "user_pseudo_id", "platform",
        "geo_continent", "geo_country", "geo_sub_continent",
        "traffic_source_name", "traffic_source_medium", "traffic_source_source",
        "device_category", "device_mobile_brand_name", "device_mobile_model_name",
        "device_operating_system", "device_operating_system_version", "device_language",
        "device_is_limited_ad_tracking", "device_browser", "device_browser_version",
        "device_web_info_browser", "device_web_info_browser_version",
        "device_web_info_hostname",
        "main_category", "article_title", "sub_category", "campaign",
        "engaged_session_event"]]
    + [T.StructField(c, _L) for c in ["entrances", "ga_session_id", "ga_session_number"]]
    + [T.StructField(c, _S) for c in [
        "event_medium", "member_id_custom", "page_referrer", "page_location"]]
    + [T.StructField("engagement_time_msec", _L),
       T.StructField("post_id_custom", _S),
       T.StructField("user_session", _S)]
)

FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The first 24 fact columns identify a fact row; events agreeing on all of
# them are merged into one row.
FACT_KEY_COLUMNS = FACT_COLUMNS[:24]

STAGING_COMMENT = "Staged export events, one row per loaded event, nested records as JSON text"
FACT_COMMENT = "Flattened analytics events for dashboards, one row per merged event, partitioned by day"


@dataclass(frozen=True)
class Extract:
    """One text column read from a nested record: output name, record, path, width."""

    name: str
    record: str
    path: tuple[str, ...]
    width: int = 4000


@dataclass(frozen=True)
class Pivot:
    """One parameter pivoted into a column: the greatest value of ``key`` in ``slot``."""

    name: str
    key: str
    slot: str  # "string" or "int"


def _device_extracts(web_info_field: str) -> tuple[Extract, ...]:
    plain = [
        ("device_category", "category"),
        ("device_mobile_brand_name", "mobile_brand_name"),
        ("device_mobile_model_name", "mobile_model_name"),
        ("device_operating_system", "operating_system"),
        ("device_operating_system_version", "operating_system_version"),
        ("device_language", "language"),
        ("device_is_limited_ad_tracking", "is_limited_ad_tracking"),
        ("device_browser", "browser"),
        ("device_browser_version", "browser_version"),
    ]
    web = [
        ("device_web_info_browser", "browser"),
        ("device_web_info_browser_version", "browser_version"),
        ("device_web_info_hostname", "hostname"),
    ]
    return tuple(Extract(n, "device", (f,)) for n, f in plain) + tuple(
        Extract(n, "device", (web_info_field, f)) for n, f in web)


# Record fields read into fact columns, with their text widths in characters.
GEO_EXTRACTS = (
    Extract("geo_continent", "geo", ("continent",)),
    Extract("geo_country", "geo", ("country",)),
    Extract("geo_sub_continent", "geo", ("sub_continent",)),
)
TRAFFIC_SOURCE_EXTRACTS = (
    Extract("traffic_source_name", "traffic_source", ("name",), 128),
    Extract("traffic_source_medium", "traffic_source", ("medium",), 128),
    Extract("traffic_source_source", "traffic_source", ("source",), 32),
)

# Parameters pivoted into fact columns: output column, parameter key, value slot.
DEFAULT_PIVOTS = (
    Pivot("main_category", "main_category_custom", "string"),
    Pivot("article_title", "article_title", "string"),
    Pivot("sub_category", "sub_category_custom", "string"),
    Pivot("campaign", "campaign", "string"),
    Pivot("engaged_session_event", "engaged_session_event", "string"),
    Pivot("entrances", "entrances", "int"),
    Pivot("ga_session_id", "ga_session_id", "int"),
    Pivot("ga_session_number", "ga_session_number", "int"),
    Pivot("event_medium", "medium", "string"),
    Pivot("member_id_custom", "member_id_custom", "string"),
    Pivot("page_referrer", "page_referrer", "string"),
    Pivot("page_location", "page_location", "string"),
    Pivot("engagement_time_msec", "engagement_time_msec", "int"),
    Pivot("post_id_custom", "post_id_custom", "string"),
)


@dataclass(frozen=True)
class FlattenSpec:
    """How staged or landed events become fact rows.

    zone_mode
        ``"relabel"`` reads the UTC clock of an epoch as a wall clock in
        ``zone`` (the published behaviour); ``"convert"`` keeps the true instant.
    session_slot
        ``"string"`` builds ``user_session`` from the string slot of the session
        parameter only; ``"either"`` falls back to the integer slot.
    web_info_field
        Name of the device sub-record holding the web browser fields.
    keep_incomplete
        Keep events whose geo, device, traffic source or parameters are missing.
    collapse
        Merge events that agree on all 24 key columns.
    overflow
        What happens to text longer than its width: ``"null"``, ``"truncate"``
        or ``"keep"``.
    """

    zone: str = "Asia/Hong_Kong"
    zone_mode: str = "relabel"
    session_slot: str = "string"
    web_info_field: str = "webinfo"
    keep_incomplete: bool = False
    collapse: bool = True
    overflow: str = "null"
    text_width: int = 4000
    session_key: str = "ga_session_id"
    pivots: tuple[Pivot, ...] = DEFAULT_PIVOTS
    scalar_columns: tuple[str, ...] = ("event_name", "user_pseudo_id", "platform")
    extra_extracts: tuple[Extract, ...] = field(default=())

    def __post_init__(self):
        if self.zone_mode not in ("relabel", "convert"):
            raise ValueError(f"zone_mode must be 'relabel' or 'convert', not {self.zone_mode!r}")
        if self.session_slot not in ("string", "either"):
            raise ValueError(f"session_slot must be 'string' or 'either', not {self.session_slot!r}")
        if self.overflow not in ("null", "truncate", "keep"):
            raise ValueError(f"overflow must be 'null', 'truncate' or 'keep', not {self.overflow!r}")

    @property
    def extracts(self) -> tuple[Extract, ...]:
        return (GEO_EXTRACTS + TRAFFIC_SOURCE_EXTRACTS
                + _device_extracts(self.web_info_field) + self.extra_extracts)

    def with_options(self, **changes) -> "FlattenSpec":
        return replace(self, **changes)


DEFAULT_SPEC = FlattenSpec()
