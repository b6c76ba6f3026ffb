"""Flatten rules on hand-built events, plan shape, and agreement of input encodings.

All events here are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.records import parse_record
from eventide.spec import  STAGING_SCHEMA

BASE_TS = 1725235200123456  # 2024-09-02 00:00:00.123456 UTC


def _params(*items):
    out = []
    for key, sv, iv in items:
        out.append({"key": key, "value": {"string_value": sv, "int_value": iv,
                                          "double_value": None}})
    return out


def staged_row(**over):
    """One staging row (records as JSON text); keyword overrides replace fields."""
    row = {c: None for c in STAGING_SCHEMA.fieldNames()}
    row.update(
        event_date=20240902, event_timestamp=BASE_TS, event_name="page_view",
        user_pseudo_id="u1", platform="WEB", user_first_touch_timestamp=BASE_TS - 10**6,
        event_bundle_sequence_id=1, stream_id="s", batch_event_index=0,
        geo=json.dumps({"continent": "Asia", "country": "Hong Kong", "sub_continent": "Eastern Asia"}),
        device=json.dumps({"category": "mobile", "browser": "Safari",
                           "webinfo": {"browser": "Safari", "browser_version": "17",
                                       "hostname": "m.example"}}),
        traffic_source=json.dumps({"name": "(direct)", "medium": "(none)", "source": "google"}),
        event_params=json.dumps(_params(("page_location", "https://x.example/a", None),
                                        ("engagement_time_msec", None, 5))),
    )
    row.update(over)
    return row


def staged(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in STAGING_SCHEMA.fieldNames()) for r in rows],
                                 STAGING_SCHEMA)


def test_text_counts_as_json_only_as_a_whole(spark):
    cases = {'{"a":1} junk': None, '{"a":1}}': None, '{"a":1}]': None, '1,2': None, "": None, None: None, '{"a":': None,
             ' {"a":1,"a":2} ': '{"a":2}', "[1]": "[1]", "null": "null", '"x"': "x", '{"a":[1,{"b":null}]}': '{"a":[1,{"b":null}]}'}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", F.coalesce(parse_record("t").cast("string"), F.when(F.is_variant_null(parse_record("t")), "null"))).collect()
    assert dict(map(tuple, found)) == cases
