"""The store of parsed records against Python's own JSON reader."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from eventide import jobs
from eventide.spec import RECORD_COLUMNS


def paths_of(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    if kind == "object":
        for name, x in value.items():
            yield from paths_of(x, f"{path}.{name}")
    elif kind == "array":
        for x in value:
            yield from paths_of(x, f"{path}[*]")


def expected_fields(rows) -> dict:
    counts, held = Counter(), Counter()
    for row in rows:
        for record in RECORD_COLUMNS:
            try:
                found = Counter(paths_of(json.loads(row[record] or "")))
            except ValueError:
                continue
            for (path, kind), n in found.items():
                counts[record, path, kind] += n
                held[record, path, kind] += 1
    return {k: (held[k], n) for k, n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_equal_plain_json(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.typed_record_store(spark, tables).collect()}
    assert got == expected_fields(spark.read.parquet(f"{tables}/staged_events.parquet").select(*RECORD_COLUMNS).collect())
