"""The paged source with a service that the test makes up and that fails now and then."""

from __future__ import annotations

import os
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import types as T

from eventide.sources import paged

cloudpickle.register_pickle_by_value(sys.modules[__name__])
SIZES = {"shop.events_1": 7, "shop.events_2": 0, "shop.events_30": 3, "shop.other": 1}


class Flaky:
    """Pages of two rows; each page fails on its first try, and what was fetched is noted in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def tables(self):
        return list(SIZES)

    def schema(self, table):
        return T.StructType().add("n", "long")

    def pages(self, table):
        return -(-SIZES[table] // 2)

    def fetch(self, table, page):
        note = f"{self.folder}/{table}-{page}"
        if not os.path.exists(note):
            open(note, "w").close()
            raise ConnectionError("made up for the test")
        return pa.RecordBatch.from_pydict({"n": list(range(2 * page, min(2 * page + 2, SIZES[table])))})


@pytest.mark.parametrize("pages_per_task", [1, 100])
def test_wildcards_retries_and_chosen_tables(spark, scratch, pages_per_task):
    paged.register_paged_source(spark, "flaky", Flaky(scratch))
    reader = spark.read.format("flaky").option("pages_per_task", pages_per_task)
    chosen = reader.load("shop.events_*").where("table_suffix IN ('30', '2') AND n > 0")
    assert sorted(map(tuple, chosen.collect())) == [("30", 1), ("30", 2)]
    assert sorted(os.listdir(scratch)) == ["shop.events_30-0", "shop.events_30-1"]
    assert reader.load("shop.events_*").where("table_suffix = 'x'").count() == 0
    everything = reader.load("shop.events_*").collect()
    assert sorted(map(tuple, everything)) == sorted((t[12:], i) for t, n in SIZES.items() if "events" in t for i in range(n))
    assert [tuple(r) for r in reader.load("shop.other").collect()] == [("", 0)]


def test_unknown_names_are_errors(spark, scratch):
    paged.register_paged_source(spark, "flaky", Flaky(scratch))
    for name in ("shop.none_*", "shop.events", "shop.*_*"):
        with pytest.raises(Exception, match="no table is named|may hold one"):
            spark.read.format("flaky").load(name).collect()
