"""Reading tables from a service that hands out rows in pages, as a Spark data source.

Export services such as warehouses and web APIs give a table's rows only page by page.
:func:`register_paged_source` makes such a service a format for ``spark.read`` and SQL::

    register_paged_source(spark, "analytics", service)
    spark.read.format("analytics").load("shop.events_*").where("table_suffix = '20250301'")
    spark.sql("CREATE TEMPORARY VIEW days USING analytics OPTIONS (path 'shop.events_*')")

A name may hold one ``*``.  All tables that match are read as one, and ``table_suffix`` has the
text that ``*`` stands for (empty for a single table).  Conditions on ``table_suffix`` decide which tables
are asked for pages at all.  Pages are shared out in runs, so many tasks fetch at once, and a task
holds one page at a time.  Runs grow with the number of pages unless ``pages_per_task`` is given.  A page is fetched again when the connection
fails.  A name without a table is an error.
"""

from __future__ import annotations

import fnmatch
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

SUFFIX = "table_suffix"
PAGES_PER_TASK = 4
MOST_TASKS = 1_000
ATTEMPTS = 5

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PageService(Protocol):
    """What a service must offer; instances travel to the tasks, so they must be picklable."""

    def tables(self) -> list[str]:
        """The full names of all tables."""

    def schema(self, table: str) -> StructType:
        """The columns of a table."""

    def pages(self, table: str) -> int:
        """How many pages a table has."""

    def fetch(self, table: str, page: int) -> pa.RecordBatch:
        """The rows of one page; an ``OSError`` means that it may be tried again."""


@dataclass
class PageRun(InputPartition):
    """Consecutive pages of one table."""

    table: str
    suffix: str
    first: int
    end: int


def matching_tables(names: list[str], wanted: str) -> dict[str, str]:
    """The tables that a name with at most one ``*`` matches, each with what ``*`` stands for."""
    if wanted.count("*") > 1:
        raise ValueError(f"a table name may hold one *, not {wanted!r}")
    before, _, after = wanted.partition("*")
    pattern = "*".join(part.replace("[", "[[]").replace("?", "[?]") for part in wanted.split("*"))
    found = {n: n[len(before):len(n) - len(after)] if "*" in wanted else "" for n in names if fnmatch.fnmatchcase(n, pattern)}
    if not found:
        raise ValueError(f"no table is named {wanted!r}")
    return found


def fetch_again(service: PageService, table: str, page: int, wait: float = 0.5) -> pa.RecordBatch:
    """A page, asked for anew after each failed connection, with growing pauses."""
    for attempt in range(1, ATTEMPTS):
        try:
            return service.fetch(table, page)
        except OSError:
            time.sleep(wait * 2 ** attempt)
    return service.fetch(table, page)


class PageReader(DataSourceReader):
    def __init__(self, service: PageService, tables: dict[str, str], pages_per_task: int | None = None):
        self.service, self.tables, self.pages_per_task = service, tables, pages_per_task

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            chosen = (f.value,) if isinstance(f, EqualTo) else f.value if isinstance(f, In) else None
            if chosen is None or f.attribute != (SUFFIX,):
                yield f
            else:
                self.tables = {t: s for t, s in self.tables.items() if s in chosen}

    def partitions(self) -> list[InputPartition]:
        counts = {table: self.service.pages(table) for table in self.tables}
        run = self.pages_per_task or max(PAGES_PER_TASK, -(-sum(counts.values()) // MOST_TASKS))
        runs = [PageRun(table, self.tables[table], first, min(first + run, pages))
                for table, pages in counts.items() for first in range(0, pages, run)]
        return runs or [PageRun("", "", 0, 0)]

    def read(self, run: PageRun) -> Iterator[pa.RecordBatch]:
        for page in range(run.first, run.end):
            batch = fetch_again(self.service, run.table, page)
            suffix = pa.array([run.suffix] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([suffix, *batch.columns], [SUFFIX, *batch.schema.names])


def register_paged_source(spark: SparkSession, name: str, service: PageService) -> None:
    """Make ``service`` readable as format ``name`` in this session."""
    class PagedTables(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def _found(self) -> dict[str, str]:
            return matching_tables(service.tables(), self.options.get("path", ""))

        def schema(self) -> StructType:
            columns = service.schema(next(iter(self._found())))
            return StructType([StructField(SUFFIX, StringType()), *columns.fields])

        def reader(self, schema: StructType) -> DataSourceReader:
            return PageReader(service, self._found(), int(self.options.get("pages_per_task", 0)) or None)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedTables)
