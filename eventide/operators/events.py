"""Event-level building blocks shared by the reports.

* :func:`distinct_events` — one row per event: landed rows that agree on all
  export columns except the batch position are copies of one event (exact
  repeats, re-sent copies, re-landed days).
* :func:`param` — the greatest value of one parameter key in one value slot
  among an event's own parameters, computed on the array (no explode).
* :func:`sessions` — events carrying a client id and an integer session id,
  the key of a reported session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.epoch import local_date_of_micros, local_day_key_of_micros
from eventide.spec import EXPORT_COLUMNS

# Fixed UTC offset of the property's reporting day (the site reports in UTC+8).
PROPERTY_UTC_OFFSET_HOURS = 8

# Export columns that identify an event; the batch position is left out, so
# re-sent copies count once.
EVENT_IDENTITY_COLUMNS = [c for c in EXPORT_COLUMNS if c != "batch_event_index"]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the values of ``columns``, nested records included: 32 bytes that stand for a wide row.

    Rows with equal values, NULLs included, have equal digests.  As in a grouping, -0.0 equals 0.0.
    """
    text = F.to_json(F.struct(*columns))
    # Quotes inside of values are escaped, so only a field's own number matches.
    plain = F.when(F.contains(text, F.lit(':-0.0')), F.regexp_replace(text, r'(?<!\\)":-0\.0(?=[,}])', '":0.0')).otherwise(text)
    return F.unhex(F.sha2(plain, 256))


def distinct_events(landed: DataFrame, columns: list[str] | None = None, params: list[str] | None = None) -> DataFrame:
    """One row per event, over the export columns other than ``batch_event_index``.

    Copies are found by digest, so a single exchange carries the digests and only those
    columns that the caller goes on to use; copies inside an input split go before it.
    With ``columns``, only these are returned: ``device.category`` gives a ``device`` with that
    field alone, and ``params`` gives ``event_params`` with these keys alone.  Wide records
    then never leave the task that reads them.
    """
    if columns is not None:
        fields = {}
        for c in columns:
            fields.setdefault(c.split(".")[0], []).append(c)
        used = [F.struct(*paths).alias(name) if "." in paths[0] else F.col(name) for name, paths in fields.items()]
        if params:
            used.append(F.filter("event_params", lambda p: p["key"].isin(params)).alias("event_params"))
        # Equal digests have equal columns, so these add no groups.
        return landed.select(row_digest(EVENT_IDENTITY_COLUMNS).alias("_event"), *used).distinct().drop("_event")
    events = landed.select(*EVENT_IDENTITY_COLUMNS, row_digest(EVENT_IDENTITY_COLUMNS).alias("_event"))
    return events.groupBy("_event").agg(*[F.first(c).alias(c) for c in EVENT_IDENTITY_COLUMNS]).drop("_event")


def write_event_table(landed: DataFrame, path: str) -> None:
    """Materialise the distinct events once, partitioned by ``event_date``.

    Reports over a large landing should read this table instead of
    deduplicating the landed rows again each time; a report's own filters on
    ``event_date`` then prune partitions.  Each copy group keeps its least
    ``batch_event_index``, like the deduplicating stream.
    """
    (landed.groupBy(*EVENT_IDENTITY_COLUMNS)
     .agg(F.min("batch_event_index").alias("batch_event_index"))
     .select(*EXPORT_COLUMNS).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("event_date").parquet(path))


def read_event_table(spark, path: str, landed_schema) -> DataFrame:
    """The materialised distinct events, in the identity columns of :func:`distinct_events`."""
    schema = type(landed_schema)([f for f in landed_schema.fields if f.name in EXPORT_COLUMNS])
    return spark.read.schema(schema).parquet(path).select(*EVENT_IDENTITY_COLUMNS)


def distinct_rows(landed: DataFrame) -> DataFrame:
    """One row per distinct landed row over all 30 export columns."""
    return landed.select(*EXPORT_COLUMNS).dropDuplicates()


_SLOTS = {"string": "string_value", "int": "int_value", "double": "double_value"}


def param(key: str, slot: str = "string", params: str | Column = "event_params") -> Column:
    """Greatest value of parameter ``key`` (exact match) in ``slot`` within one event."""
    arr = F.col(params) if isinstance(params, str) else params
    field = _SLOTS[slot]
    return F.array_max(F.transform(F.filter(arr, lambda p: p["key"] == F.lit(key)),
                                   lambda p: p["value"][field]))


def session_id() -> Column:
    return param("ga_session_id", "int")


def sessions(events: DataFrame) -> DataFrame:
    """Events belonging to a reported session, with ``ga_session_id`` as a column."""
    return (events.withColumn("ga_session_id", session_id())
            .filter(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))


def property_date(micros) -> Column:
    """Date of an epoch (microseconds) in the property's reporting zone."""
    return local_date_of_micros(micros, PROPERTY_UTC_OFFSET_HOURS)


def property_day_key(micros) -> Column:
    """``yyyymmdd`` of an epoch (microseconds) in the property's reporting zone."""
    return local_day_key_of_micros(micros, PROPERTY_UTC_OFFSET_HOURS)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def count_distinct_where(cond: Column, *cols) -> Column:
    return F.countDistinct(*[F.when(cond, F.col(c) if isinstance(c, str) else c) for c in cols])
