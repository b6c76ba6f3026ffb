"""Epoch conversions for export times.

Export times are integers: microseconds (or milliseconds) since
1970-01-01 00:00:00 UTC.  Dashboards want timestamps.  Three conversions are
offered, as column expressions and as SQL functions callable by name:

* ``unix_ms_to_timestamp(x)`` and ``unix_micro_to_timestamp(x)`` give the
  zoneless UTC clock reading (``TIMESTAMP_NTZ``), independent of the session
  time zone;
* ``unix_micro_to_timestamp_tz(x, zone DEFAULT 'UTC')`` reads that UTC clock
  as a wall clock in ``zone`` and returns the instant it names.  For
  ``Asia/Hong_Kong`` this is the epoch minus eight hours; the published fact
  table stores event times this way.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.functions._cols import as_col

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def epoch_millis_to_timestamp(c) -> Column:
    """Epoch milliseconds to a zoneless timestamp (exact to the millisecond)."""
    return F.timestamp_add("MILLISECOND", as_col(c), F.expr(EPOCH_NTZ))


def epoch_micros_to_timestamp(c) -> Column:
    """Epoch microseconds to a zoneless timestamp (exact to the microsecond)."""
    return F.timestamp_add("MICROSECOND", as_col(c), F.expr(EPOCH_NTZ))


def epoch_micros_to_zoned(c, zone: str = "UTC", mode: str = "relabel") -> Column:
    """Epoch microseconds to an instant.

    ``mode="relabel"`` labels the UTC clock reading with ``zone``: the result is
    the instant whose wall clock in ``zone`` equals the UTC clock of the epoch.
    ``mode="convert"`` returns the true instant of the epoch.  Neither depends
    on the session time zone.
    """
    ts = F.timestamp_micros(as_col(c))
    if mode == "convert":
        return ts
    if mode != "relabel":
        raise ValueError(f"mode must be 'relabel' or 'convert', not {mode!r}")
    return F.to_utc_timestamp(ts, zone)


def floor_div(c, divisor: int) -> Column:
    """Exact integer floor division (also for negative values)."""
    c = as_col(c).cast("bigint")
    return F.call_function("div", c - F.pmod(c, F.lit(divisor)), F.lit(divisor))


def epoch_micros_to_millis(c) -> Column:
    """floor(micros / 1000), exactly."""
    return floor_div(c, 1000)


def local_date_of_micros(c, offset_hours: int) -> Column:
    """Calendar date, at a fixed UTC offset, of an epoch in microseconds."""
    shifted = as_col(c) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(floor_div(shifted, MICROS_PER_DAY).cast("int"))


def local_day_key_of_micros(c, offset_hours: int) -> Column:
    """``yyyymmdd`` text of the date, at a fixed UTC offset, of an epoch in microseconds."""
    return F.date_format(local_date_of_micros(c, offset_hours), "yyyyMMdd")


def local_hour_of_micros(c, offset_hours: int) -> Column:
    """Hour of day (0-23), at a fixed UTC offset, of an epoch in microseconds."""
    shifted = as_col(c) + F.lit(offset_hours * MICROS_PER_HOUR)
    return floor_div(F.pmod(shifted, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_date_of_timestamp(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(as_col(c)), MICROS_PER_DAY).cast("int"))


# Signature and body of each SQL function; the optimizer inlines the bodies.
SQL_FUNCTIONS = {
    "unix_ms_to_timestamp":
        f"(x BIGINT) RETURNS TIMESTAMP_NTZ RETURN timestampadd(MILLISECOND, x, {EPOCH_NTZ})",
    "unix_micro_to_timestamp":
        f"(x BIGINT) RETURNS TIMESTAMP_NTZ RETURN timestampadd(MICROSECOND, x, {EPOCH_NTZ})",
    "unix_micro_to_timestamp_tz":
        "(x BIGINT, zone STRING DEFAULT 'UTC') RETURNS TIMESTAMP RETURN to_utc_timestamp(timestamp_micros(x), zone)",
}


def register_epoch_functions(spark: SparkSession) -> list[str]:
    """Make the three epoch conversions callable by name from SQL in this session."""
    for name, definition in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    return list(SQL_FUNCTIONS)


def install_epoch_functions(spark: SparkSession, database: str = "default") -> list[str]:
    """Store the three epoch conversions in the catalog, for every session that uses it.

    Installing them again replaces them.  They last as long as the catalog does: with a
    persistent metastore they outlive the application.
    """
    for name, definition in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION `{database}`.{name}{definition}")
    return [f"{database}.{name}" for name in SQL_FUNCTIONS]
