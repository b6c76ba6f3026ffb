"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read again: computed once, and of known size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows, broadcast if it has at most ``most_rows``."""
    return F.broadcast(table) if table.count() <= most_rows else table
