"""Column expressions for words and word windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Words between white space; an empty array for null and blank texts."""
    blank = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\r\x0b\x0c", "     "))
    return F.filter(F.split(blank, " +"), lambda w: w != "")


def window_hashes(tokens: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` tokens, in order; of the whole array when it is shorter."""
    def hashes(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, size)))
    return bound(tokens, hashes)
