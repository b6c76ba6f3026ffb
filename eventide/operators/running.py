"""Running totals and neighbouring rows within a key that may hold any share of the rows.

A window over such a key would sort all its rows in one task.  Here rows are cut into
buckets (an hour of a client, a thousand positions of a session).  Windows run within the
buckets, and a series with one row per bucket carries totals from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 10_000


def running_totals(rows: DataFrame, keys: list[str], bucket: str, order: list[str], totals: dict[str, Column],
                   backwards: bool = False) -> DataFrame:
    """``rows`` with sums over the rows of their key up to and including each one.

    ``bucket`` must not fall along ``order``; keys and buckets are never NULL.  ``backwards``
    sums from each row to the key's last one instead.  Rows that tie in ``order`` come in any
    order, so make it complete where that matters.
    """
    def by(names: list[str]) -> list[Column]:
        return [F.col(c).desc() if backwards else F.col(c).asc() for c in names]
    within = Window.partitionBy(*keys, bucket).orderBy(*by(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(*by([bucket])).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, bucket).agg(*[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    before = sums.select(*keys, bucket, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    inner = rows.select("*", *[F.sum(c).over(within).alias(n) for n, c in totals.items()])
    return inner.join(before, [*keys, bucket]).select(
        *rows.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in totals])


def with_previous(rows: DataFrame, keys: list[str], position: str, column: str, names: list[str], chunk: int = CHUNK) -> DataFrame:
    """``rows`` with ``column`` of the rows one, two and more positions before, named by ``names``.

    ``position`` numbers the rows of each key without gaps.  The last rows of a chunk of
    positions are copied to the next chunk, so that its first rows find them.
    """
    own = F.floor(F.col(position) / chunk)
    near_end = F.pmod(F.col(position), F.lit(chunk)) >= chunk - len(names)
    spread = rows.withColumn("_chunk", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    found = spread.select("*", *[F.lag(column, i + 1).over(window).alias(n) for i, n in enumerate(names)])
    return found.where(F.col("_chunk") == own).drop("_chunk")
