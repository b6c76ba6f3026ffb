"""Shuffles a table uniformly in two passes and deals it out to shards.

Pass one scatters rows by a seeded hash into buckets that fit in memory.  Pass
two shuffles each bucket with Fisher-Yates and writes it.  Reading the buckets
one after the other gives a random order of the whole table, which is dealt out
in turn, so that shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_work_dir

# Bucket offsets (16 bytes each) are broadcast up to this many, and joined by shuffle beyond.
BROADCAST_BUCKETS = 100_000


def row_bytes(text: str = "text") -> F.Column:
    """UTF-8 bytes of the text (none when null) and 16 for the other fields."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 17, size: F.Column | None = None,
                        bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows of ``df`` as one struct column ``row``, with ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps in each shard.  Rows are scattered by
    their place in the input, so copies and hot keys spread evenly.  ``size``
    measures a row; buckets hold about ``bucket_bytes``.  Nulls, empty texts and
    repeated rows are kept as they are.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    total = df.agg(F.sum(size if size is not None else row_bytes())).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    path = new_work_dir(spark, "shuffled")
    (df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
     .select("row", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).alias("bucket"))
     .repartition(buckets, "bucket")
     .groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
     .select("bucket", F.posexplode("rows").alias("position", "row"))
     .write.parquet(path))
    shuffled = spark.read.parquet(path)
    # One row per bucket, so the running sum stays far smaller than the table.
    before = (shuffled.groupBy("bucket").count()
              .select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count"))
                      .alias("before")))
    if buckets <= BROADCAST_BUCKETS:
        before = F.broadcast(before)
    place = F.col("before") + F.col("position")
    return shuffled.join(before, "bucket").select(
        "row", (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))
