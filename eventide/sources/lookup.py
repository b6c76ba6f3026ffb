"""A copy of the published facts that is arranged for looking up single clients.

Days stay partitions.  Within a day, rows are sorted by client over all files, and each row
group has the range of its clients and a Bloom filter of them.  A lookup reads the few row
groups that can hold the client and skips the rest.  Later days are appended as new partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import PARTITION_COLUMN, read_fact
from eventide.spec import FACT_COLUMNS

CLIENT = "user_pseudo_id"
ROW_GROUP_BYTES = 16 * 1024 * 1024


def add_days_for_lookup(facts: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Append the facts of new days to the copy at ``path``; rows and repeats are kept."""
    order = [PARTITION_COLUMN, CLIENT]
    (facts.select(*FACT_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("append").partitionBy(PARTITION_COLUMN).option("compression", "zstd")
     .option("parquet.block.size", row_group_bytes)
     .option(f"parquet.bloom.filter.enabled#{CLIENT}", "true").parquet(path))


def client_history(spark: SparkSession, path: str, client: str) -> DataFrame:
    """Every published row of one client, compared exactly; an unknown id has none."""
    return read_fact(spark, path).where(F.col(CLIENT) == client)


def latest_buyer(facts: DataFrame) -> str | None:
    """The client of the latest purchase; of several at once, the least id."""
    purchases = facts.where((F.col("event_name") == "purchase") & F.col(CLIENT).isNotNull())
    found = purchases.groupBy("event_time").agg(F.min(CLIENT).alias(CLIENT)).orderBy(F.desc("event_time")).first()
    return found and found[CLIENT]
