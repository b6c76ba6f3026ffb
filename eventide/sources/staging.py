"""Loading landed export files into the staging table.

Staging has a fixed 30-column schema: typed scalars, ``event_date`` as an
integer day, ``is_active_user`` as 0/1, and the 14 nested records as JSON
text (NULL fields written as JSON null, arrays in order).  A loaded row maps
one to one to a landed row; re-landed rows are loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.records import records_to_json
from eventide.spec import RECORD_COLUMNS, STAGING_SCHEMA


def conform_staging_schema(df: DataFrame, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Give export rows the staging names, order and types.

    Day text becomes its integer (NULL if not a number); a boolean flag
    becomes 1/0; nested records become JSON text; absent columns are typed
    NULLs.  Columns not in the schema are dropped.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if f.name in RECORD_COLUMNS and isinstance(f.dataType, T.StringType) and not isinstance(
                src, T.StringType):
            c = records_to_json(c)
        elif isinstance(src, T.BooleanType) and isinstance(f.dataType, T.IntegralType):
            c = c.cast("int")
        elif isinstance(src, T.StringType) and isinstance(f.dataType, T.IntegralType):
            c = c.try_cast(f.dataType)
        elif src != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_staging(landed: DataFrame, staging_path: str | None = None,
                 mode: str = "append") -> DataFrame:
    """Conform landed rows to staging and, if a path is given, write them there."""
    staged = conform_staging_schema(landed)
    if staging_path is not None:
        staged.write.mode(mode).parquet(staging_path)
    return staged


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
