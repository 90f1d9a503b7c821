"""The stored device-day detail and the daily seen sets.

The detail table holds one row per (log_date, mid): the device's first
startup of that day, partitioned by log_date.  It is written by the streaming
DAU job and by batch upserts, both through `merge_detail`; the seen sets hold
one (set_key 'dau:yyyy-MM-dd', member) row per active device and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.schemas import DETAIL_COLUMNS, struct
from logbeam.sinks.keyed import add_members, merge_best

DETAIL_SCHEMA = struct(("uid", T.StringType()), ("os", T.StringType()), ("area", T.StringType()),
                       ("ch", T.StringType()), ("vs", T.StringType()), ("log_hour", T.StringType()),
                       ("ts", T.TimestampType()), ("line_id", T.LongType()), ("mid", T.StringType()),
                       ("log_date", T.DateType()))


def merge_detail(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Merge device-day rows into the detail table at `path`.

    Per (log_date, mid) the startup with the smallest (ts, line_id) wins; date
    partitions that `rows` does not touch are left alone, and merging the same
    rows again changes nothing.
    """
    merge_best(spark, path, rows.select(*DETAIL_COLUMNS, "line_id"), ["log_date", "mid"],
               ["ts", "line_id"], partition_by=["log_date"])


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DETAIL_SCHEMA).parquet(path).select(*DETAIL_COLUMNS)


def seen_members(rows: DataFrame) -> DataFrame:
    """Seen-set members (set_key 'dau:yyyy-MM-dd', member mid) of device-day rows."""
    return rows.select(F.concat(F.lit("dau:"), F.col("log_date").cast("string")).alias("set_key"),
                       F.col("mid").alias("member"))


def add_seen(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Add the devices of device-day rows to the seen sets at `path`; present members are skipped."""
    add_members(spark, path, seen_members(rows), ["set_key", "member"], ["set_key"])
