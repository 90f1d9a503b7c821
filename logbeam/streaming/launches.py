"""Streaming device sessions per app launch.

An event belongs to the latest startup of its device at or before it, however
long ago that was.  So the join is made over stored lines and not in a state
store: micro-batches store startups and events under time buckets, and once no
line of a bucket can arrive any more, its events are tied to their launches.
Each device's latest launch and its open sessions are carried on to the next
buckets.  Everything is kept by batch id: a repeated micro-batch writes the same
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logbeam.functions.applog import non_empty, parse_app_lines
from logbeam.functions.timecols import MS_PER_HOUR, date_of
from logbeam.plans.events import interval_millis, merge_sessions, partial_sessions
from logbeam.schemas import struct
from logbeam.session import cut_lineage
from logbeam.sinks.keyed import read_stored, read_touched, write_batch
from logbeam.streaming.jobs import FRONTIER, LINE_LATENESS
from logbeam.streaming.runner import start

S, L, TS, D = T.StringType(), T.LongType(), T.TimestampType(), T.DateType()
LINES = struct(("mid", S), ("ts", TS), ("launch", TS), ("bucket", L), ("arrived", TS), ("day", D))
EVENTS = struct(("mid", S), ("ts", TS), ("launched_at", TS))
SESSIONS = struct(("mid", S), ("launched_at", TS), ("session_start", TS), ("session_end", TS), ("events", L))
LAUNCHES = struct(("mid", S), ("launch", TS))
_END_OF_INPUT = 1 << 62


def start_launch_sessions(lines: DataFrame, root: str, gap: str = "5 minutes", trigger: str = "10 seconds",
                          lateness: str = LINE_LATENESS, step_ms: int = MS_PER_HOUR) -> list[StreamingQuery]:
    """Tie each event to its launch, and append each session once it has closed.

    Takes raw collector lines, or the ingest stream's typed rows.  A bucket of
    `step_ms` closes `lateness` after its end, by arrival time, so a fast clock
    closes nothing early.
    """
    spark = lines.sparkSession
    if "kind" not in lines.columns:
        parsed = parse_app_lines(lines)
        lines = parsed.where(F.col("parsed") & non_empty(F.col("mid"))).withColumn("kind", F.col("log_type"))
    rows = lines.where(F.col("kind").isin("startup", "event")).select(
        "mid", "ts", F.when(F.col("kind") == "startup", F.col("ts")).alias("launch"),
        F.floor(F.unix_millis("ts") / step_ms).alias("bucket"), F.col("received_at").alias("arrived"), date_of("ts").alias("day"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/lines", batch_id, ["day"])
        own, _ = read_touched(spark, f"{root}/lines", LINES, batch_id, "day")
        newest = own.agg(F.floor((F.unix_millis(F.max("arrived")) - interval_millis(lateness)) / step_ms)).first()[0]
        if newest is not None:
            _close(spark, root, gap, step_ms, newest, batch_id)

    return [start(rows.writeStream.foreachBatch(sink), f"{root}/_checkpoints/launches", trigger)]


def with_launches(lines: DataFrame, before: DataFrame) -> DataFrame:
    """Events of `lines` with `launched_at`; `before` has each device's latest earlier launch.

    The latest launch is first sought within a device's bucket, then among its
    buckets, so the lines of a busy device are spread over tasks.
    """
    within = Window.partitionBy("mid", "bucket").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = lines.withColumn("near", F.max("launch").over(within)).where("launch IS NULL")
    ends = (lines.groupBy("mid", "bucket").agg(F.max("launch").alias("launch"))
            .unionByName(before.select("mid", F.lit(None).cast("long").alias("bucket"), "launch")))
    earlier = Window.partitionBy("mid").orderBy(F.asc_nulls_first("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("mid", "bucket", F.max("launch").over(earlier).alias("far"))
    return tied.join(ends, ["mid", "bucket"]).select("mid", "ts", F.coalesce("near", "far").alias("launched_at"))


def _close(spark: SparkSession, root: str, gap: str, step_ms: int, bucket: int, batch_id: int) -> None:
    """Tie the events of buckets before `bucket` to launches, and append the sessions that ended there."""
    def stored(name: str, schema: T.StructType) -> DataFrame:
        return read_stored(spark, f"{root}/{name}", T.StructType([*schema.fields, T.StructField("batch_id", L)]))

    steps = stored("frontier", struct(("bucket", L))).where(F.col("batch_id") < batch_id)
    last = steps.agg(F.max(F.struct(*FRONTIER.names)).alias("s")).select("s.*").first()
    if last.bucket is not None and last.bucket >= bucket:
        return
    lines = stored("lines", LINES).where((F.col("bucket") < bucket) & (F.col("batch_id") <= batch_id))
    if last.bucket is not None:
        since = F.timestamp_millis(F.lit(last.bucket * step_ms))
        lines = lines.where((F.col("day") >= date_of(since)) & (F.col("bucket") >= last.bucket))
    before = stored("launches", LAUNCHES).where(F.col("batch_id") == F.lit(last.batch_id)).drop("batch_id")
    events = cut_lineage(with_launches(lines.select("mid", "ts", "launch", "bucket"), before))
    write_batch(events, f"{root}/events", batch_id)
    launches = lines.where("launch IS NOT NULL").select("mid", "launch").unionByName(before)
    write_batch(launches.groupBy("mid").agg(F.max("launch").alias("launch")), f"{root}/launches", batch_id)

    # sessions are built per device and launch
    parts = partial_sessions(events.select(F.struct("mid", "launched_at").alias("mid"), "ts"), gap, step_ms)
    still = stored("open", SESSIONS).where(F.col("batch_id") == F.lit(last.batch_id)).select(
        F.struct("mid", "launched_at").alias("mid"), F.col("session_start").alias("first"),
        (F.col("session_end") - F.expr(f"INTERVAL {gap}")).alias("last"), "events")
    merged = merge_sessions(parts.select("mid", "first", "last", "events").unionByName(still), gap)
    merged = cut_lineage(merged.select("mid.*", "session_start", "session_end", "events"))
    # an event exactly at a session's end would still belong to it
    ended = F.unix_millis("session_end") < F.lit(bucket).cast("decimal(38,0)") * step_ms
    write_batch(merged.where(ended), f"{root}/sessions", batch_id)
    write_batch(merged.where(~ended), f"{root}/open", batch_id)
    write_batch(spark.range(1).select(F.lit(bucket).cast("long").alias("bucket")), f"{root}/frontier", batch_id)


def close_launch_sessions(spark: SparkSession, root: str, gap: str = "5 minutes", step_ms: int = MS_PER_HOUR) -> None:
    """Close everything once the input has ended for good; repeating it changes nothing."""
    last = read_stored(spark, f"{root}/lines", struct(("batch_id", L))).agg(F.max("batch_id")).first()[0]
    if last is not None:
        _close(spark, root, gap, step_ms, _END_OF_INPUT, last + 1)


def read_launch_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that have closed."""
    return read_stored(spark, f"{root}/sessions", SESSIONS).select(*SESSIONS.names)


def read_launched_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of closed buckets with the launch each belongs to."""
    return read_stored(spark, f"{root}/events", EVENTS).select(*EVENTS.names)
