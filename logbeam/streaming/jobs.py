"""Streaming jobs.

Each `start_*` function takes a streaming DataFrame, an output folder and a
trigger, starts its queries and returns them; each `read_*` function reads the
job's result from the output folder.

Stateful aggregates run in update mode: every micro-batch emits the current
value of each key it touched, and foreachBatch stores those rows under the
batch id (`sinks.keyed.write_batch`), so the work per micro-batch grows with
the batch, not with the stored history, and a replayed batch overwrites its
own files.  Readers take the best version per key; because the aggregates are
monotone (earliest startup, running counts) that is the current value, also
for windows still open when a bounded replay ends.

Jobs that must count every row keep no state: a watermark would follow the
fastest clock and drop what ordinary devices send afterwards.  They reduce each micro-batch by itself
and store partial results; readers take the earliest or add counts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logbeam.functions.applog import (STARTUP_FIELDS, non_empty,
                                      parse_app_lines, parse_object, valid_of_type)
from logbeam.functions.text import words
from logbeam.functions.timecols import MS_PER_DAY, MS_PER_HOUR, date_of, hour_of
from logbeam.operators.dedup import best_per_key
from logbeam.plans.detail import DETAIL_SCHEMA
from logbeam.plans.events import interval_millis, merge_sessions, partial_sessions
from logbeam.plans.windows import rank_words
from logbeam.schemas import DETAIL_COLUMNS, struct
from logbeam.session import bound_shuffles, bound_splits, cut_lineage
from logbeam.sinks.generations import read_rows, store_rows
from logbeam.sinks.keyed import add_members, read_best, read_stored, read_touched, write_batch
from logbeam.streaming.runner import start

# Lines reach the topic at most two days after their event time; the default
# lateness keeps all of them, with room for clock skew.
LINE_LATENESS = "3 days"
# Rows of the text stream are at most two minutes out of order.
TEXT_LATENESS = "3 minutes"

S, L, TS, D = T.StringType(), T.LongType(), T.TimestampType(), T.DateType()


def _chk(root: str, name: str) -> str:
    return f"{root}/_checkpoints/{name}"


def _foreach(df: DataFrame, fn, root: str, name: str, trigger: str, mode: str = "update",
             reuse: bool = False) -> StreamingQuery:
    """Drain a streaming DataFrame through `fn(batch, batch_id)`.

    Stateful sinks read their micro-batch once and read anything else back
    from what they stored, so their batch is not cached.  Stateless sinks that
    write one batch several times (`reuse`) cache it, so the source is not
    read and parsed again for every write.
    """
    bound_splits(df.sparkSession)
    if not reuse:
        return start(df.writeStream.outputMode(mode).foreachBatch(fn), _chk(root, name), trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return start(df.writeStream.outputMode(mode).foreachBatch(run), _chk(root, name), trigger)


def _valid(lines: DataFrame, kind: str) -> DataFrame:
    """Valid startups or events of a stream: raw collector lines are parsed
    here; rows of the ingest stream (with a `kind` column) are already typed."""
    if "kind" in lines.columns:
        return lines.where(F.col("kind") == kind)
    return valid_of_type(parse_app_lines(lines), kind)


def start_ingest(lines: DataFrame, root: str, trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Parse the collector topic once, as a stream, into `<root>/lines`,
    partitioned by kind (startup, event, other, rejected) and log_date.

    The file sink commits each micro-batch exactly once; other streaming jobs
    read the folder as a stream of typed rows (`typed_line_stream`) instead of
    parsing the topic again, and `kind=rejected` is the quarantine.
    """
    from logbeam.plans.ingest import typed_lines
    writer = (typed_lines(lines).writeStream.format("parquet").option("path", f"{root}/lines")
              .partitionBy("kind", "log_date").outputMode("append"))
    return [start(writer, _chk(root, "ingest"), trigger)]


def typed_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingest stream's typed rows, read back as a stream."""
    from logbeam.plans.ingest import typed_lines
    from logbeam.schemas import APP_LOG_RAW
    schema = typed_lines(spark.createDataFrame([], APP_LOG_RAW)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root}/lines")


def _quarantine(parsed: DataFrame, root: str, trigger: str) -> StreamingQuery:
    rejects = parsed.where(~F.col("parsed")).select("line_id", "received_at", "line")
    writer = rejects.writeStream.format("parquet").option("path", f"{root}/rejects").outputMode("append")
    return start(writer, _chk(root, "rejects"), trigger)


def _window_cols(w: str = "w") -> list:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end"),
            date_of(F.col(f"{w}.start")).alias("window_date")]


def _closed(arrived: str, lateness: str) -> Column:
    """The date before which nothing can arrive any more, from arrival times."""
    return F.max(date_of(F.col(arrived) - F.expr(f"INTERVAL {lateness}")))


def _touched(spark: SparkSession, path: str, schema, dates: list[str], batch_id: int) -> DataFrame:
    """All stored rows of the windows that micro-batch `batch_id` wrote; it touched `dates`."""
    stored = read_rows(spark, path, schema, "window_date", dates)
    bound_shuffles(stored)
    touched = stored.where(F.col("batch_id") == batch_id).select("window_start").distinct()
    return stored.join(touched, "window_start", "left_semi")


def _latest(rows: DataFrame) -> DataFrame:
    """Of each window, the rows of the latest micro-batch that wrote it."""
    last = F.max("batch_id").over(Window.partitionBy("window_start"))
    return rows.withColumn("_last", last).where("batch_id = _last").drop("_last")


# ------------------------------------------------------------------ DAU

SEEN_SCHEMA = struct(("member", S), ("set_key", S))


def start_dau_stream(lines: DataFrame, root: str, trigger: str = "5 seconds",
                     lateness: str = LINE_LATENESS) -> list[StreamingQuery]:
    """Daily active devices from the collector topic.

    Valid startups are reduced per UTC day and device to the startup with the
    smallest (ts, line_id), whose changes each micro-batch stores under
    log_date, and a watermarked deduplication adds each device to its day's
    seen set.  The watermark follows event time, but never runs ahead of a line's
    arrival: a device whose clock is fast cannot make ordinary lines late.  Given raw
    collector lines, a third query quarantines rejected lines; given the ingest
    stream's typed rows, the topic is not parsed again (the ingest stream keeps
    the rejects).
    """
    starts = _valid(lines, "startup").select("line_id", "ts", *STARTUP_FIELDS, date_of("ts").alias("day"),
                                             F.least("ts", "received_at").alias("clock"))
    firsts = (starts.withWatermark("clock", lateness)
              .groupBy(F.window("clock", "1 day").alias("w"), "day", "mid")
              .agg(F.min(F.struct("ts", "line_id", "uid", "os", "area", "ch", "vs")).alias("f")))

    def detail_sink(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.groupBy(F.col("day").alias("log_date"), "mid").agg(F.min("f").alias("f"))
                .select("log_date", "mid", "f.*"))
        rows = rows.withColumn("log_hour", hour_of("ts")).select(*DETAIL_SCHEMA.names)
        write_batch(rows, f"{root}/detail", batch_id, ["log_date"])

    opened = F.timestamp_millis(F.unix_millis("clock") - F.pmod(F.unix_millis("clock"), F.lit(MS_PER_DAY)))
    new_members = (starts.select(opened.alias("opened"), "day", "mid").withWatermark("opened", lateness)
                   .dropDuplicates(["opened", "day", "mid"]))

    def seen_sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("mid").alias("member"),
                            F.concat(F.lit("dau:"), F.col("day").cast("string")).alias("set_key"))
        add_members(rows.sparkSession, f"{root}/seen", rows, ["set_key", "member"], ["set_key"])

    queries = [_foreach(firsts, detail_sink, root, "dau", trigger),
               _foreach(new_members, seen_sink, root, "seen", trigger, mode="append")]
    if "kind" not in lines.columns:
        queries.append(_quarantine(parse_app_lines(lines), root, trigger))
    return queries


def read_dau_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per (log_date, mid): the earliest stored version."""
    best = read_best(spark, f"{root}/detail", DETAIL_SCHEMA, ["log_date", "mid"], ["ts", "line_id"])
    return best.select(*DETAIL_COLUMNS)


def read_seen_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/seen", SEEN_SCHEMA).select("set_key", "member").distinct()


AUDIT_MEMBERS = struct(("member", S), ("lines", L), ("log_date", D))
AUDIT_COUNTS = struct(("log_date", D), ("raw_rows", L), ("after_seen", L), ("after_dedup", L))


def start_dau_audit(lines: DataFrame, seen: DataFrame, root: str, trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Count, per micro-batch and date, the startup lines, those of devices not yet
    in the date's seen set, and the distinct devices among these.

    `seen` holds the sets (set_key, member) as they stand when the job first
    starts.  The devices of each micro-batch join them (`read_grown_sets`): they are
    stored by batch id, and a micro-batch is compared with earlier ones only.  Run again after a
    failure, it finds the same sets, and no line counts twice.
    """
    spark = lines.sparkSession
    starts = _valid(lines, "startup").select("mid", date_of("ts").alias("log_date"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        members = batch.groupBy("log_date", F.col("mid").alias("member")).agg(F.count(F.lit(1)).alias("lines"))
        write_batch(members, f"{root}/seen", batch_id, ["log_date"])
        own, stored = read_touched(spark, f"{root}/seen", AUDIT_MEMBERS, batch_id, "log_date")
        touched = [f"dau:{r[0]}" for r in own.select("log_date").distinct().collect()]
        before = seen.where(F.col("set_key").isin(touched)).select(F.substring("set_key", 5, 10).cast("date").alias("log_date"), "member")
        earlier = stored.where(F.col("batch_id") < batch_id).select("log_date", "member")
        known = before.unionByName(earlier).distinct().withColumn("known", F.lit(True))
        new = F.col("known").isNull()
        counts = own.join(known, ["log_date", "member"], "left").groupBy("log_date").agg(
            F.sum("lines").alias("raw_rows"), F.coalesce(F.sum(F.when(new, F.col("lines"))), F.lit(0)).alias("after_seen"),
            F.count_if(new).alias("after_dedup"))
        write_batch(counts.coalesce(1), f"{root}/counts", batch_id)

    return [_foreach(starts, sink, root, "audit", trigger, mode="append")]


def read_grown_sets(spark: SparkSession, seen: DataFrame, root: str) -> DataFrame:
    """The seen sets with the devices that the audited stream has added."""
    added = read_stored(spark, f"{root}/seen", AUDIT_MEMBERS)
    added = added.select(F.concat(F.lit("dau:"), F.col("log_date").cast("string")).alias("set_key"), "member")
    return seen.select("set_key", "member").unionByName(added).distinct()


def read_dau_audit(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all micro-batches, added up per date."""
    counts = read_stored(spark, f"{root}/counts", AUDIT_COUNTS)
    return counts.groupBy("log_date").agg(*[F.sum(c).alias(c) for c in ("raw_rows", "after_seen", "after_dedup")])


# ------------------------------------------------------------------ area jobs


def start_region_device_os(lines: DataFrame, root: str, area: str = "beijing",
                           trigger: str = "5 seconds") -> list[StreamingQuery]:
    """All-time distinct devices per OS in one area, kept as (os, mid) member sets.

    The state store drops pairs already seen, so each pair is emitted once, in
    the micro-batch that first sees it, and stored under that batch.
    """
    starts = _valid(lines, "startup").where(F.col("area") == area)
    pairs = starts.select("os", "mid").dropDuplicates(["os", "mid"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/members", batch_id)

    return [_foreach(pairs, sink, root, "members", trigger, mode="append")]


def read_region_device_os(spark: SparkSession, root: str) -> DataFrame:
    members = read_stored(spark, f"{root}/members", struct(("os", S), ("mid", S)))
    return members.groupBy("os").agg(F.count_distinct("mid").alias("devices"))


KEPT_SCHEMA = struct(("window_start", TS), ("window_end", TS), ("uid", S), ("ts", TS), ("line_id", L),
                     ("os", S), ("window_date", D))
PERIOD_COUNTS = struct(("window_start", TS), ("window_end", TS), ("os", S), ("users", L), ("window_date", D))


def _kept_rows(rows: DataFrame) -> DataFrame:
    return best_per_key(rows, ["window_start", "uid"], ["ts", "line_id"], ["window_end", "os", "window_date", "batch_id"])


def start_region_user_period(lines: DataFrame, root: str, area: str = "beijing", period: str = "7 seconds",
                             trigger: str = "7 seconds", lateness: str = LINE_LATENESS) -> list[StreamingQuery]:
    """Distinct users of one area per period, split by the OS of each user's kept row.

    Per (period, uid) the startup with the smallest (ts, line_id) is kept, and rows
    behind the watermark are dropped.  The watermark never runs ahead of a line's
    arrival, so a fast clock makes no other line late.  Each micro-batch stores the
    kept rows that changed, then recounts the periods it touched; the latest count
    of a period replaces earlier ones.
    """
    spark = lines.sparkSession
    starts = _valid(lines, "startup").where((F.col("area") == area) & non_empty(F.col("uid")))
    start_ms = F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), interval_millis(period))
    kept = (starts.select(F.timestamp_millis(start_ms).alias("window_start"), "uid", "ts", "line_id", "os",
                          F.least("ts", "received_at").alias("clock"))
            .withWatermark("clock", lateness).groupBy(F.window("clock", "1 day").alias("w"), "window_start", "uid")
            .agg(F.min(F.struct("ts", "line_id", "os")).alias("k")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("window_start", "uid").agg(F.min("k").alias("k"), F.max("w.start").alias("opened"))
        rows = rows.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {period}")).alias("window_end"),
                           date_of("window_start").alias("window_date"), "uid", "k.*", "opened")
        dates, closed = store_rows(rows, f"{root}/kept", KEPT_SCHEMA, "window_date", batch_id, _closed("opened", lateness), _kept_rows)
        current = _kept_rows(_touched(spark, f"{root}/kept", KEPT_SCHEMA, dates, batch_id))
        counts = current.groupBy("window_start", "window_end", "window_date", "os").agg(F.count(F.lit(1)).alias("users"))
        store_rows(counts, f"{root}/counts", PERIOD_COUNTS, "window_date", batch_id, F.max(F.lit(closed)), _latest)

    return [_foreach(kept, sink, root, "periods", trigger)]


def read_region_user_period(spark: SparkSession, root: str) -> DataFrame:
    counts = _latest(read_rows(spark, f"{root}/counts", PERIOD_COUNTS, "window_date"))
    total = F.sum("users").over(Window.partitionBy("window_start"))
    return counts.select("window_start", "window_end", "os", "users", total.alias("users_total"))


def start_region_os_share(lines: DataFrame, root: str, area: str = "beijing", os: str = "ios",
                          trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Running count of an area's startup records and the share from one OS.

    A global aggregate in complete mode (its state is one row); every
    micro-batch writes its running figures as a JSON text file under its
    batch id.
    """
    starts = _valid(lines, "startup").where(F.col("area").contains(area))
    figures = starts.agg(F.count(F.lit(1)).alias("records"),
                         F.count_if(F.col("os").contains(os)).alias("os_records"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.lit(area).alias("area"), "records", "os_records",
                           F.try_divide(F.col("os_records").cast("double"), F.col("records")).alias("share"))
        (out.select(F.to_json(F.struct("*")).alias("value")).coalesce(1)
         .write.mode("overwrite").text(f"{root}/figures/batch_id={batch_id}"))

    return [_foreach(figures, sink, root, "share", trigger, mode="complete")]


def read_region_os_share(spark: SparkSession, root: str) -> DataFrame:
    text = spark.read.text(f"{root}/figures")
    latest = text.where(F.col("batch_id") == text.agg(F.max("batch_id")).scalar())
    return latest.select(F.from_json("value", "area string, records bigint, os_records bigint, share double")
                         .alias("f")).select("f.*")


# ------------------------------------------------------------------ events

DEVICE_WINDOWS = struct(("window_start", TS), ("window_end", TS), ("mid", S), ("n", L), ("window_date", D))
ONLINE_COUNTS = struct(("window_start", TS), ("window_end", TS), ("online", L), ("window_date", D))


def _device_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "mid", "window_date").agg(
        F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def start_online_devices(lines: DataFrame, root: str, size: str = "50 seconds", slide: str = "20 seconds",
                         min_events: int = 2, trigger: str = "10 seconds",
                         lateness: str = LINE_LATENESS) -> list[StreamingQuery]:
    """Online devices per sliding window: devices with `min_events` event lines there.

    Counts per (window, device) are stored per micro-batch and added up; the online
    count of every window the batch touched is then recomputed and stored
    keyed by window, and the latest write for a window wins.  Dates that no late
    line can reach, by arrival time, are compacted.
    """
    ev = _valid(lines, "event").select("ts", "mid", "received_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own, so what is set for its shuffles stays with it
        bound_shuffles(batch)
        counts = batch.groupBy(F.window("ts", size, slide).alias("w"), "mid").agg(
            F.count(F.lit(1)).alias("n"), F.max("received_at").alias("arrived"))
        rows = counts.select(*_window_cols(), "mid", "n", "arrived")
        dates, closed = store_rows(rows, f"{root}/device_windows", DEVICE_WINDOWS, "window_date", batch_id,
                                   _closed("arrived", lateness), _device_counts)
        current = _device_counts(_touched(spark, f"{root}/device_windows", DEVICE_WINDOWS, dates, batch_id))
        online = (current.where(F.col("n") >= min_events)
                  .groupBy("window_start", "window_end", "window_date").agg(F.count(F.lit(1)).alias("online")))
        store_rows(online, f"{root}/online", ONLINE_COUNTS, "window_date", batch_id, F.max(F.lit(closed)), _latest)

    return [_foreach(ev, sink, root, "online", trigger, mode="append")]


def read_online_counts(spark: SparkSession, root: str) -> DataFrame:
    return _latest(read_rows(spark, f"{root}/online", ONLINE_COUNTS, "window_date")).select("window_start", "window_end", "online")


def read_online_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the most devices online in one window, the first such window, and the windows with any."""
    best = F.max(F.struct("online", (-F.unix_micros("window_start")).alias("earliest")))
    return (read_online_counts(spark, root).groupBy(date_of("window_start").alias("log_date"))
            .agg(best.alias("best"), F.count(F.lit(1)).alias("windows"))
            .select("log_date", F.col("best.online").alias("peak"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_at"), "windows"))


SESSION_PARTS = struct(("mid", S), ("bucket", L), ("first", TS), ("last", TS), ("events", L), ("arrived", TS),
                       ("day", D))
SESSIONS = struct(("mid", S), ("session_start", TS), ("session_end", TS), ("events", L))
# What has been closed: buckets before `bucket`, by micro-batch.
FRONTIER = struct(("bucket", L), ("batch_id", L))
_END_OF_INPUT = 1 << 62


def start_online_sessions(lines: DataFrame, root: str, gap: str = "5 minutes", trigger: str = "10 seconds",
                          lateness: str = LINE_LATENESS, step_ms: int = MS_PER_HOUR) -> list[StreamingQuery]:
    """Device sessions, each written once it has closed.

    A session has closed when no line that belongs to it can arrive any more:
    `lateness` after its end, by arrival time, so a device with a fast clock closes
    nothing early.  Every micro-batch stores its events as partial sessions within
    time buckets of `step_ms`.  When the arrival time has passed a bucket by
    `lateness`, the buckets up to it are merged with the sessions still open
    there; the closed ones are appended and the open ones carried on.  So each
    event is merged once, and most micro-batches only store theirs.  Everything
    is kept by batch id: a repeated micro-batch writes the same again.
    """
    spark = lines.sparkSession
    ev = _valid(lines, "event").select("mid", "ts", "received_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = partial_sessions(batch, gap, step_ms, arrived="received_at").withColumn("day", date_of("first"))
        write_batch(parts, f"{root}/parts", batch_id, ["day"])
        own, _ = read_touched(spark, f"{root}/parts", SESSION_PARTS, batch_id, "day")
        closed = F.unix_millis(F.max("arrived")) - interval_millis(lateness)
        newest = own.agg(F.floor(closed / step_ms)).first()[0]
        if newest is not None:
            _close_sessions(spark, root, gap, step_ms, newest, batch_id)

    return [_foreach(ev, sink, root, "sessions", trigger, mode="append")]


def _close_sessions(spark: SparkSession, root: str, gap: str, step_ms: int, bucket: int, batch_id: int) -> None:
    """Append the sessions that ended before `bucket`; keep the others of earlier buckets open."""
    steps = read_stored(spark, f"{root}/frontier", FRONTIER).where(F.col("batch_id") < batch_id)
    last = steps.agg(F.max(F.struct("bucket", "batch_id")).alias("s")).select("s.*").first()
    if last.bucket is not None and last.bucket >= bucket:
        return
    stored = read_stored(spark, f"{root}/parts", T.StructType([*SESSION_PARTS.fields, T.StructField("batch_id", L)]))
    parts = stored.where((F.col("bucket") < bucket) & (F.col("batch_id") <= batch_id))
    if last.bucket is not None:
        since = F.timestamp_millis(F.lit(last.bucket * step_ms))
        parts = parts.where((F.col("day") >= date_of(since)) & (F.col("bucket") >= last.bucket))
    cols = ["mid", "first", "last", "events"]
    still = (read_stored(spark, f"{root}/open", T.StructType([*SESSIONS.fields, T.StructField("batch_id", L)]))
             .where(F.col("batch_id") == F.lit(last.batch_id)))
    still = still.select("mid", F.col("session_start").alias("first"),
                         (F.col("session_end") - F.expr(f"INTERVAL {gap}")).alias("last"), "events")
    merged = cut_lineage(merge_sessions(parts.select(*cols).unionByName(still), gap))
    # an event exactly at a session's end would still belong to it
    closed = F.unix_millis("session_end") < F.lit(bucket).cast("decimal(38,0)") * step_ms
    write_batch(merged.where(closed), f"{root}/sessions", batch_id)
    write_batch(merged.where(~closed), f"{root}/open", batch_id)
    write_batch(spark.range(1).select(F.lit(bucket).cast("long").alias("bucket")), f"{root}/frontier", batch_id)


def close_online_sessions(spark: SparkSession, root: str, gap: str = "5 minutes", step_ms: int = MS_PER_HOUR) -> None:
    """Close all open sessions once the input has ended for good; repeating it changes nothing."""
    last = read_stored(spark, f"{root}/parts", struct(("batch_id", L))).agg(F.max("batch_id")).first()[0]
    if last is not None:
        _close_sessions(spark, root, gap, step_ms, _END_OF_INPUT, last + 1)


def read_online_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that have closed."""
    return read_stored(spark, f"{root}/sessions", SESSIONS).select(*SESSIONS.names)


# ------------------------------------------------------------------ windows

WORD_COUNTS = struct(("window_start", TS), ("window_end", TS), ("word", S), ("n", L), ("window_date", D))
MESSAGE_COUNTS = struct(("window_start", TS), ("window_end", TS), ("value", S), ("n", L), ("window_date", D))
RECORD_COUNTS = struct(("window_start", TS), ("window_end", TS), ("records", L), ("window_date", D))


def _counts_job(counts: DataFrame, root: str, schema, trigger: str, name: str, key: str,
                lateness: str) -> list[StreamingQuery]:
    """Store running counts; of each window and `key` the largest is the current one."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*_window_cols(), *[c for c in batch.columns if c != "w"])
        store_rows(rows, f"{root}/{name}", schema, "window_date", batch_id, _closed("window_start", lateness),
                   lambda stored: _largest(stored, key))

    return [_foreach(counts, sink, root, name, trigger)]


def _largest(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "window_date", key).agg(
        F.max("n").alias("n"), F.max("batch_id").alias("batch_id"))


def _read_counts(spark: SparkSession, root: str, name: str, schema, key: str) -> DataFrame:
    return _largest(read_rows(spark, f"{root}/{name}", schema, "window_date"), key).drop("window_date", "batch_id")


def start_word_counts(word_lines: DataFrame, root: str, size: str = "20 seconds",
                      slide: str = "10 seconds", trigger: str = "5 seconds",
                      lateness: str = TEXT_LATENESS) -> list[StreamingQuery]:
    """Running word counts per sliding window of the text stream."""
    w = word_lines.select("ts", F.explode(words("value")).alias("word"))
    counts = (w.withWatermark("ts", lateness).groupBy(F.window("ts", size, slide).alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    return _counts_job(counts, root, WORD_COUNTS, trigger, "word_counts", "word", lateness)


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_counts(spark, root, "word_counts", WORD_COUNTS, "word")


def read_top_words(spark: SparkSession, root: str, k: int = 3, closed_before=None) -> DataFrame:
    """Top-k words of closed windows: those ending at or before `closed_before`.

    While the stream runs, pass its current watermark; once a bounded input
    has been drained every window is closed and `closed_before` may be None.
    """
    counts = read_word_counts(spark, root)
    if closed_before is not None:
        counts = counts.where(F.col("window_end") <= F.lit(closed_before).cast("timestamp"))
    return rank_words(counts, k)


def start_message_counts(word_lines: DataFrame, root: str, size: str = "9 seconds",
                         slide: str = "3 seconds", trigger: str = "3 seconds",
                         lateness: str = TEXT_LATENESS) -> list[StreamingQuery]:
    """Running counts of each whole message per sliding window."""
    m = word_lines.where(F.col("value").isNotNull())
    counts = (m.withWatermark("ts", lateness).groupBy(F.window("ts", size, slide).alias("w"), "value")
              .agg(F.count(F.lit(1)).alias("n")))
    return _counts_job(counts, root, MESSAGE_COUNTS, trigger, "message_counts", "value", lateness)


def read_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_counts(spark, root, "message_counts", MESSAGE_COUNTS, "value")


def start_record_counts(lines: DataFrame, root: str, size: str = "30 seconds", slide: str = "10 seconds",
                        trigger: str = "1 second") -> list[StreamingQuery]:
    """Raw topic records per sliding window of arrival time, broken lines included.

    Each micro-batch stores its own counts, so records of a lagging topic
    partition count however late they are.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("received_at", size, slide).alias("w")).agg(F.count(F.lit(1)).alias("records"))
        store_rows(counts.select(*_window_cols(), "records"), f"{root}/record_counts", RECORD_COUNTS, "window_date",
                   batch_id, _closed("window_start", LINE_LATENESS), _record_sums)

    return [_foreach(lines.select("received_at"), sink, root, "record_counts", trigger, mode="append")]


def read_record_counts(spark: SparkSession, root: str) -> DataFrame:
    return _record_sums(read_rows(spark, f"{root}/record_counts", RECORD_COUNTS, "window_date")).drop("window_date", "batch_id")


def _record_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "window_date").agg(
        F.sum("records").alias("records"), F.max("batch_id").alias("batch_id"))


# ------------------------------------------------------------------ collector and feed


def stamp_lines(lines: DataFrame, routes: dict[str, str] | None = None) -> DataFrame:
    """Stamp each parsed line's ts with its arrival time and pick its topic.

    All other text stays as it came.  Unparseable lines keep their text and get no stamp.  `routes` maps a record
    type to a topic; other types are archived only.
    """
    routes = {"startup": "startup"} if routes is None else routes
    # the generator and the separate step for `_body` let the parser and the patterns run once a line,
    # not once for each use
    read = lines.select("line_id", "received_at", "line", F.explode(F.array(parse_object("line"))).alias("_obj"))
    obj = F.col("_obj")
    parsed = obj.isNotNull()
    # a plain ts is taken out and the stamp goes last; should the line hold several, the last one wins
    own = r'"ts"\s*:\s*(?:-?[0-9.eE+-]+|"[^"\\]*"|null|true|false)'
    single = (F.regexp_count("line", F.lit(r'"ts"')) == 1) & obj["ts"].isNotNull()
    rest = F.when(single, F.regexp_replace("line", rf",\s*{own}|{own}(?:\s*,\s*)?", "")).otherwise(F.col("line"))
    opened = read.withColumn("_body", F.when(parsed, F.regexp_extract(rest, r"(?s)^(.*\S)\s*\}\s*$", 1)))
    body, ms = F.col("_body"), F.unix_millis("received_at").cast("string")
    stamped = F.concat(body, F.when(body.rlike(r"^\s*\{$"), "").otherwise(","), F.lit('"ts":'), ms, F.lit("}"))
    topic = F.lit(None).cast("string")
    for record_type, name in routes.items():
        topic = F.when(parsed & (obj["type"] == record_type), F.lit(name)).otherwise(topic)
    return opened.select("line_id", "received_at", date_of("received_at").alias("log_date"),
                         F.when(parsed, stamped).otherwise(F.col("line")).alias("stamped"),
                         topic.alias("topic"))


def start_log_collector(lines: DataFrame, root: str, routes: dict[str, str] | None = None,
                        trigger: str = "1 second", topic_writer=None) -> list[StreamingQuery]:
    """Stamp, archive and route every collector line.

    Each micro-batch first appends every stamped line to the text archive
    (partitioned by log_date), then publishes routed lines to their topics and
    records the routing ledger.  Writes are keyed by batch id, so a replayed
    batch overwrites its own files instead of adding copies.
    """
    spark = lines.sparkSession
    stamped = stamp_lines(lines, routes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (rows.select("stamped", "log_date", "batch_id").hint("rebalance", "log_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("log_date", "batch_id").text(f"{root}/archive"))
        routed = rows.where(F.col("topic").isNotNull())
        if topic_writer is not None:
            topic_writer(routed.select("topic", F.lit(None).cast("string").alias("key"),
                                       F.col("stamped").alias("value")))
        else:
            (routed.select("topic", "batch_id", "line_id", F.col("stamped").alias("value"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("topic", "batch_id").parquet(f"{root}/topics"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("log_date", "batch_id").parquet(f"{root}/ledger"))

    return [_foreach(stamped, sink, root, "collector", trigger, mode="append", reuse=True)]


def read_collector_ledger(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema("line_id bigint, received_at timestamp, stamped string, topic string, "
                              "log_date date, batch_id bigint").parquet(f"{root}/ledger")
            .select("line_id", "received_at", "log_date", "stamped", "topic"))


def activity_feed(lines: DataFrame) -> DataFrame:
    """'mid,ts' text values of valid startups, ts in epoch milliseconds."""
    starts = _valid(lines, "startup")
    return starts.select("line_id", F.lit(None).cast("string").alias("key"),
                         F.concat_ws(",", "mid", F.unix_millis("ts").cast("string")).alias("value"))


def start_activity_feed(lines: DataFrame, root: str, trigger: str = "5 seconds",
                        kafka_brokers: str | None = None, topic: str = "activity") -> list[StreamingQuery]:
    """Publish each startup as a 'mid,ts' value with a null key to the activity topic.

    With `kafka_brokers` the topic is a Kafka topic; otherwise it is a parquet
    folder written by the exactly-once file sink.
    """
    feed = activity_feed(lines)
    if kafka_brokers:
        writer = (feed.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_brokers).option("topic", topic))
    else:
        writer = feed.writeStream.format("parquet").option("path", f"{root}/topics/{topic}").outputMode("append")
    return [start(writer, _chk(root, "feed"), trigger)]


def read_activity_feed(spark: SparkSession, root: str, topic: str = "activity") -> DataFrame:
    return (spark.read.schema("line_id bigint, key string, value string")
            .parquet(f"{root}/topics/{topic}").select("line_id", "value"))
