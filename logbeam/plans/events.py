"""In-app event jobs: daily counts, page transitions, top items, online devices, sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.applog import non_empty
from logbeam.functions.timecols import date_of, truncate_hour
from logbeam.operators.topk import top_k_per_group
from logbeam.plans.ingest import app_log, events, typed_lines
from logbeam.plans.sqlparts import with_app_lines
from logbeam.session import cut_lineage

ONLINE_SIZE, ONLINE_SLIDE, ONLINE_MIN_EVENTS = "50 seconds", "20 seconds", 2
SESSION_GAP = "5 minutes"


def event_type_daily_counts(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    """Events per day and event type, as lines and as distinct devices."""
    e = events(spark, base, evs)
    return e.groupBy("log_date", "evid").agg(F.count(F.lit(1)).alias("events"),
                                             F.count_distinct("mid").alias("devices"))


def page_transition_counts(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    """Moves from each page to each next page, with the share of the page's moves.

    The share divides by a per-page total over the aggregated pairs, which are
    bounded by the number of page pairs, not by the number of events.
    """
    e = events(spark, base, evs).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    pairs = e.groupBy("pgid", "npgid").agg(F.count(F.lit(1)).alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("pgid"))
    return pairs.withColumn("share", F.col("moves") / total)


def item_clicks(e: DataFrame) -> DataFrame:
    return (e.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
            .groupBy("log_date", "itemid").agg(F.count(F.lit(1)).alias("clicks")))


def item_top_k_daily(spark: SparkSession, base: str, k: int = 10, evs: DataFrame | None = None) -> DataFrame:
    """The k most clicked items of each day, ties by smaller item id."""
    ranked = top_k_per_group(item_clicks(events(spark, base, evs)), ["log_date"],
                             [F.desc("clicks"), F.asc("itemid")], k)
    return ranked.select("log_date", F.col("rank").cast("int"), "itemid", "clicks")


def cart_conversion_job(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    """Per item: devices that clicked it, and those that put it in the cart at or
    after their first click on it.

    One row per item and device, with its first click and last cart time, decides.
    """
    e = events(spark, base, evs).where(F.col("itemid").isNotNull() & F.col("evid").isin("clickItem", "addCart"))
    per = e.groupBy("itemid", "mid").agg(F.min(F.when(F.col("evid") == "clickItem", F.col("ts"))).alias("click"),
                                         F.max(F.when(F.col("evid") == "addCart", F.col("ts"))).alias("cart"))
    items = per.where(F.col("click").isNotNull()).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("clicked"), F.count_if(F.col("cart") >= F.col("click")).alias("carted"))
    return items.withColumn("rate", F.col("carted") / F.col("clicked"))


def also_clicked_job(spark: SparkSession, base: str, min_devices: int = 2, k: int = 10, part: int = 1000,
                     evs: DataFrame | None = None) -> DataFrame:
    """For each item, the k items most often clicked by the same devices.

    The score of two items is the share of the devices that clicked both among
    those that clicked either.  Each pair is counted once and then shown from both
    sides.  The items of a device that clicked more than `part` are dealt into
    several parts, each of which meets all its items in a task of its own.
    """
    e = events(spark, base, evs).where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    clicks = cut_lineage(e.select("mid", "itemid").distinct())
    parts = clicks.groupBy("mid").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).where("parts > 1")
    dealt = clicks.join(parts, "mid", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select("mid", "itemid", F.pmod(F.hash("itemid"), "parts").alias("part"))
    other = dealt.select("mid", F.col("itemid").alias("other_item"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (one.join(other, ["mid", "part"]).where("itemid < other_item")
             .groupBy("itemid", "other_item").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= min_devices))
    items = clicks.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pairs.join(items, "itemid").join(items.select(F.col("itemid").alias("other_item"), F.col("n").alias("m")), "other_item")
             .withColumn("score", F.col("devices") / (F.col("n") + F.col("m") - F.col("devices"))))
    sides = F.explode(F.array(F.struct("itemid", "other_item"), F.struct(F.col("other_item").alias("itemid"), F.col("itemid").alias("other_item"))))
    both = pairs.select(sides.alias("p"), "devices", "score").select("p.*", "devices", "score")
    ranked = top_k_per_group(both, ["itemid"], [F.desc("score"), F.desc("devices"), F.asc("other_item")], k)
    return ranked.select("itemid", F.col("rank").cast("int"), "other_item", "devices", "score")


def app_error_version_job(spark: SparkSession, base: str, lines: DataFrame | None = None) -> DataFrame:
    """App errors per OS and version, each charged to the version its device ran.

    That is the device's last startup at or before the error.  It is looked for
    within the hour first; errors without one take what the device's earlier hours
    end with.  So no task holds the whole history of a busy device.  `lines` may
    be the stored typed lines of the ingest pass.
    """
    t = lines if lines is not None else typed_lines(app_log(spark, base))
    is_start = F.col("kind") == "startup"
    is_error = (F.col("kind") == "other") & (F.col("log_type") == "error") & non_empty(F.col("mid"))
    version = F.struct("ts", "line_id", "os", "vs")
    rows = cut_lineage(t.where(is_start | is_error).select(
        "mid", "ts", "line_id", is_error.alias("error"), truncate_hour("ts").alias("hour"), F.when(is_start, version).alias("run")))
    edges = rows.groupBy("mid", "hour").agg(F.max("run").alias("run"))
    earlier = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select("mid", "hour", F.last("run", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts", "error", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    errors = rows.withColumn("run", F.last("run", ignorenulls=True).over(so_far)).where("error")
    errors = errors.join(carried, ["mid", "hour"], "left").select("mid", F.coalesce("run", "carried").alias("run"))
    zero = F.lit(0).cast("bigint")
    found = errors.groupBy("run.os", "run.vs").agg(zero.alias("startups"), F.count(F.lit(1)).alias("errors"),
                                                   F.count_distinct("mid").alias("devices"))
    started = rows.where(~F.col("error")).groupBy("run.os", "run.vs").agg(
        F.count(F.lit(1)).alias("startups"), zero.alias("errors"), zero.alias("devices"))
    sums = started.unionByName(found).groupBy("os", "vs").agg(*[F.sum(c).alias(c) for c in ("startups", "errors", "devices")])
    return sums.withColumn("per_1000", F.try_divide(F.col("errors") * 1000.0, F.col("startups")))


def device_window_counts(e: DataFrame, size: str = ONLINE_SIZE, slide: str = ONLINE_SLIDE) -> DataFrame:
    """Event lines per device and sliding event-time window."""
    return (e.groupBy(F.window("ts", size, slide).alias("w"), "mid")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mid", "n"))


def online_devices(e: DataFrame, size: str = ONLINE_SIZE, slide: str = ONLINE_SLIDE,
                   min_events: int = ONLINE_MIN_EVENTS) -> DataFrame:
    """Devices with at least `min_events` event lines in a window."""
    return device_window_counts(e, size, slide).where(F.col("n") >= min_events)


def online_devices_detail(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    """Each device online in a 50 s / 20 s window, with its event count there."""
    return online_devices(events(spark, base, evs))


def online_counts(online: DataFrame) -> DataFrame:
    """Online devices per window."""
    return online.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("online"))


def sessions(e: DataFrame, gap: str = SESSION_GAP, bucket_ms: int = 3_600_000) -> DataFrame:
    """Device sessions: a gap of more than `gap` between events starts a new session.

    Spark's session windows merge an event into the open session when it falls
    before the session end (last event + gap), so a gap of exactly `gap` stays
    in the session.  The session end is the last event plus the gap.

    Sessions are built in two steps so that one device with a large share of
    all events does not land in one task: first within (device, time bucket)
    groups, then the few partial sessions per device are merged across bucket
    edges, each partial session taking part as a window from its first event
    to its last event plus the gap.
    """
    return merge_sessions(partial_sessions(e, gap, bucket_ms), gap)


def interval_millis(interval: str) -> Column:
    """The length of an interval such as '5 minutes' in milliseconds."""
    origin = F.timestamp_millis(F.lit(0))
    return F.unix_millis(origin + F.expr(f"INTERVAL {interval}")) - F.unix_millis(origin)


def partial_sessions(e: DataFrame, gap: str = SESSION_GAP, bucket_ms: int = 3_600_000,
                     arrived: str | None = None) -> DataFrame:
    """Sessions within each time bucket of a device: first and last event and their
    number, and the latest time in the column `arrived`, if one is named."""
    bucket = F.floor(F.unix_millis("ts") / bucket_ms)
    more = {"arrived": F.max(arrived)} if arrived else {}
    return (e.groupBy("mid", bucket.alias("bucket"), F.session_window("ts", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last"), *[c.alias(n) for n, c in more.items()])
            .select("mid", "bucket", F.col("s.start").alias("first"), "last", "events", *more))


def merge_sessions(partial: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Join partial sessions that lie at most `gap` apart."""
    reach = F.concat((F.unix_millis("last") - F.unix_millis("first") + interval_millis(gap)).cast("string"),
                     F.lit(" milliseconds"))
    return (partial.groupBy("mid", F.session_window("first", reach).alias("s"))
            .agg(F.sum("events").cast("bigint").alias("events"))
            .select("mid", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "events"))


def online_sessions(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    """Device sessions of the whole event log (batch form)."""
    return sessions(events(spark, base, evs))


def session_stats(sess: DataFrame) -> DataFrame:
    """Daily session summary: count, devices, mean events and mean minutes."""
    minutes = (F.unix_millis("session_end") - F.unix_millis("session_start")) / 60000.0
    return (sess.groupBy(date_of("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("mid").alias("devices"),
                 F.avg("events").alias("avg_events"), F.avg(minutes).alias("avg_minutes")))


def session_length_stats(spark: SparkSession, base: str, evs: DataFrame | None = None) -> DataFrame:
    return session_stats(sessions(events(spark, base, evs)))


EVENT_TYPE_DAILY_COUNTS_SQL = with_app_lines("""
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices FROM events GROUP BY ALL""")

PAGE_TRANSITION_COUNTS_SQL = with_app_lines("""
SELECT pgid, npgid, moves, moves / sum(moves) OVER (PARTITION BY pgid) AS share FROM (
  SELECT pgid, npgid, count(*) AS moves FROM events
  WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL)""")

ITEM_TOP_K_DAILY_SQL = with_app_lines("""
SELECT log_date, CAST(rank AS INTEGER) AS rank, itemid, clicks FROM (
  SELECT log_date, itemid, clicks,
         row_number() OVER (PARTITION BY log_date ORDER BY clicks DESC, itemid) AS rank
  FROM (SELECT log_date, itemid, count(*) AS clicks FROM events
        WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")

CART_CONVERSION_JOB_SQL = with_app_lines("""
, clicks AS (SELECT itemid, mid, min(ts) AS t FROM events WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL)
SELECT itemid, count(*) AS clicked, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE carted) / count(*) AS rate
FROM (SELECT itemid, EXISTS (SELECT 1 FROM events e WHERE e.evid = 'addCart' AND e.itemid = c.itemid
                             AND e.mid = c.mid AND e.ts >= c.t) AS carted FROM clicks c)
GROUP BY itemid""")

ALSO_CLICKED_JOB_SQL = with_app_lines("""
, clicks AS (SELECT DISTINCT mid, itemid FROM events WHERE evid = 'clickItem' AND itemid IS NOT NULL),
n AS (SELECT itemid, count(*) AS n FROM clicks GROUP BY 1),
pairs AS (SELECT a.itemid, b.itemid AS other_item, count(*) AS devices
          FROM clicks a JOIN clicks b ON a.mid = b.mid AND a.itemid <> b.itemid GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT p.*, devices / (a.n + b.n - devices) AS score
           FROM pairs p JOIN n a USING (itemid) JOIN n b ON b.itemid = p.other_item)
SELECT itemid, CAST(row_number() OVER (PARTITION BY itemid ORDER BY score DESC, devices DESC, other_item) AS INTEGER) AS rank,
       other_item, devices, score
FROM scored QUALIFY rank <= 10""")

APP_ERROR_VERSION_JOB_SQL = with_app_lines("""
, errors AS (
  SELECT e.line_id, e.mid, max({'ts': s.ts, 'line_id': s.line_id}) AS k
  FROM (SELECT * FROM app_lines WHERE parsed AND log_type = 'error' AND mid <> '') e
  LEFT JOIN startups s ON s.mid = e.mid AND s.ts <= e.ts GROUP BY ALL),
charged AS (SELECT s.os, s.vs, e.mid FROM errors e LEFT JOIN startups s ON s.line_id = e.k.line_id),
sums AS (
  SELECT os, vs, sum(a) AS startups, sum(b) AS errors, sum(c) AS devices FROM (
    SELECT os, vs, count(*) AS a, 0 AS b, 0 AS c FROM startups GROUP BY ALL
    UNION ALL SELECT os, vs, 0, count(*), count(DISTINCT mid) FROM charged GROUP BY ALL) GROUP BY os, vs)
SELECT *, CASE WHEN startups > 0 THEN 1000.0 * errors / startups END AS per_1000 FROM sums""")

# Sliding windows: an event at t lies in windows starting at multiples of the
# slide in (t - size, t].
ONLINE_DEVICES_DETAIL_SQL = with_app_lines("""
SELECT window_start, window_start + INTERVAL 50 SECOND AS window_end, mid, count(*) AS n FROM (
  SELECT mid, make_timestamp(CAST((floor(epoch_ms(ts) / 20000) * 20000 - k * 20000) * 1000 AS BIGINT)) AS window_start, ts
  FROM events, range(0, 3) r(k))
WHERE ts < window_start + INTERVAL 50 SECOND
GROUP BY ALL HAVING count(*) >= 2""")

ONLINE_SESSIONS_SQL = with_app_lines("""
SELECT mid, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS events
FROM (SELECT mid, ts, sum(brk) OVER (PARTITION BY mid ORDER BY ts, line_id) AS sid FROM (
        SELECT mid, ts, line_id,
               CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, line_id) > INTERVAL 5 MINUTE
                    THEN 1 ELSE 0 END AS brk
        FROM events))
GROUP BY mid, sid""")

SESSION_LENGTH_STATS_SQL = with_app_lines("""
, sess AS (
  SELECT mid, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS events
  FROM (SELECT mid, ts, sum(brk) OVER (PARTITION BY mid ORDER BY ts, line_id) AS sid FROM (
          SELECT mid, ts, line_id,
                 CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, line_id) > INTERVAL 5 MINUTE
                      THEN 1 ELSE 0 END AS brk
          FROM events))
  GROUP BY mid, sid)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT mid) AS devices,
       avg(events) AS avg_events,
       avg((epoch_ms(session_end) - epoch_ms(session_start)) / 60000.0) AS avg_minutes
FROM sess GROUP BY 1""")
