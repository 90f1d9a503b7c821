"""Daily and weekly active devices, new devices, retention and dashboard figures.

The device-day detail, one row per (log_date, mid) from that device's first
startup of the day, is the base of the DAU figures.  It is an aggregate keyed
by (log_date, mid) with a map-side combine, so a device that sends a large
share of all lines costs one row per input partition in the shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.timecols import date_of, day_start
from logbeam.operators.dedup import first_per_key
from logbeam.operators.spine import fill_date_gaps, fill_gaps, hour_spine
from logbeam.plans.detail import add_seen, merge_detail
from logbeam.plans.ingest import startups
from logbeam.plans.sqlparts import with_app_lines
from logbeam.schemas import DETAIL_COLUMNS
from logbeam.session import new_work_dir
from logbeam.sinks.files import append_csv, write_partitioned
from logbeam.sinks.keyed import read_version, write_version
from logbeam.sources.tables import read_table

DEFAULT_DATE = "2024-03-15"


def dau_detail_rows(starts: DataFrame) -> DataFrame:
    """First startup of each device on each day: smallest ts, then smallest line_id.

    Keeps line_id, the tie-break a later merge needs.
    """
    first = first_per_key(starts, ["log_date", "mid"], ["ts", "line_id"],
                          ["uid", "os", "area", "ch", "vs", "log_hour"])
    return first.select(*DETAIL_COLUMNS, "line_id")


def dau_detail(starts: DataFrame) -> DataFrame:
    return dau_detail_rows(starts).select(*DETAIL_COLUMNS)


def device_days(starts: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs."""
    return starts.select("log_date", "mid").distinct()


def first_dates(starts: DataFrame) -> DataFrame:
    """Each device's first date over the whole log (from startups or device-days)."""
    return starts.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def dau_total_by_date(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Distinct devices with a valid startup per UTC date; 0 for empty dates in range."""
    s = startups(spark, base, starts)
    daily = s.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))
    return fill_date_gaps(daily, "log_date", ["dau"])


def dau_hourly_first_seen(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Devices per hour of their first startup of the day; hours sum to the day's DAU."""
    d = dau_detail(startups(spark, base, starts))
    return d.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("n"))


def write_dau_detail(spark: SparkSession, base: str, path: str, starts: DataFrame | None = None) -> DataFrame:
    """Build the device-day detail, store it partitioned by log_date and return the stored table."""
    detail = dau_detail(startups(spark, base, starts))
    write_partitioned(detail, path, ["log_date"])
    return spark.read.schema(detail.schema).parquet(path)


def hourly_today_vs_yesterday(detail: DataFrame, date: str) -> DataFrame:
    """24 rows (hour, today, yesterday) of first-seen devices for a date and the day before.

    The date filter is on the partition column, so only two partitions are read.
    """
    day = F.to_date(F.lit(date))
    prev = F.date_sub(day, 1)
    two_days = detail.where(F.col("log_date").isin(day, prev))
    per_hour = (two_days.groupBy(F.col("log_hour").alias("hour"))
                .agg(F.count_if(F.col("log_date") == day).alias("today"),
                     F.count_if(F.col("log_date") == prev).alias("yesterday")))
    spark = detail.sparkSession
    return fill_gaps(hour_spine(spark), per_hour, ["hour"], ["today", "yesterday"])


def hour_count_map(detail: DataFrame, date: str) -> DataFrame:
    """One row (log_date, hours) where hours maps 'HH' to first-seen devices of
    that hour, for responses that expect a sparse hour map."""
    day = detail.where(F.col("log_date") == F.to_date(F.lit(date)))
    per_hour = day.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("log_date").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("log_hour", "n")))).alias("hours"))


def dau_dashboard_job(spark: SparkSession, base: str, date: str = DEFAULT_DATE,
                      detail: DataFrame | None = None) -> DataFrame:
    """Dashboard chart: hourly first-seen devices for `date` beside the previous day.

    A dashboard that refreshes often passes the stored `detail` (see
    `write_dau_detail`), of which two date partitions are read.  Without it the
    detail is first built from the log.
    """
    if detail is None:
        detail = write_dau_detail(spark, base, new_work_dir(spark, "dau_detail") + "/detail")
    return hourly_today_vs_yesterday(detail, date)


def new_devices_daily(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Devices first ever seen on each date; 0 for dates in range without any."""
    per_mid = (startups(spark, base, starts).groupBy("mid")
               .agg(F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date")))
    # each device marks its first date (1 new device) and its last date (0), so
    # the per-date frame spans the whole log and one pass feeds the gap fill
    marks = per_mid.select(F.explode(F.array(
        F.struct(F.col("first_date").alias("log_date"), F.lit(1).alias("new")),
        F.struct(F.col("last_date").alias("log_date"), F.lit(0).alias("new")))).alias("m"))
    daily = marks.groupBy("m.log_date").agg(F.sum("m.new").alias("new_devices"))
    return fill_date_gaps(daily, "log_date", ["new_devices"])


def dashboard_totals(spark: SparkSession, base: str, date: str = DEFAULT_DATE,
                     starts: DataFrame | None = None) -> DataFrame:
    """Headline rows: ('dau', active devices) and ('newMid', new devices) for a date."""
    day = F.to_date(F.lit(date))
    per_mid = (startups(spark, base, starts).groupBy("mid")
               .agg(F.min("log_date").alias("first_date"),
                    F.max(F.col("log_date") == day).alias("active")))
    totals = per_mid.agg(F.count_if("active").alias("dau"), F.count_if(F.col("first_date") == day).alias("new"))
    # Display labels of the two headline figures, as the dashboard shows them.
    rows = F.array(F.struct(F.lit("dau").alias("id"), F.lit("新增日活").alias("name"), F.col("dau").alias("value")),
                   F.struct(F.lit("newMid").alias("id"), F.lit("新增设备").alias("name"), F.col("new").alias("value")))
    return totals.select(F.inline(rows))


def dau_by_area_os_version(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Device-days by area, OS and version of the device's first startup that day."""
    d = dau_detail(startups(spark, base, starts))
    return d.groupBy("log_date", "area", "os", "vs").agg(F.count(F.lit(1)).alias("devices"))


def new_device_retention(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Cohorts of new devices and how many return one and seven days later.

    One pass: device-days hold at most one row per device and day, so the window
    that finds a device's first date stays small, however busy the device is.
    """
    days = device_days(startups(spark, base, starts))
    first = F.min("log_date").over(Window.partitionBy("mid"))
    lag = F.datediff("log_date", "cohort_date")
    out = (days.withColumn("cohort_date", first).groupBy("cohort_date")
           .agg(F.count_if(lag == 0).alias("cohort"),
                F.count_if(lag == 1).alias("d1"),
                F.count_if(lag == 7).alias("d7"),
                F.max("log_date").alias("_last")))
    # one row per date is left here
    out = out.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    return out.select(
        "cohort_date", "cohort",
        F.when(F.date_add("cohort_date", 1) <= F.col("_last"), F.col("d1")).alias("day1"),
        F.when(F.date_add("cohort_date", 7) <= F.col("_last"), F.col("d7")).alias("day7"))


def weekly_active_devices(spark: SparkSession, base: str, days: int = 7,
                          starts: DataFrame | None = None) -> DataFrame:
    """Distinct devices with a startup in the `days` days ending on each date.

    Each device-day is fanned out to the dates whose trailing week covers it
    (a fixed factor of `days`), then counted distinct per date; dates past the
    last log date fall away in the join to the date spine.
    """
    active = device_days(startups(spark, base, starts))
    covered = active.select("mid", "log_date", F.explode(
        F.sequence("log_date", F.date_add("log_date", days - 1))).alias("as_of"))
    counts = (covered.groupBy("as_of")
              .agg(F.count_distinct("mid").alias("devices"),
                   F.max(F.col("as_of") == F.col("log_date")).alias("_logged")))
    # dates after the last log date are covered by the fan-out but not reported
    last = F.max(F.when(F.col("_logged"), F.col("as_of"))).over(Window.partitionBy())
    counts = counts.withColumn("_last", last).where(F.col("as_of") <= F.col("_last")).select("as_of", "devices")
    return fill_date_gaps(counts, "as_of", ["devices"])


def channel_new_devices(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """New devices per date and the channel of their first ever startup."""
    s = startups(spark, base, starts)
    first = first_per_key(s, ["mid"], ["ts", "line_id"], ["ch", "log_date"])
    return first.groupBy("log_date", "ch").agg(F.count(F.lit(1)).alias("new_devices"))


def approx_dau_by_area(spark: SparkSession, base: str, lg_k: int = 14, starts: DataFrame | None = None) -> DataFrame:
    """Estimated distinct devices per date and area, from HyperLogLog sketches.

    Each group keeps one Apache DataSketches HLL sketch of 2^lg_k buckets (a
    few kilobytes, whatever the number of devices), merged map-side before
    the shuffle.  Small groups stay in the sketch's exact list and set modes,
    so a group of a dozen devices is counted exactly; large groups have a
    relative standard error near 0.8% at lg_k 14, far inside 5%.  Sketches
    can also be stored and unioned across days or areas.
    """
    s = startups(spark, base, starts)
    return (s.groupBy("log_date", "area")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_k)).cast("double").alias("devices_est")))


def late_dau_restatements(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Per date: devices, those whose first arrival came after the day ended, max delay."""
    s = startups(spark, base, starts)
    arrivals = s.groupBy("log_date", "mid").agg(F.min("received_at").alias("first_arrival"))
    delay_ms = F.unix_millis("first_arrival") - F.unix_millis(day_start(F.date_add("log_date", 1)))
    late = delay_ms >= 0
    return (arrivals.groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("dau"),
                 F.count_if(late).alias("late"),
                 F.max(F.when(late, delay_ms / 60000.0)).alias("max_delay_minutes")))


def login_dates(activity: DataFrame) -> DataFrame:
    """(id, login_date) of usable login rows.

    A time below 100000000 is a yyyyMMdd date, otherwise epoch milliseconds
    whose UTC date counts.  Rows without a time or an id are dropped.
    """
    t = F.col("time")
    as_day = F.to_date(F.try_to_timestamp(t.cast("string"), F.lit("yyyyMMdd")))
    as_ms = date_of(F.timestamp_millis(t))
    day = F.when(t < 100_000_000, as_day).otherwise(as_ms)
    return (activity.where(t.isNotNull() & F.col("id").isNotNull() & (F.col("id") != ""))
            .select("id", day.alias("login_date")))


def weekly_actives(activity: DataFrame, as_of: str, days: int = 7, min_logins: int = 7) -> DataFrame:
    """Ids with at least `min_logins` logins dated in the `days` days ending on `as_of`."""
    end = F.to_date(F.lit(as_of))
    logins = login_dates(activity).where(F.col("login_date").between(F.date_sub(end, days - 1), end))
    return (logins.groupBy("id").agg(F.count(F.lit(1)).alias("num"))
            .where(F.col("num") >= min_logins))


def weekly_active_job(spark: SparkSession, base: str, as_of: str = "2024-03-31", days: int = 7,
                      min_logins: int = 7, activity: DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Weekly actives from the login feed, appended to headerless CSV.

    `activity` may be the feed read with
    `sources.files.read_delimited(spark, path, schemas.ACTIVITY, ",")`.
    """
    src = activity if activity is not None else read_table(spark, base, "activity_rows")
    result = weekly_actives(src, as_of, days, min_logins)
    append_csv(result, out_dir or new_work_dir(spark, "weekly_active_job"))
    return result


def upsert_detail_load(spark: SparkSession, path: str, starts: DataFrame) -> None:
    """Merge one load of startups into the stored device-day detail at `path`.

    A stored row is replaced only by an earlier startup, so repeating a load,
    or loading late lines, keeps exactly one row per (log_date, mid).
    """
    merge_detail(spark, path, dau_detail_rows(starts))


def merge_seen_sets(spark: SparkSession, path: str, starts: DataFrame) -> None:
    """Add each day's active devices to the seen-set table at `path`; present members are skipped."""
    add_seen(spark, path, device_days(starts))


PROFILE_FIELDS = ["uid", "os", "area", "ch", "vs"]


def _profile_parts(starts: DataFrame) -> DataFrame:
    """Per device: latest startup (by ts, then line_id), first and last seen, count."""
    return (starts.groupBy("mid")
            .agg(F.max(F.struct("ts", "line_id", *PROFILE_FIELDS)).alias("latest"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("startups")))


def _positions(starts: DataFrame) -> DataFrame:
    """The largest line_id per topic partition, which line_id holds in its high bits."""
    return starts.groupBy(F.shiftright("line_id", 40).alias("part")).agg(F.max("line_id").alias("done"))


def upsert_profiles(spark: SparkSession, path: str, starts: DataFrame) -> None:
    """Merge a load of startups into the stored profile table at `path`, by mid.

    Positions grow within a topic partition, so a line at or below the largest
    merged one of its partition was merged before: skipping those makes a rerun
    of a load leave the table unchanged, while later lines (including late ones,
    which get new positions) are added, whichever partition they came through.
    Loads must follow each partition in order.  The positions are stored beside
    the profiles as rows without a device, one per topic partition.  The merged
    table is stored as a new version, which then becomes the current one.
    """
    stored = read_version(spark, path, profile_schema(starts))
    done = stored.where("part is not null").select("part", "done")
    seen = F.broadcast(done.select(F.col("part").alias("_part"), F.col("done").alias("_done")))
    fresh = (starts.join(seen, F.shiftright("line_id", 40) == F.col("_part"), "left")
             .where(F.col("_done").isNull() | (F.col("line_id") > F.col("_done"))).drop("_part", "_done"))
    both = stored.where("part is null").drop("part", "done").unionByName(_profile_parts(fresh))
    merged = (both.groupBy("mid")
              .agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
                   F.max("last_seen").alias("last_seen"), F.sum("startups").cast("bigint").alias("startups")))
    positions = done.unionByName(_positions(fresh)).groupBy("part").agg(F.max("done").alias("done"))
    merged = merged.unionByName(positions, allowMissingColumns=True)
    write_version(merged, path)


def profile_schema(starts: DataFrame):
    return _profile_parts(starts).unionByName(_positions(starts), allowMissingColumns=True).schema


def read_profiles(spark: SparkSession, path: str, schema) -> DataFrame:
    p = read_version(spark, path, schema).where("part is null")
    return p.select("mid", *[F.col(f"latest.{c}").alias(c) for c in PROFILE_FIELDS],
                    "first_seen", "last_seen", "startups")


DAU_TOTAL_BY_DATE_SQL = with_app_lines("""
SELECT s.log_date, coalesce(d.dau, 0) AS dau FROM date_spine s
LEFT JOIN (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY 1) d USING (log_date)""")

DAU_HOURLY_FIRST_SEEN_SQL = with_app_lines("""
SELECT log_date, log_hour, count(*) AS n FROM detail GROUP BY ALL""")

DAU_DASHBOARD_JOB_SQL = with_app_lines("""
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour,
       count(d.mid) FILTER (WHERE d.log_date = DATE '2024-03-15') AS today,
       count(d.mid) FILTER (WHERE d.log_date = DATE '2024-03-14') AS yesterday
FROM range(24) t(h) LEFT JOIN detail d ON d.log_hour = lpad(CAST(h AS VARCHAR), 2, '0')
     AND d.log_date IN (DATE '2024-03-15', DATE '2024-03-14')
GROUP BY 1""")

NEW_DEVICES_DAILY_SQL = with_app_lines("""
SELECT s.log_date, count(f.mid) AS new_devices FROM date_spine s
LEFT JOIN first_dates f ON f.first_date = s.log_date GROUP BY 1""")

DASHBOARD_TOTALS_SQL = with_app_lines("""
SELECT 'dau' AS id, '新增日活' AS name,
       (SELECT count(DISTINCT mid) FROM startups WHERE log_date = DATE '2024-03-15') AS value
UNION ALL
SELECT 'newMid', '新增设备', (SELECT count(*) FROM first_dates WHERE first_date = DATE '2024-03-15')""")

DAU_BY_AREA_OS_VERSION_SQL = with_app_lines("""
SELECT log_date, area, os, vs, count(*) AS devices FROM detail GROUP BY ALL""")

NEW_DEVICE_RETENTION_SQL = with_app_lines("""
SELECT f.first_date AS cohort_date, count(DISTINCT f.mid) AS cohort,
  CASE WHEN f.first_date + 1 <= (SELECT max(log_date) FROM startups)
       THEN count(DISTINCT d.mid) FILTER (WHERE d.log_date = f.first_date + 1) END AS day1,
  CASE WHEN f.first_date + 7 <= (SELECT max(log_date) FROM startups)
       THEN count(DISTINCT d.mid) FILTER (WHERE d.log_date = f.first_date + 7) END AS day7
FROM first_dates f LEFT JOIN startups d ON d.mid = f.mid
GROUP BY f.first_date""")

WEEKLY_ACTIVE_DEVICES_SQL = with_app_lines("""
SELECT s.log_date AS as_of,
  (SELECT count(DISTINCT mid) FROM startups x
   WHERE x.log_date BETWEEN s.log_date - 6 AND s.log_date) AS devices
FROM date_spine s""")

CHANNEL_NEW_DEVICES_SQL = with_app_lines("""
SELECT log_date, ch, count(*) AS new_devices FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, line_id) AS rn FROM startups
) WHERE rn = 1 GROUP BY ALL""")

APPROX_DAU_BY_AREA_SQL = with_app_lines("""
SELECT log_date, area, CAST(count(DISTINCT mid) AS DOUBLE) AS devices_est FROM startups GROUP BY ALL""")

WEEKLY_ACTIVE_JOB_SQL = """
SELECT id, count(*) AS num FROM (
  SELECT id, CASE WHEN time < 100000000 THEN CAST(try_strptime(CAST(time AS VARCHAR), '%Y%m%d') AS DATE)
                  ELSE CAST(epoch_ms(time) AS DATE) END AS d
  FROM activity_rows WHERE time IS NOT NULL AND id IS NOT NULL AND id <> '')
WHERE d BETWEEN DATE '2024-03-31' - 6 AND DATE '2024-03-31'
GROUP BY id HAVING count(*) >= 7"""

LATE_DAU_RESTATEMENTS_SQL = with_app_lines("""
SELECT log_date, count(*) AS dau,
  count(*) FILTER (WHERE first_arrival >= CAST(log_date + 1 AS TIMESTAMP)) AS late,
  max(epoch_ms(first_arrival) - epoch_ms(CAST(log_date + 1 AS TIMESTAMP))) FILTER
     (WHERE first_arrival >= CAST(log_date + 1 AS TIMESTAMP)) / 60000.0 AS max_delay_minutes
FROM (SELECT log_date, mid, min(received_at) AS first_arrival FROM startups GROUP BY ALL)
GROUP BY ALL""")
