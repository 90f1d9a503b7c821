"""Runs of the streaming jobs over stored tables.

Each function replays a stored table through its streaming job with an
available-now trigger, in a fresh output folder below the session's work
folder, waits for the job to drain its input and returns the job's result as
stored.  The same jobs run continuously over Kafka or socket sources with an
interval trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeam.plans.sqlparts import with_app_lines
from logbeam.schemas import APP_LOG_RAW, WORD_LINE
from logbeam.session import new_work_dir
from logbeam.sources.tables import read_table, stream_table
from logbeam.streaming import jobs, launches
from logbeam.streaming.runner import AVAILABLE_NOW, finish


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "app_log_raw", APP_LOG_RAW)


def _words(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "word_lines", WORD_LINE)


def dau_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Device-day detail kept by the streaming DAU job."""
    root = new_work_dir(spark, "dau_stream")
    finish(jobs.start_dau_stream(_lines(spark, base), root, AVAILABLE_NOW))
    return jobs.read_dau_detail(spark, root)


def region_device_os_job(spark: SparkSession, base: str, area: str = "beijing") -> DataFrame:
    root = new_work_dir(spark, "region_device_os")
    finish(jobs.start_region_device_os(_lines(spark, base), root, area, AVAILABLE_NOW))
    return jobs.read_region_device_os(spark, root)


def region_user_period_job(spark: SparkSession, base: str, area: str = "beijing",
                           period: str = "7 seconds") -> DataFrame:
    root = new_work_dir(spark, "region_user_period")
    finish(jobs.start_region_user_period(_lines(spark, base), root, area, period, AVAILABLE_NOW))
    return jobs.read_region_user_period(spark, root)


def region_os_share_job(spark: SparkSession, base: str, area: str = "beijing", os: str = "ios") -> DataFrame:
    root = new_work_dir(spark, "region_os_share")
    finish(jobs.start_region_os_share(_lines(spark, base), root, area, os, AVAILABLE_NOW))
    return jobs.read_region_os_share(spark, root)


def online_device_window_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "online_devices")
    finish(jobs.start_online_devices(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_online_counts(spark, root)


def online_peak_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily peak of devices online at once, from the stored window counts."""
    root = new_work_dir(spark, "online_peaks")
    finish(jobs.start_online_devices(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_online_peaks(spark, root)


def online_session_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Device sessions written as they close; the end of the table closes the rest."""
    root = new_work_dir(spark, "online_sessions")
    finish(jobs.start_online_sessions(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    jobs.close_online_sessions(spark, root)
    return jobs.read_online_sessions(spark, root)


def launch_session_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Device sessions per app launch; the end of the table closes the rest."""
    root = new_work_dir(spark, "launch_sessions")
    finish(launches.start_launch_sessions(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    launches.close_launch_sessions(spark, root)
    return launches.read_launch_sessions(spark, root)


def dau_stream_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """What the running DAU stream drops: startup lines per date before the seen
    sets, after them, and after deduplication."""
    root = new_work_dir(spark, "dau_audit")
    finish(jobs.start_dau_audit(_lines(spark, base), read_table(spark, base, "seen_sets"), root, AVAILABLE_NOW))
    return jobs.read_dau_audit(spark, root)


def word_window_stream(spark: SparkSession, base: str) -> str:
    root = new_work_dir(spark, "word_counts")
    finish(jobs.start_word_counts(_words(spark, base), root, trigger=AVAILABLE_NOW))
    return root


def top_words_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Top three words per window; the drained input leaves every window closed."""
    return jobs.read_top_words(spark, word_window_stream(spark, base))


def message_count_window_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "message_counts")
    finish(jobs.start_message_counts(_words(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_message_counts(spark, root)


def record_count_window_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "record_counts")
    finish(jobs.start_record_counts(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_record_counts(spark, root)


def log_collector_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "log_collector")
    finish(jobs.start_log_collector(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_collector_ledger(spark, root)


def device_activity_feed_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "activity_feed")
    finish(jobs.start_activity_feed(_lines(spark, base), root, trigger=AVAILABLE_NOW))
    return jobs.read_activity_feed(spark, root)


DAU_STREAM_JOB_SQL = with_app_lines("SELECT * FROM detail")

REGION_DEVICE_OS_JOB_SQL = with_app_lines("""
SELECT os, count(DISTINCT mid) AS devices FROM startups WHERE area = 'beijing' GROUP BY os""")

REGION_USER_PERIOD_JOB_SQL = with_app_lines("""
, kept AS (
  SELECT make_timestamp(CAST(floor(epoch_ms(ts) / 7000) * 7000 * 1000 AS BIGINT)) AS window_start,
         uid, arg_min_null(os, (ts, line_id)) AS os
  FROM startups WHERE area = 'beijing' AND uid IS NOT NULL AND uid <> '' GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 7 SECOND AS window_end, os, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY window_start) AS users_total
FROM kept GROUP BY window_start, os""")

REGION_OS_SHARE_JOB_SQL = with_app_lines("""
SELECT 'beijing' AS area, count(*) AS records, count(*) FILTER (WHERE contains(os, 'ios')) AS os_records,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE contains(os, 'ios')) / count(*) END AS share
FROM startups WHERE contains(area, 'beijing')""")

ONLINE_DEVICE_WINDOW_JOB_SQL = with_app_lines("""
, online AS (
  SELECT window_start, mid FROM (
    SELECT mid, make_timestamp(CAST((floor(epoch_ms(ts) / 20000) * 20000 - k * 20000) * 1000 AS BIGINT))
           AS window_start, ts
    FROM events, range(0, 3) r(k))
  WHERE ts < window_start + INTERVAL 50 SECOND GROUP BY ALL HAVING count(*) >= 2)
SELECT window_start, window_start + INTERVAL 50 SECOND AS window_end, count(*) AS online
FROM online GROUP BY window_start""")

ONLINE_PEAK_JOB_SQL = f"""
SELECT CAST(window_start AS DATE) AS log_date, max(online) AS peak,
       arg_min(window_start, (-online, window_start)) AS peak_at, count(*) AS windows
FROM ({ONLINE_DEVICE_WINDOW_JOB_SQL}) GROUP BY 1"""

LAUNCH_SESSION_STREAM_JOB_SQL = with_app_lines("""
, tied AS (
  SELECT e.mid, e.ts, s.ts AS launched_at FROM events e
  ASOF LEFT JOIN (SELECT DISTINCT mid, ts FROM startups) s ON e.mid = s.mid AND e.ts >= s.ts),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid, launched_at ORDER BY ts) <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM tied),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY mid, launched_at ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM marked)
SELECT mid, launched_at, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS events
FROM numbered GROUP BY mid, launched_at, k""")

LOG_COLLECTOR_JOB_SQL = with_app_lines("""
SELECT line_id, received_at, CAST(received_at AS DATE) AS log_date,
       CASE WHEN parsed THEN CAST(json_merge_patch(line::JSON, json_object('ts', epoch_ms(received_at))) AS VARCHAR)
            ELSE line END AS stamped,
       CASE WHEN parsed AND log_type = 'startup' THEN 'startup' END AS topic
FROM app_lines""")

DEVICE_ACTIVITY_FEED_JOB_SQL = with_app_lines("""
SELECT line_id, mid || ',' || CAST(epoch_ms(ts) AS VARCHAR) AS value FROM startups""")
