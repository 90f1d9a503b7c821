"""Shared DuckDB SQL fragments used by the reference SQL of the jobs.

The fragments restate the parsing rules in plain SQL over the stored tables, so
that each job can be checked against an independent engine.
"""

# Every collector line with its parsed fields; ts is the effective time in UTC.
APP_LINES_CTE = """
raw_lines AS (
  SELECT line_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, line,
         TRY_CAST(line AS JSON) AS j
  FROM app_log_raw
),
app_lines AS (
  SELECT line_id, received_at, line,
         coalesce(json_type(j) = 'OBJECT', false) AS parsed,
         j->>'type' AS log_type, j->>'mid' AS mid, j->>'uid' AS uid, j->>'os' AS os,
         j->>'appid' AS appid, j->>'area' AS area, j->>'ch' AS ch, j->>'vs' AS vs,
         j->>'evid' AS evid,
         TRY_CAST(j->>'pgid' AS INTEGER) AS pgid, TRY_CAST(j->>'npgid' AS INTEGER) AS npgid,
         TRY_CAST(j->>'itemid' AS INTEGER) AS itemid,
         TRY_CAST(j->>'ts' AS BIGINT) AS ts_ms,
         coalesce(epoch_ms(TRY_CAST(j->>'ts' AS BIGINT)), received_at) AS ts
  FROM raw_lines
),
startups AS (
  SELECT *, CAST(ts AS DATE) AS log_date, strftime(ts, '%H') AS log_hour,
         strftime(ts, '%H:%M') AS log_hour_minute
  FROM app_lines WHERE parsed AND log_type = 'startup' AND mid IS NOT NULL AND mid <> ''
),
events AS (
  SELECT *, CAST(ts AS DATE) AS log_date
  FROM app_lines WHERE parsed AND log_type = 'event' AND mid IS NOT NULL AND mid <> ''
),
detail AS (
  SELECT log_date, mid, uid, os, area, ch, vs, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, line_id) AS rn FROM startups
  ) WHERE rn = 1
),
first_dates AS (
  SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid
),
date_spine AS (
  SELECT CAST(d AS DATE) AS log_date
  FROM (SELECT min(log_date) lo, max(log_date) hi FROM startups) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)
)"""


def with_app_lines(select: str) -> str:
    return "WITH " + APP_LINES_CTE.strip() + "\n" + select.strip()
