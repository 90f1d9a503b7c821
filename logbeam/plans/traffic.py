"""Load reports: calls in progress on the phone network, and web requests per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.timecols import truncate_hour
from logbeam.plans.records import calls, valid_calls
from logbeam.session import new_work_dir
from logbeam.sinks.files import write_partitioned
from logbeam.sources.tables import read_table

DAY = 86_400
_END_OF_TIME = 253402300800  # the end of the year 9999


def call_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC date: the most calls in progress in one second, the first such
    second, and the seconds talked.

    Each call adds one at its first second and takes one away behind its last;
    a call over midnight is cut there.  The changes are summed per second before
    they are added up in order, so a date holds at most 86,401 rows, however
    many calls it has.  Calls that would end after the year 9999 are left out.
    """
    c = valid_calls(calls(spark, base).select("call1", "call2", "ctime", "duration").distinct())
    part = [F.substring("ctime", at, 2).cast("bigint") for at in (9, 11, 13)]
    start = F.unix_date("call_date") * F.lit(DAY).cast("bigint") + part[0] * 3600 + part[1] * 60 + part[2]
    spans = (c.where((F.col("seconds") > 0) & (F.col("seconds") <= _END_OF_TIME - start)).select(start.alias("a"), (start + F.col("seconds")).alias("b"))
             .withColumn("day", F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("b") - 1) / DAY))))
             .select("day", F.greatest("a", F.col("day") * DAY).alias("a"), F.least("b", (F.col("day") + 1) * DAY).alias("b")))
    changes = (spans.select("day", F.explode(F.array(
                   F.struct(F.col("a").alias("at"), F.lit(1).alias("step"), (F.col("b") - F.col("a")).alias("talk")),
                   F.struct(F.col("b").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("talk")))).alias("c"))
               .groupBy("day", "c.at").agg(F.sum("c.step").alias("step"), F.sum("c.talk").alias("talk")))
    running = changes.withColumn("n", F.sum("step").over(Window.partitionBy("day").orderBy("at")))
    best = F.max(F.struct("n", (-F.col("at")).alias("earliest")))
    return (running.groupBy("day").agg(best.alias("best"), F.sum("talk").alias("talk_seconds"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("call_date"), F.col("best.n").alias("peak"),
                    F.timestamp_seconds(-F.col("best.earliest")).alias("peak_at"), "talk_seconds"))


_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# label, address, two fields, [time], "request", status, bytes
ACCESS_LINE = (rf'(?s)^(?:[^"]*[^0-9"])?({_OCTET}(?:\.{_OCTET}){{3}}) [^ "]+ [^ "]+ '
               r'\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
               r'".*" ([0-9]{3}) ([0-9]+|-)\z')


def access_requests(lines: DataFrame, **more: Column) -> DataFrame:
    """Address, time, status and bytes of each access line, `more` columns, and whether it is `accepted`.

    A line that does not have all parts, or has an impossible time, is not
    accepted and keeps its text.
    """
    part = [F.regexp_extract("line", ACCESS_LINE, i) for i in range(1, 5)]
    time = F.try_to_timestamp(part[1], F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    out = lines.select("line", part[0].alias("address"), time.alias("time"), part[2].try_cast("int").alias("status"),
                       F.coalesce(part[3].try_cast("bigint"), F.lit(0)).alias("bytes"), *[c.alias(n) for n, c in more.items()])
    accepted = F.col("time").isNotNull()
    return out.withColumns({"accepted": accepted, "line": F.when(~accepted, F.col("line"))})


def web_traffic_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Requests, visitors, errors and bytes sent per UTC hour.

    The log is parsed once into a table partitioned by `accepted`; its other
    partition keeps the rejected lines.
    """
    parsed = access_requests(read_table(spark, base, "access_lines"))
    out_dir = out_dir or new_work_dir(spark, "access_requests")
    write_partitioned(parsed, out_dir, ["accepted"])
    good = spark.read.schema(parsed.schema).parquet(out_dir).where("accepted")
    return good.groupBy(truncate_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("address").alias("visitors"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.sum("bytes").alias("bytes"))


CALL_LOAD_JOB_SQL = """
WITH c AS (
  SELECT DISTINCT call1, call2, ctime, duration FROM call_records
  WHERE regexp_full_match(ctime, '[0-9]{14}') AND regexp_full_match(trim(duration, ' '), '[0-9]+')),
s AS (
  SELECT epoch(try_strptime(ctime, '%Y%m%d%H%M%S'))::BIGINT AS a, CAST(trim(duration, ' ') AS BIGINT) AS d FROM c),
seconds AS (SELECT unnest(range(a, a + d)) AS t FROM s WHERE a IS NOT NULL AND d > 0),
busy AS (SELECT t, count(*) AS n FROM seconds GROUP BY t)
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS call_date, max(n) AS peak,
       make_timestamp(arg_min(t, (-n, t)) * 1000000) AS peak_at, sum(n) AS talk_seconds
FROM busy GROUP BY 1"""

WEB_TRAFFIC_JOB_SQL = f"""
WITH p AS (SELECT regexp_extract(line, '{ACCESS_LINE}', ['ip', 'at', 'status', 'bytes']) AS r FROM access_lines),
q AS (SELECT r.ip AS ip, try_strptime(r.at, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS t, r.status AS status,
             coalesce(TRY_CAST(r.bytes AS BIGINT), 0) AS n FROM p WHERE r.ip <> '')
SELECT date_trunc('hour', t) AS hour, count(*) AS requests, count(DISTINCT ip) AS visitors,
       count(*) FILTER (WHERE status[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status[1] = '5') AS server_errors, sum(n) AS bytes
FROM q WHERE t IS NOT NULL GROUP BY 1"""
