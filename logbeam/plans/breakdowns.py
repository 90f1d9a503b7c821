"""Region, OS and version breakdowns, seen-set filtering, identity clusters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.applog import non_empty, parse_app_lines
from logbeam.operators.graph import connected_components, join_component_stats
from logbeam.plans.activity import dau_detail, profile_schema, read_profiles, upsert_profiles
from logbeam.plans.ingest import app_log, startups
from logbeam.plans.sqlparts import with_app_lines
from logbeam.session import cut_lineage, new_work_dir
from logbeam.sources.tables import read_table


def area_valid_startups(spark: SparkSession, base: str, area: str = "beijing",
                        starts: DataFrame | None = None) -> DataFrame:
    """Valid startups of one area, by exact, case-sensitive match: the area jobs' input."""
    s = startups(spark, base, starts)
    return s.where(F.col("area") == area).select("line_id", "mid", "uid", "os", "area", "ts")


def area_os_contains_devices(spark: SparkSession, base: str, area: str = "beijing",
                             os: str | None = "ios", starts: DataFrame | None = None) -> DataFrame:
    """Startups whose area (and OS, when given) contain the given substrings."""
    s = startups(spark, base, starts)
    cond = F.col("area").contains(area)
    if os is not None:
        cond = cond & F.col("os").contains(os)
    return s.where(cond).select("line_id", "area", "os", "mid")


def version_counts(starts: DataFrame) -> DataFrame:
    """Startup records per (os, vs) where vs is present: the base of the OS reports."""
    return (starts.where(F.col("vs").isNotNull())
            .groupBy("os", "vs").agg(F.count(F.lit(1)).alias("num")))


def os_version_reports(counts: DataFrame) -> dict[str, DataFrame]:
    """The three result tables: records per OS, and per version for ios and andriod."""
    os_table = counts.groupBy(F.col("os").alias("name")).agg(F.sum("num").alias("num"))
    per_os = {os_name: counts.where(F.col("os") == os_name).select(F.col("vs").alias("name"), "num")
              for os_name in ("ios", "andriod")}
    return {"os": os_table, **per_os}


def parquet_table_writer(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A writer that replaces `<folder>/<table>` on every call and returns the
    stored table; `sinks.jdbc.jdbc_table_writer(url, "overwrite")` does the
    same against a database."""
    def write(df: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write


def os_version_report_job(spark: SparkSession, base: str,
                          writer: Callable[[DataFrame, str], DataFrame] | None = None,
                          starts: DataFrame | None = None) -> DataFrame:
    """Startup records per OS and per version within ios and andriod, as three tables.

    The log is scanned once: records are counted per (os, vs), a result small
    enough to cache, and the three tables are cut from it.  Each table is
    replaced on every run.  Returns the tables read back with a `report` column.
    """
    writer = writer or parquet_table_writer(new_work_dir(spark, "os_version_report"))
    counts = version_counts(startups(spark, base, starts)).cache()
    try:
        stored = {name: writer(df, name) for name, df in os_version_reports(counts).items()}
    finally:
        counts.unpersist()
    out = None
    for name, table in stored.items():
        t = table.select(F.lit(name).alias("report"), "name", F.col("num").cast("bigint"))
        out = t if out is None else out.unionByName(t)
    return out


def running_os_share(starts: DataFrame, area: str = "beijing", os: str = "ios",
                     period: str = "1 hour") -> DataFrame:
    """History of an area's running record count and one OS's share of it.

    Records are counted per period first; the running totals are cumulative
    sums over the periods (one row per period, not per record), as the
    streaming share job reports them batch by batch.  The share is null while
    the running count is 0.
    """
    rows = starts.where(F.col("area").contains(area))
    per = (rows.groupBy(F.window("ts", period).alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("os").contains(os)).alias("n_os"))
           .select(F.col("w.end").alias("as_of"), "n", "n_os"))
    upto = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    out = per.select("as_of", F.sum("n").over(upto).alias("records"), F.sum("n_os").over(upto).alias("os_records"))
    return out.withColumn("share", F.try_divide(F.col("os_records").cast("double"), F.col("records")))


def device_os_switches(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Devices reported under two or more OS names, with the names and startup count."""
    s = startups(spark, base, starts).where(F.col("os").isNotNull())
    per = s.groupBy("mid").agg(F.array_sort(F.collect_set("os")).alias("os_names"),
                               F.count(F.lit(1)).alias("startups"))
    return per.where(F.size("os_names") >= 2)


def seen_pairs(seen: DataFrame) -> DataFrame:
    """Distinct (set_key, member) pairs of the stored seen sets."""
    return seen.select("set_key", "member").distinct()


def with_set_key(starts: DataFrame) -> DataFrame:
    return starts.withColumn("set_key", F.concat(F.lit("dau:"), F.col("log_date").cast("string")))


def drop_seen(starts: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups whose device is not in the seen set of their day (left anti join).

    The join is left to the planner: the seen sets grow with daily actives, so
    they are not forced into a broadcast; adaptive execution broadcasts them
    when small and splits skewed keys otherwise.
    """
    keyed = with_set_key(starts)
    return keyed.join(seen_pairs(seen).withColumnRenamed("member", "mid"),
                      ["set_key", "mid"], "left_anti")


def unseen_device_startups(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Valid startups of devices not yet in the day's stored seen set."""
    s = startups(spark, base, starts)
    return drop_seen(s, read_table(spark, base, "seen_sets")).select("line_id", "mid", "log_date", "ts")


def dedup_audit(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Per day: startup rows, rows left after the seen filter, distinct devices left.

    One left join against the distinct seen pairs marks each row; one
    aggregate then counts all three stages.
    """
    s = with_set_key(startups(spark, base, starts))
    marks = seen_pairs(read_table(spark, base, "seen_sets")).select(
        "set_key", F.col("member").alias("mid"), F.lit(True).alias("_seen"))
    j = s.join(marks, ["set_key", "mid"], "left")
    unseen = F.col("_seen").isNull()
    return (j.groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_if(unseen).alias("after_seen"),
                 F.count_distinct(F.when(unseen, F.col("mid"))).alias("after_dedup")))


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Devices grouped into clusters of devices and users linked by shared lines.

    Nodes are devices and users, kept apart by a prefix; edges join the mid and
    uid of each valid startup or event.  Components come from
    `connected_components`; each is named by its smallest device id.
    """
    p = parse_app_lines(app_log(spark, base))
    valid = p.where(F.col("parsed") & F.col("log_type").isin("startup", "event")
                    & non_empty(F.col("mid")))
    # one parse of the log: distinct (mid, uid) pairs give both nodes and edges
    pairs = cut_lineage(valid.select("mid", "uid").distinct())
    mids = pairs.select(F.concat(F.lit("m:"), "mid").alias("node")).distinct()
    links = (pairs.where(non_empty(F.col("uid")))
             .select(F.concat(F.lit("m:"), "mid").alias("src"), F.concat(F.lit("u:"), "uid").alias("dst")))
    comp = connected_components(links, mids)
    is_mid = F.col("node").startswith("m:")
    name = F.substring("node", 3, 1 << 30)
    stats = (comp.groupBy("label")
             .agg(F.min(F.when(is_mid, name)).alias("cluster"),
                  F.count_if(is_mid).alias("devices"),
                  F.count_if(~is_mid).alias("users")))
    return join_component_stats(comp.where(is_mid), stats, "devices").select(
        name.alias("mid"), "cluster", "devices", "users")


def device_profile_latest(spark: SparkSession, base: str, starts: DataFrame | None = None,
                          path: str | None = None) -> DataFrame:
    """One profile row per device from its latest startup, upserted into the
    stored profile table at `path` (a fresh table by default) and read back."""
    s = startups(spark, base, starts)
    path = path or new_work_dir(spark, "device_profiles")
    upsert_profiles(spark, path, s)
    return read_profiles(spark, path, profile_schema(s))


def version_adoption_daily(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Per day and app version: devices whose first startup that day ran the
    version, and their share of the day's active devices, to follow upgrades."""
    d = dau_detail(startups(spark, base, starts))
    per = d.groupBy("log_date", "vs").agg(F.count(F.lit(1)).alias("devices"))
    day_total = F.sum("devices").over(Window.partitionBy("log_date"))
    return per.withColumn("share", F.col("devices") / day_total)


def area_spelling_variants(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Areas written in more than one way that differ only in case or surrounding
    spaces: each spelling with its startup lines and devices, under its
    lower-case, trimmed form, so that area filters can be corrected."""
    s = startups(spark, base, starts).where(F.col("area").isNotNull())
    per = (s.groupBy(F.lower(F.trim("area")).alias("canonical"), "area")
           .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("mid").alias("devices")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return per.withColumn("_k", spellings).where(F.col("_k") > 1).drop("_k")


VERSION_ADOPTION_DAILY_SQL = with_app_lines("""
SELECT log_date, vs, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM detail GROUP BY log_date, vs""")

AREA_SPELLING_VARIANTS_SQL = with_app_lines("""
SELECT canonical, area, lines, devices FROM (
  SELECT lower(trim(area)) AS canonical, area, count(*) AS lines, count(DISTINCT mid) AS devices,
         count(*) OVER (PARTITION BY lower(trim(area))) AS k
  FROM startups WHERE area IS NOT NULL GROUP BY 1, 2)
WHERE k > 1""")

AREA_VALID_STARTUPS_SQL = with_app_lines("""
SELECT line_id, mid, uid, os, area, ts FROM startups WHERE area = 'beijing'""")

AREA_OS_CONTAINS_DEVICES_SQL = with_app_lines("""
SELECT line_id, area, os, mid FROM startups WHERE contains(area, 'beijing') AND contains(os, 'ios')""")

OS_VERSION_REPORT_JOB_SQL = with_app_lines("""
SELECT 'os' AS report, os AS name, count(*) AS num FROM startups WHERE vs IS NOT NULL GROUP BY os
UNION ALL
SELECT os, vs, count(*) FROM startups WHERE vs IS NOT NULL AND os IN ('ios', 'andriod') GROUP BY os, vs""")

DEVICE_OS_SWITCHES_SQL = with_app_lines("""
SELECT mid, list_sort(list_distinct(list(os))) AS os_names, count(*) AS startups
FROM startups WHERE os IS NOT NULL GROUP BY mid HAVING count(DISTINCT os) >= 2""")

UNSEEN_DEVICE_STARTUPS_SQL = with_app_lines("""
SELECT line_id, mid, log_date, ts FROM startups s
WHERE NOT EXISTS (SELECT 1 FROM seen_sets x
                  WHERE x.set_key = 'dau:' || strftime(s.log_date, '%Y-%m-%d') AND x.member = s.mid)""")

DEDUP_AUDIT_SQL = with_app_lines("""
SELECT log_date, count(*) AS raw_rows, count(*) FILTER (WHERE NOT seen) AS after_seen,
       count(DISTINCT mid) FILTER (WHERE NOT seen) AS after_dedup
FROM (SELECT s.*, EXISTS (SELECT 1 FROM seen_sets x
        WHERE x.set_key = 'dau:' || strftime(s.log_date, '%Y-%m-%d') AND x.member = s.mid) AS seen
      FROM startups s)
GROUP BY log_date""")

DEVICE_PROFILE_LATEST_SQL = with_app_lines("""
SELECT mid, arg_max_null(uid, (ts, line_id)) AS uid, arg_max_null(os, (ts, line_id)) AS os,
       arg_max_null(area, (ts, line_id)) AS area, arg_max_null(ch, (ts, line_id)) AS ch,
       arg_max_null(vs, (ts, line_id)) AS vs, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) AS startups
FROM startups GROUP BY mid""")
