"""Reports from small stored summaries instead of the log.

Each job keeps one mergeable summary per date or hour.  A report over any period
merges the period's summaries, so its cost follows the number of dates and not
the traffic, and late lines only touch the summary of their own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.text import access_page
from logbeam.functions.timecols import date_of, truncate_hour
from logbeam.plans.ingest import startups
from logbeam.plans.sqlparts import with_app_lines
from logbeam.plans.traffic import access_requests
from logbeam.session import cut_lineage, new_work_dir
from logbeam.sinks.files import write_partitioned
from logbeam.sinks.keyed import read_stored
from logbeam.sources.tables import read_table

# 2^15 kept hashes: counts up to there are exact, larger ones are off by about 0.6%
DEVICE_SKETCH = "log_date date, devices binary"
_LOG_SIZE = 15


def update_device_sketches(spark: SparkSession, path: str, starts: DataFrame) -> None:
    """Add the devices of valid startups to the stored sketch of each log_date.

    A sketch is a set: lines sent again and devices already in it change nothing.
    Only the dates of `starts` are rewritten.
    """
    new = starts.groupBy("log_date").agg(F.theta_sketch_agg("mid", _LOG_SIZE).alias("devices"))
    stored = read_stored(spark, path, new.schema)
    dates = new.select("log_date")
    both = new.unionByName(stored.join(dates, "log_date", "left_semi").select(*new.columns))
    merged = cut_lineage(both.groupBy("log_date").agg(F.theta_union_agg("devices", _LOG_SIZE).alias("devices")))
    (merged.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))


def active_overlap(sketches: DataFrame) -> DataFrame:
    """For each pair of weeks and each pair of months: devices active in either and in both."""
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.trunc("log_date", kind).alias("period"))
                                for kind in ("week", "month")])).alias("p")
    periods = (sketches.select("devices", kinds).groupBy("p.kind", "p.period")
               .agg(F.theta_union_agg("devices", _LOG_SIZE).alias("devices")))
    a = periods.select("kind", F.col("period").alias("period_a"), F.col("devices").alias("first"))
    b = periods.select("kind", F.col("period").alias("period_b"), F.col("devices").alias("second"))
    return a.join(b, "kind").where("period_a <= period_b").select(
        "kind", "period_a", "period_b",
        F.theta_sketch_estimate(F.theta_union("first", "second", _LOG_SIZE)).cast("double").alias("either_est"),
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).cast("double").alias("both_est"))


def active_overlap_job(spark: SparkSession, base: str, path: str | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Store the daily device sketches and compare all weeks and months by them."""
    path = path or new_work_dir(spark, "device_sketches")
    update_device_sketches(spark, path, startups(spark, base, starts).select("log_date", "mid"))
    return active_overlap(read_stored(spark, path, spark.createDataFrame([], DEVICE_SKETCH).schema))


PAGE_SLOTS = 10_000  # a summary of this size is off by less than a thousandth of all visits
TOP = 10


def store_page_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Store the most visited pages of each UTC hour as a mergeable summary, and rejected lines as text.

    A visit is a line with a page and a time.  `lines` may be a whole log or what
    was added to it; then an hour has several summaries, which merge into one.
    """
    page, has_page = access_page("line")
    parsed = access_requests(lines, page=page, has_page=has_page, text=F.col("line"))
    parsed = parsed.select("page", "time", F.when(~(F.col("accepted") & F.col("has_page")), F.struct("text")).alias("rejected"))
    work = new_work_dir(lines.sparkSession, "page_visits")
    parsed = parsed.withColumn("accepted", F.col("rejected").isNull())
    write_partitioned(parsed, work, ["accepted"])
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(work)
    stored.where("NOT accepted").select("rejected.text").write.mode("append").parquet(f"{path}/rejects")
    hours = stored.where("accepted").groupBy(truncate_hour("time").alias("hour")).agg(
        F.expr(f"approx_top_k_accumulate(page, {PAGE_SLOTS})").alias("pages"))
    hours.coalesce(1).write.mode("append").parquet(f"{path}/hours")
    return lines.sparkSession.read.schema(hours.schema).parquet(f"{path}/hours")


def merge_pages(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """One summary per group, for example per day or per week."""
    return summaries.groupBy(*by).agg(F.expr(f"approx_top_k_combine(pages, {PAGE_SLOTS})").alias("pages"))


def top_pages(summaries: DataFrame, k: int = TOP) -> DataFrame:
    """The `k` most visited pages of each summary: rank, page and visits_est beside its other columns."""
    others = [c for c in summaries.columns if c != "pages"]
    found = summaries.select(*others, F.posexplode(F.expr(f"approx_top_k_estimate(pages, {k})")).alias("at", "p"))
    return found.select(*others, (F.col("at") + 1).cast("int").alias("rank"), F.col("p.item").alias("page"),
                        F.col("p.count").cast("double").alias("visits_est"))


def top_pages_period_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The most visited pages of each day and of the seven days ending on it."""
    hours = store_page_summaries(read_table(spark, base, "access_lines"), path or new_work_dir(spark, "page_summaries"))
    days = cut_lineage(merge_pages(hours, date_of("hour").alias("log_date")))
    later = days.select(F.explode(F.sequence("log_date", F.date_add("log_date", 6))).alias("log_date"), "pages")
    weeks = merge_pages(later.join(days.select("log_date"), "log_date", "left_semi"), "log_date")
    periods = days.select("log_date", F.lit(1).alias("days"), "pages").unionByName(
        weeks.select("log_date", F.lit(7).alias("days"), "pages"))
    return top_pages(periods)


ACTIVE_OVERLAP_SQL = with_app_lines("""
, periods AS (
  SELECT DISTINCT mid, kind, CAST(date_trunc(kind, log_date) AS DATE) AS period
  FROM startups, (VALUES ('week'), ('month')) k(kind)),
sizes AS (SELECT kind, period, count(*) AS n FROM periods GROUP BY ALL),
shared AS (
  SELECT a.kind, a.period AS period_a, b.period AS period_b, count(*) AS n
  FROM periods a JOIN periods b USING (kind, mid) WHERE a.period <= b.period GROUP BY ALL)
SELECT a.kind, a.period AS period_a, b.period AS period_b,
       CAST(CASE WHEN a.period = b.period THEN a.n ELSE a.n + b.n - coalesce(s.n, 0) END AS DOUBLE) AS either_est,
       CAST(coalesce(s.n, 0) AS DOUBLE) AS both_est
FROM sizes a JOIN sizes b ON a.kind = b.kind AND a.period <= b.period
LEFT JOIN shared s ON s.kind = a.kind AND s.period_a = a.period AND s.period_b = b.period""")
