"""Growth and revenue: weekly device growth, revenue per install channel, the
regional market, and the stored hourly figures of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.applog import non_empty
from logbeam.operators.dedup import first_per_key
from logbeam.operators.spine import fill_date_gaps
from logbeam.plans.activity import write_dau_detail
from logbeam.plans.ingest import startups
from logbeam.plans.sqlparts import with_app_lines
from logbeam.session import cut_lineage, new_work_dir
from logbeam.sinks.files import write_snapshot
from logbeam.sources.tables import read_table

MONEY = "decimal(26,2)"


def device_growth_job(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Per week from Monday: active devices, split into new, stayed and returned,
    and devices lost since the week before.

    Startups are first reduced to one row per device and week, so a device's
    history holds at most one row per week, however busy it is.
    """
    monday = F.date_sub("log_date", F.weekday("log_date"))
    active = startups(spark, base, starts).select("mid", monday.alias("week")).distinct()
    w = Window.partitionBy("mid").orderBy("week")
    before, after = F.datediff("week", F.lag("week").over(w)), F.datediff(F.lead("week").over(w), "week")
    seen = active.select("week", before.alias("before"), after.alias("after"))
    weekly = seen.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("before").isNull()).alias("new_devices"),
        F.count_if(F.col("before") == 7).alias("stayed"),
        F.count_if(F.col("before") > 7).alias("returned"),
        F.count_if(F.col("after").isNull() | (F.col("after") > 7)).alias("left"))
    figures = ["active", "new_devices", "stayed", "returned"]
    weeks = fill_date_gaps(weekly, "week", [*figures, "left"]).where(F.weekday("week") == 0)
    lost = F.lag("left", 1, 0).over(Window.orderBy("week"))  # one row per week
    return weeks.select("week", *figures, lost.alias("lost"))


def channel_revenue_job(spark: SparkSession, base: str, starts: DataFrame | None = None) -> DataFrame:
    """Users, buyers and revenue per install channel; sales of people without a
    startup count in the null channel.

    Startups and sales are reduced to one row per user before they are joined.
    """
    s = startups(spark, base, starts).where(non_empty(F.col("uid")))
    users = first_per_key(s, ["uid"], ["ts", "line_id"], ["ch"]).select("uid", "ch")
    sales = (read_table(spark, base, "sale_detail").groupBy("user_id")
             .agg(F.sum("order_amount").alias("amount")))
    per = (users.join(sales, F.col("uid") == F.col("user_id"), "full").groupBy("ch")
           .agg(F.count("uid").alias("users"), F.count("user_id").alias("buyers"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount")))
    return per.withColumn("per_user", F.try_divide(F.col("amount").cast("double"), F.col("users")))


def _alias(place: str) -> Column:
    return F.lower(F.trim(place)).alias("alias")


def region_market_job(spark: SparkSession, base: str, starts: DataFrame | None = None,
                      unknown_dir: str | None = None) -> DataFrame:
    """Active devices and sales per day and standard area.

    Spellings are looked up without case and surrounding spaces.  Those without
    a standard area go, with their row counts, to the table at `unknown_dir`, so
    that the lookup can be extended.  Both inputs are reduced to one row per day,
    spelling and device or buyer before the lookup.
    """
    names = read_table(spark, base, "area_names").select("alias", F.col("area").alias("standard"))
    devices = (startups(spark, base, starts).groupBy("log_date", F.col("area").alias("place"), F.col("mid").alias("who"))
               .agg(F.count(F.lit(1)).alias("n")))
    buyers = (read_table(spark, base, "sale_detail")
              .groupBy(F.col("dt").try_cast("date").alias("log_date"), F.col("region").alias("place"), F.col("user_id").alias("who"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("sku_num").alias("units"), F.sum("order_amount").alias("amount")))
    both = devices.withColumn("sale", F.lit(False)).unionByName(buyers.withColumn("sale", F.lit(True)), allowMissingColumns=True)
    found = cut_lineage(both.withColumn("alias", _alias("place")).join(names, "alias", "left"))
    unknown = (found.where(F.col("standard").isNull() & F.col("place").isNotNull())
               .groupBy(F.col("place").alias("spelling")).agg(F.sum("n").alias("lines")))
    write_snapshot(unknown, unknown_dir or new_work_dir(spark, "unknown_areas"))
    zero = F.lit(0)
    return found.groupBy("log_date", F.col("standard").alias("area")).agg(
        F.count_distinct(F.when(~F.col("sale"), F.col("who"))).alias("devices"),
        F.count_distinct(F.when(F.col("sale"), F.col("who"))).alias("buyers"),
        F.coalesce(F.sum("units"), zero).cast("bigint").alias("units"),
        F.coalesce(F.sum("amount"), zero).cast(MONEY).alias("amount"))


def hourly_figures(detail: DataFrame) -> DataFrame:
    """Per date and hour of the device-day detail: first-seen devices, those of the
    day before, the day's running total, and devices never seen before."""
    today = detail.groupBy("log_date", F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("today"))
    new = (detail.groupBy("mid").agg(F.min(F.struct("log_date", "log_hour")).alias("f"))
           .groupBy("f.log_date", F.col("f.log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("new_devices")))
    facts = cut_lineage(today.join(new, ["log_date", "hour"], "left"))  # at most 24 rows a day
    days = facts.agg(F.min("log_date").alias("low"), F.max("log_date").alias("high")).where("low is not null")
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    spine = (days.select(F.explode(F.sequence("low", "high")).alias("log_date"))
             .select("log_date", F.explode(hours).alias("hour")))
    full = spine.join(facts, ["log_date", "hour"], "left").fillna(0, ["today", "new_devices"])
    yesterday = F.lag("today", 1, 0).over(Window.partitionBy("hour").orderBy("log_date"))
    so_far = F.sum("today").over(Window.partitionBy("log_date").orderBy("hour"))
    return full.select("log_date", "hour", "today", yesterday.alias("yesterday"), so_far.alias("so_far"), "new_devices")


def refresh_dashboard(detail: DataFrame, path: str) -> DataFrame:
    """Bring the stored hourly figures at `path` up to date with the stored detail.

    The log is not read.  A late startup can move a device's first day, so all
    dates are derived again from the detail; each date is a partition that can be
    read alone, and a refresh without new rows leaves every value as it is.
    """
    figures = hourly_figures(detail)
    (figures.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))
    return detail.sparkSession.read.schema(figures.schema).parquet(path).select(*figures.columns)


def dashboard_refresh_job(spark: SparkSession, base: str, detail: DataFrame | None = None,
                          path: str | None = None) -> DataFrame:
    """Hourly dashboard figures of every date, from the stored device-day detail.

    Without a stored `detail` it is first built from the log.
    """
    if detail is None:
        detail = write_dau_detail(spark, base, new_work_dir(spark, "dau_detail") + "/detail")
    return refresh_dashboard(detail, path or new_work_dir(spark, "dashboard_figures"))


DEVICE_GROWTH_JOB_SQL = with_app_lines("""
, active AS (SELECT DISTINCT mid, CAST(date_trunc('week', log_date) AS DATE) AS week FROM startups),
weeks AS (SELECT CAST(d AS DATE) AS week FROM (SELECT min(week) lo, max(week) hi FROM active) b,
          generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(d)),
firsts AS (SELECT mid, min(week) AS first_week FROM active GROUP BY mid),
marked AS (
  SELECT a.week, f.first_week = a.week AS is_new, p.mid IS NOT NULL AS was_active
  FROM active a JOIN firsts f USING (mid) LEFT JOIN active p ON p.mid = a.mid AND p.week = a.week - 7)
SELECT w.week, count(m.week) AS active, count(*) FILTER (WHERE is_new) AS new_devices,
       count(*) FILTER (WHERE was_active) AS stayed,
       count(*) FILTER (WHERE NOT is_new AND NOT was_active) AS returned,
       (SELECT count(*) FROM active p WHERE p.week = w.week - 7
          AND NOT EXISTS (SELECT 1 FROM active n WHERE n.mid = p.mid AND n.week = w.week)) AS lost
FROM weeks w LEFT JOIN marked m ON m.week = w.week GROUP BY w.week""")

CHANNEL_REVENUE_JOB_SQL = with_app_lines("""
, users AS (
  SELECT uid, ch FROM (SELECT uid, ch, row_number() OVER (PARTITION BY uid ORDER BY ts, line_id) AS rn
                       FROM startups WHERE uid <> '') WHERE rn = 1),
sold AS (SELECT u.ch, s.user_id, s.order_amount FROM sale_detail s LEFT JOIN users u ON u.uid = s.user_id),
per AS (
  SELECT ch, sum(users) AS users, sum(buyers) AS buyers, sum(amount) AS amount FROM (
    SELECT ch, count(*) AS users, 0 AS buyers, 0.00 AS amount FROM users GROUP BY ch
    UNION ALL
    SELECT ch, 0, count(DISTINCT user_id), coalesce(sum(order_amount), 0) FROM sold GROUP BY ch) GROUP BY ch)
SELECT ch, users, buyers, amount, CASE WHEN users > 0 THEN amount / users END AS per_user FROM per""")

REGION_MARKET_JOB_SQL = with_app_lines("""
, seen AS (
  SELECT s.log_date, n.area, count(DISTINCT s.mid) AS devices
  FROM startups s LEFT JOIN area_names n ON n.alias = lower(trim(s.area, ' ')) GROUP BY ALL),
sold AS (
  SELECT CAST(s.dt AS DATE) AS log_date, n.area, count(DISTINCT s.user_id) AS buyers,
         sum(s.sku_num) AS units, sum(s.order_amount) AS amount
  FROM sale_detail s LEFT JOIN area_names n ON n.alias = lower(trim(s.region, ' ')) GROUP BY ALL)
SELECT coalesce(a.log_date, b.log_date) AS log_date, coalesce(a.area, b.area) AS area,
       coalesce(devices, 0) AS devices, coalesce(buyers, 0) AS buyers, coalesce(units, 0) AS units,
       coalesce(amount, 0) AS amount
FROM seen a FULL JOIN sold b ON a.log_date = b.log_date AND a.area IS NOT DISTINCT FROM b.area""")

DASHBOARD_REFRESH_JOB_SQL = with_app_lines("""
, grid AS (SELECT log_date, lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM date_spine, range(24) t(h))
SELECT g.log_date, g.hour,
       (SELECT count(*) FROM detail d WHERE d.log_date = g.log_date AND d.log_hour = g.hour) AS today,
       (SELECT count(*) FROM detail d WHERE d.log_date = g.log_date - 1 AND d.log_hour = g.hour) AS yesterday,
       (SELECT count(*) FROM detail d WHERE d.log_date = g.log_date AND d.log_hour <= g.hour) AS so_far,
       (SELECT count(*) FROM detail d JOIN first_dates f ON f.mid = d.mid AND f.first_date = d.log_date
        WHERE d.log_date = g.log_date AND d.log_hour = g.hour) AS new_devices
FROM grid g""")
