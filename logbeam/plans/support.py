"""Requests about one person: the history of a device's day, and erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.applog import parse_app_lines, startup_rows
from logbeam.functions.timecols import date_of
from logbeam.operators.numbering import number_rows
from logbeam.plans.activity import profile_schema, read_profiles, upsert_profiles, write_dau_detail
from logbeam.plans.ingest import app_log
from logbeam.plans.sqlparts import with_app_lines
from logbeam.session import new_work_dir
from logbeam.sources.tables import read_table


def store_device_lines(raw: DataFrame, path: str, devices_per_group: int = 100_000) -> DataFrame:
    """Store all parsed lines so that one device's day is quick to find.

    Files are cut along date, device and time.  So a device's day lies in one file,
    or in a few neighbouring ones if it is large, and the value ranges kept with each
    row group rule out the others.  A Bloom filter on the device answers for
    devices that sent nothing; it is sized for `devices_per_group` devices.
    """
    lines = parse_app_lines(raw).where("parsed").select("line_id", "ts", "log_type", "mid", "line", date_of("ts").alias("log_date"))
    order = ["log_date", "mid", "ts"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("log_date")
     .option("parquet.bloom.filter.enabled#mid", "true")
     .option("parquet.bloom.filter.expected.ndv#mid", str(devices_per_group)).parquet(path))
    return raw.sparkSession.read.schema(lines.schema).parquet(path)


def device_day(stored: DataFrame, mid: str, date: str) -> DataFrame:
    """Everything a device sent on a UTC date, numbered by time.

    Lines belong to the date on which they were made, however late they came.
    """
    found = stored.where((F.col("log_date") == F.lit(date).cast("date")) & (F.col("mid") == mid))
    return number_rows(found, [F.asc("ts"), F.asc("line_id")]).select("pos", "line_id", "ts", "log_type", "line")


def device_day_history(spark: SparkSession, base: str, mid: str = "mid_77", date: str = "2024-03-15",
                       path: str | None = None) -> DataFrame:
    """Store the log for lookups by device and date, then look one up."""
    stored = store_device_lines(app_log(spark, base), path or new_work_dir(spark, "device_lines"))
    return device_day(stored, mid, date)


def belongs_to(mid: str, uid: str) -> dict[str, Column]:
    """By table: whether a row holds the device `mid` or the user `uid`.

    The log must have been parsed.  A line that could not be parsed counts if it
    has one of the ids as a quoted text, or ends within the closing quote.
    """
    line = F.col("line")
    named = F.lit(False)
    for who in (mid, uid):
        named = named | line.contains(f'"{who}"') | line.endswith(f'"{who}')
    return {
        "app_log_raw": F.when(F.col("parsed"), F.coalesce(F.col("mid") == mid, F.lit(False))
                              | F.coalesce(F.col("uid") == uid, F.lit(False))).otherwise(named),
        "activity_rows": F.col("id") == mid,
        "seen_sets": F.col("member") == mid,
        "sale_detail": F.col("user_id") == uid,
    }


def erase_person(tables: dict[str, DataFrame], mid: str, uid: str, out_dir: str) -> dict[str, DataFrame]:
    """Write each table without a person's rows as a new snapshot below `out_dir`.

    The tables given stay as they are, so a run that was interrupted can be repeated
    with another folder.  Repeated rows stay repeated.
    """
    kept = {}
    for name, theirs in belongs_to(mid, uid).items():
        table = tables[name]
        rows = parse_app_lines(table) if name == "app_log_raw" else table
        rows.where(~F.coalesce(theirs, F.lit(False))).select(*table.columns).write.parquet(f"{out_dir}/{name}.parquet")
        kept[name] = table.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/{name}.parquet")
    return kept


def rebuild_device_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily detail and device profiles made anew from the log in `folder`, and stored beside it.

    Other devices may have named the erased user, so dropping the erased device's own rows would not do.
    """
    starts = startup_rows(app_log(spark, folder))
    detail = write_dau_detail(spark, folder, f"{folder}/dau_detail", starts)
    upsert_profiles(spark, f"{folder}/device_profiles", starts)
    return detail, read_profiles(spark, f"{folder}/device_profiles", profile_schema(starts))


def person_erasure_job(spark: SparkSession, base: str, mid: str = "mid_77", uid: str = "77",
                       out_dir: str | None = None) -> DataFrame:
    """Erase a person from all stored tables and report the rows removed from each.

    `out_dir` gets the new snapshots in the layout of `base`, so later jobs can read
    it in its place.
    """
    out_dir = out_dir or new_work_dir(spark, "erasure")
    tables = {name: read_table(spark, base, name) for name in belongs_to(mid, uid)}
    kept = erase_person(tables, mid, uid, out_dir)
    rebuild_device_tables(spark, out_dir)
    report = []
    for name, table in tables.items():
        before = table.count()
        report.append((name, before, before - kept[name].count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, removed bigint")


DEVICE_DAY_HISTORY_SQL = with_app_lines("""
SELECT row_number() OVER (ORDER BY ts, line_id) AS pos, line_id, ts, log_type, line
FROM app_lines WHERE parsed AND mid = 'mid_77' AND CAST(ts AS DATE) = DATE '2024-03-15'""")

PERSON_ERASURE_SQL = with_app_lines("""
SELECT 'app_log_raw' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE CASE WHEN parsed THEN mid = 'mid_77' OR uid = '77'
                                   ELSE regexp_matches(line, '"(mid_77|77)("|$)') END) AS removed FROM app_lines
UNION ALL SELECT 'activity_rows', count(*), count(*) FILTER (WHERE id = 'mid_77') FROM activity_rows
UNION ALL SELECT 'seen_sets', count(*), count(*) FILTER (WHERE member = 'mid_77') FROM seen_sets
UNION ALL SELECT 'sale_detail', count(*), count(*) FILTER (WHERE user_id = '77') FROM sale_detail""")
