"""Collector-topic jobs: typed startup and event tables, rejects, quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.applog import event_rows, non_empty, parse_app_lines, startup_rows, whole_object
from logbeam.functions.timecols import date_of, derive_time_columns, truncate_hour
from logbeam.plans.sqlparts import with_app_lines
from logbeam.session import new_work_dir
from logbeam.sinks.files import write_partitioned
from logbeam.sources.tables import read_table

STARTUP_COLUMNS = ["line_id", "log_type", "mid", "uid", "os", "appid", "area", "ch", "vs",
                   "ts", "log_date", "log_hour", "log_hour_minute"]
EVENT_COLUMNS = ["line_id", "mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid",
                 "itemid", "ts", "log_date"]


def app_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_log_raw")


def startups(spark: SparkSession, base: str, typed: DataFrame | None = None) -> DataFrame:
    """Valid startup rows: `typed` when given (for example the table written by
    `startup_log_parse`, read with partition pruning on log_date), otherwise
    parsed from the raw collector lines."""
    return typed if typed is not None else startup_rows(app_log(spark, base))


def events(spark: SparkSession, base: str, typed: DataFrame | None = None) -> DataFrame:
    """Valid event rows: `typed` when given, otherwise parsed from the raw lines."""
    return typed if typed is not None else event_rows(app_log(spark, base))


def typed_lines(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every collector line once, typed, with its `kind`: 'startup' and 'event'
    for valid records, 'other' for other parsed objects, 'rejected' for lines
    that are not one JSON object.  These keep their text, the others their whole
    `object`, so that a report can use fields that have no column here."""
    p = derive_time_columns(parse_app_lines(raw), "ts", tz)
    valid = F.col("parsed") & non_empty(F.col("mid"))
    kind = (F.when(~F.col("parsed"), F.lit("rejected"))
            .when(valid & (F.col("log_type") == "startup"), F.lit("startup"))
            .when(valid & (F.col("log_type") == "event"), F.lit("event"))
            .otherwise(F.lit("other")))
    return p.select("line_id", "received_at", F.when(~F.col("parsed"), F.col("line")).alias("line"),
                    "log_type", "mid", "uid", "os", "appid", "area", "ch", "vs", "evid", "pgid", "npgid",
                    "itemid", "ts", "log_hour", "log_hour_minute",
                    F.when(F.col("parsed"), whole_object(raw.sparkSession)).alias("object"), kind.alias("kind"), "log_date")


def ingest_lines(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Parse the collector topic once and store it partitioned by (kind, log_date).

    Startups and events are the typed tables the reports can read with
    partition pruning; `kind=rejected` is the quarantine of unparseable lines
    with their line_id and text.  Returns the stored table.
    """
    lines = typed_lines(app_log(spark, base))
    write_partitioned(lines, out_dir, ["kind", "log_date"])
    return spark.read.schema(lines.schema).parquet(out_dir)


def collector_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every collector line once, typed and classified by kind, as stored by the
    single ingest pass (a fresh table under the work folder by default)."""
    return ingest_lines(spark, base, out_dir or new_work_dir(spark, "collector_lines")).drop("object")


def log_field_catalog(stored: DataFrame) -> DataFrame:
    """All fields of stored objects by record type and JSON kind: lines, first and last arrival.

    `stored` is the ingest table.  A type that is not a string counts as null.
    """
    def kind(value: Column) -> Column:
        name = F.schema_of_variant(value)
        return (F.when(value.isNull() | (name == "VOID"), "null").when(name.startswith("OBJECT"), "object")
                .when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
                .when(name == "BOOLEAN", "boolean").otherwise("number"))

    o = F.col("object")
    is_text = F.schema_of_variant(F.try_variant_get(o, "$.type", "variant")) == "STRING"
    fields = stored.where(o.isNotNull()).select(
        "received_at", F.when(is_text, F.try_variant_get(o, "$.type", "string")).alias("log_type"),
        F.explode(o.cast("map<string, variant>")).alias("field", "value"))
    return fields.groupBy("log_type", "field", kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def log_field_catalog_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store every line's whole object, then list the fields that occur."""
    return log_field_catalog(ingest_lines(spark, base, out_dir or new_work_dir(spark, "collector_lines")))


def startup_log_parse(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed startup rows, stored partitioned by log_date; rejects quarantined.

    Runs the single ingest pass and returns its startup partitions, so the
    result is what downstream jobs will read.
    """
    stored = ingest_lines(spark, base, out_dir or new_work_dir(spark, "collector_lines"))
    return stored.where(F.col("kind") == "startup").select(*STARTUP_COLUMNS)


def event_log_parse(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed event rows keeping page and item fields, stored partitioned by log_date."""
    stored = ingest_lines(spark, base, out_dir or new_work_dir(spark, "collector_lines"))
    return stored.where(F.col("kind") == "event").select(*EVENT_COLUMNS)


def rejected_lines(stored: DataFrame) -> DataFrame:
    """The quarantine of an ingested table: line_id, arrival and text of rejected lines."""
    return stored.where(F.col("kind") == "rejected").select("line_id", "received_at", "line")


def raw_line_contains(spark: SparkSession, base: str,
                      needles: Sequence[str] = ("startup", "ios")) -> DataFrame:
    """Unparsed lines holding every needle as a case-sensitive substring."""
    raw = app_log(spark, base)
    cond = F.lit(True)
    for n in needles:
        cond = cond & F.col("line").contains(n)
    return raw.where(cond).select("line_id", "line")


def hourly_line_volume(spark: SparkSession, base: str) -> DataFrame:
    """Lines and bytes arriving per UTC hour and record type."""
    p = parse_app_lines(app_log(spark, base))
    log_type = F.when(F.col("parsed"), F.col("log_type")).otherwise(F.lit("unparseable"))
    return (p.select(truncate_hour("received_at").alias("hour"), log_type.alias("log_type"),
                     F.octet_length("line").alias("nbytes"))
            .groupBy("hour", "log_type")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("nbytes"), F.lit(0)).cast("bigint").alias("bytes")))


def log_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily quality of the topic: rejects, missing ids and times, resends, late lines.

    A resend is a line whose exact text occurred at a smaller line_id.  Texts
    are compared by their 128-bit digest, so the shuffle moves 16 bytes per
    line, not the line.  The log is parsed once and aggregated per (day,
    text), combining map-side, so a text sent a million times costs one row
    per input partition; a text's first copy is then found among its days,
    and a day's resends are its texts minus those first seen that day.
    """
    p = parse_app_lines(app_log(spark, base))
    parsed = F.col("parsed")
    late = parsed & F.col("ts_ms").isNotNull() & \
        (F.col("ts_ms") < F.unix_millis("received_at") - 3_600_000)
    per_text = (p.groupBy(date_of("received_at").alias("log_date"),
                          F.unhex(F.md5(F.col("line"))).alias("_digest"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(~parsed).alias("unparseable"),
                     F.count_if(parsed & ~non_empty(F.col("mid"))).alias("no_mid"),
                     F.count_if(parsed & F.col("ts_ms").isNull()).alias("no_ts"),
                     F.count_if(late).alias("late"),
                     F.count("line").alias("_texts"),
                     F.min("line_id").alias("_first_id")))
    first_anywhere = F.min("_first_id").over(Window.partitionBy("_digest"))
    is_first = F.col("_digest").isNotNull() & (F.col("_first_id") == first_anywhere)
    return (per_text.withColumn("_is_first", is_first)
            .groupBy("log_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "unparseable", "no_mid", "no_ts")],
                 (F.sum("_texts") - F.count_if("_is_first")).cast("bigint").alias("repeats"),
                 F.sum("late").cast("bigint").alias("late")))


STARTUP_LOG_PARSE_SQL = with_app_lines("""
SELECT line_id, log_type, mid, uid, os, appid, area, ch, vs, ts, log_date, log_hour, log_hour_minute
FROM startups""")

EVENT_LOG_PARSE_SQL = with_app_lines("""
SELECT line_id, mid, uid, os, appid, area, evid, pgid, npgid, itemid, ts, log_date FROM events""")

COLLECTOR_LINES_SQL = with_app_lines("""
SELECT line_id, received_at, CASE WHEN NOT parsed THEN line END AS line, log_type, mid, uid, os, appid,
       area, ch, vs, evid, pgid, npgid, itemid, ts, strftime(ts, '%H') AS log_hour,
       strftime(ts, '%H:%M') AS log_hour_minute,
       CASE WHEN NOT parsed THEN 'rejected'
            WHEN mid IS NOT NULL AND mid <> '' AND log_type = 'startup' THEN 'startup'
            WHEN mid IS NOT NULL AND mid <> '' AND log_type = 'event' THEN 'event'
            ELSE 'other' END AS kind,
       CAST(ts AS DATE) AS log_date
FROM app_lines""")

RAW_LINE_CONTAINS_SQL = """
SELECT line_id, line FROM app_log_raw
WHERE contains(line, 'startup') AND contains(line, 'ios')"""

LOG_FIELD_CATALOG_SQL = with_app_lines("""
, fields AS (
  SELECT received_at, j, unnest(json_keys(j)) AS field, CASE WHEN json_type(j->'type') = 'VARCHAR' THEN j->>'type' END AS log_type
  FROM (SELECT received_at, line::JSON AS j FROM app_lines WHERE parsed)),
kinds AS (SELECT *, json_type(json_extract(j, '$."' || field || '"')) AS t FROM fields)
SELECT log_type, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS lines, min(received_at) AS first_at, max(received_at) AS last_at
FROM kinds GROUP BY ALL""")

HOURLY_LINE_VOLUME_SQL = with_app_lines("""
SELECT date_trunc('hour', received_at) AS hour,
       CASE WHEN parsed THEN log_type ELSE 'unparseable' END AS log_type,
       count(*) AS lines, coalesce(sum(octet_length(encode(line))), 0) AS bytes
FROM app_lines GROUP BY ALL""")

LOG_QUALITY_DAILY_SQL = with_app_lines("""
SELECT CAST(received_at AS DATE) AS log_date, count(*) AS lines,
       count(*) FILTER (WHERE NOT parsed) AS unparseable,
       count(*) FILTER (WHERE parsed AND (mid IS NULL OR mid = '')) AS no_mid,
       count(*) FILTER (WHERE parsed AND ts_ms IS NULL) AS no_ts,
       count(*) FILTER (WHERE line IS NOT NULL AND line_id > first_id) AS repeats,
       count(*) FILTER (WHERE parsed AND ts_ms IS NOT NULL
                        AND ts_ms < epoch_ms(received_at) - 3600000) AS late
FROM (SELECT *, min(line_id) OVER (PARTITION BY line) AS first_id FROM app_lines)
GROUP BY ALL""")
