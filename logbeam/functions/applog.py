"""Parsing of collector lines into typed startup and event rows.

A line is *parsed* when it is one JSON object.  Key order and unknown keys do
not matter.  The effective time `ts` is the object's epoch-millisecond `ts`, or
the arrival time when the object has none or one outside the years 1 to 9999.  A *valid*
startup or event has the matching `type` and a non-empty string `mid`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from logbeam.functions.timecols import derive_time_columns
from logbeam.schemas import APP_OBJECT

_MARK = "_end_of_line"
_FIRST_MS, _LAST_MS = -62135596800000, 253402300799999  # the years 1 to 9999

STARTUP_FIELDS = ["mid", "uid", "os", "appid", "area", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "os", "appid", "area", "evid"]


def parse_object(line: Column | str, schema: StructType = APP_OBJECT) -> Column:
    """The line as a struct with the fields of `schema`; null unless it is one JSON object.

    A JSON reader stops after the first value and ignores what follows.  So the
    line is read as the only element of a list, and behind it must come a mark
    made from the line's own hash, which no line can hold itself.
    """
    text = F.col(line) if isinstance(line, str) else line
    mark = F.xxhash64(text, F.lit(5)).cast("string")
    wrapped = F.concat(F.lit("[["), text, F.lit('],[{"%s":"' % _MARK), mark, F.lit('"}]]'))
    fields = StructType([*schema.fields, StructField(_MARK, StringType())])
    read = F.from_json(wrapped, ArrayType(ArrayType(fields)), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # the generator-free form of "let": one element, read once, then checked
    found = F.transform(F.array(read), lambda r: F.when(
        (F.size(r) == 2) & (F.size(F.get(r, F.lit(0))) == 1) & (F.get(F.get(r, F.lit(1)), F.lit(0))[_MARK] == mark),
        F.get(F.get(r, F.lit(0)), F.lit(0))))
    return F.get(found, F.lit(0))


def whole_object(spark: SparkSession, line: str = "line") -> Column:
    """The line's object as a VARIANT with all its fields, known or not; of a repeated key the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(line)


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def parse_app_lines(df: DataFrame, line: str = "line", received_at: str = "received_at") -> DataFrame:
    """Add `parsed`, `log_type`, every object field, `ts_ms` and effective `ts`.

    The object is produced by a generator over a one-element array: the
    optimizer cannot inline it into each filter predicate and projection, so
    every line is parsed once, however many fields and conditions use it.
    """
    obj = parse_object(line)
    out = df.select("*", F.explode(F.array(obj)).alias("_obj"))
    o = F.col("_obj")
    ts_ms = o["ts"].try_cast("decimal(38, 6)")  # also reads 1.7E12
    ts_ms = F.when(ts_ms.between(_FIRST_MS, _LAST_MS), ts_ms.cast("bigint"))
    mid = F.when(F.schema_of_variant(o["mid"]) == "STRING", o["mid"].try_cast("string"))
    cols = {
        "parsed": o.isNotNull(),
        "log_type": o["type"],
        "mid": mid,
        **{k: o[k] for k in ["uid", "os", "appid", "area", "ch", "vs", "evid", "msg"]},
        **{k: o[k].try_cast("int") for k in ["pgid", "npgid", "itemid"]},
        "ts_ms": ts_ms,
        "ts": F.coalesce(F.timestamp_millis(ts_ms), F.col(received_at)),
    }
    return out.withColumns(cols).drop("_obj")


def valid_of_type(parsed: DataFrame, log_type: str) -> DataFrame:
    return parsed.where(F.col("parsed") & (F.col("log_type") == log_type) & non_empty(F.col("mid")))


def startup_rows(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed startup rows of every valid startup line, resent copies included."""
    rows = valid_of_type(parse_app_lines(raw), "startup")
    rows = derive_time_columns(rows, "ts", tz)
    return rows.select("line_id", "received_at", F.col("log_type"), *STARTUP_FIELDS,
                       "ts", "log_date", "log_hour", "log_hour_minute")


def event_rows(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed in-app event rows of every valid event line, resent copies included."""
    rows = valid_of_type(parse_app_lines(raw), "event")
    rows = derive_time_columns(rows, "ts", tz)
    return rows.select("line_id", "received_at", *EVENT_FIELDS, "pgid", "npgid", "itemid",
                       "ts", "log_date")
