"""Batch jobs over call records, the phone book, person records, class scores
and web access logs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions.applog import parse_object
from logbeam.functions.text import access_page, digits_value, normalise_phone
from logbeam.operators.graph import connected_components, join_component_stats
from logbeam.operators.numbering import number_rows
from logbeam.operators.topk import top_k, top_k_per_group
from logbeam.schemas import PERSON, PERSON_KEYS
from logbeam.session import new_work_dir
from logbeam.sinks.files import append_csv, write_snapshot, write_text
from logbeam.sources.tables import read_table

# Writes a result table under a name and returns the stored table.
TableWriter = Callable[[DataFrame, str], DataFrame]

# ---------------------------------------------------------------- calls


def calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_records")


def contact_directory(contacts: DataFrame) -> DataFrame:
    """One row per normalised number: smallest name, distinct names, 11-digit check."""
    c = contacts.withColumn("tel", normalise_phone("tel"))
    return (c.groupBy("tel")
            .agg(F.min("name").alias("name"), F.count_distinct("name").alias("names"))
            .withColumn("valid", F.coalesce(F.col("tel").rlike("^[0-9]{11}$"), F.lit(False))))


def snapshot_writer(folder: str) -> TableWriter:
    """Writes `<folder>/<table>` as a new table, failing if it already exists;
    `sinks.jdbc.jdbc_table_writer(url)` does the same against a database."""
    def write(df: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}"
        write_snapshot(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write


def call_record_job(spark: SparkSession, base: str, prefix: str = "156",
                    source: DataFrame | None = None, writer: TableWriter | None = None) -> DataFrame:
    """Calls whose caller starts with `prefix`, written to a new result table.

    `source` may be the tab-separated records read with
    `sources.files.read_delimited(spark, path, schemas.CALL, "\\t")`.
    """
    src = source if source is not None else calls(spark, base)
    hits = src.where(F.col("call1").startswith(prefix)).select("call1", "call2", "ctime", "duration")
    writer = writer or snapshot_writer(new_work_dir(spark, "call_record_job"))
    return writer(hits, "calls_by_prefix")


def calls_at_second(spark: SparkSession, base: str, ctime: str = "20240315120000",
                    out_dir: str | None = None) -> DataFrame:
    """Calls that started at one exact second, appended to headerless CSV."""
    hits = calls(spark, base).where(F.col("ctime") == ctime).select("call1", "call2", "ctime", "duration")
    out_dir = out_dir or new_work_dir(spark, "calls_at_second")
    append_csv(hits.select(*[F.col(c) for c in hits.columns]), out_dir)
    return hits


def contact_call_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per caller: contact name, calls and total valid talk seconds.

    Calls are summed per caller before the join, so the join moves one row per
    caller, however busy.
    """
    per_caller = (calls(spark, base)
                  .groupBy("call1")
                  .agg(F.count(F.lit(1)).alias("calls"),
                       F.coalesce(F.sum(digits_value("duration")), F.lit(0)).cast("bigint")
                       .alias("seconds")))
    names = contact_directory(read_table(spark, base, "contacts")).select(
        F.col("tel").alias("call1"), "name")
    return per_caller.join(names, "call1", "left").select("call1", "name", "calls", "seconds")


def valid_calls(c: DataFrame) -> DataFrame:
    """Calls with a real start time and a duration; adds `call_date` and `seconds`."""
    real = (F.col("ctime").rlike("^[0-9]{14}$")
            & F.try_to_timestamp(F.col("ctime"), F.lit("yyyyMMddHHmmss")).isNotNull())
    return (c.withColumn("seconds", digits_value("duration")).where(real & F.col("seconds").isNotNull())
            .withColumn("call_date", F.to_date(F.substring("ctime", 1, 8), "yyyyMMdd")))


def call_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 90th percentile of valid call durations per day.

    Durations are first counted per (day, duration), so the per-day ranking
    runs over distinct durations, not over calls.  The q-quantile is the
    smallest duration whose running count reaches q of the day's calls.
    """
    hist = (valid_calls(calls(spark, base)).groupBy("call_date", F.col("seconds").alias("d"))
            .agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("call_date").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns({"cum": F.sum("k").over(w),
                               "total": F.sum("k").over(Window.partitionBy("call_date"))})
    return (ranked.groupBy("call_date")
            .agg(F.first("total").alias("calls"),
                 F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("d"))).cast("double").alias("p50"),
                 F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("d"))).cast("double")
                 .alias("p90")))


def call_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Numbers grouped into components of the who-called-whom graph."""
    c = calls(spark, base).select(F.col("call1").alias("src"), F.col("call2").alias("dst"))
    comp = connected_components(c)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return join_component_stats(comp, sizes, "size").select(
        F.col("node").alias("number"), F.col("label").alias("component"), "size")


def contact_directory_clean(spark: SparkSession, base: str) -> DataFrame:
    """The phone book as one row per normalised number."""
    return contact_directory(read_table(spark, base, "contacts")).select("tel", "name", "names", "valid")


def unknown_number_calls(spark: SparkSession, base: str) -> DataFrame:
    """Per caller, calls to numbers missing from the phone book and their distinct callees.

    Calls are first reduced to distinct (caller, callee) pairs with counts, so
    a busy caller or callee adds one row per partner to the anti join.
    """
    pairs = calls(spark, base).groupBy("call1", "call2").agg(F.count(F.lit(1)).alias("k"))
    known = contact_directory(read_table(spark, base, "contacts")).select(F.col("tel").alias("call2"))
    unknown = pairs.join(known, "call2", "left_anti")
    return unknown.groupBy("call1").agg(F.sum("k").cast("bigint").alias("calls"),
                                        F.count(F.lit(1)).alias("callees"))


# ---------------------------------------------------------------- people


def parse_people(lines: DataFrame, line: str = "line") -> DataFrame:
    """Person rows of lines that are one JSON object, and a `parsed` flag."""
    return lines.select(line, F.explode(F.array(parse_object(line, PERSON))).alias("_p")).select(
        line, F.col("_p").isNotNull().alias("parsed"), *[F.col(f"_p.{k}").alias(k) for k in PERSON_KEYS])


def people(spark: SparkSession, base: str) -> DataFrame:
    return parse_people(read_table(spark, base, "people_lines")).where("parsed")


# Delimited export that reads back exactly: spaces and line breaks within values
# stay, quotes are doubled, and nulls are empty where empty strings are quoted.
CSV_EXACT = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "escape": '"', "lineSep": "\n"}
# Spark's reader turns values equal to its null marker into nulls, empty strings
# too by default; U+FFFF is not a character, so no text consists of it.
CSV_EXACT_READ = CSV_EXACT | {"multiLine": "true", "nullValue": "\uffff"}


def person_etl_job(spark: SparkSession, base: str, lines: DataFrame | None = None,
                   out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Back up raw person lines, parse them, export CSV and declare a table over it.

    `lines` may come from `sources.files.read_lines`.  Rejected lines are set
    aside.  The external table reads back the exact text and nulls.
    """
    out_dir = out_dir or new_work_dir(spark, "person_etl")
    raw = lines if lines is not None else read_table(spark, base, "people_lines")
    write_text(raw.select("line"), f"{out_dir}/backup")
    parsed = parse_people(raw)
    write_text(parsed.where(~F.col("parsed")).select(F.coalesce("line", F.lit(""))), f"{out_dir}/rejects")
    export = parsed.where("parsed").select("name", "sex", "phone", "address")
    export.write.mode("errorifexists").options(**CSV_EXACT).csv(f"{out_dir}/people_csv")
    table = table or f"people_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(table, f"{out_dir}/people_csv", "csv", export.schema, **CSV_EXACT_READ)
    return spark.table(table)


def person_addresses(lines: DataFrame) -> DataFrame:
    """(address, name) of every parsed person line."""
    return parse_people(lines).where("parsed").select("address", "name")


def people_lookup(spark: SparkSession, base: str, phone_part: str = "135", sex: str = "F",
                  address: str = "town_shankou") -> DataFrame:
    """Three lookups over parsed people: phone substring, sex, address (exact).

    A person comes out once per lookup that finds them, from one pass over the lines.
    """
    found = F.array_compact(F.array(F.when(F.col("phone").contains(phone_part), "phone"),
                                    F.when(F.col("sex") == sex, "sex"),
                                    F.when(F.col("address") == address, "address")))
    return people(spark, base).select(F.explode(found).alias("lookup"), "name", "sex", "phone", "address")


def phone_prefix_groups(spark: SparkSession, base: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """People collected under the first `n` characters of their phone.

    Two new tables are written below `out_dir`: `people`, partitioned by prefix and
    sorted within each, for groups of any size, and `groups`, which is returned and
    has each prefix's people as one sorted array.
    """
    p = people(spark, base).where(F.col("phone").isNotNull())
    keyed = p.select(F.substring("phone", 1, n).alias("prefix"), "address", "sex", "name")
    out_dir = out_dir or new_work_dir(spark, "phone_prefix_groups")
    # folder names cannot tell an empty prefix from a missing one, so the prefix is also kept as data
    (keyed.withColumn("part", F.col("prefix")).hint("rebalance", "part")
     .sortWithinPartitions("part", "address", "sex", "name")
     .write.mode("errorifexists").partitionBy("part").parquet(f"{out_dir}/people"))
    stored = spark.read.schema(keyed.schema).parquet(f"{out_dir}/people")
    groups = stored.groupBy("prefix").agg(F.sort_array(F.collect_list(F.struct("address", "sex", "name"))).alias("people"))
    groups.write.mode("errorifexists").parquet(f"{out_dir}/groups")
    return spark.read.schema(groups.schema).parquet(f"{out_dir}/groups")


# ---------------------------------------------------------------- scores


def class_average(scores: DataFrame) -> DataFrame:
    return scores.groupBy("banji").agg(F.avg("chengji").alias("average")).select("average", "banji")


def class_score_job(spark: SparkSession, base: str, scores: DataFrame | None = None) -> DataFrame:
    """Average score per class; `scores` may be read with `read_json_lines` (inferred)."""
    return class_average(scores if scores is not None else read_table(spark, base, "exam_scores"))


def class_top_scores(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k best scores of each class, ties by name."""
    s = read_table(spark, base, "exam_scores").where(F.col("chengji").isNotNull())
    ranked = top_k_per_group(s, ["banji"], [F.desc("chengji"), F.asc("name")], k)
    return ranked.select("banji", F.col("rank").cast("int"), "name", "chengji")


# ---------------------------------------------------------------- access logs


def page_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """(page, num=1) per accepted access-log line, plus the `accepted` flag."""
    page, accepted = access_page(line)
    return lines.select(line, page.alias("page"), accepted.alias("accepted"))


def page_hit_rows(spark: SparkSession, base: str) -> DataFrame:
    """One (page, 1) row per accepted line, repeats included."""
    h = page_hits(read_table(spark, base, "access_lines"))
    return h.where("accepted").select("page", F.lit(1).alias("num"))


def page_visits(hits: DataFrame) -> DataFrame:
    return hits.where("accepted").groupBy("page").agg(F.count(F.lit(1)).alias("visits"))


def append_numbered(spark: SparkSession, rows: DataFrame, path: str, order: list) -> None:
    """Append rows to a table that numbers its rows: ids continue after the
    largest id already stored, in `order`, without gaps."""
    from logbeam.sinks.keyed import read_stored
    from pyspark.sql.types import LongType, StructField, StructType
    stored = read_stored(spark, path, StructType([StructField("id", LongType())]))
    start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = number_rows(rows, order, "id").withColumn("id", F.col("id") + F.lit(start))
    numbered.select("id", *rows.columns).write.mode("append").parquet(path)


def page_visit_job(spark: SparkSession, base: str, out_dir: str | None = None,
                   table_writer: Callable[[DataFrame], None] | None = None,
                   table_reader: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Visits per page, appended to the page table and read back.

    Rejected lines are set aside as text.  By default the page table is a
    parquet folder; pass a JDBC writer and reader to use a database table whose
    identity column numbers the rows.
    """
    out_dir = out_dir or new_work_dir(spark, "page_visit_job")
    hits = page_hits(read_table(spark, base, "access_lines"))
    write_text(hits.where(~F.col("accepted")).select("line"), f"{out_dir}/rejects")
    visits = page_visits(hits).select(F.col("page").alias("url"), F.col("visits").alias("num"))
    if table_writer is None:
        append_numbered(spark, visits, f"{out_dir}/page_table", [F.col("url")])
        back = spark.read.parquet(f"{out_dir}/page_table")
    else:
        table_writer(visits)
        back = table_reader()
    return back.select(F.col("url").alias("page"), F.col("num").cast("bigint").alias("visits"))


def approx_top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most visited pages.

    Counts are exact (the allowed error includes zero): a partial aggregate per
    page, then an ordered limit that keeps k rows per partition.
    """
    visits = page_visits(page_hits(read_table(spark, base, "access_lines")))
    top = top_k(visits, [F.desc("visits"), F.asc("page")], k)
    return top.select(F.col("rank").cast("int"), "page", F.col("visits").cast("double").alias("visits_est"))


CONTACTS_DIRECTORY_CTE = """
directory AS (
  SELECT replace(replace(tel, ' ', ''), '-', '') AS tel, min(name) AS name, count(DISTINCT name) AS names
  FROM contacts GROUP BY 1
)"""

CALL_RECORD_JOB_SQL = """
SELECT call1, call2, ctime, duration FROM call_records WHERE starts_with(call1, '156')"""

CALLS_AT_SECOND_SQL = """
SELECT call1, call2, ctime, duration FROM call_records WHERE ctime = '20240315120000'"""

_VALID_SECONDS = ("CASE WHEN regexp_full_match(trim(duration), '[0-9]+') "
                  "THEN TRY_CAST(trim(duration) AS BIGINT) END")

CONTACT_CALL_TOTALS_SQL = f"""
WITH {CONTACTS_DIRECTORY_CTE.strip()}
SELECT c.call1, d.name, count(*) AS calls, coalesce(sum({_VALID_SECONDS}), 0) AS seconds
FROM call_records c LEFT JOIN directory d ON d.tel = c.call1 GROUP BY c.call1, d.name"""

CALL_DURATION_QUANTILES_SQL = f"""
WITH v AS (
  SELECT CAST(strptime(ctime, '%Y%m%d%H%M%S') AS DATE) AS call_date, {_VALID_SECONDS} AS d
  FROM call_records
  WHERE regexp_full_match(ctime, '[0-9]{{14}}') AND try_strptime(ctime, '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT call_date, count(*) AS calls, CAST(quantile_disc(d, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(d, 0.9) AS DOUBLE) AS p90
FROM v WHERE d IS NOT NULL GROUP BY call_date"""

CONTACT_DIRECTORY_CLEAN_SQL = f"""
WITH {CONTACTS_DIRECTORY_CTE.strip()}
SELECT tel, name, names, coalesce(regexp_full_match(tel, '[0-9]{{11}}'), false) AS valid FROM directory"""

UNKNOWN_NUMBER_CALLS_SQL = f"""
WITH {CONTACTS_DIRECTORY_CTE.strip()}
SELECT call1, count(*) AS calls, count(DISTINCT call2) AS callees FROM call_records
WHERE call2 NOT IN (SELECT tel FROM directory WHERE tel IS NOT NULL) GROUP BY call1"""

PEOPLE_CTE = """
people AS (
  SELECT j->>'name' AS name, j->>'sex' AS sex, j->>'phone' AS phone, j->>'address' AS address
  FROM (SELECT TRY_CAST(line AS JSON) AS j FROM people_lines) WHERE json_type(j) = 'OBJECT'
)"""

PERSON_ETL_JOB_SQL = f"WITH {PEOPLE_CTE.strip()} SELECT name, sex, phone, address FROM people"

PEOPLE_LOOKUP_SQL = f"""
WITH {PEOPLE_CTE.strip()}
SELECT 'phone' AS lookup, name, sex, phone, address FROM people WHERE contains(phone, '135')
UNION ALL SELECT 'sex', name, sex, phone, address FROM people WHERE sex = 'F'
UNION ALL SELECT 'address', name, sex, phone, address FROM people WHERE address = 'town_shankou'"""

PHONE_PREFIX_GROUPS_SQL = f"""
WITH {PEOPLE_CTE.strip()}
SELECT substr(phone, 1, 3) AS prefix,
       list({{'address': address, 'sex': sex, 'name': name}}
            ORDER BY address NULLS FIRST, sex NULLS FIRST, name NULLS FIRST) AS people
FROM people WHERE phone IS NOT NULL GROUP BY 1"""

CLASS_SCORE_JOB_SQL = """
SELECT avg(chengji) AS average, banji FROM exam_scores GROUP BY banji"""

CLASS_TOP_SCORES_SQL = """
SELECT banji, CAST(rank AS INTEGER) AS rank, name, chengji FROM (
  SELECT banji, name, chengji, row_number() OVER (PARTITION BY banji ORDER BY chengji DESC, name) AS rank
  FROM exam_scores WHERE chengji IS NOT NULL)
WHERE rank <= 5"""

# Page rule restated with regular expressions: greedy groups span from the
# first to the last quote, and from the first to the last space.
PAGES_CTE = """
pages AS (
  SELECT regexp_extract(regexp_extract(line, '^[^"]*"(.*)"[^"]*$', 1), '^[^ ]* (.*) [^ ]*$', 1) AS path
  FROM access_lines
  WHERE regexp_matches(line, '^[^"]*".*"[^"]*$')
    AND regexp_matches(regexp_extract(line, '^[^"]*"(.*)"[^"]*$', 1), '^[^ ]* .* [^ ]*$')
)"""

_PAGE = "CASE WHEN contains(path, '/') THEN regexp_extract(path, '[^/]*$') ELSE path END"

PAGE_HIT_ROWS_SQL = f"WITH {PAGES_CTE.strip()} SELECT {_PAGE} AS page, 1 AS num FROM pages"

PAGE_VISIT_JOB_SQL = f"WITH {PAGES_CTE.strip()} SELECT {_PAGE} AS page, count(*) AS visits FROM pages GROUP BY 1"

APPROX_TOP_PAGES_SQL = f"""
WITH {PAGES_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY visits DESC, page) AS INTEGER) AS rank, page,
       CAST(visits AS DOUBLE) AS visits_est
FROM (SELECT {_PAGE} AS page, count(*) AS visits FROM pages GROUP BY 1)
ORDER BY visits DESC, page LIMIT 10"""
