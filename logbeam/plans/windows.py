"""Sliding-window counts in batch form: words, whole messages, topic records.

Windows are epoch-aligned and half-open, [start, start + size), on event time;
a row lies in ceil(size / slide) windows at most.  The streaming jobs in
`logbeam.streaming.jobs` run the same aggregates incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.text import words
from logbeam.operators.topk import top_k_per_group
from logbeam.sources.tables import read_table

WORD_SIZE, WORD_SLIDE, TOP_WORDS = "20 seconds", "10 seconds", 3
MESSAGE_SIZE, MESSAGE_SLIDE = "9 seconds", "3 seconds"
RECORD_SIZE, RECORD_SLIDE = "30 seconds", "10 seconds"


def _flat(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *cols)


def word_counts(lines: DataFrame, size: str = WORD_SIZE, slide: str = WORD_SLIDE,
                ts: str = "ts", value: str = "value") -> DataFrame:
    """Occurrences of each word per sliding window; words split on single spaces."""
    w = lines.select(ts, F.explode(words(value)).alias("word"))
    counts = w.groupBy(F.window(ts, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return _flat(counts, "word", "n")


def rank_words(counts: DataFrame, k: int | None = TOP_WORDS) -> DataFrame:
    """Words of each window by count descending, ties by word; ranks 1..k."""
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "n")


def message_counts(lines: DataFrame, size: str = MESSAGE_SIZE, slide: str = MESSAGE_SLIDE,
                   ts: str = "ts", value: str = "value") -> DataFrame:
    """Occurrences of each whole message per window; null messages are ignored."""
    m = lines.where(F.col(value).isNotNull())
    counts = m.groupBy(F.window(ts, size, slide).alias("w"), value).agg(F.count(F.lit(1)).alias("n"))
    return _flat(counts, value, "n")


def record_counts(lines: DataFrame, size: str = RECORD_SIZE, slide: str = RECORD_SLIDE,
                  ts: str = "received_at") -> DataFrame:
    """Rows per window of arrival time."""
    counts = lines.groupBy(F.window(ts, size, slide).alias("w")).agg(F.count(F.lit(1)).alias("records"))
    return _flat(counts, "records")


def word_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return word_counts(read_table(spark, base, "word_lines"))


def _window_sql(table: str, ts: str, size: int, slide: int, cols: str, where: str = "TRUE") -> str:
    """Rows expanded to each sliding window they fall in, for the reference SQL."""
    reach = -(-size // slide)
    return f"""
  SELECT {cols}, make_timestamp(CAST((floor(epoch_ms({ts}) / {slide * 1000}) * {slide * 1000}
         - k * {slide * 1000}) * 1000 AS BIGINT)) AS window_start, {ts} AS t
  FROM {table}, range(0, {reach}) r(k) WHERE {where}"""


WORD_WINDOW_COUNTS_SQL = f"""
WITH w AS (SELECT ts, unnest(string_split(value, ' ')) AS word FROM word_lines),
x AS ({_window_sql('w', 'ts', 20, 10, 'word', "word <> ''")})
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, word, count(*) AS n
FROM x WHERE t < window_start + INTERVAL 20 SECOND GROUP BY ALL"""

TOP_WORDS_WINDOW_JOB_SQL = f"""
WITH w AS (SELECT ts, unnest(string_split(value, ' ')) AS word FROM word_lines),
x AS ({_window_sql('w', 'ts', 20, 10, 'word', "word <> ''")}),
c AS (SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, word, count(*) AS n
      FROM x WHERE t < window_start + INTERVAL 20 SECOND GROUP BY ALL)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM c)
WHERE rank <= 3"""

MESSAGE_COUNT_WINDOW_JOB_SQL = f"""
WITH x AS ({_window_sql('word_lines', 'ts', 9, 3, 'value', 'value IS NOT NULL')})
SELECT window_start, window_start + INTERVAL 9 SECOND AS window_end, value, count(*) AS n
FROM x WHERE t < window_start + INTERVAL 9 SECOND GROUP BY ALL"""

RECORD_COUNT_WINDOW_JOB_SQL = f"""
WITH r AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at FROM app_log_raw),
x AS ({_window_sql('r', 'received_at', 30, 10, '1 AS one')})
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS records
FROM x WHERE t < window_start + INTERVAL 30 SECOND GROUP BY ALL"""
