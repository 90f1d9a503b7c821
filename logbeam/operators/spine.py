"""Dense spines for gap filling: every date or hour, with zero where data is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fill_date_gaps(daily: DataFrame, date_col: str, value_cols: list[str]) -> DataFrame:
    """Extend a per-date frame to every date between its first and last date.

    Each date is expanded to the dates before the next one, with 0 values on
    the added dates, so the input is read once and no second branch computes
    the bounds.  The ordering window runs over the aggregated frame, which has
    one row per calendar date, not over the data.
    """
    with_next = daily.withColumn("_next", F.lead(date_col).over(Window.orderBy(date_col)))
    span = F.sequence(F.col(date_col), F.coalesce(F.date_sub("_next", 1), F.col(date_col)))
    out = with_next.select(F.posexplode(span).alias("_pos", "_day"), *value_cols)
    return out.select(F.col("_day").alias(date_col),
                      *[F.when(F.col("_pos") == 0, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
                        for c in value_cols])


def hour_spine(spark: SparkSession) -> DataFrame:
    """Hours '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def fill_gaps(spine: DataFrame, facts: DataFrame, on: list[str], value_cols: list[str]) -> DataFrame:
    """Left join facts onto a spine and turn missing values into 0."""
    out = spine.join(facts, on, "left")
    return out.select(*on, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])
