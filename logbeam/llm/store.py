"""Intermediate tables in the cluster's shared job folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.session import new_work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    What follows starts from the written rows, so a lost executor repeats only
    the reading, and values that depend on the order of rows stay as they are.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most `rows` rows; beyond that it is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def number_stored(df: DataFrame, name: str) -> DataFrame:
    """Add `name`, a number of its own for each row of a table read from files, equal rows included.

    It is made of the file's number and the row's place in the file, so every scan
    of the table gives the same one, however Spark splits the files.
    """
    files = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "_file long, _path string")
    placed = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    numbered = placed.join(F.broadcast(numbers), "_path")
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.shiftleft("_file", 40) + F.col("_row")).alias(name))


def bound_batches(spark: SparkSession, size: str = "2m", rows: int = 512) -> None:
    """Let tasks read and hand over texts a few megabytes at a time.

    By default a Python worker gets up to 10,000 texts at once, and a scan holds
    4,096, which is too much for tasks that share an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))


def release_results() -> None:
    """Give the memory of collected Arrow tables that are no longer used back to the system.

    Arrow keeps it otherwise, and later steps of a job would run beside it.
    """
    pa.default_memory_pool().release_unused()
