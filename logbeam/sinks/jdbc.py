"""JDBC writers: create, replace or append to a database table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None,
               batch_size: int = 1000, column_types: str | None = None) -> None:
    """Write with batched inserts, one connection per partition.

    mode 'errorifexists' creates a new table and fails if it exists, 'overwrite'
    replaces it, 'append' inserts into it (a subset of its columns may be given).
    """
    w = df.write.mode(mode).option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))


def jdbc_table_writer(url: str, mode: str = "errorifexists", properties: dict | None = None,
                      column_types: str | None = None) -> Callable[[DataFrame, str], DataFrame]:
    """A table writer for the jobs that store result tables: writes `df` to the
    database table and returns that table read back."""
    def write(df: DataFrame, table: str) -> DataFrame:
        write_jdbc(df, url, table, mode, properties, column_types=column_types)
        return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))
    return write
