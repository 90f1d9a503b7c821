"""File sinks: partitioned tables, CSV and text appends, snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "append",
                      fmt: str = "parquet") -> None:
    """Write a table partitioned by `by`, so readers can prune by those columns.

    Rows are clustered by the partition columns with a rebalance, so each task
    writes few files per partition; adaptive execution splits a partition value
    that holds a large share of the rows instead of sending it to one task.
    """
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).format(fmt).save(path))


def append_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Append headerless CSV, as a downstream loader expects; spaces around values stay."""
    (df.write.mode("append").option("header", "false").option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_text(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write the single string column of `df` as text lines."""
    df.write.mode(mode).text(path)


def write_snapshot(df: DataFrame, path: str, by: Sequence[str] | None = None) -> None:
    """Write a complete new snapshot of a table; fails if the path exists."""
    w = df.write.mode("errorifexists")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first `n` rows of a table."""
    df.show(n, truncate=False)


def preview_stream(stream: DataFrame, checkpoint: str, n: int = 20, mode: str = "append"):
    """Print the first `n` rows of every micro-batch; returns the running query."""
    return (stream.writeStream.format("console").option("numRows", str(n)).option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode(mode).start())
