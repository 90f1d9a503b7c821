"""Stored micro-batches whose closed dates are compacted.

Micro-batches store rows as versions, under a date and their batch id.  Once no
late row can reach a date, its versions are merged into one generation in a new
folder.  A manifest says which generation stands for which date and which
batches it covers.  Readers take the generation, and versions only where the
manifest names none or where a later batch has written some.

Nothing is deleted or changed in place: a compaction that stops midway leaves
the manifest, and so the versions in use, as they were.  Old folders can be
removed once no reader uses an older manifest.

Below a store's path lie `versions/<by>=<date>/batch_id=<n>`,
`generations/<by>=<date>/generation=<name>` and `manifest/batch_id=<n>`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logbeam.session import bound_shuffles, cut_lineage
from logbeam.sinks.keyed import read_stored, write_batch

_ENTRY = StructType([StructField("date", StringType()), StructField("generation", StringType()), StructField("covers", LongType())])


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values of the partition folders directly below `path`; the folders themselves are not listed."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return [name.removeprefix(f"{prefix}=") for name in found if name.startswith(f"{prefix}=")]


def read_manifest(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """The generation of each compacted date, and the last batch that it covers."""
    last = max(map(int, _folders(spark, f"{path}/manifest", "batch_id")), default=None)
    if last is None:
        return {}
    rows = read_stored(spark, f"{path}/manifest/batch_id={last}", _ENTRY).collect()
    return {r.date: (r.generation, r.covers) for r in rows}


def store_rows(rows: DataFrame, path: str, schema: StructType, by: str, batch_id: int, closed: Column,
               merge: Callable[[DataFrame], DataFrame]) -> tuple[list[str], str | None]:
    """Store a micro-batch and compact the dates that have closed.

    Returns the dates that the micro-batch touched, and the value of `closed`.
    `closed` is an aggregate over `rows`: no row of an earlier date can arrive any
    more.  One that does all the same counts, and its date is compacted again.
    """
    rows = cut_lineage(rows)  # else the micro-batch would be evaluated for the dates and again for the files
    found = rows.agg(F.collect_set(F.col(by).cast("string")).alias("dates"), closed.cast("string").alias("closed")).first()
    write_batch(rows.select(*schema.names), f"{path}/versions", batch_id, [by])
    if found.closed:
        compact(rows.sparkSession, path, schema, by, found.closed, batch_id, merge)
    return found.dates, found.closed


def read_rows(spark: SparkSession, path: str, schema: StructType, by: str, dates: Iterable[str] | None = None) -> DataFrame:
    """Stored rows with their `batch_id`, of all dates or of the given ones.

    A compacted date has the rows of its generation, and those of later batches if
    any came.  Only the folders in use are opened.
    """
    manifest, versions, generations = read_manifest(spark, path), [], []
    for date in sorted(_folders(spark, f"{path}/versions", by) if dates is None else dates):
        folder = f"{path}/versions/{by}={date}"
        if date in manifest:
            name, covers = manifest[date]
            generations.append(f"{path}/generations/{by}={date}/generation={name}")
            versions += [f"{folder}/batch_id={b}" for b in _folders(spark, folder, "batch_id") if int(b) > covers]
        else:
            versions.append(folder)
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    parts = [spark.read.schema(full).option("basePath", base).parquet(*folders).select(*full.names)
             for base, folders in ((f"{path}/versions", versions), (f"{path}/generations", generations)) if folders]
    if not parts:
        return spark.createDataFrame([], full)
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def compact(spark: SparkSession, path: str, schema: StructType, by: str, before: str, batch_id: int,
            merge: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Merge the versions of each date before `before` into one generation; returns the dates merged.

    `merge` reduces rows to what readers need and keeps `batch_id`.  Dates that
    already consist of one folder stay as they are.
    """
    manifest, due = read_manifest(spark, path), []
    for date in _folders(spark, f"{path}/versions", by):
        if date < before:
            covers = manifest[date][1] if date in manifest else -1
            newer = [b for b in _folders(spark, f"{path}/versions/{by}={date}", "batch_id") if int(b) > covers]
            if newer and len(newer) + (date in manifest) > 1:
                due.append(date)
    if due:
        name = uuid.uuid4().hex
        rows = read_rows(spark, path, schema, by, due)
        bound_shuffles(rows)
        merged = merge(rows).select(*schema.names, "batch_id")
        (merged.withColumn("generation", F.lit(name)).hint("rebalance", by)
         .write.mode("append").partitionBy(by, "generation").parquet(f"{path}/generations"))
        _point(spark, path, manifest | {date: (name, batch_id) for date in due}, batch_id)
    return due


def _point(spark: SparkSession, path: str, manifest: dict[str, tuple[str, int]], batch_id: int) -> None:
    """Make a manifest the current one."""
    entries = [(date, name, covers) for date, (name, covers) in manifest.items()]
    spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest/batch_id={batch_id}")
